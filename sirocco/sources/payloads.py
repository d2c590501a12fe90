"""File-level acceptance of landed payloads.

A landed file is accepted whole or rejected whole. Its content is the array of
its elements; it is rejected as ``Invalid JSON format`` when any part fails to
parse, and as ``Expected a list of JSON objects`` when it parses but is not an
array. A rejected file yields no processed or error rows anywhere; its rows are
kept, with the reason, on the rejected channel.

Scale: the verdict is a per-file aggregate (partial aggregation before the
shuffle, so a huge file is no hot spot). Only the few rejected files are kept,
written once to the shared folder, and taken out with a left-anti join. The size of
that list is known when the join is planned, so documents don't move for it.

A file is always judged whole: pass all of its rows, and filter collections after.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirocco.functions import json_fields as J
from sirocco.session import saved

INVALID_JSON = "Invalid JSON format"
NOT_A_LIST = "Expected a list of JSON objects"

_ARRAY_TEXT = r"^[ \t\r\n]*\["
_OBJECT_TEXT = r"^[ \t\r\n]*\{"


# Only standard JSON counts, with texts of any length.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxStringLen": str((1 << 31) - 1)}
_END = "end of document"


def is_json(doc: str) -> Column:
    """Whether a text of any length is exactly one JSON value.

    The parser ignores what follows a value, so the text is parsed as the first of two values in an
    array: nothing but the marker may follow it. A VARIANT holds 128 MiB at most, so arrays and objects are
    parsed by their members.
    """

    def alone(end: str, kind: str, read: Callable[[Column], Column]) -> Column:
        parsed = F.from_json(F.concat(F.lit("["), F.col(doc), F.lit(f",{end}]")), f"array<{kind}>", _STRICT)
        return (F.size(parsed) == 2) & (F.try_variant_get(read(F.get(parsed, F.lit(1))), "$", "string") == _END)

    array = alone(f'["{_END}"]', "array<variant>", lambda x: F.get(x, F.lit(0)))
    members = alone(f'{{"":"{_END}"}}', "map<string,variant>", lambda x: F.element_at(x, F.lit("")))
    other = alone(f'"{_END}"', "variant", lambda x: x)
    text = F.col(doc)
    return F.coalesce(F.when(text.rlike(_ARRAY_TEXT), array).when(text.rlike(_OBJECT_TEXT), members).otherwise(other), F.lit(False))


def array_elements(doc: str) -> Column:
    """``v, doc`` of each element of a JSON array of any length; null for other texts."""
    elements = F.transform(F.from_json(doc, "array<variant>", _STRICT), lambda x: F.struct(x.alias("v"), F.to_json(x).alias("doc")))
    return F.when(F.col(doc).rlike(_ARRAY_TEXT), elements)


def file_verdicts(docs: DataFrame) -> DataFrame:
    """One row per landed file.

    Columns: filepath, database_name, collection_name, accepted, reason, elements.
    ``elements`` is the number of array elements (a file delivered twice counts
    its elements once), null when rejected. Attributes that only some rows of a file
    have count for the file; of several values the greatest does.
    """
    unindexed = F.col("record_index").isNull()
    per_file = docs.groupBy("filepath").agg(
        F.max("database_name").alias("database_name"),
        F.max("collection_name").alias("collection_name"),
        F.count_if(~is_json("doc")).alias("_unparsable"),
        F.count_if(unindexed).alias("_unindexed"),
        F.max(F.when(unindexed, F.size(array_elements("doc")))).alias("_whole_size"),
        F.max("record_index").alias("_max_index"),
    )
    bad_json = F.col("_unparsable") > 0
    accepted = ~bad_json & ((F.col("_unindexed") == 0) | (F.col("_whole_size") >= 0))
    return per_file.select(
        "filepath",
        "database_name",
        "collection_name",
        F.coalesce(accepted, F.lit(False)).alias("accepted"),
        F.when(bad_json, F.lit(INVALID_JSON)).when(~F.coalesce(accepted, F.lit(False)), F.lit(NOT_A_LIST)).alias("reason"),
        F.when(accepted, F.coalesce(F.col("_max_index") + 1, F.col("_whole_size"))).cast("int").alias("elements"),
    )


def rejected_files(docs: DataFrame) -> DataFrame:
    """``filepath, reason`` of the files to leave out; ``docs`` holds all rows of every file."""
    return saved(file_verdicts(docs).filter(~F.col("accepted")).select("filepath", "reason"), "rejected-files")


def accepted_rows(docs: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """Landing rows of accepted files, unparsed (for counts that need no fields).

    Rows of selected collections need the ``rejected`` files of the whole table.
    """
    rejected = rejected_files(docs) if rejected is None else rejected
    return docs.join(rejected.select("filepath"), "filepath", "left_anti")


def accepted_docs(docs: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """Element rows of accepted files, each with its parsed document ``v`` (VARIANT).

    A file whose whole content is one array (no per-element rows) is split here
    into its elements, numbered from zero.
    """
    one = F.array(F.struct(F.col("record_index"), F.expr(J.parse("doc")).alias("v"), F.col("doc")))
    several = F.transform(array_elements("doc"), lambda x, i: F.struct(i.alias("record_index"), x["v"].alias("v"), x["doc"].alias("doc")))
    # One pass: an indexed row stays one element; a whole-array row becomes its elements.
    return accepted_rows(docs, rejected).select(
        "filepath", "database_name", "collection_name", "landed_at",
        F.inline(F.when(F.col("record_index").isNull(), several).otherwise(one)),
    ).select("filepath", "database_name", "collection_name",
             F.col("record_index").cast("int").alias("record_index"), "landed_at", "doc", "v")


def rejected_rows(docs: DataFrame) -> DataFrame:
    """Rows of rejected files, kept with the reason (the rejected channel)."""
    return docs.join(rejected_files(docs), "filepath", "inner")


def is_object_text(doc_col: str = "doc") -> F.Column:
    """True when a parsed element is a JSON object (cheap test on its text)."""
    return F.coalesce(F.col(doc_col).rlike(_OBJECT_TEXT), F.lit(False))


def explode_json_batches(batches: DataFrame) -> DataFrame:
    """One row per element of each JSON-array payload.

    Input: ``filepath, database_name, collection_name, payload`` with one row per
    file. Output: ``filepath, database_name, collection_name, record_index, id``
    where missing attributes become ``unknown_database`` / ``unknown_collection``
    and ``id`` is ``_id`` when it is a JSON string. Payloads that do not parse,
    or are not arrays, give no rows.
    """
    from sirocco.operators.common import with_provenance_defaults

    parsed = batches.select(
        "filepath",
        "database_name",
        "collection_name",
        F.when(is_json("payload"), array_elements("payload")).alias("_elements"),
    )
    rows = parsed.select(
        "filepath",
        "database_name",
        "collection_name",
        F.posexplode("_elements").alias("record_index", "_element"),
    )
    return _with_ids(with_provenance_defaults(rows), "_element.v")


def element_ids(docs: DataFrame) -> DataFrame:
    """The same from the elements of landed files, such as ``read_json_arrays`` gives with their attributes."""
    from sirocco.operators.common import with_provenance_defaults

    return _with_ids(with_provenance_defaults(accepted_docs(docs)), "v")


def _with_ids(rows: DataFrame, document: str) -> DataFrame:
    index = F.col("record_index").cast("int").alias("record_index")
    return rows.select("filepath", "database_name", "collection_name", index, F.expr(J.string_or_null(J.field(document, "$._id"))).alias("id"))
