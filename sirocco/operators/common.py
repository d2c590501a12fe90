"""Pieces shared by the collection transforms.

A transform takes parsed object documents (``v`` VARIANT plus the provenance
columns of their landed file) and returns the target table's columns plus the
same provenance columns, so that error records, per-file counts and JSON
batches can be derived from one pass. Transforms are single projections: no
shuffle, no Python per row. Expressions are composed as Spark SQL text (see
``sirocco.functions.json_fields``) and applied with one ``selectExpr``.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirocco.functions import json_fields as J
from sirocco.functions.json_fields import ident
from sirocco.functions.times import ntz_from_millis, ntz_literal
from sirocco.schemas import ALL_TABLES, AUDIT_COLUMNS
from sirocco.settings import UNKNOWN_COLLECTION, UNKNOWN_DATABASE

PROVENANCE = ["filepath", "database_name", "collection_name", "record_index", "landed_at"]

# JSON paths read by the transform being built. ``shape`` extracts each one once
# into its own column (value, JSON kind and text) before the final projection,
# so rules that test one field several times share a single extraction.
_USED: dict[str, str] = {}


def _field_column(path: str) -> str:
    # Column names are case-insensitive: a digest of the exact path keeps
    # "$.mvno" and "$.MVNO" apart.
    digest = hashlib.sha1(path.encode()).hexdigest()[:6]
    return "_f_" + re.sub(r"[^0-9A-Za-z_]", "_", path.removeprefix("$.")) + "_" + digest


def fld(path: str) -> str:
    """A field of the parsed document ``v``, extracted once by ``shape``."""
    name = _field_column(path)
    J.register_precomputed(ident(name), ident("_k" + name[2:]), ident("_t" + name[2:]))
    _USED[name] = path
    return ident(name)


def raw_fld(path: str) -> str:
    """A field of ``v`` extracted in place (for filters that run before ``shape``)."""
    return J.field("v", path)


def extract_fields(docs: DataFrame) -> DataFrame:
    """Add, per JSON path read by the transform, its value (VARIANT), kind and text."""
    todo = {n: p for n, p in _USED.items() if n not in docs.columns}
    _USED.clear()
    if not todo:
        return docs
    docs = docs.selectExpr("*", *[f"{raw_fld(p)} AS {ident(n)}" for n, p in todo.items()])
    derived = []
    for n in todo:
        derived.append(f"schema_of_variant({ident(n)}) AS {ident('_k' + n[2:])}")
        derived.append(f"try_variant_get({ident(n)}, '$', 'string') AS {ident('_t' + n[2:])}")
    return docs.selectExpr("*", *derived)


def audit_columns(now: _dt.datetime) -> dict[str, str]:
    """Staging values carried from the document, and the processing time."""
    return {
        "first_seen_date": ntz_from_millis(J.long_of(fld("$.first_seen_date"))),
        "ingestion_date": ntz_from_millis(J.long_of(fld("$.ingestion_date"))),
        "transformation_date": ntz_literal(now),
        "source_system": J.truthy_text(fld("$.source_system")),
    }


def shape(docs: DataFrame, table: str, columns: dict[str, str], comment: str,
          now: _dt.datetime, extra: dict[str, str] | None = None) -> DataFrame:
    """Project documents onto a table: business columns, audit columns, verdict.

    ``columns`` maps business column names to SQL expressions; ``comment`` is
    the joined failure messages (null when valid). Provenance columns are kept,
    and ``extra`` expressions are appended.
    """
    spec = ALL_TABLES[table]
    cols = dict(columns)
    cols.update(audit_columns(now))
    cols["comment"] = comment
    cols["is_valid"] = f"(({comment}) IS NULL)"
    docs = extract_fields(docs)
    exprs = [*PROVENANCE]
    exprs += [f"TRY_CAST(({cols[name]}) AS {typ}) AS {ident(name)}" for name, typ in spec.columns]
    exprs += [f"({e}) AS {ident(n)}" for n, e in (extra or {}).items()]
    return docs.selectExpr(*exprs)


def with_audit_defaults(df: DataFrame) -> DataFrame:
    """``df`` with the audit columns it lacks: valid, and otherwise null."""
    absent = [(c, t) for c, t in AUDIT_COLUMNS if c not in df.columns]
    return df.withColumns({c: F.lit(True if c == "is_valid" else None).cast(t) for c, t in absent})


def conform(df: DataFrame, table: str) -> DataFrame:
    """Exactly the table's columns, in order and with their types; absent audit columns get their defaults."""
    spec = ALL_TABLES[table]
    return with_audit_defaults(df).selectExpr(*[f"TRY_CAST({ident(c)} AS {t}) AS {ident(c)}" for c, t in spec.columns])


def with_provenance_defaults(df: DataFrame) -> DataFrame:
    """Replace a null or empty database/collection attribute by a placeholder."""
    return df.withColumns({
        "database_name": F.coalesce(F.nullif(F.col("database_name"), F.lit("")), F.lit(UNKNOWN_DATABASE)),
        "collection_name": F.coalesce(F.nullif(F.col("collection_name"), F.lit("")), F.lit(UNKNOWN_COLLECTION)),
    })


def rows_where(rows: DataFrame, condition: Column) -> DataFrame:
    """The transformed rows that meet a condition on a computed column, such as their verdict.

    A plain filter is moved below the transform, and there every rule that it needs extracts its fields from the document
    again. Here the rows are computed first. Select the columns needed before, since all of them are computed.
    """
    row = F.struct(*(F.col(ident(c)) for c in rows.columns))
    return rows.select(F.inline(F.when(condition, F.array(row))))


def error_records(rows: DataFrame, id_column: str = "id", with_index: bool = False) -> DataFrame:
    """One error record per invalid row: database, collection, record id, message."""
    cols = [
        "database_name",
        "collection_name",
        F.col(id_column).cast("string").alias("record_id"),
        F.col("comment").alias("error_message"),
    ]
    if with_index:
        cols.append("record_index")
    records = with_provenance_defaults(rows).select(*cols, "is_valid")
    return rows_where(records, ~F.col("is_valid")).drop("is_valid")
