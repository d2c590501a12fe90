"""Processed rows serialised back to one JSON array per landed file.

The success channel of the source system is one JSON array per input file,
every output column present as a key (nulls written as null) and timestamps
as epoch milliseconds. Rows are grouped per file: a landed file is already one
unit of work, so its rows are gathered into one value, in array order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from sirocco.functions.times import millis_of_ntz


def json_batches(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``filepath, records, payload``: one JSON array per source file, in record order."""
    types = dict(rows.dtypes)
    fields = []
    for c in columns:
        dt = rows.schema[c].dataType
        if isinstance(dt, (TimestampNTZType, TimestampType)):
            fields.append(F.expr(millis_of_ntz(f"`{c}`")).alias(c))
        else:
            fields.append(F.col(c))
    del types
    keyed = rows.select("filepath", F.struct("record_index", F.struct(*fields).alias("row")).alias("_e"))
    grouped = keyed.groupBy("filepath").agg(
        F.count(F.lit(1)).cast("int").alias("records"), F.sort_array(F.collect_list("_e")).alias("_es")
    )
    payload = F.to_json(F.transform("_es", lambda e: e["row"]), {"ignoreNullFields": "false"})
    return grouped.select("filepath", "records", payload.alias("payload"))


def write_json_batch_files(batches: DataFrame, path: str) -> None:
    """One text file per source file: its JSON array, under ``path/file=<key>/``."""
    keyed = batches.select(F.sha2("filepath", 256).alias("file"), "payload")
    keyed.repartition("file").write.mode("append").partitionBy("file").text(path)
