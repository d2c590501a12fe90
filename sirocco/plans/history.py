"""The history of landed documents: what each said, and from when to when."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirocco.functions import json_fields as J
from sirocco.functions.json_fields import ident
from sirocco.session import scratch_dir
from sirocco.settings import DOC_TABLES
from sirocco.sinks import tables as T
from sirocco.sources import landing
from sirocco.sources.payloads import accepted_docs, is_object_text

# Fields that the export adds; they change although the document doesn't.
STAGING_FIELDS = ("first_seen_date", "ingestion_date", "transformation_date", "source_system")


def document_history(docs: DataFrame) -> DataFrame:
    """One row per version of each document, from its accepted exports.

    A document is known by database, collection and ``_id``. Exports follow each other by
    ``first_seen_date``; of several at one moment the one that landed last counts. A version
    lasts until the next export with other content. All steps share one shuffle and one sort.
    """
    exports = docs.select(
        "database_name", "collection_name", F.expr(J.string_or_null(J.field("v", "$._id"))).alias("id"),
        F.expr(J.truncated_long(J.field("v", "$.first_seen_date"))).alias("valid_from_ms"), "landed_at", "filepath", "record_index",
        F.expr(J.canonical_object("v", STAGING_FIELDS)).alias("content"),
    ).filter("id <> '' and valid_from_ms is not null")
    key = ["database_name", "collection_name", "id"]
    w = Window.partitionBy(*key).orderBy("valid_from_ms", "landed_at", "filepath", "record_index")
    last = exports.withColumn("next_ms", F.lead("valid_from_ms").over(w)).filter("next_ms is null or next_ms <> valid_from_ms")
    changes = last.withColumn("before", F.lag("content").over(w)).filter("before is null or before <> content")
    return changes.select(*key, F.row_number().over(w).alias("version"), "valid_from_ms", F.lead("valid_from_ms").over(w).alias("valid_to_ms"), "content")


def document_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed document's successive contents, written as the table ``document_history``."""
    tables = [accepted_docs(landing.read_landing(spark, data_dir, t)).filter(is_object_text()) for t in (*DOC_TABLES, "outlet_docs")]
    namespace, warehouse = f"history_{uuid.uuid4().hex[:10]}", scratch_dir(spark, "warehouse")
    T.create_namespace(spark, namespace, warehouse)
    name = f"{ident(namespace)}.document_history"
    document_history(reduce(DataFrame.unionByName, tables)).write.option("path", f"{warehouse}/document_history").saveAsTable(name)
    return spark.table(name)
