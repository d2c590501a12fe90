"""Loading a collection with a function of the user's own.

The function takes the collection's documents (the parsed value ``v``, the text ``doc``
and the file's attributes) and returns any number of named outputs. Each is appended to
the table of its name. Nothing is written unless all outputs could be computed; if the
function fails, its input is kept with the error's text instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirocco.functions import json_fields as J
from sirocco.functions.json_fields import ident
from sirocco.functions.times import ntz_from_millis
from sirocco.operators.common import with_audit_defaults
from sirocco.plans.loader import Loader
from sirocco.schemas import AUDIT_COLUMNS
from sirocco.session import saved, scratch_dir
from sirocco.settings import POS_DB
from sirocco.sinks import tables as T

CONTRACT_ROWS = ", ".join(["table_name string, id string, activation_id string, sim_id string, customer_id string", *(f"{c} {t}" for c, t in AUDIT_COLUMNS)])
Transform = Callable[[DataFrame], dict[str, DataFrame]]


def load_with(loader: Loader, database: str, collection: str, transform: Transform, namespace: str, warehouse: str) -> dict[str, DataFrame]:
    """Append the transform's outputs to ``namespace.<name>``; returns the rows written, by table.

    A failed transform writes no table. Its documents go to ``warehouse/_failed/<collection>`` with the error.
    """
    docs = loader.objects([(database, collection)])
    try:
        outputs = {name: saved(with_audit_defaults(rows), name) for name, rows in transform(docs).items()}
    except Exception as error:
        T.write_json_records(docs.drop("v").withColumn("error", F.lit(str(error))), f"{warehouse}/_failed/{collection}")
        return {}
    for name, rows in outputs.items():
        target = rows.write.mode("append").format("parquet").option("path", f"{warehouse}/{name}")
        target.saveAsTable(f"{ident(namespace)}.{ident(name)}")
    return outputs


def contracts_by_status(docs: DataFrame) -> dict[str, DataFrame]:
    """Signed contracts and all others."""
    text = lambda name: F.expr(J.truthy_text(J.field("v", f"$.{name}")))
    rows = docs.select(
        F.coalesce(F.expr(J.string_or_null(J.field("v", "$.Status"))) == "signed", F.lit(False)).alias("signed"),
        text("_id").alias("id"), text("activation").alias("activation_id"), text("SIM").alias("sim_id"),
        text("customer").alias("customer_id"), F.expr(ntz_from_millis(J.long_of(J.field("v", "$.first_seen_date")))).alias("first_seen_date"),
    )
    return {"signed_contracts": rows.filter("signed").drop("signed"), "open_contracts": rows.filter("not signed").drop("signed")}


def load_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """SIM contracts, which have no load of their own, in one table for signed and one for open ones."""
    namespace, warehouse = f"contracts_{uuid.uuid4().hex[:10]}", scratch_dir(spark, "warehouse")
    T.create_namespace(spark, namespace, warehouse)
    rows = spark.createDataFrame([], CONTRACT_ROWS)
    written = load_with(Loader(spark, data_dir), POS_DB, "contracts", contracts_by_status, namespace, warehouse)
    return reduce(DataFrame.unionByName, [x.select(F.lit(name).alias("table_name"), *rows.columns[1:]) for name, x in written.items()], rows)
