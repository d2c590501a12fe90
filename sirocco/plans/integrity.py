"""References between the processed tables: which are missing, and which point to no row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirocco.operators.common import conform
from sirocco.plans.loader import Loader
from sirocco.session import saved

# Parent table, whose id the columns refer to.
REFERENCES = {
    "mvnos": ["sims.mvno_id", "activation.mvno_id", "portability.mvno_id", "topuplights.mvno_id", "topupbundles.mvno_id", "customers.mvno_id"],
    "sims": ["activation.sim_id", "portability.sim_id", "topuplights.sim_id", "topupbundles.sim_id"],
    "sellers": ["activation.agent_id", "portability.agent_id", "sellers.parent_id", "shops.reseller_id"],
    "customers": ["sims.customer_id", "activation.customer_id", "portability.customer_id"],
    "roles": ["topuplights.retailer_id", "topupbundles.retailer_id", "transactions.sender_id", "transactions.recipient_id",
              "paiement.franchise_id", "roles.parent_id"],
    "users": ["roles.id_user", "paiement.commercial_id"],
    "transactions": ["paiement.transaction_id"],
    "bundles": ["topupbundles.bundle_id", "bundle_price_history.bundleid"],
}


def _reference_text(rows: DataFrame, column: str) -> F.Column:
    """A reference as text; a number's is its whole-number text."""
    c = F.col(column)
    return (c.try_cast("bigint") if rows.schema[column].dataType.typeName() == "double" else c).cast("string")


def check_references(tables: dict[str, DataFrame], references: dict[str, list[str]] = REFERENCES) -> DataFrame:
    """One row per reference with its rows, nulls, orphans and distinct orphan values.

    Values are counted before the join, so one that most rows share is a single row there.
    """
    found = []
    for parent, children in references.items():
        ids = tables[parent].select(F.col("id").cast("string").alias("value"), F.lit(True).alias("known")).dropna().distinct()
        for child in children:
            table, column = child.split(".")
            rows = tables[table]
            values = rows.groupBy(_reference_text(rows, column).alias("value")).agg(F.count("*").alias("n"))
            orphan = F.col("value").isNotNull() & F.col("known").isNull()
            total = lambda x: F.coalesce(F.sum(x), F.lit(0)).cast("bigint")
            found.append(values.join(ids, "value", "left").agg(
                total(F.col("n")).alias("child_rows"), total(F.when(F.col("value").isNull(), F.col("n"))).alias("null_refs"),
                total(F.when(orphan, F.col("n"))).alias("orphan_refs"), F.count_if(orphan).alias("orphan_values"),
            ).select(F.lit(table).alias("child_table"), F.lit(column).alias("child_column"), F.lit(parent).alias("parent_table"),
                     "child_rows", "null_refs", "orphan_refs", "orphan_values"))
    return reduce(DataFrame.unionByName, found)


def referential_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and dangling references between all processed tables, validity ignored."""
    loader = Loader(spark, data_dir)
    needed: dict[str, set[str]] = {parent: {"id"} for parent in REFERENCES}
    for child in (x for children in REFERENCES.values() for x in children):
        needed.setdefault(child.split(".")[0], set()).add(child.split(".")[1])
    # Each load runs once and leaves only its ids and references.
    return check_references({t: saved(conform(loader.table(t), t).select(*sorted(c)), "references") for t, c in needed.items()})
