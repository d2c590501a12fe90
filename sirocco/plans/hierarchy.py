"""Seller hierarchy jobs: consolidation of payment-app members into sellers,
shop-name inheritance, paths to the root, cycles and orphans, subtree sizes
and the revenue roll-up.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirocco.operators import hierarchy as H
from sirocco.operators.aggregates import money_sum
from sirocco.operators.common import conform
from sirocco.functions import json_fields as J
from sirocco.plans.loader import ROLE_COLLECTIONS, SELLER_COLLECTIONS, TABLE_SOURCES, Loader
from sirocco.schemas import ALL_TABLES, SELLERS_UPDATED
from sirocco.session import checkpoint_dir, saved, scratch_dir
from sirocco.settings import MAX_HIERARCHY_DEPTH
from sirocco.sinks import tables as T

# The collections behind sellers, users and roles (all in the party landing table).
PARTY_COLLECTIONS = SELLER_COLLECTIONS + TABLE_SOURCES["users"] + ROLE_COLLECTIONS


def shared_party_loader(loader: Loader) -> Loader:
    """A loader whose seller, user and role loads share one accepted pass.

    The party documents are scanned and their files judged once; the accepted
    elements are checkpointed (without the parsed value, re-parsed on read)
    and each load filters its collections from them.
    """
    checkpoint_dir(loader.spark)
    shared = loader.accepted(PARTY_COLLECTIONS).drop("v").checkpoint()

    def accepted(pairs) -> DataFrame:
        cond = None
        for db, coll in pairs:
            c = (F.col("database_name") == db) & (F.col("collection_name") == coll)
            cond = c if cond is None else (cond | c)
        return shared.filter(cond).withColumn("v", F.expr(J.parse("doc")))

    return Loader(loader.spark, loader.data_dir, now=loader.now, accepted_source=accepted)


def consolidated_sellers(loader: Loader, namespace: str, warehouse: str, null_aware: bool = False) -> DataFrame:
    """The table ``namespace.sellers`` after the load and the append of the members it lacks."""
    loader = shared_party_loader(loader)
    columns = ALL_TABLES["sellers"].column_names
    name = T.write_table(conform(loader.sellers(), "sellers"), ALL_TABLES["sellers"], namespace, f"{warehouse}/sellers")
    loaded = loader.spark.table(name).select(*columns)
    # Materialised before the append, since it reads the table it extends.
    added = saved(H.new_sellers(loaded, loader.users(), loader.roles(), null_aware), "new-sellers")
    T.write_table(added, ALL_TABLES["sellers"], namespace, f"{warehouse}/sellers")
    return loader.spark.table(name).select(*columns)


def _new_namespace(spark: SparkSession) -> tuple[str, str]:
    namespace, warehouse = f"sellers_{uuid.uuid4().hex[:10]}", scratch_dir(spark, "warehouse")
    T.create_namespace(spark, namespace, warehouse)
    return namespace, warehouse


def consolidate_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers with payment-app members added whose ids sellers lacks."""
    return consolidated_sellers(Loader(spark, data_dir), *_new_namespace(spark))


def consolidate_sellers_null_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``consolidate_sellers``, but one null seller id blocks every insert (SQL NOT IN)."""
    return consolidated_sellers(Loader(spark, data_dir), *_new_namespace(spark), null_aware=True)


def inherit_shop_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table ``sellers_updated``: sellers with missing shop names taken from the nearest named ancestor."""
    namespace, warehouse = _new_namespace(spark)
    sellers = consolidated_sellers(Loader(spark, data_dir), namespace, warehouse)
    updated = H.inherit_nearest(sellers, max_depth=MAX_HIERARCHY_DEPTH)
    name = T.write_table(updated, SELLERS_UPDATED, namespace, f"{warehouse}/{SELLERS_UPDATED.name}")
    return spark.table(name).select(*ALL_TABLES["sellers"].column_names)


def _nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.hierarchy_nodes(Loader(spark, data_dir).roles())


def seller_hierarchy_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's chain of parents to its root, with depth and orphan / loop flags."""
    walks = H.walk_to_root(_nodes(spark, data_dir))
    orphan = F.col("end") == "orphan"
    cycle = F.col("end") == "cycle"
    return walks.select(
        "id", "path", (F.size("path") - 1).alias("depth"),
        F.when(~orphan & ~cycle, F.element_at("path", -1)).alias("root_id"),
        orphan.alias("orphan"), cycle.alias("in_cycle"),
    )


def hierarchy_cycles_and_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members on a parent loop, and members whose parent is unknown."""
    nodes = _nodes(spark, data_dir)
    walks = H.walk_to_root(nodes)
    on_cycle = walks.filter((F.col("end") == "cycle") & (F.col("revisit") == F.col("id"))).select("id")
    cycles = nodes.join(on_cycle, "id", "left_semi").select("id", "parent_id", F.lit("cycle").alias("problem"))
    known = nodes.select(F.col("id").alias("parent_id"))
    orphans = nodes.filter(F.col("parent_id").isNotNull()).join(known, "parent_id", "left_anti").select(
        "id", "parent_id", F.lit("orphan").alias("problem")
    )
    return cycles.unionByName(orphans)


def hierarchy_subtree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descendants of every member, and how many of them are retailers."""
    nodes = _nodes(spark, data_dir)
    pairs = H.ancestor_pairs(H.walk_to_root(nodes)).filter(F.col("step") > 0)
    roles = nodes.select("id", F.col("role").alias("_role"))
    below = pairs.join(roles, "id").groupBy(F.col("ancestor").alias("id")).agg(
        F.count(F.lit(1)).alias("descendants"),
        F.count_if(F.col("_role") == "retailer").alias("retailers_below"),
    )
    return nodes.select("id").join(below, "id", "left").select(
        "id", F.coalesce("descendants", F.lit(0)).alias("descendants"),
        F.coalesce("retailers_below", F.lit(0)).alias("retailers_below"),
    )


def wholesaler_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid airtime amounts rolled up the hierarchy (each top-up once per ancestor)."""
    loader = Loader(spark, data_dir)
    nodes = H.hierarchy_nodes(loader.roles())
    own = loader.topuplights().filter(F.col("is_valid")).groupBy(F.col("retailer_id").alias("id")).agg(
        money_sum("amount").alias("own_amount"), F.count(F.lit(1)).alias("own_topups")
    )
    walks = H.walk_to_root(nodes, max_steps=MAX_HIERARCHY_DEPTH)
    pairs = H.ancestor_pairs(walks).join(own, "id")
    totals = pairs.groupBy(F.col("ancestor").alias("id")).agg(
        money_sum("own_amount").alias("total_amount"), F.sum("own_topups").alias("total_topups")
    )
    return nodes.join(own, "id", "left").join(totals, "id", "left").select(
        "id", "role",
        F.coalesce("own_amount", F.lit(0.0)).alias("own_amount"),
        F.coalesce("total_amount", F.lit(0.0)).alias("total_amount"),
        F.coalesce("total_topups", F.lit(0)).cast("bigint").alias("total_topups"),
    )
