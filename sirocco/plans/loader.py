"""Loads: landed documents of one collection through acceptance, quarantine and
its transform.

``Loader`` ties the steps together for one data folder and one processing
time. Each method returns the transform output *with* provenance columns
(``filepath, database_name, collection_name, record_index, landed_at``); use
``sirocco.operators.common.conform`` to get exactly the table columns and
``error_records`` for the failure channel.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirocco.functions import json_fields as J
from sirocco.operators import catalog, parties, payments, sims, topups
from sirocco.operators.common import conform, error_records
from sirocco.session import saved, scratch_dir
from sirocco.settings import DEFAULT_NOW, PAYAPP_DB, POS_DB
from sirocco.sources import landing
from sirocco.sources.payloads import accepted_docs, is_object_text, rejected_files

ROLE_COLLECTIONS = [(PAYAPP_DB, c) for c in parties.ROLE_OF_COLLECTION]
SELLER_COLLECTIONS = [(POS_DB, "agents"), (POS_DB, "resellers")]
SIM_COLLECTIONS = [(PAYAPP_DB, "sims"), (POS_DB, "sims")]

# Each processed table: the collections that feed it.
TABLE_SOURCES: dict[str, list[tuple[str, str]]] = {
    "topuplights": [(PAYAPP_DB, "topuplights")],
    "topupbundles": [(PAYAPP_DB, "topupbundles")],
    "transactions": [(PAYAPP_DB, "transactions")],
    "paiement": [(PAYAPP_DB, "paiements")],
    "sims": SIM_COLLECTIONS,
    "activation": [(POS_DB, "activations")],
    "portability": [(POS_DB, "portabilities")],
    "customers": [(POS_DB, "customers")],
    "shops": [(POS_DB, "shops")],
    "bundles": [(PAYAPP_DB, "bundles")],
    "bundle_price_history": [(PAYAPP_DB, "bundles")],
    "mvnos": [(PAYAPP_DB, "mvnos")],
    "users": [(PAYAPP_DB, "users")],
    "roles": ROLE_COLLECTIONS,
    "sellers": SELLER_COLLECTIONS,
}

# Tables whose rows are counted per landed file (bundle_price_history is
# derived from the bundles pass and adds no rows of its own).
LOAD_TABLES = [t for t in TABLE_SOURCES if t != "bundle_price_history"]

def fatal_condition(database: str, collection: str) -> str | None:
    """Documents a per-file script could not process: it would abort the whole
    file. Here they are set aside one by one instead."""
    if (database, collection) == (PAYAPP_DB, "paiements"):
        return payments.paiements_fatal()
    if (database, collection) == (PAYAPP_DB, "transactions"):
        return payments.transactions_fatal()
    if (database, collection) == (PAYAPP_DB, "bundles"):
        return catalog.bundles_fatal()
    return None


def routed_collections() -> list[tuple[str, str]]:
    """Every collection with a transform."""
    seen: list[tuple[str, str]] = []
    for pairs in TABLE_SOURCES.values():
        for p in pairs:
            if p not in seen:
                seen.append(p)
    return seen


def _is_from(database: str, collection: str) -> Column:
    return (F.col("database_name") == database) & (F.col("collection_name") == collection)


class Loader:
    """Runs collection transforms over one data folder.

    ``now`` is the processing instant (UTC wall clock); a fixed value makes
    reruns repeatable. ``docs_source`` may replace the landing tables, e.g. by a
    micro-batch of a stream: a function ``(pairs) -> DataFrame`` of landing rows.
    ``accepted_source`` may instead supply already accepted, parsed elements
    (e.g. persisted once and shared by several loads).
    """

    def __init__(self, spark: SparkSession, data_dir: str | None = None, now: _dt.datetime = DEFAULT_NOW,
                 docs_source=None, blocklist: DataFrame | None = None, successors: DataFrame | None = None,
                 accepted_source=None, fatal_scope: str = "document"):
        self.spark = spark
        self.data_dir = data_dir
        self.now = now
        self._docs_source = docs_source
        self._accepted_source = accepted_source
        self._blocklist = blocklist
        self._successors = successors
        self.fatal_scope = fatal_scope
        self._rejected: dict[str, DataFrame] = {}

    # -- inputs ---------------------------------------------------------------

    def landing_rows(self, pairs) -> DataFrame:
        if self._docs_source is not None:
            return self._docs_source(pairs)
        return landing.read_collections(self.spark, self.data_dir, pairs)

    def accepted(self, pairs) -> DataFrame:
        """Elements of accepted files of the given collections, parsed."""
        if self._accepted_source is not None:
            return self._accepted_source(pairs)
        return accepted_docs(self.landing_rows(pairs), self.rejected(pairs))

    def routed(self) -> Loader:
        """A loader of the same data for jobs over many collections.

        Each landing table is read twice, whatever the number of loads: to judge its files, and to write its accepted
        elements with a folder for each collection. A load then reads its own folders.
        """
        if self._docs_source is not None or self._accepted_source is not None:
            return self
        routed = {}
        by_table: dict[str, list[tuple[str, str]]] = {}
        for pair in routed_collections():
            by_table.setdefault(landing.COLLECTION_TABLE[pair], []).append(pair)
        for table, pairs in by_table.items():
            elements = self.accepted(pairs).drop("v")
            path = scratch_dir(self.spark, f"routed-{table}")
            elements.write.partitionBy("database_name", "collection_name").parquet(path)
            routed[table] = self.spark.read.schema(elements.schema).parquet(path).select(*elements.columns)

        def accepted(pairs) -> DataFrame:
            rows = routed[landing.COLLECTION_TABLE[pairs[0]]].filter(reduce(Column.__or__, (_is_from(*p) for p in pairs)))
            return rows.withColumn("v", F.expr(J.parse("doc")))

        return Loader(self.spark, self.data_dir, self.now, blocklist=self.blocklist(), successors=self.successors(),
                      accepted_source=accepted, fatal_scope=self.fatal_scope)

    def rejected(self, pairs) -> DataFrame | None:
        """Rejected files of the collections' landing table, judged whole and once."""
        if self._docs_source is not None:
            return None
        table = landing.COLLECTION_TABLE[pairs[0]]
        if table not in self._rejected:
            self._rejected[table] = rejected_files(landing.read_landing(self.spark, self.data_dir, table))
        return self._rejected[table]

    def fatal(self, docs: DataFrame, pairs) -> Column:
        """Whether an element is no object, or one that a per-file script could not process."""
        out = ~is_object_text()
        for db, coll in pairs:
            cond = fatal_condition(db, coll)
            if cond is not None:
                mine = (F.col("database_name") == db) & (F.col("collection_name") == coll)
                out = out | F.coalesce(mine & F.expr(cond), F.lit(False))
        return out

    def objects(self, pairs) -> DataFrame:
        """Accepted elements that a transform can process.

        A fatal element is set aside alone, or with its whole file if ``fatal_scope`` is "file".
        """
        docs = self.accepted(pairs)
        fatal = self.fatal(docs, pairs)
        if self.fatal_scope == "file":
            files = saved(docs.filter(fatal).select("filepath").distinct(), "fatal-files")
            return docs.join(files, "filepath", "left_anti")
        return docs.filter(~fatal)

    def outlet_objects(self, collection: str) -> DataFrame:
        """Documents of a collection about the retailers' outlets, which land in a table of their own."""
        docs = accepted_docs(landing.read_landing(self.spark, self.data_dir, "outlet_docs"))
        return docs.filter((F.col("database_name") == POS_DB) & (F.col("collection_name") == collection) & is_object_text())

    def blocklist(self) -> DataFrame:
        if self._blocklist is None:
            self._blocklist = landing.read_blocklist(self.spark, self.data_dir)
        return self._blocklist

    def successors(self) -> DataFrame:
        if self._successors is None:
            self._successors = landing.read_bundle_successors(self.spark, self.data_dir)
        return self._successors

    # -- transforms -----------------------------------------------------------

    def topuplights(self) -> DataFrame:
        return topups.transform_topuplights(self.objects(TABLE_SOURCES["topuplights"]), self.now, self.blocklist())

    def topupbundles(self) -> DataFrame:
        return topups.transform_topupbundles(
            self.objects(TABLE_SOURCES["topupbundles"]), self.now, self.blocklist(), self.successors()
        )

    def transactions(self) -> DataFrame:
        return payments.transform_transactions(self.objects(TABLE_SOURCES["transactions"]), self.now)

    def paiement(self) -> DataFrame:
        return payments.transform_paiements(self.objects(TABLE_SOURCES["paiement"]), self.now)

    def sims(self) -> DataFrame:
        return sims.transform_sims(self.objects(SIM_COLLECTIONS), self.now)

    def activation(self) -> DataFrame:
        return sims.transform_activations(self.objects(TABLE_SOURCES["activation"]), self.now)

    def portability(self) -> DataFrame:
        return sims.transform_portabilities(self.objects(TABLE_SOURCES["portability"]), self.now)

    def customers(self) -> DataFrame:
        return parties.transform_customers(self.objects(TABLE_SOURCES["customers"]), self.now)

    def shops(self) -> DataFrame:
        return parties.transform_shops(self.objects(TABLE_SOURCES["shops"]), self.now)

    def bundles_pass(self) -> DataFrame:
        """Bundle rows with the price inputs used by ``bundle_price_history``."""
        return catalog.transform_bundles(self.objects(TABLE_SOURCES["bundles"]), self.now)

    def bundles(self) -> DataFrame:
        return self.bundles_pass()

    def bundle_price_history(self, bundles_pass: DataFrame | None = None) -> DataFrame:
        return catalog.price_history(bundles_pass if bundles_pass is not None else self.bundles_pass(), self.now)

    def mvnos(self) -> DataFrame:
        return catalog.transform_mvnos(self.objects(TABLE_SOURCES["mvnos"]), self.now)

    def users(self) -> DataFrame:
        return parties.transform_users(self.objects(TABLE_SOURCES["users"]), self.now)

    def roles(self) -> DataFrame:
        return parties.transform_roles(self.objects(ROLE_COLLECTIONS), self.now)

    def sellers(self) -> DataFrame:
        return parties.transform_sellers(self.objects(SELLER_COLLECTIONS), self.now)

    def table(self, name: str) -> DataFrame:
        """Transform output (with provenance) of a processed table."""
        return getattr(self, name)()

    def conformed(self, name: str) -> DataFrame:
        return conform(self.table(name), name)

    @staticmethod
    def error_rows(name: str, rows: DataFrame) -> DataFrame:
        """Error records of one table's transformed rows (sub-distributors also carry their index)."""
        if name != "roles":
            return error_records(rows)
        index = F.when(F.col("collection_name") == "sub-distributors", F.col("record_index"))
        return error_records(rows, with_index=True).withColumn("record_index", index)

    def all_load_rows(self, columns=("id", "is_valid", "comment")) -> DataFrame:
        """Rows of every load (bundles counted once), tagged with ``table_name``."""
        routed = self.routed()
        frames = [
            routed.table(t).select("filepath", "database_name", "collection_name", "record_index", "landed_at",
                                 *columns, F.lit(t).alias("table_name"))
            for t in LOAD_TABLES
        ]
        return reduce(DataFrame.unionByName, frames)
