"""Landed inputs.

Each landed file is one JSON array exported from a source collection. The
landing tables hold one row per array element, with the file's attributes:

  filepath, database_name, collection_name, record_index, landed_at, doc

``record_index`` is the zero-based position in the array, null when the file's
content is not an array (then ``doc`` holds the whole content).

Reference tables: ``tracked_collections`` (which collections feed analysis),
``retailer_blocklist`` and ``bundle_successors``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirocco.settings import DOC_TABLES

# Which landing table carries each collection.
COLLECTION_TABLE = {
    ("payapp_db", "bundles"): "catalog_docs",
    ("payapp_db", "mvnos"): "catalog_docs",
    ("pos_db", "mvnos"): "catalog_docs",
    ("pos_db", "packages"): "catalog_docs",
    ("pos_db", "mvno_packages"): "catalog_docs",
    ("pos_db", "regions"): "catalog_docs",
    ("payapp_db", "superadmins"): "party_docs",
    ("payapp_db", "admins"): "party_docs",
    ("payapp_db", "wholesalers"): "party_docs",
    ("payapp_db", "sub-wholesalers"): "party_docs",
    ("payapp_db", "sub-distributors"): "party_docs",
    ("payapp_db", "retailers"): "party_docs",
    ("payapp_db", "users"): "party_docs",
    ("pos_db", "resellers"): "party_docs",
    ("pos_db", "agents"): "party_docs",
    ("pos_db", "shops"): "party_docs",
    ("pos_db", "customers"): "party_docs",
    ("pos_db", "users"): "party_docs",
    ("pos_db", "AgentWithUsers"): "party_docs",
    ("pos_db", "customerverifications"): "party_docs",
    ("payapp_db", "sims"): "sim_docs",
    ("pos_db", "sims"): "sim_docs",
    ("pos_db", "activations"): "sim_docs",
    ("pos_db", "portabilities"): "sim_docs",
    ("payapp_db", "portabilities"): "sim_docs",
    ("pos_db", "contracts"): "sim_docs",
    ("pos_db", "contracts_updated"): "sim_docs",
    ("payapp_db", "topuplights"): "topup_docs",
    ("payapp_db", "topupbundles"): "topup_docs",
    ("payapp_db", "transactions"): "payment_docs",
    ("payapp_db", "paiements"): "payment_docs",
}

LANDING_COLUMNS = ["filepath", "database_name", "collection_name", "record_index", "landed_at", "doc"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_landing(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One landing table with the standard columns.

    Documents that repeat a key are ordinary JSON (the last value counts), which the
    session's VARIANT parser has to be told.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return read_table(spark, data_dir, table).select(*LANDING_COLUMNS)


def read_all_landing(spark: SparkSession, data_dir: str, tables=DOC_TABLES) -> DataFrame:
    """All landing tables as one DataFrame (a union, no shuffle)."""
    frames = [read_landing(spark, data_dir, t) for t in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_collections(spark: SparkSession, data_dir: str, pairs) -> DataFrame:
    """Rows of several collections that share one landing table."""
    tables = {COLLECTION_TABLE[p] for p in pairs}
    if len(tables) != 1:
        raise ValueError(f"collections span several landing tables: {sorted(tables)}")
    cond = None
    for db, coll in pairs:
        c = (F.col("database_name") == db) & (F.col("collection_name") == coll)
        cond = c if cond is None else (cond | c)
    return read_landing(spark, data_dir, tables.pop()).filter(cond)


def read_tracked_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tracked_collections")


def read_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retailer_blocklist")


def read_bundle_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bundle_successors")


def read_json_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read landed JSON files directly: one row per file with its whole text.

    Returns ``filepath, payload`` and any partition columns of the folder. Each
    file is one JSON array, read whole as one value (a file cannot be split),
    so many files give parallelism.
    """
    files = spark.read.option("wholetext", True).text(path)
    return files.select(
        F.col("_metadata.file_path").alias("filepath"),
        F.col("value").alias("payload"),
        *[c for c in files.columns if c != "value"],
    )
