"""Processed tables: namespace, DDL with layouts and comments, and writers.

Layouts are expressed with plain Parquet tables: a day or month partition is a
derived DATE column (``created_at_day``, ``activation_date_month``), identity
partitions use the column itself, and hash buckets use Spark bucketing. Every table is
registered in the catalog with its comment.

Rows move to their partitions before the write, so that a task writes few files. Day
and shop partitions make many small files at small scale; that is the layout's cost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirocco.functions.json_fields import ident, lit
from sirocco.schemas import TableSpec

# On a local disk or a mounted one, no checksum file beside each file: where Hadoop's native library is absent, every file
# costs processes that set its permissions, which is most of the time of a table with many small partitions. Other stores
# are written as ever.
SMALL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {ident(namespace)} LOCATION {lit(location)}")


def layout_columns(spec: TableSpec) -> list[tuple[str, str]]:
    derived = [(f"{c}_day", "date") for c in spec.partition_days]
    derived += [(f"{c}_month", "date") for c in spec.partition_months]
    return derived


def table_ddl(spec: TableSpec, namespace: str, location: str) -> str:
    cols = ", ".join(f"{ident(c)} {t}" for c, t in spec.columns + layout_columns(spec))
    parts = spec.partition_columns
    clauses = [f"USING parquet"]
    if parts:
        clauses.append("PARTITIONED BY (" + ", ".join(ident(p) for p in parts) + ")")
    if spec.buckets:
        col, n = spec.buckets
        clauses.append(f"CLUSTERED BY ({ident(col)}) SORTED BY ({ident(col)}) INTO {n} BUCKETS")
    clauses.append(f"LOCATION {lit(location)}")
    clauses.append(f"COMMENT {lit(spec.comment)}")
    return f"CREATE TABLE IF NOT EXISTS {ident(namespace)}.{ident(spec.name)} ({cols}) " + " ".join(clauses)


def create_table(spark: SparkSession, spec: TableSpec, namespace: str, location: str) -> None:
    # Partitions are found from the folders; registering each day and shop takes longer than writing it.
    spark.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
    spark.sql(table_ddl(spec, namespace, location))


def with_layout(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The table's columns plus its derived partition columns, in table order."""
    out = df.select(*[F.col(c).cast(t).alias(c) for c, t in spec.columns])
    for c in spec.partition_days:
        out = out.withColumn(f"{c}_day", F.to_date(c))
    for c in spec.partition_months:
        out = out.withColumn(f"{c}_month", F.trunc(F.to_date(c), "month"))
    return out


def table_location(spark: SparkSession, name: str) -> str:
    """The folder of a table's files, from the catalog."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
    return described.filter("col_name = 'Location'").first()["data_type"]


def write_table(df: DataFrame, spec: TableSpec, namespace: str, location: str) -> str:
    """Append rows to a processed table with its layout, creating it if needed; returns its qualified name."""
    spark = df.sparkSession
    create_table(spark, spec, namespace, location)
    name = f"{ident(namespace)}.{ident(spec.name)}"
    out = with_layout(df, spec)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if spec.buckets:
        column, n = spec.buckets
        # A multiple of the buckets: each task still writes one bucket.
        out = out.repartition(n * max(1, tasks // n), column)
    elif len(spec.partition_columns) > 1:
        # Many small partitions: an explicit count keeps several tasks writing them. In order, so that a day's folder is
        # made by one or two tasks and moves to the table as a whole.
        out = out.repartitionByRange(tasks, *spec.partition_columns)
    elif spec.partition_columns:
        # A large day is split over several tasks.
        out = out.hint("rebalance", *spec.partition_columns)
    if spec.partition_columns and not spec.buckets:
        # An insert through the catalog lists every file of the table afterwards. Writing to the table's folder doesn't;
        # the changed property makes the catalog forget the files it knew, so that the next reader lists them.
        out.write.mode("append").options(**SMALL_FILES).partitionBy(*spec.partition_columns).parquet(table_location(spark, name))
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('last_append' = {lit(uuid.uuid4().hex)})")
    else:
        partitions = spec.partition_columns
        out.select(*(ident(c) for c in out.columns if c not in partitions), *map(ident, partitions)).write.insertInto(name)
    return name


def write_json_records(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines, null fields included (the failure and rejected channels)."""
    df.write.mode("append").option("ignoreNullFields", "false").json(path)
