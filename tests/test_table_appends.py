"""Appends to partitioned tables: readers see them, and a load returns exactly what it appended."""

import datetime as dt
import uuid
from pathlib import Path

from pyspark.sql import functions as F
from sirocco.schemas import ALL_TABLES
from sirocco.session import scratch_dir
from sirocco.sinks import tables


def test_small_partitions_get_one_file_each_and_no_checksum_files(spark):
    rows = spark.range(60).selectExpr(
        "cast(id as string) id", "concat('shop ', id % 5) shop_name", "timestamp_ntz '2024-01-01 10:00:00' + make_dt_interval(cast(id % 3 as int)) created_at")
    spec = ALL_TABLES["topuplights"]
    rows = rows.select(*(rows[c] if c in rows.columns else F.lit(None).cast(t).alias(c) for c, t in spec.columns))
    namespace, warehouse = f"appends_{uuid.uuid4().hex[:8]}", scratch_dir(spark, "appends")
    tables.create_namespace(spark, namespace, warehouse)
    local = spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.getLocal(spark.sparkContext._jsc.hadoopConfiguration())
    local.setWriteChecksum(True)
    try:
        name = tables.write_table(rows, spec, namespace, f"{warehouse}/topuplights")
    finally:
        local.setWriteChecksum(False)
    files = [x for x in Path(warehouse.removeprefix("file:")).rglob("*") if x.is_file() and x.parent.name.startswith("shop_name=")]
    assert len(files) == 15 and all(x.suffix == ".parquet" for x in files)
    assert spark.table(name).select(rows.columns).exceptAll(rows).count() == 0 and spark.table(name).count() == 60
