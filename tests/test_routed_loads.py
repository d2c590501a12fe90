"""Jobs over all loads read the landing tables once for judging files and once for routing."""

from functools import reduce

from pyspark.sql import DataFrame

from sirocco.plans.loader import LOAD_TABLES, Loader
from sirocco.sources import landing


def test_all_loads_share_one_pass_per_landing_table(spark, small_dir, monkeypatch):
    read, reads = landing.read_landing, []
    monkeypatch.setattr(landing, "read_landing", lambda spark, folder, table: reads.append(table) or read(spark, folder, table))
    rows = Loader(spark, small_dir).all_load_rows()
    assert max(map(reads.count, reads)) <= 2 and not any("_docs.parquet" in x for x in rows.inputFiles())
    alone = Loader(spark, small_dir)
    key = ["filepath", "record_index", "id", "comment"]
    apart = reduce(DataFrame.unionByName, (alone.table(t).select(*key) for t in LOAD_TABLES))
    count = lambda df: sorted(map(str, df.select(*key).collect()))
    assert count(rows) == count(apart)
