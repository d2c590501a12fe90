"""Price lookup: join facts to the price validity interval that holds at their time.

An equi-join on the item key with the half-open range ``start <= t < end`` as
a join condition. Intervals are per item, so the equi-key keeps the join
selective; the interval table is small (one or two rows per catalog item) and
the planner broadcasts it when its size allows, otherwise a shuffle join on
the key with adaptive skew splitting. Inverted intervals never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def price_at(facts: DataFrame, history: DataFrame, key: str, ts: str) -> DataFrame:
    """Each fact row per matching interval, with ``price``; unmatched rows keep one row with null price.

    History rows identical in (bundleid, price, start_date, end_date) count once.
    """
    intervals = history.select(
        F.col("bundleid").alias("_key"), F.col("price"), F.col("start_date").alias("_start"),
        F.col("end_date").alias("_end"),
    ).filter(F.col("_key").isNotNull() & (F.col("_start") < F.col("_end"))).distinct()
    cond = (
        (facts[key] == intervals["_key"])
        & (intervals["_start"] <= facts[ts])
        & (facts[ts] < intervals["_end"])
    )
    return facts.join(intervals, cond, "left").drop("_key", "_start", "_end")
