"""Equal shards by histogram sort.

Rows get a random but repeatable 64-bit key and are sorted by it over all shards, so
each shard is a shuffled, contiguous key range. The ranges are found before any text
moves: the exact bytes below a few candidate boundaries are counted over all
partitions, and the candidates close in on each splitter until every shard is within
``tolerance`` of its ideal size. Then the rows are exchanged once.

A key comes from the id and the text, so neither a hot source nor many copies of one
text gather anywhere. Rows equal in both share a key and a shard. A null text has no
bytes; each row counts one byte more than its text. An empty table gives no rows.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirocco.session import saved

SHARDS = 8
TOLERANCE = 0.001
# Candidate boundaries for each splitter in a round.
PROBES = 15
# Bytes of text that are sorted together.
CELL_BYTES = 32 << 20
# Bytes of whole cells that one task takes on average, beyond the session's own number of tasks.
TASK_BYTES = 256 << 20
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def _below(key: Column, bounds: list[int]) -> Column:
    """How many of the sorted bounds are at or below the key, by halving."""
    if not bounds:
        return F.lit(0)
    middle = len(bounds) // 2
    return F.when(key < F.lit(bounds[middle]), _below(key, bounds[:middle])).otherwise(
        _below(key, bounds[middle + 1 :]) + F.lit(middle + 1)
    )


def find_splitters(sizes: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """Keys at which shards 1, 2, ... begin, for the rows ``key, size``."""
    total = sizes.agg(F.sum("size")).first()[0] or 0
    goals = [total * i / shards for i in range(1, shards)]
    brackets = [(LOWEST, HIGHEST)] * len(goals)
    found: list[int | None] = [None] * len(goals)
    while None in found:
        probes = set()
        for (low, high), done in zip(brackets, found, strict=True):
            if done is None:
                probes |= {low + (high - low) * k // (PROBES + 1) for k in range(PROBES + 2)}
        bounds = sorted(probes)
        at = _below(F.col("key"), bounds).alias("at")
        counted = {r[0]: r[1:] for r in sizes.groupBy(at).agg(F.sum("size"), F.count("*")).collect()}
        below = list(accumulate(counted.get(i, (0, 0))[0] for i in range(len(bounds))))
        for i, goal in enumerate(goals):
            if found[i] is None:
                near = min(range(len(bounds)), key=lambda k: abs(below[k] - goal))
                low = min(bisect_right(below, goal), len(bounds) - 1) - 1
                brackets[i] = bounds[low], bounds[low + 1]
                # One row alone can't be split further.
                alone = counted.get(low + 1, (0, 0))[1] <= 1 or bounds[low + 1] - bounds[low] <= 1
                if alone or abs(below[near] - goal) <= tolerance * total / shards:
                    found[i] = bounds[near]
    return sorted(found)


def balanced_shards(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shards: int = SHARDS,
                    tolerance: float = TOLERANCE, seed: int = 0, cell_bytes: int = CELL_BYTES) -> DataFrame:
    """``docs`` with ``size`` (bytes), ``shard`` and ``slot`` (place in the shard, gapless from 0)."""
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    key = F.xxhash64(F.lit(seed), F.col(id_column), F.col(text))
    sizes = saved(docs.select(key.alias("key"), size.alias("size")), "shard-keys")
    splitters = find_splitters(sizes, shards, tolerance)
    total = sizes.agg(F.sum("size")).first()[0] or 0
    # A shard's rows are sorted in cells, equal steps of the key, each in one task.
    bits = max(1, (total // cell_bytes).bit_length() + 1)

    def placed(key: str) -> list[Column]:
        return [_below(F.col(key), splitters).cast("int").alias("shard"), F.shiftright(key, 64 - bits).alias("cell")]

    cells = sizes.select(*placed("key")).groupBy("shard", "cell").agg(F.count("*").alias("rows"))
    before = cells.selectExpr(
        "shard", "cell",
        "sum(rows) over (partition by shard order by cell rows between unbounded preceding and current row) - rows as before",
    )
    row = F.struct(*(F.col(f"`{x}`") for x in docs.columns))
    keyed = docs.select(row.alias("row"), size.alias("size"), key.alias("key")).select("row", "size", "key", *placed("key"))
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // TASK_BYTES + 1)
    ranked = keyed.repartition(tasks, "shard", "cell").selectExpr("*", "row_number() over (partition by shard, cell order by key) - 1 as place")
    kept = [F.col(f"row.`{x}`") for x in docs.columns if x.lower() not in ("size", "shard", "slot")]
    return ranked.join(before, ["shard", "cell"]).select(*kept, "size", "shard", (F.col("before") + F.col("place")).alias("slot"))
