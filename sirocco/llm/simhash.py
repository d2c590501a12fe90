"""Near-duplicate documents by SimHash and bit-sliced comparison.

A document's fingerprint has a bit set where more than half of its shingles' 64-bit
hashes have it. Documents whose fingerprints differ in at most ``radius`` bits are
linked, and linked documents form groups.

Finding links: the 64 bits are cut into ``radius + 2`` blocks. Two fingerprints within
the radius agree on at least two blocks, so only fingerprints that share the bits of
some two blocks are compared. In such a bucket they are stored by bit planes: one
machine word holds the same bit of 64 fingerprints. Each plane is added to 64
distances at once with carry-save counters, and a word is abandoned as soon as all its
distances exceed the radius.

Equal fingerprints are compared once, however many documents share them. A bucket of
more than ``BUCKET_ROWS`` fingerprints is split into parts, and every two parts meet in
a task of their own. Only a spanning set of links leaves a bucket.

Words are runs of anything but ASCII white space, with A-Z lower-cased. A text of fewer
words than a shingle is one shingle. Null, empty and blank texts have the fingerprint
zero, which is linked like any other. Rows that repeat an id share its group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirocco.llm.arrow_columns import encoded, with_computed
from sirocco.operators.graph import connected_components
from sirocco.session import saved

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
BUCKET_ROWS = 4096
# Comparisons of one fingerprint with one word of 64 that are under way at once.
OPEN_WORDS = 1 << 18


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority bits over the hashes of all shingles, as an unsigned number."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    n = max(1, len(words) - shingle_words + 1)
    first = [0, *ends[: n - 1].tolist()]
    last = (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in zip(first, last, strict=True)], "<u8")
    # Counts stay below 256 within a part, so they are summed as bytes.
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(n, 64)
    counts = np.add.reduceat(bits, np.arange(0, n, 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n, bitorder="little").tobytes(), "little")


def with_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with ``fingerprint`` as a long with the same 64 bits."""

    def start():
        return lambda texts: [np.array([fingerprint(t, shingle_words) for t in encoded(texts)], np.uint64).view(np.int64)]

    return with_computed(docs, [text], "fingerprint long", start)


def close_pairs(prints: np.ndarray, bucket: np.ndarray, side: np.ndarray, radius: int = RADIUS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places ``i < j`` of fingerprints within the radius, in the same bucket.

    ``bucket`` numbers the buckets in order. Places on the same ``side`` (1 or 2) don't
    meet; side 0 meets all.
    """
    start = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    sizes = np.diff(np.r_[start, len(bucket)])
    # Lay each bucket out in words of 64 lanes.
    n_words = (sizes + 63) // 64
    first_word = np.r_[0, np.cumsum(n_words)]
    place = np.arange(len(bucket)) - np.repeat(start, sizes)
    word, lane = np.repeat(first_word[:-1], sizes) + place // 64, place % 64
    planes = np.zeros((64, first_word[-1]), np.uint64)
    lanes = np.zeros((first_word[-1], 64), np.uint64)
    lanes[word, lane] = prints
    held = np.zeros(first_word[-1], np.uint64)
    np.bitwise_or.at(held, word, np.uint64(1) << lane.astype(np.uint64))
    place_of = np.zeros((first_word[-1], 64), np.int64)
    place_of[word, lane] = np.arange(len(bucket))
    for b in range(64):
        bit = (lanes >> np.uint64(b)) & np.uint64(1)
        planes[b] = np.bitwise_or.reduce(bit << np.arange(64, dtype=np.uint64), axis=1)
    # Each fingerprint meets its own word and the later ones of its bucket.
    meets = np.where(np.repeat(sizes, sizes) > 1, np.repeat(first_word[1:], sizes) - word, 0)
    total = np.cumsum(meets)
    at = 0
    while at < len(meets):
        base = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, base + OPEN_WORDS, "right")))
        n = meets[at:to]
        query = np.repeat(np.arange(at, to), n)
        against = np.repeat(word[at:to], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at = to
        if not len(query):
            continue
        # Later lanes only in the fingerprint's own word.
        open_lanes = held[against] & np.where(
            against == word[query], ~np.uint64(0) << lane[query].astype(np.uint64) << np.uint64(1), ~np.uint64(0)
        )
        counters = [np.zeros(len(query), np.uint64) for _ in range((radius + 1).bit_length())]
        for b in range(64):
            carry = planes[b][against] ^ (np.uint64(0) - ((prints[query] >> np.uint64(b)) & np.uint64(1)))
            for k, c in enumerate(counters):
                counters[k], carry = c ^ carry, c & carry
            # A lane closes when its count reaches radius + 1.
            reached = ~carry
            for k, c in enumerate(counters):
                reached = reached & (c if (radius + 1) >> k & 1 else ~c)
            open_lanes &= ~(reached | carry)
            if b % 8 == 7:
                live = open_lanes != 0
                if not live.all():
                    query, against, open_lanes = query[live], against[live], open_lanes[live]
                    counters = [c[live] for c in counters]
                if not len(query):
                    break
        if len(query):
            row, bit = np.nonzero(np.unpackbits(open_lanes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            i, j = query[row], place_of[against[row], bit]
            apart = (side[i] != side[j]) | (side[i] == 0)
            yield i[apart], j[apart]


def _spanning(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` places, the least place that the pairs connect it to."""
    root = np.arange(n)
    for i, j in pairs:
        while True:
            a, b = root[i], root[j]
            if (a == b).all():
                break
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != (higher := root[root])).any():
                root = higher
    return root


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``src, dst`` that connect all fingerprints within the radius, from distinct longs ``fingerprint``."""
    blocks = radius + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    keys = F.array(*(
        F.struct(F.lit(k).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(signed(masks[a] | masks[b]))).alias("bits"))
        for k, (a, b) in enumerate(combinations(range(blocks), 2))
    ))
    buckets = prints.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")
    sizes = buckets.groupBy("pair", "bits").count().filter("count > 1")
    parts = F.ceil(F.col("count") / bucket_rows).cast("int")
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    # In a split bucket part p meets every part q in the cell (lesser, greater); one part alone is cell (0, 0).
    cells = (
        buckets.join(sizes, ["pair", "bits"]).withColumn("parts", parts).withColumn("part", part)
        .select("fingerprint", "pair", "bits", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select("fingerprint", "pair", "bits", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                F.when(F.col("part") == F.col("other"), 0).when(F.col("part") < F.col("other"), 1).otherwise(2).alias("side"))
    )
    cell = ["pair", "bits", "low", "high"]
    dealt = cells.repartition(*cell).sortWithinPartitions(*cell)

    def linked(columns: list[np.ndarray]) -> pa.RecordBatch:
        found, side, *key = columns
        bucket = np.cumsum(np.any([np.r_[False, k[1:] != k[:-1]] for k in key], axis=0))
        root = _spanning(len(found), close_pairs(found.view(np.uint64), bucket, side, radius))
        moved = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(found[moved]), pa.array(found[root[moved]])], ["src", "dst"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] | None = None
        for batch in batches:
            new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            waiting = [np.concatenate(x) for x in zip(waiting, new, strict=True)] if waiting else new
            # The last bucket may go on in the next batch.
            ends = np.flatnonzero(np.any([k[1:] != k[:-1] for k in waiting[2:]], axis=0))
            if len(ends) and len(waiting[0]) >= 100_000:
                yield linked([c[: ends[-1] + 1] for c in waiting])
                waiting = [c[ends[-1] + 1 :] for c in waiting]
        if waiting and len(waiting[0]):
            yield linked(waiting)

    return dealt.select("fingerprint", "side", *cell).mapInArrow(run, "src long, dst long")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``id, fingerprint, component_id``: each document's group, named by its least id."""
    marked = saved(with_fingerprints(docs.select(id_column, text), text, shingle_words).drop(text), "fingerprints")
    least = marked.groupBy("fingerprint").agg(F.min(id_column).alias("least"))
    groups = connected_components(fingerprint_links(least.select("fingerprint"), radius))
    joined = least.join(groups, least["fingerprint"] == groups["vertex"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    named = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    names = joined.join(named, "component").select("fingerprint", "component_id")
    return marked.join(names, "fingerprint").select(id_column, "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` without the near duplicates of a document with a lesser id. Rows without an id stay."""
    groups = near_duplicate_groups(docs, id_column, text, **options)
    others = saved(groups.filter(F.col(id_column) != F.col("component_id")).select(id_column), "near-duplicates")
    return docs.join(others, id_column, "left_anti").select(*docs.columns)
