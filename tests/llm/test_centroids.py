"""Clusters against plain integer arithmetic."""

import hashlib
import math
import random

import numpy as np

from sirocco.llm import centroids, queries


def plain_nearest(row, means):
    return min((sum((a - b) ** 2 for a, b in zip(row, m)), k) for k, m in enumerate(means))


def test_tree_finds_the_nearest_and_the_smaller_number_on_ties():
    rng = np.random.default_rng(3)
    for count, size, spread in [(1, 3, 5), (2, 2, 3), (9, 2, 4), (40, 2, 6), (60, 8, 900), (33, 4, 1 << 26)]:
        means = rng.integers(-spread, spread, (count, size))
        means[count // 2] = means[0]
        rows = np.concatenate([rng.integers(-spread, spread, (200, size)), means])
        found, least = centroids.VantageTree(means).nearest(rows)
        for row, k, away in zip(rows.tolist(), found.tolist(), least.tolist()):
            assert (away, k) == plain_nearest(row, means.tolist())


def test_tree_leaves_out_what_cannot_be_nearest():
    rng = np.random.default_rng(4)
    centers = rng.integers(-10**6, 10**6, (256, 2))
    tree, seen = centroids.VantageTree(centers), []
    tree.centroids = type("Counting", (), {"__getitem__": lambda self, k: seen.append(k) or centers[k], "__len__": lambda self: len(centers)})()
    tree.nearest(centers[:1] + 1)
    assert len(seen) < 100


def test_clusters_equal_plain_rounds(spark, tmp_path):
    draw = random.Random(5)
    rows = [(i, [float(np.float32(draw.gauss(i % 11, 0.3))) for _ in range(64)]) for i in range(300)]
    rows += [rows[5], rows[5], (None, rows[7][1]), (900, [0.0] * 64), (901, [-0.0005] * 64)]
    odd = [(1000, None), (1001, []), (1002, [1.0] * 63), (1003, [1.0] * 63 + [None]), (1004, [math.nan] * 64), (1005, [math.inf] + [0.0] * 63), (1006, [1e30] * 64)]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = sorted((tuple(r) for r in queries.embedding_clusters(spark, str(tmp_path)).collect()), key=str)

    vectors = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    means = [v for _, v in sorted((x for x in vectors if x[0] is not None), key=lambda x: digest(f"3:{x[0]}"))[:8]]
    for _ in range(10):
        groups = [[] for _ in means]
        for _, v in vectors:
            groups[plain_nearest(v, means)[1]].append(v)
        means = [[sum(x) // len(g) for x in zip(*g)] if g else m for g, m in zip(groups, means)]
    last = [(i, *reversed(plain_nearest(v, means))) for i, v in vectors]
    inertia = [sum(d for _, k, d in last if k == j) for j in range(8)]
    want = [(i, k, d, inertia[k], sum(inertia), digest(",".join(map(str, means[k])))) for i, k, d in last]
    assert found == sorted(want, key=str)


def test_few_and_no_vectors(spark, tmp_path):
    for name, rows in [("two", [(1, [0.5] * 64), (2, [1.0] * 64)]), ("none", [(1, None)])]:
        spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        assert sorted(r["distance"] for r in queries.embedding_clusters(spark, f"{tmp_path}/{name}").collect()) == [0] * (2 if name == "two" else 0)
