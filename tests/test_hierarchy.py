"""Hierarchy operators against brute-force walks on small invented hierarchies."""

import random
from sirocco.operators.graph import connected_components
from sirocco.schemas import ALL_TABLES

SELLER_DDL = ALL_TABLES["sellers"].ddl()

# Made-up hierarchy: a chain, an orphan, a two-node loop, a node leading into the loop.
EDGES = [("w", None), ("s", "w"), ("r1", "s"), ("r2", "s"), ("o", "ghost"), ("c1", "c2"), ("c2", "c1"), ("t", "c1")]


def brute_walk(edges):
    parent = dict(edges)
    out = {}
    for start in parent:
        path, node = [start], parent[start]
        while True:
            if node is None:
                out[start] = (path, "root")
                break
            if node not in parent:
                out[start] = (path, "orphan")
                break
            if node in path:
                out[start] = (path, "cycle")
                break
            path.append(node)
            node = parent[node]
    return out


def _sellers(spark, rows):
    full = [(i, None, "agent", p, shop, None, None, None, None, None, True, None) for i, p, shop in rows]
    return spark.createDataFrame(full, SELLER_DDL)


def test_connected_components_brute_force(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("c", "a"), ("g", "e")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["vertex"]: r["component"] for r in connected_components(df).collect()}
    comp = {}
    for v in {x for e in edges for x in e}:
        comp[v] = v
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            m = min(comp[a], comp[b])
            if comp[a] != m or comp[b] != m:
                comp[a] = comp[b] = m
                changed = True
    assert got == comp
