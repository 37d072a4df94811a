import random
from collections import defaultdict

import numpy as np

from callscope.operators import graph
from callscope.operators.graph import call_edges, connected_components, page_rank
from callscope.sources.fs import path_exists
from callscope.sources.tables import read_messages
from tests.conftest import tables


def _components_brute(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    return {v: min(members) for members in groups.values() for v in members}


def _rank_brute(weighted, damping=0.85):
    nodes = sorted({a for a, _, _ in weighted} | {b for _, b, _ in weighted})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for a, b, w in weighted:
        m[idx[b], idx[a]] += w
        out[idx[a]] += w
    for j in range(n):
        m[:, j] = m[:, j] / out[j] if out[j] > 0 else 1.0 / n
    # Solve score = (1 - d)/N + d * M score exactly.
    score = np.linalg.solve(np.eye(n) - damping * m, np.full(n, (1 - damping) / n))
    return {v: score[idx[v]] for v in nodes}


def test_components_on_made_up_graph(spark):
    pairs = [("5", "6"), ("6", "7"), ("1", "9"), ("3", "3"), ("8", "7"), ("2", "1")]
    edges = spark.createDataFrame(pairs, "src string, dst string")
    got = {r["number"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {"5": "5", "6": "5", "7": "5", "8": "5", "1": "1", "9": "1", "2": "1", "3": "3"}


def test_components_match_union_find(spark):
    edges = call_edges(read_messages(spark, tables("sf0.001")))
    pairs = [(r["src"], r["dst"]) for r in edges.collect()]
    want = _components_brute([(a, b) for a, b in pairs if a != b])
    for a, b in pairs:
        want.setdefault(a, a)
        want.setdefault(b, b)
    got = {r["number"]: r["component"] for r in connected_components(edges).collect()}
    assert got == want


def test_rank_matches_linear_solve(spark):
    edges = call_edges(read_messages(spark, tables("sf0.001")))
    weighted = [(r["src"], r["dst"], r["w"]) for r in edges.collect()]
    want = _rank_brute(weighted)
    got = {r["number"]: r["score"] for r in page_rank(edges).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[v] - want[v]) for v in want) < 1e-9


def test_rank_with_dangling_and_self_loop(spark):
    rows = [("a", "b", 2), ("a", "c", 1), ("b", "b", 1), ("c", "a", 3), ("d", "a", 1)]
    edges = spark.createDataFrame(rows, "src string, dst string, w bigint")
    got = {r["number"]: r["score"] for r in page_rank(edges).collect()}
    want = _rank_brute(rows)
    assert max(abs(got[v] - want[v]) for v in want) < 1e-9


def test_components_of_a_long_chain_need_few_rounds(spark, monkeypatch):
    # A made-up chain of 2,000 numbers in random order: plain label propagation would need hundreds of rounds.
    names = [f"{i:04d}" for i in range(2000)]
    random.Random(5).shuffle(names)
    stored = []
    keep = graph.stored
    monkeypatch.setattr(graph, "stored", lambda df, name: stored.append(keep(df, name)) or stored[-1])
    edges = spark.createDataFrame(list(zip(names[1:], names[:-1])), "src string, dst string")
    got = {r["number"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {n: "0000" for n in names}
    assert len(stored) < 20
    assert [path_exists(spark, path) for _, path in stored].count(True) == 1
