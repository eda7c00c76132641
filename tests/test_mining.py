"""Mining and graph operators against brute-force answers on baskets and
graphs built here."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
from aislewise.operators.graph import connected_components, weighted_pagerank


def random_baskets(seed=5, n=300, items=25):
    rng = random.Random(seed)
    out = {}
    for b in range(n):
        size = rng.randint(1, 8)
        out[b] = set(rng.choices(range(items), weights=[1 / (i + 1) for i in range(items)], k=size))
    # one giant basket holding every item
    out[n] = set(range(items))
    return out


def as_frame(spark, baskets):
    rows = [(b, i) for b, items in baskets.items() for i in items]
    return spark.createDataFrame(rows, "basket long, item long")


def test_components_match_search(spark):
    edges = [(1, 2), (2, 3), (10, 11), (4, 4), (20, 21), (21, 22), (22, 20), (3, 30)]
    got = {r.node: (r.component, r.component_size) for r in
           connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    groups = [{1, 2, 3, 30}, {10, 11}, {4}, {20, 21, 22}]
    for g in groups:
        for node in g:
            assert got[node] == (min(g), len(g))


def test_pagerank_matches_power_iteration(spark):
    rng = random.Random(3)
    nodes = list(range(12))
    edges = {}
    for a, b in itertools.combinations(nodes, 2):
        if rng.random() < 0.35:
            edges[(a, b)] = rng.randint(1, 9)
    for a in nodes:
        if not any(a in e for e in edges):
            edges[(a, (a + 1) % 12)] = 1
    present = sorted({n for e in edges for n in e})
    idx = {n: i for i, n in enumerate(present)}
    w = np.zeros((len(present), len(present)))
    for (a, b), c in edges.items():
        w[idx[a], idx[b]] += c
        w[idx[b], idx[a]] += c
    p = w / w.sum(axis=1, keepdims=True)
    r = np.full(len(present), 1 / len(present))
    for _ in range(1000):
        r = 0.15 / len(present) + 0.85 * p.T @ r
    df = spark.createDataFrame([(a, b, float(c)) for (a, b), c in edges.items()], "src long, dst long, weight double")
    got = {row.node: row.score for row in weighted_pagerank(df).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for n, i in idx.items():
        assert abs(got[n] - r[i]) <= 1e-6 * r[i]


def test_ranks_read_their_links_once(spark, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    edges = spark.createDataFrame([(1, 2, 3), (2, 3, 4), (1, 3, 1)], "src long, dst long, weight long")
    assert weighted_pagerank(edges.mapInArrow(seen, edges.schema)).count() == 3
    assert read.value == 3
