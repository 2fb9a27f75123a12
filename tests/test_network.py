"""Network algorithms against brute-force answers on small made-up graphs."""

import numpy as np

from velostat.plans.network import connected_components, pagerank

# src, dst, weight: station 5 has no outgoing trips (dangling), 7 only a
# round trip, 9-10 a separate pair.
EDGES = [(1, 2, 3), (2, 1, 1), (2, 3, 2), (3, 1, 4), (3, 5, 1), (1, 1, 2), (7, 7, 5),
         (9, 10, 1)]


def brute_pagerank(edges, d=0.85):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {s: i for i, s in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[idx[a], idx[b]] += c
    out = w.sum(1, keepdims=True)
    m = np.where(out > 0, w / np.where(out > 0, out, 1), 1.0 / n)
    r = np.linalg.solve(np.eye(n) - d * m.T, np.full(n, (1 - d) / n))
    return {s: r[idx[s]] for s in nodes}


def test_pagerank_matches_linear_solve(spark):
    edges = spark.createDataFrame(EDGES, "src long, dst long, weight long")
    got = {r.station: r.rank for r in pagerank(edges).collect()}
    want = brute_pagerank(EDGES)
    assert got.keys() == want.keys()
    assert abs(sum(got.values()) - 1) < 1e-12
    for s in want:
        assert abs(got[s] - want[s]) < 1e-12


def test_components(spark):
    edges = spark.createDataFrame(EDGES, "src long, dst long, weight long")
    got = {r.station: r.component for r in connected_components(edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 5: 1, 7: 7, 9: 9, 10: 9}
