import heapq
import math

import pytest
from heliomood.operators import stats


def test_histogram_keeps_empty_bins(spark):
    df = spark.createDataFrame([(0.0,), (0.05,), (1.0,), (None,)], "v double")
    got = {r["bin"]: r["count"] for r in stats.histogram(df, "v", 10).collect()}
    assert got == {0: 2, 1: 0, 2: 0, 3: 0, 4: 0, 5: 0, 6: 0, 7: 0, 8: 0, 9: 1}


def test_central_moments_uniform_grid(spark):
    df = spark.createDataFrame([(float(i),) for i in range(999)], "v double")
    r = stats.central_moments(df, "v").collect()[0]
    assert r.kurtosis == pytest.approx(-1.2, abs=0.01)
    assert r.skewness == pytest.approx(0.0, abs=1e-9)


def test_fleiss_kappa_against_direct_formula(spark):
    votes = [[0, 2, 3], [1, 1, 3], [5, 0, 0], [0, 0, 5], [2, 2, 1], [1, None, 3], [0, 0, 4]]
    df = spark.createDataFrame([(1, v) for v in votes], "batch int, votes array<int>")
    r = stats.fleiss_kappa(df, "batch", "votes").collect()[0]
    kept = [v for v in votes if None not in v and sum(v) == 5]
    n, N = 5, len(kept)
    p = [sum(v[j] for v in kept) / (N * n) for j in range(3)]
    P = [(sum(x * x for x in v) - n) / (n * (n - 1)) for v in kept]
    pe = sum(x * x for x in p)
    assert (r.tasks, r.excluded, r.raters) == (N, 2, 5)
    assert r.kappa == pytest.approx((sum(P) / N - pe) / (1 - pe))


def _dijkstra(adj, src):
    dist = {src: 0.0}
    pq = [(0.0, src)]
    while pq:
        d, u = heapq.heappop(pq)
        if d > dist[u]:
            continue
        for v, c in adj[u].items():
            if d + c < dist.get(v, math.inf) - 1e-12:
                dist[v] = d + c
                heapq.heappush(pq, (d + c, v))
    return dist
