import math
import random

from heliomood.llm import topk


def _brute_force(rows, queries, k):
    ints = {i: [math.floor(1024 * x) for x in v] for i, v in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in queries:
        if q in ints:
            best = sorted((-sum(a * b for a, b in zip(ints[q], v)), i) for i, v in ints.items() if i != q)[:k]
            out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    return out


def test_equals_brute_force_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(topk, "QUERY_BLOCK", 7)
    monkeypatch.setattr(topk, "CANDIDATE_BLOCK", 40)
    monkeypatch.setattr(topk, "QUERIES_AT_A_TIME", 3)
    rnd = random.Random(4)
    rows = [(i, [rnd.choice([0.0, 0.0, rnd.uniform(-1, 1)]) for _ in range(12)]) for i in range(300)]
    rows += [(300 + i, rows[5][1]) for i in range(40)]
    rows += [(400, None), (401, [None] * 12), (402, [math.nan] * 12), (403, [math.inf] * 12), (410, [1.0] * 15), (420, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr(
        "*", "0 as score", "'x' as weights")
    floats = [(r.vec_id, r.embedding) for r in df.collect()]
    vectors = topk.quantized(df, "vec_id", "embedding")
    got = topk.top_k(vectors.where("id % 10 = 0"), vectors, 10).collect()
    assert {tuple(r) for r in got} == _brute_force(floats, range(0, 430, 10), 10)
    assert len(got) == len({(r.query_id, r["rank"]) for r in got})


def test_fewer_candidates_than_k_and_none(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [-1.0])], "vec_id long, embedding array<float>")
    v = topk.quantized(df, "vec_id", "embedding")
    assert [tuple(r) for r in topk.top_k(v.where("id = 0"), v).orderBy("rank").collect()] == [
        (0, 1, 1, 2048 * 1024), (0, 2, 2, -1024 * 1024)]
    assert topk.top_k(v.limit(0), v).count() == 0
    assert topk.top_k(v.limit(0), v.limit(0)).count() == 0
