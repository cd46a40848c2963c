import numpy as np

from heliomood.llm import whitening


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "id long, weights array<long>, n string")


def test_against_numpy_and_exact_deviations(spark):
    rnd = np.random.default_rng(2)
    x = (rnd.normal(0, 300, (500, 12)) @ rnd.normal(0, 1, (12, 12))).astype(np.int64) + 100_000
    got = whitening.whitened(frame(spark, x.tolist()).repartition(3), components=5).collect()
    values, axes = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    assert len(got) == 500 * 5
    found = np.zeros((500, 5))
    for r in got:
        found[r.id, r.component - 1] = r.whitened
        assert r.n == 500 and r.identity_error < 1e-9
        assert r.deviation == sum((500 * int(a) - int(s)) ** 2 for a, s in zip(x[r.id], x.sum(0)))
        assert np.isclose(r.explained, values[-r.component] / values.sum())
    expected = (x - x.mean(0)) @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert np.allclose(np.abs(found), np.abs(expected), atol=1e-7)


def test_entries_far_from_zero_and_from_each_other_stay_exact(spark):
    x = [[10**12 + 1, 5], [10**12 - 1, 2**40], [10**12, 0], [10**12 + 4]]
    got = whitening.whitened(frame(spark, x)).collect()
    full = [v + [0] * (2 - len(v)) for v in x]
    sums = [sum(c) for c in zip(*full)]
    assert {(r.id, int(r.deviation)) for r in got} == {
        (i, sum((4 * a - s) ** 2 for a, s in zip(v, sums))) for i, v in enumerate(full)}


def test_without_variance_there_are_no_components(spark):
    assert whitening.whitened(frame(spark, [[1, 2]] * 3)).count() == 0
    assert whitening.whitened(frame(spark, [])).count() == 0
    assert whitening.whitened(frame(spark, [[], []])).count() == 0
    line = whitening.whitened(frame(spark, [[0, 0], [2, 2], [4, 4]])).collect()
    assert {r.component for r in line} == {1} and all(abs(r.explained - 1) < 1e-12 for r in line)
