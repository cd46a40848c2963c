import math

import numpy as np

from heliomood.llm import gated


def _model(seed=1):
    rng = np.random.default_rng(seed)
    w = gated.initial(rng.integers(0, 50, 128).astype(float), hidden=5, kind=np.float64)
    return {k: v + rng.normal(0, 0.2, v.shape) for k, v in w.items()}, rng


def _plain_score(w, doc):
    """Word by word, over the whole vocabulary."""
    h, total, n = np.zeros(5), 0.0, gated.CLASS_SIZE
    sig = lambda x: 1 / (1 + np.exp(-x))
    for word in doc:
        classes = np.exp(h @ w["class_out"] + w["class_bias"])
        within = np.exp(np.einsum("h,chw->cw", h, w["word_out"]) + w["word_bias"])
        p = (classes / classes.sum())[:, None] * within / within.sum(1, keepdims=True)
        assert math.isclose(p.sum(), 1)
        total += math.log(p.ravel()[word])
        x, s = w["word_in"][word], h @ w["state"]
        z, r = sig(x[:5] + s[:5]), sig(x[5:10] + s[5:10])
        h = z * h + (1 - z) * np.tanh(x[10:] + r * s[10:])
    return total


def test_scores_match_a_plain_loop_whatever_the_lanes_and_windows():
    w, rng = _model()
    docs = [rng.integers(0, 128, n).astype(np.int32) for n in (1, 2, 70, 5, 33, 200, 1)]
    want = [_plain_score(w, d) for d in docs]
    for count, steps in ((1, 7), (3, 32), (50, 1000)):
        assert np.allclose(gated.score(w, docs, count, steps), want)
    assert len(gated.score(w, [])) == 0


def test_gradients_match_finite_differences():
    w, rng = _model(2)
    words, first = rng.integers(0, 128, (6, 3)), np.zeros((6, 3), bool)
    first[2, 1] = first[0, 0] = True
    state = rng.normal(0, 1, (3, 5))
    grads, _, _ = gated.gradients(w, words, first, state)
    for name, value in w.items():
        for _ in range(12):
            at = tuple(rng.integers(0, n) for n in value.shape)
            if name == "word_in":
                at = (words[rng.integers(0, 6), rng.integers(0, 3)], at[1])
            results = []
            for step in (1e-5, -1e-5):
                value[at] += step
                results.append(gated.gradients(w, words, first, state)[1])
                value[at] -= step
            assert math.isclose((results[0] - results[1]) / 2e-5, grads[name][at], rel_tol=1e-4, abs_tol=1e-6)


def test_training_learns_what_follows_what():
    rng = np.random.default_rng(3)
    docs = [(np.arange(60) * 5 + rng.integers(0, 128)).astype(np.int32) % 128 for _ in range(400)]
    w = gated.initial(np.ones(128), hidden=24)
    before = gated.score(w, docs[:40]).sum()
    for _ in range(4):
        w = gated.train(w, docs[40:], rate=0.1)
    assert gated.score(w, docs[:40]).sum() > 0.6 * before
