"""Nearest documents by cosine similarity against a plain comparison of all pairs."""

import random

import numpy as np
import pandas as pd
import pytest

from heliomood.operators import vectors


def _vectors(n: int) -> dict[int, dict[str, float]]:
    draw = random.Random(5)
    docs = {i: {f"t{draw.randrange(40)}": draw.randint(1, 3) / 4 for _ in range(4)} | {"all": 0.25} for i in range(n)}
    docs[n] = dict(docs[3])
    docs[n + 1] = {"alone": 1.0}
    return docs


def _expected(docs: dict, among: set, k: int) -> dict:
    size = {i: sum(w * w for w in d.values()) ** 0.5 for i, d in docs.items()}
    def best(i: int) -> list[int]:
        like = {j: sum(w * docs[j].get(t, 0) for t, w in docs[i].items()) / size[i] / size[j] for j in among - {i}}
        return sorted((j for j in like if like[j] > 0), key=lambda j: (-round(like[j], vectors.TIE_DIGITS), j))[:k]
    return {i: found for i in docs if (found := best(i))}


@pytest.mark.parametrize("among", [None, 3])
def test_neighbours_across_blocks(spark, monkeypatch, among):
    monkeypatch.setattr(vectors, "BLOCK_DOCS", 50)
    docs = _vectors(160)
    rows = spark.createDataFrame([(i, t, w) for i, d in docs.items() for t, w in d.items()], "id long, term string, tfidf double")
    some = {i for i in docs if among is None or i % among == 0}
    only = None if among is None else spark.createDataFrame([(i,) for i in some], "id long")
    found = {}
    for r in vectors.cosine_neighbors(rows, "id", 5, among=only).orderBy("id", "rank").collect():
        found.setdefault(r.id, []).append(r.neighbor_id)
    assert found == _expected(docs, some, 5)


def test_a_common_term_does_not_yield_all_pairs():
    docs = pd.DataFrame({"id": range(600), "terms": [np.array([7])] * 600, "units": [np.array([1.0])] * 600})
    found = vectors._compared(2)(docs, docs)
    assert len(found) == 1200
    assert found[found["a"] == 1]["b"].tolist() == [0, 2]


def test_no_vectors(spark):
    assert vectors.cosine_neighbors(spark.createDataFrame([], "id long, term string, tfidf double"), "id").isEmpty()
