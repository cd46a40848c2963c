"""Text quality by compression: which of two dictionaries, good text or bad text, makes a document smaller.

A zstandard dictionary of labelled good documents and one of bad documents
each compress every text. The difference of the two sizes, divided by their
sum, is near zero for text that neither knows and leans towards the class whose
phrases, layout and junk it shares. How far a text shrinks without a dictionary
goes in beside it, as text that repeats itself shrinks far. A logistic
curve fitted on other labelled documents turns both into the probability of
good quality.

Texts are compressed piece by piece, each piece with the dictionary alone, so
that the end of a long text counts as much as its beginning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliomood.session import read_table

# Most labelled documents of each class used for fitting: half fill the dictionary, half fit the curve.
DOCS_PER_CLASS = 2000
# Bytes of a document that enter a dictionary, bytes of a dictionary, and bytes compressed at a time.
EXCERPT = 2048
DICTIONARY = 1 << 20
PIECE = 2048
LEVEL = 3
THRESHOLD = 0.3
FEATURES = 5


@dataclass
class QualityModel:
    """Dictionaries of both classes and the logistic curve over the features of a text."""

    good: bytes
    bad: bytes
    weights: list[float]
    # What texts without anything to compress score.
    empty: float = 0.5

    def features(self, texts: list[str | None]) -> np.ndarray:
        """Per text: 1, the normalised difference d of the sizes with both dictionaries, the share r of its bytes without one, r^2 and d x r."""
        good, bad, alone = _compressor(self.good), _compressor(self.bad), _compressor(b"")
        out = np.zeros((len(texts), FEATURES))
        out[:, 0] = 1
        for i, text in enumerate(texts):
            data = (text or "").encode("utf-8", "replace")
            pieces = [data[k:k + PIECE] for k in range(0, len(data), PIECE)]
            g = sum(len(good.compress(p)) for p in pieces)
            b = sum(len(bad.compress(p)) for p in pieces)
            if pieces:
                difference, share = (b - g) / (b + g), sum(len(alone.compress(p)) for p in pieces) / len(data)
                out[i, 1:] = difference, share, share * share, difference * share
        return out

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of good quality of each text."""
        found = 1 / (1 + np.exp(-self.features(texts) @ np.array(self.weights)))
        return np.where([not (t or "").strip(" ") for t in texts], self.empty, found)


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    if not content:
        return zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
    d = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    d.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=d, level=LEVEL, write_content_size=False)


def _dictionary(texts: list[str]) -> bytes:
    """Excerpts from places spread over the texts, as many as fit."""
    parts, room = [], DICTIONARY
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "replace")
        first = (i * 7919) % max(1, len(data) - EXCERPT)
        parts.append(data[first:first + min(EXCERPT, room)])
        room -= len(parts[-1])
        if room <= 0:
            break
    return b"\n".join(parts)


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a logistic curve by Newton's method; the ridge keeps them finite when classes separate."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (weight * (y - p)) - ridge * w
        curvature = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(curvature, gradient)
        w += step
        if np.abs(step).max() < 1e-9:
            break
    return w


def fit(docs: DataFrame, labels: DataFrame, docs_per_class: int = DOCS_PER_CLASS) -> QualityModel:
    """Fit a model to the texts (id, text) with labels (id, label), 1 for good and 0 for bad.

    Uses at most ``docs_per_class`` documents of each class, chosen by a hash
    of their id; classes weigh as often as the tables hold them. Only ids are
    shuffled to choose them. Rows with null labels don't count. Blank texts, null
    ones included, score the share of good ones among the labelled blank texts,
    or among all labelled texts if none of them is blank.
    Without one of the classes every text scores the share of the other.
    """
    known = labels.where("label in (0, 1)").select("id", "label")
    blank = docs.where("coalesce(trim(text), '') = ''").select("id").join(known, "id").agg(
        F.coalesce(F.sum("label"), F.lit(0)).alias("good"), F.count(F.lit(1)).alias("n")).first()
    rows = docs.where("trim(text) != ''").select("id").join(known, "id")
    rows = rows.withColumn("place", F.xxhash64("id"))
    share = {r.label: r.n for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    best, worst = (rows.where(F.col("label") == label).orderBy("place", "id").limit(docs_per_class) for label in (1, 0))
    chosen = docs.select("id", "text").join(F.broadcast(best.unionByName(worst)), "id").collect()
    texts = {label: [r.text for r in sorted(chosen, key=lambda r: (r.place, r.id)) if r.label == label] for label in (1, 0)}
    found = []
    model = QualityModel(*(_dictionary(texts[label][::2]) for label in (1, 0)), [0.0] * FEATURES)
    for label in (1, 0):
        x = model.features(texts[label][1::2])
        found.append((x, np.full(len(x), float(label)), np.full(len(x), share.get(label, 0) / max(1, len(x)))))
    x, y, weight = (np.concatenate(parts) for parts in zip(*found))
    if len(set(y.tolist())) == 2:
        weight = weight / weight.sum() * len(weight)
        model.weights = _logistic(x, y, weight).tolist()
    elif share:
        good = (share.get(1, 0) + 0.5) / (sum(share.values()) + 1)
        model.weights = [float(np.log(good / (1 - good)))] + [0.0] * (FEATURES - 1)
    good, count = (blank.good, blank.n) if blank.n else (share.get(1, 0), sum(share.values()))
    model.empty = (good + 0.5) / (count + 1)
    return model


def scored(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with each text's probability of good quality in ``score_col``; null texts score like empty ones."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(texts.tolist()))

    return docs.withColumn(score_col, score(F.col(text_col)))


def fit_documents(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a model to those of the documents that have a quality label and aren't held out."""
    return fit(docs.where(~held_out()).select(F.col("doc_id").alias("id"), "text"),
               labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label")))


def held_out() -> F.Column:
    """True for the fifth of the documents that fitting never sees."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document from the labels of those that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_documents(docs, read_table(spark, tables_dir, "labels"))
    return scored(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
