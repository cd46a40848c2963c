"""Exact top-k search by inner product over sparse integer vectors, scored term at a time.

Queries and candidates are dealt into blocks, and every query block meets
every candidate block in one group. There the candidates become posting lists,
one per term, holding the positions and weights of the vectors that have it.
Each term of the queries scatters its weighted postings into dense score
arrays, one per query; a partition selection keeps the k best of the block, and
a last ranking merges the blocks. All rows are scored, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliomood.session import read_table

# Rows of a block. Memory of a group is about 8 bytes x (candidates x (terms + queries scored at a time)).
QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 1024
QUERIES_AT_A_TIME = 256


def quantized(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 1024) -> DataFrame:
    """(id, weights): floor(scale x component) as long; vectors that are null or hold null, NaN or infinity are left out."""
    x = F.col(vector_col).cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vectors.where(F.col(vector_col).isNotNull() & ~bad).select(
        F.col(id_col).alias("id"), F.transform(x, lambda v: F.floor(v * scale).cast("long")).alias("weights"))


def _postings(weights: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(term, positions, weights) of every term that some vector has."""
    sizes = np.fromiter(map(len, weights), np.int64, len(weights))
    row = np.repeat(np.arange(len(weights)), sizes)
    term = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    weight = np.concatenate(weights) if weights else np.empty(0, np.int64)
    used = np.flatnonzero(weight)
    used = used[np.argsort(term[used], kind="stable")]
    cuts = np.flatnonzero(np.diff(term[used])) + 1
    for part in np.split(used, cuts):
        if len(part):
            yield int(term[part[0]]), row[part], weight[part]


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k largest scores, equal ones by position."""
    if len(scores) > k:
        keep = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        keep = np.arange(len(scores))
    return keep[np.argsort(-scores[keep], kind="stable")][:k]


def _scored(k: int):
    def score(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        candidates = candidates.sort_values("id")
        ids = candidates["id"].to_numpy()
        lists = list(_postings(candidates["weights"].tolist()))
        out = []
        for first in range(0, len(queries), QUERIES_AT_A_TIME):
            part = queries.iloc[first:first + QUERIES_AT_A_TIME]
            by_term = {t: (pos, w) for t, pos, w in _postings(part["weights"].tolist())}
            scores = np.zeros((len(part), len(ids)), np.int64)
            for term, pos, weight in lists:
                if term in by_term:
                    rows, factors = by_term[term]
                    scores[np.ix_(rows, pos)] += factors[:, None] * weight
            for query, row in zip(part["id"].tolist(), scores):
                own = np.flatnonzero(ids != query)
                best = own[_best(row[own], k)]
                out.append(pd.DataFrame({"query_id": query, "id": ids[best], "score": row[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype=np.int64)
    return score


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, id, score): each query's k best candidates by inner product, its own id left out.

    Both tables are (id long, weights array<long>); a weight's place in the
    array is its term, zero weights count as absent, and terms that only one
    side has add nothing. Equal scores rank by smaller id. Scores must fit 64
    bits. No queries or no candidates give an empty result.
    """
    n_queries, n_candidates = queries.count(), candidates.count()
    q_blocks = max(1, math.ceil(n_queries / QUERY_BLOCK))
    c_blocks = max(1, math.ceil(n_candidates / CANDIDATE_BLOCK))

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return df.select("id", "weights", F.pmod(F.xxhash64("id"), F.lit(own_blocks)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))).alias(other))

    q = dealt(queries, "q_block", q_blocks, "c_block", c_blocks)
    c = dealt(candidates, "c_block", c_blocks, "q_block", q_blocks)
    found = q.groupBy("q_block", "c_block").cogroup(c.groupBy("q_block", "c_block")).applyInPandas(
        _scored(k), "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten embeddings with the highest integer inner product for every hundredth embedding."""
    vectors = quantized(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    found = top_k(vectors.where(F.col("id") % 100 == 0), vectors)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
