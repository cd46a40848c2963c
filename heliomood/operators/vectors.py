"""Vector-space operators on long term tables (id, term, weight).

Documents are sparse vectors stored as one row per (document, term) with a
non-zero weight; statistics are aggregates over that table. Nearest documents
are found by comparing blocks of documents with each other.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliomood.operators.ordered import global_row_number
from heliomood.session import stored

# A term: a maximal run of Unicode letters and digits.
TERM = r"[\p{L}\p{N}]+"


def term_counts(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, term, count) of lower-cased letter-and-digit runs; rows with null text give nothing."""
    terms = F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(TERM), 0)
    ex = df.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias(id_col), F.explode(terms).alias("term"))
    return ex.groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("count"))


def document_frequency(counts: DataFrame, n_docs: DataFrame, id_col: str) -> DataFrame:
    """(term, docs, df, idf) with idf = ln(1 / df), unsmoothed. ``n_docs`` is a one-row table (n)."""
    docs = counts.groupBy("term").agg(F.count(F.lit(1)).alias("docs"))
    j = docs.withColumn("_k", F.lit(0)).join(F.broadcast(n_docs.withColumn("_k", F.lit(0))), "_k")
    df = F.col("docs") / F.col("n")
    return j.select("term", "docs", df.alias("df"), F.log(1.0 / df).alias("idf"))


def term_weights(counts: DataFrame, idf: DataFrame, id_col: str) -> DataFrame:
    """(id, term, tf, tfidf) with tf = count / document total; zero weights dropped."""
    totals = counts.groupBy(id_col).agg(F.sum("count").alias("_total"))
    j = counts.join(totals, id_col).join(idf.select("term", "idf"), "term")
    tf = F.col("count") / F.col("_total")
    return j.select(id_col, "term", tf.alias("tf"), (tf * F.col("idf")).alias("tfidf")).where(F.col("tfidf") != 0)


def top_k_per_group(df: DataFrame, group: str, order, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must break ties)."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


# Similarities that agree to so many digits rank as equal; their sums depend on the order of the terms.
TIE_DIGITS = 12


def norms(weights: DataFrame, id_col: str, weight_col: str = "tfidf") -> DataFrame:
    return weights.groupBy(id_col).agg(F.sqrt(F.sum(F.col(weight_col) * F.col(weight_col))).alias("_norm"))


# Documents and terms of documents that are compared with as many others at a time, and the fewest parts of a large table.
BLOCK_DOCS, BLOCK_TERMS, LEAST_BLOCKS = 16_384, 1_000_000, 8
# Documents scored at a time, and the share of documents from which a term is multiplied as a whole column.
ROWS_AT_A_TIME, COMMON = 256, 0.1


def _postings(docs: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Terms in order, the number of documents of each, and their (positions, weights)."""
    sizes = docs["terms"].map(len).to_numpy()
    row, term, unit = np.repeat(np.arange(len(docs)), sizes), np.concatenate(docs["terms"].tolist()), np.concatenate(docs["units"].tolist())
    order = np.argsort(term, kind="stable")
    terms, first, counts = np.unique(term[order], return_index=True, return_counts=True)
    return terms, counts, list(zip(np.split(row[order], first[1:]), np.split(unit[order], first[1:])))


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows, columns) of the k largest positive scores of each row, equal ones by column."""
    width = max(1, scores.shape[1] // (8 * k))
    # The k-th largest of the maxima of all stretches is a lower bound for the k-th largest score.
    tops = np.maximum.reduceat(scores, np.arange(0, scores.shape[1], width), axis=1)
    k_th = min(k, tops.shape[1])
    least = np.partition(tops, -k_th, axis=1)[:, -k_th, None] - 2 * 10.0 ** -TIE_DIGITS
    rows, columns = np.nonzero((scores >= least) & (scores > 0))
    order = np.lexsort((columns, -np.round(scores[rows, columns], TIE_DIGITS), rows))
    rows, columns = rows[order], columns[order]
    kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[kept], columns[kept]


def _compared(k: int):
    """Finds the k nearest of the second documents for each of the first."""
    def compare(docs: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"a": docs["id"][:0], "b": others["id"][:0], "similarity": np.empty(0), "rounded": np.empty(0)})]
        others = others.sort_values("id")
        ids = others["id"].to_numpy()
        terms, counts, lists = _postings(others) if len(docs) and len(others) else ((), np.empty(0), [])
        common = np.flatnonzero(counts >= COMMON * len(ids))
        columns = np.zeros((len(common), len(ids)))
        for column, at in zip(columns, common):
            column[lists[at][0]] = lists[at][1]
        place = dict(zip(common.tolist(), range(len(common))))
        for first in range(0, len(docs) if len(ids) else 0, ROWS_AT_A_TIME):
            part = docs.iloc[first:first + ROWS_AT_A_TIME]
            own_terms, _, own_lists = _postings(part)
            _, mine, theirs = np.intersect1d(own_terms, terms, assume_unique=True, return_indices=True)
            factors, rare = np.zeros((len(part), len(common))), []
            for (rows, units), at in zip((own_lists[i] for i in mine), theirs.tolist()):
                if at in place:
                    factors[rows, place[at]] = units
                else:
                    rare.append((rows, units, *lists[at]))
            scores = factors @ columns
            for rows, units, positions, weights in rare:
                scores[rows[:, None], positions] += units[:, None] * weights
            own = np.minimum(np.searchsorted(ids, part["id"].to_numpy()), len(ids) - 1)
            itself = np.flatnonzero(ids[own] == part["id"].to_numpy())
            scores[itself, own[itself]] = 0
            rows, best = _best(scores, k)
            found.append(pd.DataFrame({"a": part["id"].to_numpy()[rows], "b": ids[best], "similarity": scores[rows, best],
                                       "rounded": np.round(scores[rows, best], TIE_DIGITS)}))
        return pd.concat(found)
    return compare


def cosine_neighbors(weights: DataFrame, id_col: str, k: int = 10, weight_col: str = "tfidf",
                     among: DataFrame | None = None) -> DataFrame:
    """(id, rank, neighbor_id, similarity): the k most cosine-similar other documents, or of those with an id in ``among``.

    Exact: every block of documents is compared with every other block, and
    only the k best of each comparison leave the task. So the rows that are
    shuffled grow with the documents times the number of blocks, and not with
    the pairs of documents that share a term.
    """
    terms = stored(global_row_number(weights.select("term").distinct(), ["term"], "number"), "term_numbers")
    unit = weights.where(F.col(id_col).isNotNull()).join(norms(weights, id_col, weight_col), id_col).join(terms, "term").groupBy(
        F.col(id_col).alias("id"), "number").agg(F.sum(F.col(weight_col) / F.col("_norm")).alias("unit"))
    docs = stored(unit.groupBy("id").agg(F.collect_list(F.struct(F.col("number").cast("int").alias("number"), "unit")).alias("_t")).select(
        "id", F.col("_t.number").alias("terms"), F.col("_t.unit").alias("units")), "unit_vectors")
    count, entries = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()
    blocks = max(1, math.ceil(count / BLOCK_DOCS), math.ceil(entries / BLOCK_TERMS), min(LEAST_BLOCKS, count // ROWS_AT_A_TIME))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        return df.select(*(F.col(c).alias(c) for c in ("id", "terms", "units")), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias(other)).groupBy("a_block", "b_block")

    others = docs if among is None else docs.join(among.select(F.col(id_col).alias("id")), "id", "left_semi")
    kind = weights.schema[id_col].dataType.simpleString()
    near = dealt(docs, "a_block", "b_block").cogroup(dealt(others, "b_block", "a_block")).applyInPandas(
        _compared(k), f"a {kind}, b {kind}, similarity double, rounded double")
    ranked = top_k_per_group(near, "a", [F.col("rounded").desc(), F.col("b").asc()], k)
    return ranked.select(F.col("a").alias(id_col), "rank", F.col("b").alias("neighbor_id"), "similarity")


def search(weights: DataFrame, idf: DataFrame, words: list[str], id_col: str, k: int = 10) -> DataFrame:
    """(rank, id, score): documents by cosine similarity to the idf-weighted query words."""
    spark = weights.sparkSession
    q = spark.createDataFrame([(w,) for w in sorted({w.lower() for w in words})], "term string")
    qv = q.join(idf.select("term", "idf"), "term").where(F.col("idf") != 0)
    qnorm = qv.agg(F.sqrt(F.sum(F.col("idf") * F.col("idf"))).alias("_qn"))
    dn = norms(weights, id_col)
    dot = weights.join(F.broadcast(qv), "term").groupBy(id_col).agg(
        F.sum(F.col("tfidf") * F.col("idf")).alias("_dot"))
    s = dot.join(dn, id_col).withColumn("_k", F.lit(0)).join(F.broadcast(qnorm.withColumn("_k", F.lit(0))), "_k")
    s = s.select(id_col, (F.col("_dot") / (F.col("_norm") * F.col("_qn"))).alias("score")).where(F.col("score") > 0)
    order = [F.round("score", TIE_DIGITS).desc(), F.col(id_col).asc()]
    top = s.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order))
                      .cast("int").alias("rank"), id_col, "score")
