"""Benchmark passages in documents, found by spaced seeds that overlook changed words.

A seed is a hash of the words at fixed places in a short window; the places in
between are ignored, so a passage is still found after some of its words were
replaced. The seeds of all documents are joined with those of the benchmark.
Around each hit the document and the benchmark text are laid side by side and
their equal words counted; a document holds the item when enough of it agrees, or
a long part of it.
Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliomood.session import read_table

# Places that count (1) and that are ignored (0). Texts shorter than a mask have no seeds.
MASKS = ("11010011", "10110101", "11100101")
SPAN = len(MASKS[0])
# Share of an item's words that must agree, or words that must agree in one stretch of an item of any length.
MIN_OVERLAP, PART_WORDS = 0.6, 30
# Share of an item from which all equal words of one side-by-side placement count, wherever it is in the document.
MIN_PART = 0.2
# In smaller placements, equal words (1) count in stretches of five or more with at most two others (0) in a row.
STRETCH = r"(?:\G(?!^)|(?=1(?:0{0,2}1){4}))(0{0,2})1"
# How far beside a hit's shift its neighbouring parts are looked for.
NEAR = 3
# Seeds that are broadcast at a time; a larger benchmark is joined in several parts.
SEEDS_AT_A_TIME = 1_000_000


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-cased runs of letters and digits of a text."""
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _seeds(hashed: DataFrame, place: str, *columns: str) -> DataFrame:
    """``columns``, the place of each window of the column ``words`` and, per mask, the window's seed."""
    places = F.when(F.size("words") >= SPAN, F.sequence(F.lit(0), F.size("words") - SPAN))
    windows = hashed.select(*columns, "words", F.explode(places).alias(place))
    seeds = [F.xxhash64(F.lit(n), *(F.get("words", F.col(place) + k) for k, c in enumerate(mask) if c == "1"))
             for n, mask in enumerate(MASKS)]
    return windows.select(*columns, "words", place, F.explode(F.array(*seeds)).alias("seed"))


def _same(mask: str, at: Column, item_at: Column) -> Column:
    """Whether the words at the mask's places are equal in both texts."""
    same = [F.get("words", at + k) == F.get("_item_words", item_at + k) for k, c in enumerate(mask) if c == "1"]
    return F.coalesce(reduce(Column.__and__, same), F.lit(False))


def _placements(hits: DataFrame) -> DataFrame:
    """(_doc, _item, _size, _shift, _strong, _equal): item words found where an item is laid beside a document.

    Each hit is tried at its own shift and at those up to NEAR words away, so
    that parts beside an added or missing word count without a seed of their own.
    """
    # A hit that follows another at the same shift would give the same placement again.
    follows = reduce(Column.__or__, (_same(m, F.col("_at") - 1, F.col("_item_at") - 1) for m in MASKS))
    first = hits.where((F.least("_at", "_item_at") == 0) | ~follows)
    tried = first.select("*", F.explode(F.array(*map(F.lit, range(-NEAR, NEAR + 1)))).alias("_off")).withColumn(
        "_shift", F.col("_at") - F.col("_item_at") + F.col("_off"))
    word = lambda w, k: F.when((F.col("_shift") + k >= 0) & (F.get("words", F.col("_shift") + k) == w), "1").otherwise("0")
    laid = tried.select("_doc", "_item", F.size("_item_words").alias("_size"), "_shift", "_off",
                        F.array_join(F.transform("_item_words", word), "").alias("_bits"))
    laid = laid.groupBy("_doc", "_item", "_size", "_shift").agg(F.max("_bits").alias("_bits"), F.min(F.abs("_off")).alias("_off"))
    ones = F.length(F.regexp_replace("_bits", "0", ""))
    laid = laid.withColumn("_strong", (F.col("_off") == 0) & (ones >= MIN_PART * F.col("_size")))
    marked = F.when(F.col("_strong"), F.translate("_bits", "1", "x")).otherwise(F.regexp_replace("_bits", STRETCH, "$1x"))
    places = F.transform(F.split(marked, ""), lambda c, k: F.when(c == "x", k))
    return laid.select("_doc", "_item", "_size", "_shift", "_strong", F.array_compact(places).alias("_equal")).where(F.size("_equal") > 0)


def _longest(places: Column) -> Column:
    """Most words of a stretch of sorted places that skips at most two places in a row."""
    def step(acc: Column, k: Column) -> Column:
        run = F.when(k - acc["last"] <= 3, acc["run"] + 1).otherwise(1)
        return F.struct(k.alias("last"), run.alias("run"), F.greatest(acc["best"], run).alias("best"))

    start = F.struct(F.lit(-9).alias("last"), F.lit(0).alias("run"), F.lit(0).alias("best"))
    return F.aggregate(places, start, step, lambda acc: acc["best"])


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id",
                       min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """(id_col, item_col, overlap): documents that hold a benchmark item or a long part of it.

    A document is reported when ``min_overlap`` of the item's words are there in
    place, or PART_WORDS of them in one stretch, however long the item is; the
    overlap is the share found. Both tables have a column ``text``. Null texts and
    texts of fewer than SPAN words match nothing. A passage with words put in or
    left out is laid side by side in several ways, whose words are put together.
    """
    items = benchmark.select(F.col(item_col).alias("_item"), word_hashes(F.col("text")).alias("words")).where(
        F.size("words") >= SPAN).distinct()
    total = items.agg(F.sum((F.size("words") - SPAN + 1) * len(MASKS))).first()[0] or 0
    parts = max(1, math.ceil(total / SEEDS_AT_A_TIME))
    windows = _seeds(docs.select(F.col(id_col).alias("_doc"), word_hashes(F.col("text")).alias("words")), "_at", "_doc")
    found = None
    for part in range(parts):
        some = items.where(F.pmod(F.xxhash64("_item"), F.lit(parts)) == part)
        seeds = _seeds(some, "_item_at", "_item").select("seed", "_item", "_item_at")
        hits = windows.join(F.broadcast(seeds), "seed").join(F.broadcast(some.withColumnRenamed("words", "_item_words")), "_item")
        placed = _placements(hits)
        found = placed if found is None else found.unionByName(placed)
    # Placements belong together when their shifts differ by up to half an item; large ones do wherever they are.
    shift, size = F.col("_shift"), F.col("_size")
    near = [F.struct(F.lit(n).alias("n"), F.floor((shift + n * size / 2) / size).alias("at")) for n in range(2)]
    anywhere = F.when(F.col("_strong"), F.struct(F.lit(2).alias("n"), F.lit(0).cast("long").alias("at")))
    groups = found.select("*", F.explode(F.array_compact(F.array(*near, anywhere))).alias("_group"))
    equal = groups.groupBy("_doc", "_item", "_size", "_group").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("_equal")))).alias("_equal"))
    shares = equal.select("_doc", "_item", (F.size("_equal") / F.col("_size")).alias("overlap"), _longest(F.col("_equal")).alias("_part"))
    return shares.where((F.col("overlap") >= min_overlap) | (F.col("_part") >= PART_WORDS)).groupBy(
        F.col("_doc").alias(id_col), F.col("_item").alias(item_col)).agg(F.max("overlap").alias("overlap"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share of it that is there."""
    return benchmark_overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
