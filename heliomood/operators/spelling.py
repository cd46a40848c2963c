"""Joins of words by spelling: near-identical names, and corrections from a list of known words.

Neither compares every word with every other. Words that differ by few edits
must share a piece, so pieces are joined and only the words that meet are compared.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Letters that a correction may put into a word.
ALPHABET = frozenset("abcdefghijklmnopqrstuvwxyz")
# Room for rounding when a share of a length is turned into whole edits.
SLACK = 1e-9


def bigrams(text: Column) -> Column:
    """The different pairs of neighbouring characters of a text."""
    every = F.transform(F.sequence(F.lit(1), F.length(text) - 1), lambda i: F.substring(text, i, F.lit(2)))
    return F.when(F.length(text) > 1, F.array_distinct(every)).otherwise(F.array().cast("array<string>"))


def similar_pairs(names: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(a, b, similarity, dice): pairs a < b of different names with 1 - edits / longer length of at least ``threshold``.

    ``names`` has the column name; null names are left out. A longer name of n characters may differ in k
    places at most. Cut into k + 1 parts, one part is unchanged, so it stands in
    the shorter name too, at most k characters away. Parts are joined by name
    length, place and content, and every pair found is measured.
    """
    name, size = F.col("name"), F.col("size")
    distinct = names.where("name IS NOT NULL").select("name").distinct()
    edits = F.floor(size * (1 - threshold) + SLACK).cast("int")
    start, end = (F.floor((F.col("part") + k) * size / (edits + 1)).cast("int") for k in (0, 1))

    def parts(rows: DataFrame) -> DataFrame:
        return rows.where(edits > 0).withColumn("part", F.explode(F.sequence(F.lit(0), edits))).select(
            "name", "size", "part", edits.alias("edits"), start.alias("start"), (end - start).alias("width"))

    longer = parts(distinct.withColumn("size", F.length("name"))).select(
        F.col("name").alias("long"), "size", "part", F.substring("name", F.col("start") + 1, F.col("width")).alias("text"))
    sizes = F.sequence(F.length("name"), F.floor(F.length("name") / threshold + SLACK).cast("int"))
    low = F.greatest(F.lit(0), F.col("start") - F.col("edits"))
    high = F.least(F.length("name") - F.col("width"), F.col("start") + F.col("edits"))
    shorter = parts(distinct.withColumn("size", F.explode(sizes))).where(low <= high).withColumn(
        "at", F.explode(F.sequence(low, high))).select(
        F.col("name").alias("short"), "size", "part", F.substring("name", F.col("at") + 1, F.col("width")).alias("text")).distinct()
    met = longer.join(shorter, ["size", "part", "text"]).where("long != short").select(
        F.least("long", "short").alias("a"), F.greatest("long", "short").alias("b")).distinct()
    longest = F.greatest(F.length("a"), F.length("b"), F.lit(1))
    found = met.withColumn("similarity", 1 - F.levenshtein("a", "b") / longest).where(F.col("similarity") >= threshold)
    left, right = bigrams(F.col("a")), bigrams(F.col("b"))
    dice = F.try_divide(2 * F.size(F.array_intersect(left, right)), F.size(left) + F.size(right))
    return found.select("a", "b", "similarity", F.coalesce(dice, F.lit(0.0)).alias("dice"))


def one_edit(word: str, other: str) -> bool:
    """Whether deleting, adding or replacing one letter, or swapping two neighbours, turns ``word`` into ``other``."""
    if word == other:
        return False
    i, j = 0, min(len(word), len(other))
    while i < j and word[i] == other[i]:
        i += 1
    k = 0
    while k < j - i and word[-1 - k] == other[-1 - k]:
        k += 1
    gone, come = word[i:len(word) - k], other[i:len(other) - k]
    return (len(gone) <= 1 and (come == "" or come in ALPHABET)) or (len(gone) == 2 and come == gone[::-1])


def two_edits(word: str, other: str) -> bool:
    """Whether two such edits turn ``word`` into ``other``; one of them can start at the first difference."""
    i = 0
    while i < min(len(word), len(other)) and word[i] == other[i]:
        i += 1
    same = lambda x, y: x == y or one_edit(x, y)
    # Around a repeated letter, an edit at the first difference equals one before it, but a swap may begin one place earlier.
    for at in {i, max(i - 1, 0)}:
        w, o = word[at:], other[at:]
        if (w and same(w[1:], o)) or (o and o[0] in ALPHABET and (same(w, o[1:]) or (w and same(w[1:], o[1:])))):
            return True
        if (len(w) > 1 and same(w[1] + w[0] + w[2:], o)) or (len(o) > 1 and same(w, o[1] + o[0] + o[2:])):
            return True
    return False


@F.pandas_udf(T.IntegerType())
def edits_between(words: pd.Series, others: pd.Series) -> pd.Series:
    """1 or 2, the edits that turn a word into the other; null if it takes more."""
    return pd.Series([1 if one_edit(w, o) else 2 if two_edits(w, o) else None for w, o in zip(words, others)], dtype="Int32")


def shortened(word: Column, letters: int) -> Column:
    """The word, and all that is left of it when up to ``letters`` letters are taken out."""
    out = F.array(word)
    for _ in range(letters):
        less = F.flatten(F.transform(out, lambda w: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(w), F.lit(1))),
            lambda i: F.concat(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, F.length(w))))))
        out = F.array_union(out, less)
    return out


def corrections(words: DataFrame, known: DataFrame) -> DataFrame:
    """(word, suggestion, confidence, rank) for every different word, from known words (word, count).

    A known word and a word of one letter suggest themselves. Other words suggest the known ones one edit away, if there are
    none those two edits away, else themselves. Confidence is the suggestion's share of all suggestions' counts.

    Each edit costs either word one letter at most, so words two edits apart
    share what is left of them after taking out up to two letters. Those
    remains are joined; words too long for any known one have none.
    """
    words = words.where("word IS NOT NULL").select("word").distinct()
    known = known.where("word IS NOT NULL").select("word", "count")
    itself = words.join(known, "word", "left").where((F.length("word") <= 1) | F.col("count").isNotNull())
    longest = known.agg(F.max(F.length("word"))).first()[0] or 0
    open_ = words.where((F.length("word") > 1) & (F.length("word") <= longest + 2)).join(known, "word", "left_anti")
    left = open_.select("word", F.explode(shortened(F.col("word"), 2)).alias("rest"))
    right = known.select(F.col("word").alias("suggestion"), F.explode(shortened(F.col("word"), 2)).alias("rest"))
    met = left.join(right, "rest").where(F.abs(F.length("word") - F.length("suggestion")) <= 2).select("word", "suggestion").distinct()
    near = met.withColumn("edits", edits_between("word", "suggestion")).where("edits IS NOT NULL")
    fewest = near.groupBy("word").agg(F.min("edits").alias("edits"))
    found = near.join(fewest, ["word", "edits"]).join(known.withColumnRenamed("word", "suggestion"), "suggestion")
    every = found.select("word", "suggestion", "count").unionByName(itself.select("word", F.col("word").alias("suggestion"), "count"))
    return _with_confidence(words, every)


def _with_confidence(words: DataFrame, found: DataFrame) -> DataFrame:
    alone = words.join(found, "word", "left")
    rows = alone.select("word", F.coalesce("suggestion", "word").alias("suggestion"), F.coalesce("count", F.lit(0)).alias("count"))
    total = rows.groupBy("word").agg(F.sum("count").alias("total"), F.sort_array(F.collect_list(
        F.struct(F.negative("count").alias("order"), "suggestion"))).alias("ranked"))
    each = total.select("word", "total", F.posexplode("ranked").alias("place", "s"))
    return each.select("word", "s.suggestion", F.when(F.col("total") > 0, -F.col("s.order") / F.col("total")).otherwise(1.0).alias("confidence"),
                       (F.col("place") + 1).cast("int").alias("rank"))
