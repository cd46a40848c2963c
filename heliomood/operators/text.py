"""Corpus text operators: token tables, n-grams, co-occurrence and extracted mentions.

Tokenising runs per text in Arrow batches (see ``heliomood.functions.tokenize``);
everything after it (filtering, n-gram building, counting) is Spark SQL on
arrays and grouped aggregates with map-side partial counts.
"""

from __future__ import annotations

from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliomood.functions.tokenize import sentence_tokens
from heliomood.session import stored

_SENT_TOKENS = T.ArrayType(T.StructType([T.StructField("sent", T.IntegerType()),
                                         T.StructField("word", T.StringType())]))


@F.arrow_udf(_SENT_TOKENS)
def sentence_tokens_col(texts: pa.Array) -> pa.Array:
    """Array of (sent, word) per text; null text gives null."""
    found = [sentence_tokens(t) for t in texts.to_pylist()]
    ends = pa.array(accumulate(map(len, found), initial=0), pa.int32())
    every = list(chain.from_iterable(found))
    parts = pa.StructArray.from_arrays([pa.array([s for s, _ in every], pa.int32()), pa.array([w for _, w in every], pa.string())],
                                       ["sent", "word"])
    return pa.ListArray.from_arrays(ends, parts, mask=texts.is_null())


def token_table(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, sent, pos, word): one row per token, positions 0-based within the text."""
    toks = df.select(F.col(id_col).alias("id"), sentence_tokens_col(F.col(text_col)).alias("_t"))
    return toks.select("id", F.posexplode("_t").alias("pos", "_w")).select(
        "id", F.col("_w.sent").alias("sent"), F.col("pos").cast("int").alias("pos"), F.col("_w.word").alias("word"))


# A token made only of punctuation characters.
PUNCT_ONLY = r"^\p{P}+$"


def word_tokens(text: Column) -> Column:
    """Lower-cased tokens with sentence numbers, punctuation-only tokens removed."""
    toks = F.filter(sentence_tokens_col(text), lambda t: ~t["word"].rlike(PUNCT_ONLY))
    return F.transform(toks, lambda t: F.struct(t["sent"].alias("sent"), F.lower(t["word"]).alias("word")))


def _sentence_grams(n: int) -> Column:
    """Every n consecutive word tokens of ``_w`` that lie within one sentence, joined by blanks."""
    size = F.size("_w")

    def gram(t, i):
        last = F.element_at(F.col("_w"), i + n)
        words = [F.element_at(F.col("_w"), i + 1 + k)["word"] for k in range(n)]
        return F.when((i + n <= size) & (last["sent"] == t["sent"]), F.concat_ws(" ", *words))

    return F.filter(F.transform("_w", gram), lambda g: g.isNotNull())


def word_ngram_counts(df: DataFrame, text_col: str, n: int = 3) -> DataFrame:
    """(ngram, count) of n consecutive word tokens within one sentence, over all rows."""
    w = df.where(F.col(text_col).isNotNull()).select(word_tokens(F.col(text_col)).alias("_w"))
    return w.select(F.explode(_sentence_grams(n)).alias("ngram")).groupBy("ngram").agg(F.count(F.lit(1)).alias("count"))


def frequent_phrases(df: DataFrame, text_col: str, threshold: int = 5, max_len: int = 4) -> DataFrame:
    """(ngram, n, count) of the runs of 1 to ``max_len`` words found at least ``threshold`` times.

    The parts of a frequent phrase are at least as frequent as the phrase itself,
    so one count of all lengths finds the same phrases as a search length by length.
    """
    w = df.where(F.col(text_col).isNotNull()).select(word_tokens(F.col(text_col)).alias("_w"))

    def sized(n: int) -> Column:
        return F.transform(_sentence_grams(n), lambda g: F.struct(g.alias("ngram"), F.lit(n).alias("n")))

    return w.select(F.inline(F.concat(*map(sized, range(1, max_len + 1))))).groupBy("ngram", "n").agg(F.count(F.lit(1)).alias("count")).where(
        F.col("count") >= threshold)


def previous_word_pairs(df: DataFrame, text_col: str) -> DataFrame:
    """(term, other, count): each word token with the word token right before it, across sentences."""
    w = df.where(F.col(text_col).isNotNull()).select(
        F.transform(word_tokens(F.col(text_col)), lambda t: t["word"]).alias("_w"))
    pairs = F.transform(F.slice("_w", 2, 1 << 30),
                        lambda t, i: F.struct(t.alias("term"), F.element_at(F.col("_w"), i + 1).alias("other")))
    return (w.select(F.explode(pairs).alias("p")).select("p.term", "p.other")
            .groupBy("term", "other").agg(F.count(F.lit(1)).alias("count")))


def char_ngram_counts(df: DataFrame, text_col: str, n: int = 3) -> DataFrame:
    """(gram, count) of every window of n code points after collapsing white space; case kept."""
    t = F.trim(F.regexp_replace(F.col(text_col), r"\s+", " "))
    s = df.where(F.col(text_col).isNotNull()).select(t.alias("_t"))
    starts = F.when(F.length("_t") >= n, F.sequence(F.lit(1), F.length("_t") - (n - 1)))
    grams = s.select(F.explode(starts).alias("_i"), "_t").select(F.substring("_t", F.col("_i"), n).alias("gram"))
    return grams.groupBy("gram").agg(F.count(F.lit(1)).alias("count"))


# Patterns of the entities found in post texts.
HASHTAG = r"#([\p{L}\p{Nd}_]+)"
MENTION = r"@([\p{L}\p{Nd}_]+)"
REPOST = r"^RT @([\p{L}\p{Nd}_]+):"
URL = r"(https?://\S+)"
EMAIL = r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})"


def _tagger(kind: str):
    def tag(v: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), v.alias("value"))
    return tag


def mentions(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, kind, value) for hashtags, mentions, reposted authors, links and e-mail addresses.

    Hashtag, mention and repost values are lower-cased and lose their # or @.
    """
    t = F.col(text_col)
    kinds = [("hashtag", HASHTAG, True), ("mention", MENTION, True), ("repost", REPOST, True),
             ("url", URL, False), ("email", EMAIL, False)]
    parts = []
    for kind, pattern, lower in kinds:
        vals = F.regexp_extract_all(t, F.lit(pattern), 1)
        vals = F.transform(vals, lambda v: F.lower(v)) if lower else vals
        parts.append(F.transform(vals, _tagger(kind)))
    found = df.where(t.isNotNull()).select(F.col(id_col).alias("id"), F.flatten(F.array(*parts)).alias("_m"))
    return found.select("id", F.explode("_m").alias("m")).select("id", "m.kind", "m.value")


def mention_counts(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(kind, value, occurrences, posts) over all rows."""
    return mentions(df, id_col, text_col).groupBy("kind", "value").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("id").alias("posts"))


def shared_phrases(df: DataFrame, id_col: str, text_col: str, n: int = 5) -> DataFrame:
    """(a, b, overlap) for texts that share a run of n words: distinct shared runs by all runs of ``a``, at most 1.

    Both joins shuffle their rows: a text has many runs, which Spark's estimate of the table's size leaves out, so it
    would send all runs through the driver.
    """
    words = df.select(F.col(id_col).alias("a"), F.transform(word_tokens(F.col(text_col)), lambda t: t["word"]).alias("_w"))
    size = F.size("_w")
    runs = F.when(size >= n, F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.array_join(F.slice("_w", i, n), " ")))
    grams = stored(words.select("a", F.explode(runs).alias("gram")).groupBy("a", "gram").agg(F.count(F.lit(1)).alias("uses")), "word_runs")
    pairs = grams.select("a", "gram").join(grams.select(F.col("a").alias("b"), "gram").hint("merge"), "gram").where(F.col("a") != F.col("b"))
    totals = grams.groupBy("a").agg(F.sum("uses").alias("runs"))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared")).join(totals.hint("merge"), "a").select(
        "a", "b", F.least(F.col("shared") / F.col("runs"), F.lit(1.0)).alias("overlap"))


# Kinds of names; a name listed under several is of the first.
ENTITY_KINDS = ["PERS", "LOC", "ORG"]


def entity_mentions(df: DataFrame, names: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, pos, entity, kind): listed names in texts, ignoring case; from left to right, the longest at each token.

    ``names`` has the columns entry and kind. Runs of tokens are joined to the entries, so the list may be of any size.
    """
    parts = F.filter(F.split("entry", r"\s+"), lambda w: w != "")
    place = F.coalesce(F.nullif(F.array_position(F.array(*map(F.lit, ENTITY_KINDS)), F.col("kind")), F.lit(0)), F.lit(9))
    entries = names.select(F.lower(F.array_join(parts, " ")).alias("_key"), F.size(parts).alias("_n"), F.struct(
        place.alias("place"), "kind").alias("_k")).where(F.col("_n") > 0).groupBy("_key", "_n").agg(F.min("_k")["kind"].alias("kind"))
    longest = entries.agg(F.max("_n")).first()[0] or 1

    def runs(_, i):
        return F.transform(F.sequence(F.lit(1), F.least(F.lit(longest), F.size("_w") - i)), lambda n: F.struct(
            i.alias("pos"), (i + n).alias("end"), F.array_join(F.slice("_w", i + 1, n), " ").alias("entity")))

    words = df.select(F.col(id_col).alias("id"), F.transform(sentence_tokens_col(F.col(text_col)), lambda t: t["word"]).alias("_w"))
    found = words.select("id", F.explode(F.flatten(F.transform("_w", runs))).alias("_r")).select(
        "id", "_r", F.lower("_r.entity").alias("_key")).join(entries, "_key")
    # Longer names first at the same token.
    ordered = found.groupBy("id").agg(F.array_sort(F.collect_list(F.struct(
        "_r.pos", (-F.col("_r.end")).alias("back"), "_r.entity", "kind"))).alias("_m"))
    start = F.struct(F.lit(0).alias("free"), F.slice("_m", 1, 0).alias("kept"))
    kept = F.aggregate("_m", start, lambda s, m: F.when(m["pos"] >= s["free"], F.struct(
        (-m["back"]).alias("free"), F.concat(s["kept"], F.array(m)).alias("kept"))).otherwise(s), lambda s: s["kept"])
    return ordered.select("id", F.explode(kept).alias("_m")).select("id", "_m.pos", "_m.entity", "_m.kind")
