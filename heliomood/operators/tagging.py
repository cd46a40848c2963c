"""Parts of speech of tokens, and patterns over tagged tokens.

A token gets the usual tag of its word in a tag lexicon, or a guess from its
form. Words that can be more than one part of speech are then settled by
context rules, which are learned from the words around unambiguous ones. Token
tables have the columns (id, sent, pos, word).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliomood.session import stored

# Letters at the end of a word that its tag is guessed from, longest first.
SUFFIXES = (4, 3, 2, 1)
# How far a context rule looks to either side.
REACH = 3
NOUN, NAME, NUMBER, SIGN = "NN", "NNP", "CD", "."


def word_tags(lexicon: DataFrame) -> DataFrame:
    """(key, tags): the tags of each lower-cased word of (word, tag, freq), most frequent first, ties by name."""
    each = lexicon.where("word is not null and tag is not null").groupBy(F.lower(F.trim("word")).alias("key"), "tag").agg(
        F.sum(F.coalesce("freq", F.lit(0))).alias("freq"))
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("freq")).alias("order"), "tag")))
    return each.groupBy("key").agg(ranked["tag"].alias("tags"))


def suffix_tags(words: DataFrame, least: int = 5) -> DataFrame:
    """(suffix, guess): the most usual first tag of words with this ending, for endings of at least ``least`` words."""
    endings = F.explode(F.array(*(F.when(F.length("key") > n, F.right("key", F.lit(n))) for n in SUFFIXES)))
    each = words.select(F.get("tags", F.lit(0)).alias("tag"), endings.alias("suffix")).where("suffix is not null").groupBy(
        "suffix", "tag").agg(F.count(F.lit(1)).alias("n"))
    return each.groupBy("suffix").agg(F.min_by("tag", F.struct(-F.col("n"), F.col("tag"))).alias("guess"),
                                      F.sum("n").alias("words")).where(F.col("words") >= least).drop("words")


def tagged(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``tokens`` with ``tag`` and ``tags``: the likeliest part of speech, and all that the lexicon has for the word.

    Unknown tokens are signs, numbers or names by their form (mentions,
    hashtags, links and capitalised words are names); others get the usual tag of
    words that end alike, or are nouns. Their ``tags`` are empty. The lists that
    are joined are as large as the lexicon, so Spark broadcasts small ones.
    """
    words = stored(word_tags(lexicon), "word_tags")
    endings = stored(suffix_tags(words), "suffix_tags")
    out = tokens.withColumn("key", F.lower("word")).join(words, "key", "left")
    for n in SUFFIXES:
        ending = F.when(F.col("tags").isNull() & (F.length("key") > n), F.right("key", F.lit(n)))
        out = out.withColumn("suffix", ending).join(endings.withColumnRenamed("guess", f"guess{n}"), "suffix", "left").drop("suffix")
    word = F.col("word")
    form = (F.when(word.rlike(r"^([@#]\w|(?i:https?://|www\.)|[^@\s]+@[^@\s]+\.)"), NAME).when(word.rlike(r"^[+-]?\p{N}[\p{N}.,:/%-]*$"), NUMBER)
            .when(~word.rlike(r"[\p{L}\p{N}]"), SIGN).when(word.rlike(r"^\p{Lu}"), NAME))
    tag = F.coalesce(F.get("tags", F.lit(0)), form, *(f"guess{n}" for n in SUFFIXES), F.lit(NOUN))
    return out.select(*tokens.columns, tag.alias("tag"), F.coalesce("tags", F.array().cast("array<string>")).alias("tags"))


def sentences(tokens: DataFrame) -> DataFrame:
    """(id, sent, tokens): the tagged tokens of each sentence in order."""
    return tokens.groupBy("id", "sent").agg(F.array_sort(F.collect_list(F.struct("pos", "word", "tag", "tags"))).alias("tokens"))


def _flat(tokens: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """The number of the list that each entry is in, and the entries of all lists one after another."""
    return pc.list_parent_indices(tokens).to_numpy(), pc.list_flatten(tokens)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(tag, offset, neighbour, n): tags around the tokens with a single part of speech; offset 0 counts the tokens themselves."""
    for batch in batches:
        line, tags = _flat(batch["tag"])
        single = pc.equal(pc.list_value_length(_flat(batch["tags"])[1]), 1).to_numpy(zero_copy_only=False)
        coded = tags.dictionary_encode("encode")
        code, names = coded.indices.to_numpy(), coded.dictionary
        for offset in range(-REACH, REACH + 1):
            at = np.flatnonzero(single)
            at = at[(at + offset >= 0) & (at + offset < len(line))]
            at = at[line[at] == line[at + offset]]
            pairs, n = np.unique(code[at].astype("int64") * len(names) + code[at + offset], return_counts=True)
            if len(n):
                tag, neighbour = (names.take(pa.array(part)) for part in np.divmod(pairs, len(names)))
                yield pa.RecordBatch.from_arrays([tag, pa.array(np.full(len(n), offset, "int32")), neighbour, pa.array(n.astype("int64"))],
                                                 ["tag", "offset", "neighbour", "n"])


def context_rules(lines: DataFrame, words: DataFrame, least: int = 20, times: float = 2.0) -> DataFrame:
    """(rank, old, new, offset, neighbour): retag ``old`` as ``new`` where the token at ``offset`` has the tag ``neighbour``.

    Tokens that can only be one part of speech show which neighbours it has. For
    two tags that some word can both have, a context becomes a rule if it holds
    for a share of the new tag's tokens that is at least ``times`` that of the old
    one's, and for ``least`` of them. The largest ratio ranks first.
    """
    seen = lines.select("tokens.tag", "tokens.tags").mapInArrow(_contexts, "tag string, offset int, neighbour string, n long").where(
        "neighbour is not null").groupBy("tag", "offset", "neighbour").agg(F.sum("n").alias("n"))
    seen = stored(seen, "tag_contexts")
    total = seen.where("offset = 0").select("tag", F.col("n").alias("total"))
    share = seen.where("offset != 0").join(total, "tag").withColumn("share", F.col("n") / F.col("total"))
    both = words.select(F.explode("tags").alias("old"), "tags").select("old", F.explode("tags").alias("new")).where("old != new").distinct()
    both = both.join(total.select(F.col("tag").alias("old"), F.col("total").alias("old_total")), "old")
    new = both.join(share.withColumnRenamed("tag", "new"), "new").where(F.col("n") >= least)
    old = share.select(F.col("tag").alias("old"), "offset", "neighbour", F.col("n").alias("old_n"))
    # Half a token more keeps contexts that the old tag never has comparable.
    ratio = F.col("share") / ((F.coalesce("old_n", F.lit(0)) + 0.5) / F.col("old_total"))
    found = new.join(old, ["old", "offset", "neighbour"], "left").withColumn("ratio", ratio).where(F.col("ratio") >= times)
    return found.select((-F.col("ratio")).alias("rank"), "old", "new", "offset", "neighbour")


def retagged(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """(id, sent, pos, word, tag, first_tag) of ``sentences`` after context rules were applied from left to right.

    Tokens to the left already have their new tags when a rule looks at them. Of
    the rules that fit a token, the one ranked first decides; only tags that the lexicon
    has for the word are given. There are at most a few rules for each pair of tags, whatever the size of the corpus.
    """
    by_tag: dict[str, list[tuple[str, int, str]]] = {}
    for r in sorted(rules.collect()):
        by_tag.setdefault(r.old, []).append((r.new, r.offset, r.neighbour))

    @F.arrow_udf("array<string>")
    def run(tags: pa.Array, allowed: pa.Array) -> pa.Array:
        line, flat = _flat(tags)
        choices = _flat(allowed)[1]
        # Most tokens can only be one part of speech and stay as they are.
        open_ones = np.flatnonzero(pc.greater(pc.list_value_length(choices), 1).to_numpy(zero_copy_only=False))
        new = flat.to_pylist()
        for i, choice in zip(open_ones.tolist(), choices.take(pa.array(open_ones)).to_pylist()):
            new[i] = next((to for to, offset, neighbour in by_tag.get(new[i], ())
                           if to in choice and 0 <= i + offset < len(new) and new[i + offset] == neighbour
                           and line[i + offset] == line[i]), new[i])
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(tags).to_numpy())]).astype("int32")
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(new, pa.string()))

    both = lines.withColumn("new", run("tokens.tag", "tokens.tags")).select(
        "id", "sent", F.explode(F.arrays_zip("tokens", "new")).alias("t"))
    return both.select("id", "sent", "t.tokens.pos", "t.tokens.word", F.col("t.new").alias("tag"), F.col("t.tokens.tag").alias("first_tag"))


class Step(NamedTuple):
    """One part of a pattern: ``least`` to ``most`` tokens in a row that meet a condition; no ``most`` means any number."""

    condition: Column
    least: int = 1
    most: int | None = 1


def sequences(tokens: DataFrame, steps: list[Step]) -> DataFrame:
    """(id, sent, start, end, words, tags) of the runs of tokens inside a sentence that match ``steps`` one after another.

    From the left, the longest run at each place is taken and runs don't overlap.
    Conditions may use any column of ``tokens``; null doesn't meet them. Each token becomes one
    character that says which of the steps it meets, so a regular expression
    finds the runs of a whole sentence. Up to eight steps.
    """
    if not 0 < len(steps) <= 8 or not any(s.least for s in steps):
        raise ValueError("a pattern has one to eight steps, and one of them needs a token")
    met = sum((F.when(s.condition, 1 << k).otherwise(0) for k, s in enumerate(steps)), F.lit(0))
    pattern = "".join("[%s]{%d,%s}" % ("".join(f"\\x{c:02x}" for c in range(256) if c >> k & 1), s.least, "" if s.most is None else s.most)
                      for k, s in enumerate(steps))
    lines = tokens.select("id", "sent", F.struct("pos", F.char(met).alias("met"), "word", "tag").alias("t")).groupBy("id", "sent").agg(
        F.array_sort(F.collect_list("t")).alias("t")).withColumn("line", F.array_join("t.met", ""))
    runs = lines.where(F.col("line").rlike(pattern)).withColumns({
        "gaps": F.split("line", pattern, -1), "hits": F.regexp_extract_all("line", F.lit(pattern), F.lit(0))})
    runs = runs.select("id", "sent", "t", "gaps", "hits", F.posexplode("hits").alias("k", "hit"))
    before = F.length(F.array_join(F.slice("gaps", F.lit(1), F.col("k") + 1), "")) + F.length(F.array_join(F.slice("hits", F.lit(1), F.col("k")), ""))
    run = runs.select("id", "sent", F.slice("t", before + 1, F.length("hit")).alias("t"))
    return run.select("id", "sent", F.element_at("t.pos", 1).alias("start"), F.element_at("t.pos", -1).alias("end"),
                      F.array_join("t.word", " ").alias("words"), F.array_join("t.tag", " ").alias("tags"))
