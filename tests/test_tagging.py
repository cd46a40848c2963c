import itertools
import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from heliomood.operators import tagging
from heliomood.operators.tagging import Step


def test_tags_of_known_and_unknown_words(spark):
    lexicon = spark.createDataFrame(
        [("Walk ", "VB", 9), ("walk", "NN", 5), ("walk", "NN", 3), ("the", "DT", None), ("big", None, 3), (None, "NN", 1)]
        + [(f"{c}{c}ly", "RB", 1) for c in "abcde"], "word string, tag string, freq long")
    words = ["walk", "The", "zzly", "qqq", "Paris", "@me", "#tag", "3,5", "!", "http://x.y", "big", "", None]
    tokens = spark.createDataFrame([(1, 0, i, w) for i, w in enumerate(words)], "id long, sent int, pos int, word string")
    got = {r.pos: r for r in tagging.tagged(tokens, lexicon).collect()}
    assert [got[i].tag for i in range(13)] == ["VB", "DT", "RB", "NN", "NNP", "NNP", "NNP", "CD", ".", "NNP", "NN", ".", "NN"]
    assert got[0].tags == ["VB", "NN"] and got[3].tags == []


def lines_of(spark, rows):
    return tagging.sentences(spark.createDataFrame(
        [(i, 0, p, f"w{p}", tags[0], tags) for i, row in enumerate(rows) for p, tags in enumerate(row)],
        "id long, sent int, pos int, word string, tag string, tags array<string>"))


def test_each_correction_counts_for_the_next_token(spark):
    lines = lines_of(spark, [[["DT"], ["VB", "NN"], ["VB", "NN"], ["VB", "JJ"]], [["VB", "NN"]]])
    rules = spark.createDataFrame([(1.0, "VB", "NN", -1, "DT"), (3.0, "VB", "XX", -1, "NN"), (2.0, "VB", "NN", -1, "NN"),
                                   (4.0, "VB", "JJ", -3, "DT"), (5.0, "VB", "NN", 1, "NN")],
                                  "rank double, old string, new string, offset int, neighbour string")
    got = tagging.retagged(lines, rules).orderBy("id", "pos").collect()
    assert [r.tag for r in got] == ["DT", "NN", "NN", "JJ", "VB"]
    assert [r.first_tag for r in got] == ["DT", "VB", "VB", "VB", "VB"]


def test_rules_are_learned_from_unambiguous_words(spark):
    lines = lines_of(spark, [[["DT"], ["NN"]], [["PRP"], ["VB"]]] * 30 + [[["DT"], ["VB", "NN"]], [["PRP"], ["VB", "NN"]]])
    words = spark.createDataFrame([("x", ["VB", "NN"]), ("y", ["DT"])], "key string, tags array<string>")
    rules = tagging.context_rules(lines, words)
    assert {tuple(r)[1:] for r in rules.collect()} == {("VB", "NN", -1, "DT"), ("NN", "VB", -1, "PRP")}
    assert {(r.id, r.tag) for r in tagging.retagged(lines, rules).where("id >= 60 and pos = 1").collect()} == {(60, "NN"), (61, "VB")}


def test_contexts_are_summed_before_they_leave_a_task():
    rnd = random.Random(3)
    lines = [[rnd.choices([["A"], ["B"], ["A", "B"], []], k=1)[0] for _ in range(rnd.randrange(9))] for _ in range(300)]
    first = [[(tags or ["C"])[0] for tags in line] for line in lines]
    expected = Counter((first[k][i], j - i, first[k][j]) for k, line in enumerate(lines) for i, tags in enumerate(line) if len(tags) == 1
                       for j in range(max(0, i - tagging.REACH), min(len(line), i + tagging.REACH + 1)))
    batch = pa.RecordBatch.from_pydict({"tag": pa.array(first, pa.list_(pa.string())), "tags": pa.array(lines, pa.list_(pa.list_(pa.string())))})
    got = [tuple(r.values()) for part in tagging._contexts(iter([batch])) for r in part.to_pylist()]
    assert len(got) == len(expected) and {r[:3]: r[3] for r in got} == expected


def longest(word, steps):
    """End of the longest match at the start of ``word``, by trying every count of every step."""
    ends = {0}
    for letters, least, most in steps:
        ends = {e + n for e in ends for n in range(least, min(len(word) - e, len(word) if most is None else most) + 1)
                if all(c in letters for c in word[e:e + n])}
    return max(ends, default=0)


def test_sequences_equal_a_search_of_all_runs(spark):
    rnd = random.Random(5)
    texts = ["".join(rnd.choices("abcd", k=rnd.randrange(1, 14))) for _ in range(150)]
    tokens = spark.createDataFrame([(i, 0, p, c, c.upper()) for i, t in enumerate(texts) for p, c in enumerate(t)]
                                   + [(999, 0, 0, None, None)], "id long, sent int, pos int, word string, tag string").cache()
    patterns = [[("ab", 0, 1), ("b", 1, 1), ("bc", 0, None)], [("a", 1, None), ("abc", 2, 3), ("d", 0, 1)],
                [("abcd", 0, 2), ("a", 0, 1), ("ab", 1, 2), ("bd", 0, 1), ("cd", 0, None)], [("d", 1, 1)]]
    for steps in patterns:
        expected = set()
        for i, t in enumerate(texts):
            at = 0
            while at < len(t):
                n = longest(t[at:], steps)
                if n:
                    expected.add((i, at, at + n - 1, " ".join(t[at:at + n])))
                at += n or 1
        got = tagging.sequences(tokens, [Step(F.col("word").isin(*s), a, b) for s, a, b in steps])
        assert {(r.id, r.start, r.end, r.words) for r in got.collect()} == expected
