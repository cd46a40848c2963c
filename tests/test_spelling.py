import random

import pytest

from heliomood.operators import spelling


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("threshold", [0.8, 0.6])
def test_similar_pairs_equal_comparing_all(spark, threshold):
    rnd = random.Random(5)
    names = ["".join(rnd.choice("abé 😀") for _ in range(rnd.randint(0, 14))) for _ in range(350)]
    for n in names[:150]:
        at = rnd.randint(0, len(n))
        names += [n[:at] + "x" + n[at:], n[:at] + n[at + 1:]]
    df = spark.createDataFrame([(n, 1) for n in [*names, None, "a", "a"]], "name string, size int")
    got = {(r.a, r.b): (round(r.similarity, 12), round(r.dice, 12)) for r in spelling.similar_pairs(df, threshold).collect()}
    pairs = lambda s: {s[i:i + 2] for i in range(len(s) - 1)}
    expected, known = {}, sorted(set(names) | {"a"})
    for i, a in enumerate(known):
        for b in known[i + 1:]:
            similarity = 1 - distance(a, b) / max(len(a), len(b), 1)
            if similarity >= threshold:
                both = len(pairs(a)) + len(pairs(b))
                expected[a, b] = (round(similarity, 12), round(2 * len(pairs(a) & pairs(b)) / both if both else 0.0, 12))
    assert got == expected and len(got) > 100


def edited(word):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    letters = sorted(spelling.ALPHABET)
    return ({a + b[1:] for a, b in cuts if b} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
            | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters})


def test_corrections_equal_trying_all_edits(spark, monkeypatch):
    monkeypatch.setattr(spelling, "ALPHABET", frozenset("abc"))
    rnd = random.Random(6)
    known = {"".join(rnd.choice("abcé") for _ in range(rnd.randint(1, 7))): rnd.randint(0, 5) for _ in range(60)}
    words = {"".join(rnd.choice("abcé") for _ in range(rnd.randint(1, 8))) for _ in range(120)} | {"abcabcabcabcabc"}
    for w in words:
        once = edited(w)
        twice = {x for o in once for x in edited(o)}
        for k in known:
            assert spelling.one_edit(w, k) == (k in once and k != w), (w, k)
            if k not in once and k != w:
                assert spelling.two_edits(w, k) == (k in twice), (w, k)


def test_corrections(spark):
    known = spark.createDataFrame([("hello", 6), ("help", 3), ("held", 1), ("yellow", 0), ("a", 5)], "word string, count long")
    words = spark.createDataFrame([(w,) for w in ["hello", "hel", "helo", "z", "qqqqqq", "ehllp", "yelow", "x" * 3000, None, "hel"]], "word string")
    got = {}
    for r in spelling.corrections(words, known).collect():
        got.setdefault(r.word, {})[r.rank] = (r.suggestion, r.confidence)
    assert got == {
        "hello": {1: ("hello", 1.0)}, "hel": {1: ("help", 0.75), 2: ("held", 0.25)},
        "helo": {1: ("hello", 0.6), 2: ("help", 0.3), 3: ("held", 0.1)}, "z": {1: ("z", 1.0)}, "qqqqqq": {1: ("qqqqqq", 1.0)},
        "ehllp": {1: ("hello", 2 / 3), 2: ("help", 1 / 3)}, "yelow": {1: ("yellow", 1.0)}, "x" * 3000: {1: ("x" * 3000, 1.0)}}
