import random

from heliomood.llm import decontaminate as dc


def test_changed_passages_are_found_and_clean_texts_left_alone(spark):
    rnd = random.Random(9)
    words = [f"w{i}" for i in range(400)] + ["the", "of"] * 40
    text = lambda n: [rnd.choice(words) for _ in range(n)]
    items = {i: text(rnd.randint(15, 60)) for i in range(40)}
    rows, want = [], set()
    for doc in range(200):
        body = text(rnd.choice([0, 30, 800]))
        if doc % 2:
            item = doc % 40
            passage = list(items[item])
            for k in rnd.sample(range(len(passage)), len(passage) // 7):
                passage[k] = "changed"
            if doc % 4 == 1:
                passage.insert(len(passage) // 2, "added")
            at = rnd.randint(0, len(body))
            body[at:at] = passage
            want.add((doc, item))
        rows.append((doc, rnd.choice([" ", ", ", "\n- "]).join(body).title(), 0))
    rows += [(900, None, 0), (901, "", 0), (902, "the of " * 3000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, seed int")
    bench = spark.createDataFrame([*((i, " ".join(w), 1) for i, w in items.items()), (77, None, 1), (78, "w1 w2", 1),
                                   (0, " ".join(items[0]), 1)], "item_id long, text string, words int")
    got = {(r.doc_id, r.item_id): r.overlap for r in dc.benchmark_overlaps(docs, bench).collect()}
    assert len(want - got.keys()) <= 2 and not got.keys() - want
    assert all(0.6 <= v <= 1 for v in got.values())


def test_parts_give_the_same_result(spark, monkeypatch):
    texts = [" ".join(f"w{i}x{j}" for j in range(20)) for i in range(12)]
    bench = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = spark.createDataFrame([(i, "intro " + t + " end") for i, t in enumerate(texts)], "doc_id long, text string")
    monkeypatch.setattr(dc, "SEEDS_AT_A_TIME", 100)
    assert {tuple(r) for r in dc.benchmark_overlaps(docs, bench).collect()} == {(i, i, 1.0) for i in range(12)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h i j")], "doc_id long, text string")
    bench = docs.withColumnRenamed("doc_id", "item_id")
    assert dc.benchmark_overlaps(docs, bench.limit(0)).count() == 0
    assert dc.benchmark_overlaps(docs.limit(0), bench).count() == 0


def _overlaps(spark, pairs):
    docs = spark.createDataFrame([(i, " ".join(d)) for i, (d, _) in enumerate(pairs)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, (_, t) in enumerate(pairs)], "item_id long, text string")
    return {r.doc_id: r.overlap for r in dc.benchmark_overlaps(docs, bench).collect() if r.doc_id == r.item_id}


def test_added_words_do_not_hide_an_item(spark):
    pairs = []
    for n, (size, added) in enumerate([(59, 5), (600, 6), (15, 1)]):
        item = [f"i{n}x{k}" for k in range(size)]
        copy = list(item)
        for k in range(added, 0, -1):
            copy.insert(k * size // (added + 1), "added")
        pairs.append((["before"] * 9 + copy + ["after"] * 9, item))
    got = _overlaps(spark, pairs)
    assert got.keys() == {0, 1, 2} and min(got.values()) > 0.9


def test_long_parts_of_long_items_are_found(spark):
    items = [[f"i{n}x{k}" for k in range(size)] for n, size in enumerate([59, 1000, 1000])]
    parts = [items[0][10:45], items[1][300:800], items[2][300:320]]
    got = _overlaps(spark, [(["before"] * 9 + p + ["after"] * 9, t) for p, t in zip(parts, items)])
    assert got == {0: 35 / 59, 1: 0.5}
