import random

from heliomood.llm import quality


def test_held_out_texts_are_told_apart(spark):
    rnd = random.Random(4)
    # Made-up good text, and bad text of three kinds: marked words, shouting and repetition.
    words = ["".join(rnd.choice("aeioubcdfglmnprst") for _ in range(rnd.randint(2, 9))) for _ in range(700)]
    text = lambda: " ".join(rnd.choice(words) for _ in range(rnd.randint(30, 900)))
    kinds = [lambda t: t.replace(" ", "%%% "), lambda t: t.upper().replace(" ", "!! "), lambda t: (t.split()[0] + " ") * 200]
    rows = [(i, text(), 1) for i in range(900)] + [(1000 + i, kinds[i % 3](text()), 0) for i in range(450)]
    docs = spark.createDataFrame(rows, "id long, text string, label int")
    odd = spark.createDataFrame([(5000, None, 1), (5001, "  ", 0), (5002, "good", None)], docs.schema)
    model = quality.fit(docs.unionByName(odd).where("id % 5 != 0").drop("label"), docs.unionByName(odd))
    got = quality.scored(docs.withColumn("score_text", docs.text), model).collect()
    assert all(0 <= r.score <= 1 for r in got)
    assert sum((r.score >= 0.5) == r.label for r in got if r.id % 5 == 0) >= 265
    assert sum((r.score >= 0.5) == r.label for r in got if r.id % 5) >= 1060
    assert len({r.score for r in quality.scored(odd.where("id < 5001"), model).collect()}) == 1


def test_one_class_or_no_labels(spark):
    docs = spark.createDataFrame([(i, f"text {i}", 1) for i in range(9)], "id long, text string, label int")
    assert quality.scored(docs, quality.fit(docs, docs)).where("score > 0.9").count() == 9
    assert quality.scored(docs, quality.fit(docs, docs.limit(0))).where("score = 0.5").count() == 9
    assert quality.scored(docs.limit(0), quality.fit(docs, docs)).count() == 0


def test_blank_texts_score_as_the_labelled_blank_ones(spark):
    rows = [(i, f"some good text {i}", 1) for i in range(20)] + [(100 + i, f"$$$ bad {i}", 0) for i in range(20)]
    blank = [(200 + i, ["", None, "  "][i % 3], int(i == 0)) for i in range(9)]
    docs = spark.createDataFrame(rows + blank, "id long, text string, label int")
    score = lambda fitted: {round(r.score, 6) for r in quality.scored(docs.where("id >= 200"), quality.fit(fitted, fitted)).collect()}
    assert score(docs) == {0.15}
    assert score(docs.where("id < 200 and id != 119")) == {round(20.5 / 40, 6)}
