import pytest

from heliomood.operators.sentiment import DUTCH, ENGLISH, LanguageProfile, assessments, lexicon_load, score_texts

# A small English lexicon made up for these cases: (form, tag, polarity, subjectivity, intensity).
LEXICON = [("good", "JJ", 0.6, 0.6, 1.0), ("bad", "JJ", -0.6, 0.8, 1.0),
           ("very", "RB", 0.2, 0.3, 1.5), ("really", "RB", 0.2, 0.2, 1.25)]

CASES = [
    ("good", 0.6, 0.6), ("the table", 0.0, 0.0), ("very good", 0.9, 0.9),
    ("not good", -0.3, 0.6), ("not a good", -0.3, 0.6), ("not the good", 0.6, 0.6),
    ("not very good", -0.2, 0.4), ("really not good", -0.375, 0.75), ("very not good", -0.05, 0.45),
    ("good!", 0.75, 0.6), ("good!!!", 1.0, 0.6), ("good :)", 0.55, 0.8), ("very :) good", 0.4, 0.45),
    ("good bad", 0.0, 0.7), ("good (!)", 0.3, 0.8), (None, 0.0, 0.0), ("x", 0.0, 0.0),
]


def _lexicon(spark, lang="en", extra=()):
    rows = [(f, p, pol, s, i, lang, None, None, None) for f, p, pol, s, i in list(LEXICON) + list(extra)]
    raw = spark.createDataFrame(rows, "form string, pos string, polarity double, subjectivity double, "
                                      "intensity double, lang string, label string, confidence double, synset string")
    return lexicon_load(raw)


def test_rule_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(CASES)], "id int, text string")
    got = {r.id: r for r in score_texts(df, _lexicon(spark), "text", ENGLISH).collect()}
    for i, (t, p, s) in enumerate(CASES):
        assert got[i].polarity == pytest.approx(p, abs=1e-12), t
        assert got[i].subjectivity == pytest.approx(s, abs=1e-12), t
        assert got[i].positive == (p >= 0.1), t


def test_adjective_modifies_with_dutch_tags(spark):
    # With JJ as a modifier tag, "good bad" is one assessment: bad scaled by good's intensity.
    profile = LanguageProfile("en", ENGLISH.negations, ("JJ", "RB"), ENGLISH.adverb_suffixes)
    df = spark.createDataFrame([(1, "good bad")], "id int, text string")
    r = score_texts(df, _lexicon(spark), "text", profile).collect()[0]
    assert (r.polarity, r.subjectivity) == (pytest.approx(-0.6), pytest.approx(0.8))


def test_idiom_and_senses(spark):
    extra = [("of the", "JJ", 0.4, 0.4, 1.0), ("Good ", "JJ", 0.2, 0.6, 1.0)]
    df = spark.createDataFrame([(1, "top of the bill"), (2, "good")], "id int, text string")
    got = {r.id: r for r in score_texts(df, _lexicon(spark, extra=extra), "text", ENGLISH).collect()}
    assert got[1].polarity == pytest.approx(0.4)
    # "Good " is trimmed and lower-cased into a second sense of good: mean of 0.6 and 0.2.
    assert got[2].polarity == pytest.approx(0.4)


def test_assessments_mean_equals_polarity(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(CASES)], "id int, text string")
    lex = _lexicon(spark)
    a = assessments(df, lex, "id", "text", ENGLISH)
    means = {r["id"]: r["m"] for r in a.groupBy("id").agg({"polarity": "avg"}).withColumnRenamed(
        "avg(polarity)", "m").collect()}
    scores = {r.id: r.polarity for r in score_texts(df, lex, "text", ENGLISH).collect()}
    for i, m in means.items():
        assert m == pytest.approx(scores[i], abs=1e-12)
    labels = {(r.id, r.seq): r.label for r in a.collect()}
    assert labels[(14, 2)] == "irony" and labels[(11, 2)] == "mood" and labels[(3, 1)] == "negated"


def test_dutch_profile_scores_post_table(spark, sf001):
    from heliomood.plans.study import post_sentiment_job
    rows = post_sentiment_job(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/post_archive.parquet").count()
    assert all(-1.0 <= r.polarity <= 1.0 and 0.0 <= r.subjectivity <= 1.0 for r in rows)
    assert any(r.polarity != 0.0 for r in rows)
    assert DUTCH.negations == ("geen", "gene", "ni", "niet", "nooit")
