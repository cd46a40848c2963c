"""Cases at the edges of the operators' definitions."""

import pytest
from heliomood.functions.tokenize import sentence_tokens, tokens
from heliomood.operators import sentiment, stats, vectors


def test_perfect_rank_correlation_has_p_zero(spark):
    df = spark.createDataFrame([(float(i), 2.0 * i) for i in range(9)], "a double, b double")
    r = stats.spearman_pairs(df, {"ab": ("a", "b")}).first()
    assert (r.rho, r.p) == (pytest.approx(1), 0)


def test_one_rater_agrees(spark):
    df = spark.createDataFrame([(1, [1, 0, 0]), (1, [0, 1, 0])], "batch int, votes array<int>")
    assert stats.fleiss_kappa(df, "batch", "votes").first().kappa == 1


def test_equally_similar_documents_rank_by_id(spark):
    words = [(d, f"t{(i * (d + 3)) % 11}", 0.1 * ((i * (d + 3)) % 11 + 1)) for d in range(2, 9) for i in range(11)]
    df = spark.createDataFrame(words + [(1, f"t{i}", 0.1 * (i + 1)) for i in range(11)], "id long, term string, tfidf double")
    got = vectors.cosine_neighbors(df, "id", 7).where("id = 1").orderBy("rank").collect()
    assert [r.neighbor_id for r in got] == list(range(2, 9))


def test_every_full_stop_ends_a_sentence_and_irony_marks_stay_whole():
    assert sentence_tokens("so ... yes") == [(0, "so"), (0, "."), (1, "."), (2, "."), (3, "yes")]
    assert tokens("good (!)… well(!)") == ["good", "(!)", "…", "well", "(!)"]


def test_large_lexicons_score_alike(spark, sf001, monkeypatch):
    lexicon = sentiment.lexicon_load(spark.read.parquet(f"{sf001}/sentiment_lexicon.parquet"))
    posts = spark.read.parquet(f"{sf001}/post_archive.parquet").select("text").distinct()
    small = {r.text: (r.polarity, r.subjectivity) for r in sentiment.score_texts(posts, lexicon).collect()}
    monkeypatch.setattr(sentiment, "MAX_INLINE_LEXICON", 10)
    assert {r.text: (r.polarity, r.subjectivity) for r in sentiment.score_texts(posts, lexicon).collect()} == small
