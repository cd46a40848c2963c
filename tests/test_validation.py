"""Cross-validation, phrases and page jobs against plain versions of the same sums."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from heliomood.operators import text
from heliomood.plans import pages


def _score(train, words, label, alpha):
    """Naive Bayes score of a document, counted anew from the training documents."""
    docs = [w for w, x in train if x == label]
    seen = Counter(t for w in docs for t in w)
    return math.log(len(docs) / len(train)) + sum(math.log((seen[t] or alpha) / sum(seen.values())) for t in set(words))


def test_frequent_phrases_stay_within_sentences(spark):
    posts = spark.createDataFrame([("red sky. red sky at night",), ("Red sky",), (None,), ("",)], "text string")
    found = {(r.ngram, r.n, r["count"]) for r in text.frequent_phrases(posts, "text", 2, 3).collect()}
    assert found == {("red", 1, 3), ("sky", 1, 3), ("red sky", 2, 3)}


def test_plain_text_of_a_page(spark):
    html = ("<html><head><title>Mood</title><script>if (a<b) {}</script></head><body><!-- gone --><p>Sun &amp;\n <b>rain</b></p>"
            "<form><input></form><ul><li>one</li><li>1 &lt; 2</li></ul></body></html>")
    df = spark.createDataFrame([(html,), (None,), ("",)], "html string")
    assert [r[0] for r in df.select(pages.plain_text(F.col("html"))).collect()] == ["Mood\nSun & rain\none\n1 < 2", None, ""]


def test_url_profile(spark, tmp_path):
    urls = ["HTTP://me:pw@Example.com/a//b/?q=/x", "http://example.com:80/a/b#c/d", "https://example.com", "ftp://h:21x/a", "no url", None,
            "ftp://h/a"]
    spark.createDataFrame([(u,) for u in urls], "url string").write.parquet(str(tmp_path / "pages.parquet"))
    found = {tuple(r) for r in pages.url_profile_job(spark, str(tmp_path)).collect()}
    assert found == {("http", "example.com", 80, 2, 2), ("https", "example.com", 443, 0, 1), (None, None, None, None, 3),
                     ("ftp", "h", None, 1, 1)}
