"""Jobs over the post archive: tokens, phrases, mentions, authors and tests on post sentiment.

Each ``*_job`` takes ``(spark, tables_dir)`` and reads `post_archive` (and,
for sentiment, `sentiment_lexicon`) from ``tables_dir``.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliomood.functions import pvalues as pv
from heliomood.functions.dates import post_time
from heliomood.operators import spelling, tables, tagging
from heliomood.operators import stats as st
from heliomood.operators import text as tx
from heliomood.operators.ordered import global_row_number
from heliomood.operators.sentiment import DUTCH, assessments, lexicon_load, score_texts
from heliomood.plans.study import AMSTERDAM, _hourly
from heliomood.session import read_table, scratch_path, stored
from heliomood.sources.posts import flatten_posts


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "post_archive")


def _lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lexicon_load(read_table(spark, tables_dir, "sentiment_lexicon"))


def distinct_post_texts(posts: DataFrame) -> DataFrame:
    """(id, text): one text per post id, the smallest by code point when an id has several."""
    return posts.where(F.col("text").isNotNull()).groupBy(F.col("id_str").alias("id")).agg(
        F.min("text").alias("text"))


def token_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token of every post: (id, sent, pos, word)."""
    return tx.token_table(distinct_post_texts(_posts(spark, tables_dir)), "id", "text")


def sentiment_assessments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scored phrase of every post with polarity, subjectivity and kind."""
    texts = distinct_post_texts(_posts(spark, tables_dir))
    return assessments(texts, _lexicon(spark, tables_dir), "id", "text", DUTCH)


def word_ngrams_job(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Corpus counts of word n-grams that stay within sentences."""
    return tx.word_ngram_counts(_posts(spark, tables_dir).select("text"), "text", n)


def cooccurrence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each word with the word right before it."""
    return tx.previous_word_pairs(_posts(spark, tables_dir).select("text"), "text")


def mention_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags, mentions, reposted authors, links and e-mail addresses with corpus counts."""
    return tx.mention_counts(_posts(spark, tables_dir), "id_str", "text")


def frequency_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags by descending use with their share of all hashtag uses."""
    tags = tx.mention_counts(_posts(spark, tables_dir), "id_str", "text").where(F.col("kind") == "hashtag")
    tags = tags.select(F.col("value").alias("hashtag"), F.col("occurrences").alias("count"))
    total = tags.agg(F.sum("count").alias("_total")).withColumn("_k", F.lit(0))
    tags = tags.withColumn("_k", F.lit(0)).join(F.broadcast(total), "_k")
    ranked = global_row_number(tags, [F.col("count").desc(), F.col("hashtag").asc()])
    return ranked.select("rank", "hashtag", "count", (F.col("count") / F.col("_total")).alias("share"))


def _scored_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = _posts(spark, tables_dir).where(F.col("text").isNotNull())
    return score_texts(posts, _lexicon(spark, tables_dir), "text", DUTCH)


def histogram_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """k equal-width bins of post polarity (width (max - min + 1e-6) / k), empty bins kept."""
    vals = _scored_rows(spark, tables_dir).select("polarity")
    return st.histogram(vals, "polarity", k)


def quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-number summary of hourly sentiment and hourly post counts."""
    h = _hourly(spark, tables_dir)
    long = h.select(F.explode(F.array(
        F.struct(F.lit("sentiment").alias("measure"), F.col("sentiment").cast("double").alias("x")),
        F.struct(F.lit("num_tweets").alias("measure"), F.col("num_tweets").cast("double").alias("x")),
    )).alias("r")).select("r.*")
    return long.groupBy("measure").agg(*st.five_number_summary(long, "x"))


def moments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Central moments, skewness and excess kurtosis of hourly sentiment."""
    return st.central_moments(_hourly(spark, tables_dir), "sentiment")


def author_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: rows, distinct posts, first and last time, polarity mean and deviation, shares."""
    p = _posts(spark, tables_dir).where(F.col("user").isNotNull())
    p = p.select(F.col("user.id").alias("user_id"), "id_str", post_time().alias("time"), "text", "retweet_count")
    s = score_texts(p, _lexicon(spark, tables_dir), "text", DUTCH)
    pol = F.when(F.col("text").isNotNull(), F.col("polarity"))
    return s.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id_str").alias("posts"),
        F.min("time").alias("first"), F.max("time").alias("last"),
        F.avg(pol).alias("mean_polarity"), F.stddev_samp(pol).alias("sd_polarity"),
        F.sum("retweet_count").cast("long").alias("shares"))


def author_first_last_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: earliest and latest post text and the languages used."""
    p = _posts(spark, tables_dir).where(F.col("user").isNotNull()).withColumn("time", post_time()) \
        .where(F.col("time").isNotNull())
    key = F.struct("time", "id_str", "text")
    langs = F.array_join(F.array_sort(F.collect_set(F.lower("metadata.iso_language_code"))), ",")
    return p.groupBy(F.col("user.id").alias("user_id")).agg(
        F.min_by("text", key).alias("first_text"), F.max_by("text", key).alias("last_text"),
        langs.alias("languages"))


def _language_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _scored_rows(spark, tables_dir)
    return s.select(F.coalesce(F.lower("metadata.iso_language_code"), F.lit("none")).alias("language"),
                    "positive")


def chi_squared_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-squared test of independence of language code and positive sentiment."""
    r = st.contingency_tests(_language_positive(spark, tables_dir), "language", "positive")
    return r.select("chi2", "df", F.col("p_chi2").alias("p"))


def g_test_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """G (log-likelihood ratio) test of independence of language code and positive sentiment."""
    r = st.contingency_tests(_language_positive(spark, tables_dir), "language", "positive")
    return r.select("g", "df", F.col("p_g").alias("p"))


def fisher_exact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hashtag, Fisher's exact test of hashtag presence against positive sentiment."""
    texts = distinct_post_texts(_posts(spark, tables_dir))
    scored = score_texts(texts, _lexicon(spark, tables_dir), "text", DUTCH).select("id", "text", "positive")
    tags = tx.mentions(scored, "id", "text").where(F.col("kind") == "hashtag") \
        .select("id", F.col("value").alias("hashtag")).distinct()
    per_tag = tags.join(scored.select("id", "positive"), "id").groupBy("hashtag").agg(
        F.count_if("positive").alias("a"), F.count_if(~F.col("positive")).alias("b"))
    totals = scored.agg(F.count_if("positive").alias("_pos"), F.count_if(~F.col("positive")).alias("_neg")) \
        .withColumn("_k", F.lit(0))
    j = per_tag.withColumn("_k", F.lit(0)).join(F.broadcast(totals), "_k")
    j = j.select("hashtag", "a", "b", (F.col("_pos") - F.col("a")).alias("c"), (F.col("_neg") - F.col("b")).alias("d"))
    return j.withColumn("p", pv.fisher_p_col("a", "b", "c", "d"))


def ks_two_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-sample KS test of evening (17-22 h Amsterdam) hourly sentiment against the other hours."""
    h = _hourly(spark, tables_dir)
    evening = F.hour(F.from_utc_timestamp("time", AMSTERDAM)).between(17, 22)
    r = st.ks_two_sample(h.withColumn("_evening", evening), "sentiment", "_evening", True)
    return r.select(F.col("n1").cast("long").alias("n1"), F.col("n2").cast("long").alias("n2"), "d", "p")


def location_spread_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: mean, harmonic mean, variances and deviation of radiation readings."""
    from heliomood.sources import stations
    readings, _ = stations.station_readings(read_table(spark, tables_dir, "station_lines"))
    return st.location_spread(readings, "radiation", ["station"])


def fleiss_kappa_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement among annotators per batch of rating tasks."""
    return st.fleiss_kappa(read_table(spark, tables_dir, "rating_tasks"), "batch", "votes")


def tag_lexicon_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (lang, word): the tag with the largest summed frequency, the total frequency and the tag count."""
    t = read_table(spark, tables_dir, "word_tags").select(
        "lang", F.trim("word").alias("word"), "tag", F.coalesce("freq", F.lit(0)).alias("freq"))
    per_tag = t.groupBy("lang", "word", "tag").agg(F.sum("freq").alias("_f"))
    return per_tag.groupBy("lang", "word").agg(
        F.min_by("tag", F.struct(F.negative(F.col("_f")), F.col("tag"))).alias("tag"),
        F.sum("_f").cast("long").alias("freq"), F.count_distinct("tag").alias("tags"))


def language_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's language: the word list covering the largest share of its distinct words."""
    texts = distinct_post_texts(_posts(spark, tables_dir))
    toks = tx.token_table(texts, "id", "text").select("id", F.lower("word").alias("word")).where(
        F.col("word").rlike(r"\p{L}") & ~F.col("word").rlike(r"^[#@]") & ~F.col("word").rlike(r"^https?://"))
    words = toks.distinct()
    sizes = words.groupBy("id").agg(F.count(F.lit(1)).alias("_w"))
    lists = read_table(spark, tables_dir, "word_tags").select("lang", F.lower(F.trim("word")).alias("word")).distinct()
    hits = words.join(lists, "word").groupBy("id", "lang").agg(F.count(F.lit(1)).alias("_h"))
    share = hits.join(sizes, "id").withColumn("share", F.col("_h") / F.col("_w"))
    w = Window.partitionBy("id").orderBy(F.col("share").desc(), (F.col("lang") == "en").desc(), F.col("lang").asc())
    best = share.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    return texts.select("id").join(best, "id", "left").select(
        "id", F.col("lang").alias("language"), F.coalesce("share", F.lit(0.0)).alias("share"))


def multiclass_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-language and macro precision, recall and F1 of guessed post languages against the codes."""
    p = _posts(spark, tables_dir).where(F.col("text").isNotNull() & F.col("metadata.iso_language_code").isNotNull())
    truth = p.groupBy(F.col("id_str").alias("id")).agg(F.min(F.lower("metadata.iso_language_code")).alias("truth"))
    guess = language_id_job(spark, tables_dir).select("id", F.coalesce("language", F.lit("und")).alias("pred"))
    pairs = truth.join(guess, "id")
    cells = pairs.groupBy("truth", "pred").agg(F.count(F.lit(1)).alias("_c"))
    tp = cells.where(F.col("truth") == F.col("pred")).select(F.col("truth").alias("class"), F.col("_c").alias("tp"))
    pred_n = cells.groupBy(F.col("pred").alias("class")).agg(F.sum("_c").alias("_p"))
    true_n = cells.groupBy(F.col("truth").alias("class")).agg(F.sum("_c").alias("_a"))
    n = cells.agg(F.sum("_c").alias("_n"))
    c = pred_n.join(true_n, "class", "full").join(tp, "class", "left").na.fill(0, ["_p", "_a", "tp"])
    c = c.withColumn("_k", F.lit(0)).join(F.broadcast(n.withColumn("_k", F.lit(0))), "_k")

    def ratio(a, b):
        return F.coalesce(F.try_divide(a, b), F.lit(0.0)).cast("double")

    fp, fn = F.col("_p") - F.col("tp"), F.col("_a") - F.col("tp")
    per = c.select("class", F.col("tp").cast("long").alias("tp"), fp.cast("long").alias("fp"),
                   fn.cast("long").alias("fn"), (F.col("_n") - F.col("tp") - fp - fn).cast("long").alias("tn"),
                   ratio(F.col("tp"), F.col("_p")).alias("precision"), ratio(F.col("tp"), F.col("_a")).alias("recall"))
    per = per.withColumn("f1", ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    macro = per.agg(F.lit("*").alias("class"), F.sum("tp").alias("tp"), F.sum("fp").alias("fp"),
                    F.sum("fn").alias("fn"), F.sum("tn").alias("tn"), F.avg("precision").alias("precision"),
                    F.avg("recall").alias("recall"))
    macro = macro.withColumn("f1", ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    return per.unionByName(macro)


POST_COLUMNS = ["id", "author", "time", "language", "shares", "text"]


def posts_upsert_job(spark: SparkSession, tables_dir: str, table: DataFrame | None = None) -> DataFrame:
    """The post table after the archive was merged into it: of a redelivered post the latest version stays."""
    landed = flatten_posts(_posts(spark, tables_dir), "source_file").select(*POST_COLUMNS, "source_file")
    return stored(tables.merged(table, landed, "id", ["source_file", "shares"]), "post_table")


def posts_table_append_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts that pass the table's checks, with defaults for language and shares; the others go to a violations table."""
    landed = flatten_posts(_posts(spark, tables_dir), "source_file").select(*POST_COLUMNS, "source_file")
    rows = stored(tables.checked(landed, "id", ["time"], ["source_file", "shares"]), "checked_posts")
    rows.where("reason is not null").write.parquet(scratch_path(spark, "post_violations"))
    accepted = rows.where("reason is null").select(*POST_COLUMNS).fillna({"language": "und", "shares": 0})
    return stored(accepted, "post_table")


def phrase_mining_job(spark: SparkSession, tables_dir: str, threshold: int = 5, max_len: int = 4) -> DataFrame:
    """Words and phrases of up to ``max_len`` words that posts use at least ``threshold`` times."""
    return tx.frequent_phrases(_posts(spark, tables_dir).select("text"), "text", threshold, max_len)


def frequent_itemsets_job(spark: SparkSession, tables_dir: str, support: float = 0.005) -> DataFrame:
    """Sets of hashtags that at least a share ``support`` of all posts use together."""
    tags = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(tx.HASHTAG), 1), F.lower))
    sets = stored(distinct_post_texts(_posts(spark, tables_dir)).select(tags.alias("items")), "hashtag_sets")
    total = sets.count()
    # The search rounds its bound up, so it gets a slightly lower one and the exact bound follows.
    found = FPGrowth(itemsCol="items", minSupport=support * (1 - 1e-9)).fit(sets).freqItemsets
    share = F.col("freq") / F.lit(max(total, 1))
    return found.where(share >= support).select(F.array_sort("items").alias("items"), F.size("items").alias("size"),
                                                share.alias("support"))


def mention_graph_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors and the accounts they mention, by number of posts, with each author's first three marked."""
    posts = _posts(spark, tables_dir).where("text is not null and user is not null").groupBy("id_str").agg(
        F.min(F.struct("text", F.lower("user.screen_name").alias("source"))).alias("p"))
    names = F.array_distinct(F.transform(F.regexp_extract_all("p.text", F.lit(tx.MENTION), 1), F.lower))
    edges = posts.select("p.source", F.explode(names).alias("target")).where("source != target")
    counted = edges.groupBy("source", "target").agg(F.count(F.lit(1)).alias("posts"))
    rank = F.row_number().over(Window.partitionBy("source").orderBy(F.col("posts").desc(), "target"))
    return counted.withColumn("rank", rank.cast("int")).withColumn("top3", F.col("rank") <= 3)


def entity_mentions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons, places and organisations of the gazetteer that posts name."""
    return tx.entity_mentions(distinct_post_texts(_posts(spark, tables_dir)), read_table(spark, tables_dir, "gazetteer"), "id", "text")


def spelling_correction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrected spellings of all words of posts, from the frequencies of known words."""
    tokens = tx.token_table(distinct_post_texts(_posts(spark, tables_dir)), "id", "text")
    words = tokens.where(F.col("word").rlike(r"^\p{L}+$")).select(F.lower("word").alias("word")).distinct()
    known = read_table(spark, tables_dir, "word_tags").groupBy(F.lower("word").alias("word")).agg(
        F.sum(F.coalesce("freq", F.lit(0))).alias("count"))
    return spelling.corrections(stored(words, "post_words"), stored(known, "known_words"))


def pos_tag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The part of speech of every post token, from the tag lexicon or the token's form."""
    return tagging.tagged(token_table_job(spark, tables_dir), read_table(spark, tables_dir, "word_tags")).drop("tags")


def context_retag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tags of post tokens after words with several parts of speech were settled by their neighbours."""
    lexicon = read_table(spark, tables_dir, "word_tags")
    lines = stored(tagging.sentences(tagging.tagged(token_table_job(spark, tables_dir), lexicon)), "tagged_sentences")
    return tagging.retagged(lines, tagging.context_rules(lines, tagging.word_tags(lexicon)))


def sequence_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Described things in posts: adjectives with their adverbs, followed by nouns or names."""
    tag = F.col("tag")
    return tagging.sequences(context_retag_job(spark, tables_dir), [
        tagging.Step(tag == "RB", 0, None), tagging.Step(tag == "JJ", 1, None), tagging.Step(tag.startswith("NN"), 1, None)])
