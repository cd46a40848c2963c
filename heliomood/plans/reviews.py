"""Jobs over the labelled review corpus: bag of words, tf-idf, similarity and classifiers.

Each ``*_job`` takes ``(spark, tables_dir)`` and reads `labelled_reviews`
(review_id, score, review, lang). Training reviews have a score and a review
that is not blank after trimming.
"""

from __future__ import annotations

from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliomood.operators import latent, learn
from heliomood.operators import text as tx
from heliomood.operators import vectors as vec
from heliomood.operators.ordered import global_row_number
from heliomood.session import read_table, scratch_path, stored
from heliomood.sources.typed_csv import read_typed_csv, write_typed_csv

ID = "review_id"


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labelled_reviews")


def training_labels(reviews: DataFrame) -> DataFrame:
    """(review_id, label) of reviews with a score and a non-blank review."""
    ok = F.col("score").isNotNull() & F.col("review").isNotNull() & (F.length(F.trim("review")) > 0)
    return reviews.where(ok).select(ID, F.col("score").alias("label"))


def corpus(spark: SparkSession, tables_dir: str):
    """(reviews, counts, idf, weights) of the review corpus."""
    r = _reviews(spark, tables_dir)
    counts = vec.term_counts(r, ID, "review")
    n = r.where(F.col("review").isNotNull()).agg(F.count(F.lit(1)).alias("n"))
    idf = vec.document_frequency(counts, n, ID)
    weights = vec.term_weights(counts, idf, ID)
    return r, counts, idf, weights


def term_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased letter-and-digit word counts of every review."""
    return vec.term_counts(_reviews(spark, tables_dir), ID, "review")


def document_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of reviews containing each term and its unsmoothed idf."""
    return corpus(spark, tables_dir)[2]


def term_weights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tf and tf-idf of every term in every review."""
    return corpus(spark, tables_dir)[3]


def document_keywords_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k highest-weighted terms per review with their share of its tf-idf weight."""
    w = corpus(spark, tables_dir)[3]
    tot = w.groupBy(ID).agg(F.sum("tfidf").alias("_s"))
    s = w.join(tot, ID).select(ID, "term", (F.col("tfidf") / F.col("_s")).alias("share"))
    top = vec.top_k_per_group(s, ID, [F.col("share").desc(), F.col("term").asc()], k)
    return top.select(ID, "rank", "term", "share")


def inverted_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every term the ascending list of reviews containing it, with corpus density."""
    r, counts, _, _ = corpus(spark, tables_dir)
    idx = counts.groupBy("term").agg(F.array_sort(F.collect_list(ID)).alias("reviews"),
                                      F.count(F.lit(1)).alias("docs"))
    stats = counts.agg(F.count(F.lit(1)).alias("_rows"), F.count_distinct("term").alias("_terms"))
    n = r.where(F.col("review").isNotNull()).agg(F.count(F.lit(1)).alias("_n"))
    dens = stats.withColumn("_k", F.lit(0)).join(n.withColumn("_k", F.lit(0)), "_k").select(
        (F.col("_rows") / (F.col("_n") * F.col("_terms"))).alias("density"))
    return idx.withColumn("_k", F.lit(0)).join(F.broadcast(dens.withColumn("_k", F.lit(0))), "_k").select(
        "term", "reviews", "docs", "density")


def vector_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per review: distinct terms, L2 norm of tf-idf and normalised entropy of term frequencies."""
    _, counts, _, weights = corpus(spark, tables_dir)
    tot = counts.groupBy(ID).agg(F.sum("count").alias("_t"), F.count(F.lit(1)).alias("terms"))
    p = F.col("count") / F.col("_t")
    ent = counts.join(tot, ID).groupBy(ID, "terms").agg(
        (-F.sum(p * F.log(p)) / F.log(F.greatest(F.first("terms"), F.lit(2)).cast("double"))).alias("entropy"))
    l2 = weights.groupBy(ID).agg(F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("l2_norm"))
    return ent.join(l2, ID, "left").select(ID, F.col("terms").cast("long").alias("terms"),
                                           F.coalesce("l2_norm", F.lit(0.0)).alias("l2_norm"), "entropy")


def nearest_neighbors_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most cosine-similar other reviews of each review."""
    return vec.cosine_neighbors(corpus(spark, tables_dir)[3], ID, k)


def kmeans_reviews_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Every review's cluster by cosine distance of tf-idf vectors."""
    reviews, _, _, weights = corpus(spark, tables_dir)
    return latent.kmeans(weights, reviews, ID, k)


def lsa_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Latent semantic coordinates of every review."""
    reviews, _, _, weights = corpus(spark, tables_dir)
    return latent.latent_coordinates(stored(weights, "review_weights"), reviews, ID, k)


# Query of the search job: three frequent words of the corpus' language.
SEARCH_WORDS = ["fouvlak", "krulk", "soegroek"]


def vector_search_job(spark: SparkSession, tables_dir: str, words: list[str] | None = None,
                      k: int = 10) -> DataFrame:
    """The k reviews most similar to the idf-weighted query words."""
    _, _, idf, weights = corpus(spark, tables_dir)
    return vec.search(weights, idf, words or SEARCH_WORDS, ID, k)


def char_ngrams_job(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Case-sensitive character n-gram counts over the reviews."""
    return tx.char_ngram_counts(_reviews(spark, tables_dir), "review", n)


def class_baseline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class counts and shares, majority and minority class, weighted random baseline accuracy."""
    d = learn.class_distribution(training_labels(_reviews(spark, tables_dir)))
    return d.select(F.col("label").cast("int").alias("score_class"), F.col("n").alias("reviews"), "share",
                    "baseline", "majority", "minority")


def _training(spark: SparkSession, tables_dir: str):
    r = _reviews(spark, tables_dir)
    labels = training_labels(r)
    counts = vec.term_counts(r, ID, "review")
    return r, labels, counts, counts.join(labels.select(ID), ID, "left_semi")


def term_posterior_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the training reviews containing a term that belong to each class."""
    _, labels, _, tcounts = _training(spark, tables_dir)
    return learn.term_posterior(tcounts, labels, ID).select(
        "term", F.col("label").cast("int").alias("score_class"), "posterior")


def information_gain_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Information gain and gain ratio of each term's presence for the review score."""
    _, labels, counts, tcounts = _training(spark, tables_dir)
    gains = learn.information_gain(tcounts, labels, ID).select("term", "gain", "gain_ratio")
    # Terms that only reviews outside the training set have tell nothing about the score.
    return counts.select("term").distinct().join(gains, "term", "left").withColumn("gain", F.coalesce("gain", F.lit(0.0)))


def feature_selection_job(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """The most informative terms by gain; the training corpus restricted to them is written as a table."""
    _, labels, _, tcounts = _training(spark, tables_dir)
    ig = learn.information_gain(tcounts, labels, ID).where(F.col("docs") >= 1)
    best = ig.orderBy(F.col("gain").desc(), F.col("term").asc()).limit(top)
    ranked = best.select(F.row_number().over(Window.orderBy(F.col("gain").desc(), F.col("term").asc()))
                         .cast("int").alias("rank"), "term", "gain", F.col("docs").cast("long").alias("docs"))
    out = scratch_path(spark, "selected_features")
    ranked.write.mode("overwrite").parquet(out + "/terms")
    ranked = spark.read.parquet(out + "/terms")
    tcounts.join(F.broadcast(ranked.select("term")), "term", "left_semi").write.mode("overwrite").parquet(
        out + "/term_counts")
    return ranked


def _nb_scores(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    r, labels, counts, tcounts = _training(spark, tables_dir)
    ids = r.where(F.col("review").isNotNull()).select(ID)
    return learn.naive_bayes_scores(tcounts, labels, counts, ID, ids=ids), labels


def naive_bayes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multinomial naive Bayes trained on all training reviews, predicting every review."""
    scores, _ = _nb_scores(spark, tables_dir)
    return learn.predict_max(scores, ID).select(ID, F.col("predicted").cast("int").alias("predicted"))


def model_roundtrip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of naive Bayes after its tables and the document frequencies were saved and loaded in a new session."""
    r, labels, counts, tcounts = _training(spark, tables_dir)
    path = scratch_path(spark, "review_model")
    docs = r.where(F.col("review").isNotNull()).agg(F.count(F.lit(1)).alias("n"))
    classes, terms = learn.naive_bayes_model(tcounts, labels, ID)
    for name, table in {"classes": classes, "terms": terms, "document_frequency": vec.document_frequency(counts, docs, ID)}.items():
        table.write.parquet(f"{path}/{name}")
    fresh = spark.newSession()
    classes, terms, known = (fresh.read.parquet(f"{path}/{name}") for name in ("classes", "terms", "document_frequency"))
    reviews = _reviews(fresh, tables_dir)
    found = vec.term_counts(reviews, ID, "review").join(known.select("term"), "term", "left_semi")
    scores = learn.naive_bayes_applied(classes, terms, found, ID, ids=reviews.where(F.col("review").isNotNull()).select(ID))
    learn.predict_max(scores, ID).select(ID, F.col("predicted").cast("int").alias("predicted")).write.parquet(f"{path}/predictions")
    return spark.read.parquet(f"{path}/predictions")


def binary_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts and rates of naive Bayes predictions on the training reviews."""
    scores, labels = _nb_scores(spark, tables_dir)
    pred = learn.predict_max(scores, ID)
    return learn.binary_metrics(labels.join(pred, ID), "label", "predicted", 1)


def roc_auc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the ROC curve of the naive Bayes score margin for the positive class."""
    scores, labels = _nb_scores(spark, tables_dir)
    margin = scores.groupBy(ID).agg(
        (F.sum(F.when(F.col("label") == 1, F.col("score"))) - F.sum(F.when(F.col("label") == -1, F.col("score"))))
        .alias("s"))
    return learn.roc_auc(labels.join(margin, ID), "s", "label", 1)


def sentiment_weighted_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per review: tf-idf-weighted mean polarity and subjectivity of its lexicon words, each scored alone."""
    from heliomood.operators.sentiment import lexicon_load
    r, _, _, weights = corpus(spark, tables_dir)
    lex = lexicon_load(read_table(spark, tables_dir, "sentiment_lexicon")).where(~F.col("form").contains(" "))
    words = lex.groupBy("lang", F.col("form").alias("term")).agg(F.avg("polarity").alias("_p"),
                                                                F.avg("subjectivity").alias("_s"))
    w = weights.join(r.select(ID, "lang"), ID).join(words, ["lang", "term"])
    agg = w.groupBy(ID).agg(F.sum(F.col("tfidf") * F.col("_p")).alias("_wp"),
                            F.sum(F.col("tfidf") * F.col("_s")).alias("_ws"), F.sum("tfidf").alias("_w"))
    ids = r.where(F.col("review").isNotNull()).select(ID)
    out = ids.join(agg, ID, "left")
    ok = F.coalesce(F.col("_w") != 0, F.lit(False))
    return out.select(ID, F.when(ok, F.col("_wp") / F.col("_w")).otherwise(0.0).alias("polarity"),
                      F.when(ok, F.col("_ws") / F.col("_w")).otherwise(0.0).alias("subjectivity"))


def regression_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact-match percentage, mean squared error and squared correlation of lexicon polarity against labels."""
    from heliomood.operators.stats import pearson
    labels = training_labels(_reviews(spark, tables_dir))
    pairs = labels.join(sentiment_weighted_job(spark, tables_dir), ID)
    d = F.col("polarity") - F.col("label")
    r = pearson("polarity", "label")
    return pairs.agg(F.count(F.lit(1)).alias("n"),
                     (100.0 * F.avg((F.col("polarity") == F.col("label")).cast("double"))).alias("exact"),
                     F.avg(d * d).alias("mse"), (r * r).alias("r2"))


def consecutive_folds(rows: DataFrame, order: list, k: int) -> DataFrame:
    """``rows`` with the column fold: 0..k-1 in the given order; the first N mod k folds hold one row more."""
    ranked = global_row_number(rows, order, "_i")
    n = ranked.agg(F.count(F.lit(1)).alias("_n"))
    j = ranked.withColumn("_k", F.lit(0)).join(F.broadcast(n.withColumn("_k", F.lit(0))), "_k")
    i = F.col("_i") - 1
    big, rem = F.floor(F.col("_n") / k) + 1, F.col("_n") % k
    fold = F.when(i < rem * big, F.floor(i / big)).otherwise(
        rem + F.floor((i - rem * big) / F.greatest(F.floor(F.col("_n") / k), F.lit(1))))
    return j.select(*rows.columns, fold.cast("int").alias("fold"))


def shuffle_split_job(spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """Seeded folds 0..k-1 of the training reviews; the first N mod k folds hold one review more."""
    labels = training_labels(_reviews(spark, tables_dir))
    keyed = labels.select(ID, F.xxhash64(F.lit(seed), F.col(ID)).alias("_h"))
    return consecutive_folds(keyed, ["_h", ID], k).select(ID, "fold")


def _validated(spark: SparkSession, tables_dir: str, alphas: list[float], k: int) -> DataFrame:
    _, labels, _, tcounts = _training(spark, tables_dir)
    folds = stored(consecutive_folds(labels, [ID], k), "review_folds")
    return learn.cross_validated(learn.naive_bayes_fold_scores(tcounts, folds, ID, alphas), folds, ID)


def cross_validate_job(spark: SparkSession, tables_dir: str, k: int = 10, alpha: float = 0.0001) -> DataFrame:
    """How well naive Bayes predicts reviews it was not trained on: means over k folds."""
    return _validated(spark, tables_dir, [alpha], k).drop("alpha")


ALPHAS = [0.0001, 0.001, 0.01, 0.1, 1.0]


def grid_search_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Smoothing values of naive Bayes ranked by cross-validated accuracy."""
    best = Window.orderBy(F.col("accuracy").desc(), "alpha")  # one row per value of ALPHAS
    return _validated(spark, tables_dir, ALPHAS, k).select(
        F.row_number().over(best).cast("int").alias("rank"), "alpha", "accuracy", "precision", "recall", "f1")


def _numbered_terms(counts: DataFrame) -> DataFrame:
    """(term, number): terms counted from 1 in code-point order."""
    return global_row_number(counts.select("term").distinct(), ["term"], "number")


def feature_matrix_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled reviews as text lines `score number:count ...` for other learners, also written as a text file."""
    r = _reviews(spark, tables_dir).where(F.col("score").isNotNull() & F.col("review").isNotNull())
    counts = vec.term_counts(r, ID, "review")
    pairs = counts.join(_numbered_terms(counts), "term").groupBy(ID).agg(
        F.array_sort(F.collect_list(F.struct("number", "count"))).alias("_terms"))
    cells = F.transform("_terms", lambda t: F.concat_ws(":", t["number"], t["count"]))
    lines = r.select(ID, "score").join(pairs, ID, "left").select(
        ID, F.concat_ws(" ", F.col("score").cast("string"), cells).alias("line"))
    lines = stored(lines, "feature_lines")
    lines.select("line").write.text(scratch_path(spark, "feature_matrix"))
    return lines


@F.udf(VectorUDT())
def _sparse(size, terms):
    return Vectors.sparse(size, [(t.number - 1, t.tfidf) for t in terms or []])


def _features(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(review_id, features) of every review and (review_id, features, target) of the training reviews, +1 as 1."""
    r, counts, _, weights = corpus(spark, tables_dir)
    terms = stored(_numbered_terms(counts), "review_terms")
    size = terms.count()
    rows = weights.join(terms, "term").groupBy(ID).agg(F.array_sort(F.collect_list(F.struct("number", "tfidf"))).alias("_t"))
    every = r.where(F.col("review").isNotNull()).select(ID).join(rows, ID, "left").select(
        ID, _sparse(F.lit(size), "_t").alias("features"))
    every = stored(every, "review_features")
    labels = training_labels(r).select(ID, (F.col("label") == 1).cast("double").alias("target"))
    return every, every.join(labels, ID)


def logistic_predictions(training: DataFrame, every: DataFrame, penalty: float = 0.1) -> DataFrame:
    """(review_id, predicted, probability): logistic regression of ``target`` on ``features``, applied to ``every``."""
    model = LogisticRegression(featuresCol="features", labelCol="target", maxIter=100, standardization=False,
                               regParam=penalty / max(training.count(), 1)).fit(training)
    p = F.get(vector_to_array("probability"), F.lit(1))
    return model.transform(every).select(ID, F.when(p >= 0.5, 1).otherwise(-1).alias("predicted"), p.alias("probability"))


def logistic_classify_job(spark: SparkSession, tables_dir: str, penalty: float = 0.1) -> DataFrame:
    """Class and probability of +1 of every review by logistic regression on tf-idf."""
    every, training = _features(spark, tables_dir)
    return logistic_predictions(training, every, penalty)


def svm_predictions(training: DataFrame, every: DataFrame, cost: float = 1.0) -> DataFrame:
    """(review_id, predicted, margin): a linear support-vector machine for ``target`` on ``features``, applied to ``every``."""
    # The library weighs the penalty against the mean loss, the cost weighs the summed loss.
    model = LinearSVC(featuresCol="features", labelCol="target", maxIter=100, standardization=False,
                      regParam=1 / (cost * max(training.count(), 1))).fit(training)
    margin = F.get(vector_to_array("rawPrediction"), F.lit(1))
    return model.transform(every).select(ID, F.when(margin >= 0, 1).otherwise(-1).alias("predicted"), margin.alias("margin"))


def svm_classify_job(spark: SparkSession, tables_dir: str, cost: float = 1.0) -> DataFrame:
    """Class and margin of every review by a linear support-vector machine on tf-idf."""
    every, training = _features(spark, tables_dir)
    return svm_predictions(training, every, cost)


def class_rebalance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The n smallest-id training reviews of every class, n the minority class size."""
    ranked = global_row_number(training_labels(_reviews(spark, tables_dir)), ["label", ID])
    classes = ranked.groupBy("label").agg(F.min("rank").alias("_first"), F.count(F.lit(1)).alias("_c"))
    # One row per class, so the window is small.
    classes = classes.select("label", "_first", F.min("_c").over(Window.partitionBy(F.lit(0))).alias("_n"))
    return ranked.join(classes, "label").where(F.col("rank") < F.col("_first") + F.col("_n")).select(
        ID, F.col("label").cast("int").alias("score"))


def knn_classify_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Every review's class by the votes of its k most similar other training reviews, weighted by similarity."""
    r, _, _, weights = corpus(spark, tables_dir)
    return learn.neighbor_votes(r.where(F.col("review").isNotNull()).select(ID), weights, training_labels(r), ID, k).select(
        ID, F.col("predicted").cast("int").alias("predicted"))


def text_overlap_job(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Pairs of reviews that share word n-grams, with the share of the first one's that the second holds too."""
    return tx.shared_phrases(_reviews(spark, tables_dir), ID, "review", n).select(
        F.col("a").alias("review_a"), F.col("b").alias("review_b"), "overlap")


def readability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading ease of each review in 0..1 from the monosyllable share and sentence length."""
    r = _reviews(spark, tables_dir).where(F.col("review").isNotNull())
    t = F.lower(F.regexp_replace(F.trim("review"), "^[\"'().]+|[\"'().]+$", ""))
    t = F.trim(F.regexp_replace(F.regexp_replace(F.regexp_replace(t, "[!?]", "."), ",", " "), r"\s+", " "))
    words = F.split(t, " ")
    w = F.greatest(F.size(words), F.lit(1))
    s = F.greatest(F.size(F.filter(F.split(t, r"\."), lambda p: F.length(p) > 2)), F.lit(1))

    def syll(x):
        return F.size(F.regexp_extract_all(F.regexp_replace(x, "e$", ""), F.lit("[aeiouy]+"), 0))

    m = F.size(F.filter(words, lambda x: syll(x) == 1))
    score = F.least(F.greatest((159.9 * m / w - 1.015 * w / s - 31.517) / 100, F.lit(0.0)), F.lit(1.0))
    simple = (F.length("review") < 3) | ~F.col("review").contains(" ")
    return r.select(ID, F.when(simple, F.lit(1.0)).otherwise(score).alias("score"))


def lexical_diversity_job(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """Type-token ratio averaged over all windows of n words (one window for shorter reviews).

    A token adds 1 to every window in which it is the first occurrence of its
    word; that count comes from the position of the word's previous occurrence.
    """
    r = _reviews(spark, tables_dir).where(F.col("review").isNotNull())
    toks = tx.token_table(r.select(F.col(ID).alias("id"), "review"), "id", "review") \
        .select(F.col("id").alias(ID), "pos", F.lower("word").alias("word")).where(F.col("word").rlike(r"[\p{L}\p{N}]"))
    toks = toks.withColumn("_p", F.row_number().over(Window.partitionBy(ID).orderBy("pos")) - 1)
    toks = toks.withColumn("_L", F.count(F.lit(1)).over(Window.partitionBy(ID)))
    toks = toks.withColumn("_q", F.lag("_p").over(Window.partitionBy(ID, "word").orderBy("_p")))
    lo = F.greatest(F.coalesce(F.col("_q") + 1, F.lit(0)), F.col("_p") - n + 1, F.lit(0))
    hi = F.least(F.col("_p"), F.col("_L") - n)
    contrib = F.greatest(hi - lo + 1, F.lit(0))
    agg = toks.groupBy(ID).agg(F.first("_L").alias("words"), F.sum(contrib).alias("_c"),
                               F.count_distinct("word").alias("_d"))
    ttr = F.when(F.col("words") >= n, F.col("_c") / (F.lit(n) * (F.col("words") - n + 1))).otherwise(
        F.col("_d") / F.col("words"))
    return agg.select(ID, F.col("words").cast("long").alias("words"), ttr.alias("ttr"))


def perceptron_classify_job(spark: SparkSession, tables_dir: str, passes: int = 1) -> DataFrame:
    """Every review's class by an averaged perceptron on the terms it has."""
    r, labels, counts, tcounts = _training(spark, tables_dir)
    weights = learn.perceptron_weights(tcounts, labels, ID, passes)
    return learn.perceptron_predictions(counts, r.where(F.col("review").isNotNull()), weights, ID).select(
        ID, F.col("predicted").cast("int").alias("predicted"))


def typed_csv_roundtrip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reviews after they were written as CSV files with typed headers and read back."""
    path = scratch_path(spark, "typed_reviews")
    write_typed_csv(_reviews(spark, tables_dir).select(ID, "score", "review", "lang"), path)
    return read_typed_csv(spark, path).withColumn("score", F.col("score").cast("int"))
