from pyspark.sql import functions as F
from heliomood.plans import reviews


def held_out(rows):
    """The training part and the unseen tenth of ``rows``, with the number of the latter that a majority guess gets right."""
    folds = reviews.stored(reviews.consecutive_folds(rows, [reviews.ID], 10), "folds")
    held, label = folds.where("fold = 4"), rows.columns[-1]
    return folds.where("fold != 4").drop("fold"), held, held.groupBy(label).count().agg(F.max("count")).first()[0]


def test_linear_classifiers_beat_the_majority_on_unseen_reviews(spark, data_dir):
    training, held, majority = held_out(reviews._features(spark, f"{data_dir}/sf0.1")[1])
    for predictions in reviews.logistic_predictions, reviews.svm_predictions:
        found = predictions(training, held).join(held.select(reviews.ID, "target"), reviews.ID)
        assert found.where("(predicted = 1) = (target = 1)").count() > majority, predictions.__name__


def test_a_saved_model_predicts_as_before(spark, sf001):
    before = {tuple(r) for r in reviews.naive_bayes_job(spark, sf001).collect()}
    assert before and {tuple(r) for r in reviews.model_roundtrip_job(spark, sf001).collect()} == before


def test_reviews_survive_typed_csv(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/labelled_reviews.parquet")
    back = reviews.typed_csv_roundtrip_job(spark, sf001)
    assert back.dtypes == rows.dtypes
    assert back.exceptAll(rows).isEmpty() and rows.exceptAll(back).isEmpty()
