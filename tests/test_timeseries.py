import datetime as dt

import pytest
from pyspark.sql import functions as F

from heliomood.operators import timeseries as ts
from heliomood.plans.study import calendar_profiles, hourly_sentiment
from heliomood.operators.sentiment import lexicon_load


def T(h, m=0, d=1, mo=1, y=2016):
    return dt.datetime(y, mo, d, h, m)


def test_hourly_mean_labels_end_and_counts_text(spark):
    rows = [("good", T(0, 10)), (None, T(0, 20)), ("bad", T(1, 0)), ("good", None)]
    df = spark.createDataFrame(rows, "text string, t timestamp").select(
        F.when(F.col("t").isNotNull(), (F.unix_millis("t")).cast("string")).alias("timestamp_ms"),
        F.lit(None).cast("string").alias("created_at"), "text")
    lex = lexicon_load(spark.createDataFrame(
        [("good", "JJ", 0.6, 0.6, 1.0, "nl"), ("bad", "JJ", -0.6, 0.8, 1.0, "nl")],
        "form string, pos string, polarity double, subjectivity double, intensity double, lang string"))
    got = sorted(hourly_sentiment(df, lex).collect())
    assert [(r.time, round(r.sentiment, 12), r.num_tweets) for r in got] == [(T(1), 0.3, 1), (T(2), -0.6, 1)]


def test_station_mean_and_resample(spark):
    df = spark.createDataFrame([(T(0), 10.0), (T(0), 30.0), (T(0, 10), 50.0), (T(2), 7.0)], "time timestamp, radiation double")
    means = df.groupBy("time").agg(F.avg("radiation").alias("radiation"))
    got = {r.time: r.radiation for r in ts.resample_hourly(means, "time", "radiation").collect()}
    assert got == {T(0): 35.0, T(1): None, T(2): 7.0}


def test_moving_averages_and_interpolation(spark):
    df = spark.createDataFrame([(T(h), v) for h, v in enumerate([1.0, None, None, 3.0])], "time timestamp, v double")
    got = [r.m for r in ts.moving_avg_rows(df, "v", 2, out_col="m").orderBy("time").collect()]
    assert got == [1.0, 1.0, None, 3.0]
    df = spark.createDataFrame([(T(0, d=1), 1.0), (T(0, d=8), 3.0)], "time timestamp, v double")
    got = [r.m for r in ts.moving_avg_time(df, "v", 7, out_col="m").orderBy("time").collect()]
    assert got == [1.0, 3.0]
    df = spark.createDataFrame([(T(h), v) for h, v in enumerate([None, 1.0, None, 3.0, None])], "time timestamp, v double")
    got = [r.v for r in ts.interpolate_linear(df, ["v"]).orderBy("time").collect()]
    assert got == [None, 1.0, 2.0, 3.0, 3.0]


def test_sigma_outliers_ddof(spark):
    df = spark.createDataFrame([(float(v),) for v in [0] * 9 + [1, 4]], "v double")
    pop = {r.v for r in ts.sigma_outliers(df, "v", 3.0, 0).where("is_outlier").collect()}
    samp = {r.v for r in ts.sigma_outliers(df, "v", 3.0, 1).where("is_outlier").collect()}
    assert pop == {4.0} and samp == set()


def test_calendar_local_time(spark):
    df = spark.createDataFrame([(dt.datetime(2016, 10, 30, 0), 1.0), (dt.datetime(2016, 10, 30, 1), 2.0),
                                (dt.datetime(2016, 1, 1, 12), 3.0)], "time timestamp, sentiment double")
    got = {(r.profile, r.bucket): r for r in calendar_profiles(df).collect()}
    assert got[("hour", 2)].hours == 2
    assert got[("week", 53)].hours == 1 and got[("weekday", 4)].hours == 1
    assert got[("hour", None)].hours == 3
    assert got[("hour", None)].mean_sentiment == pytest.approx((1.5 + 3.0) / 2)
