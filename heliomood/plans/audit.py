"""Jobs that show how far the study's inputs and its main finding can be trusted.

They report gaps and faults of the landed posts and of the station files, and
how much of the link between sentiment and radiation is left once the clock and
the season, which both follow, are held fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliomood.functions.dates import post_time
from heliomood.functions.pvalues import t_two_sided_col
from heliomood.operators import timeseries as ts
from heliomood.plans import study
from heliomood.session import read_table, stored
from heliomood.sources import stations

MEASURES = ("radiation", "ma_7d", "ma_30d")
# A landed file is named for the UTC hour that it holds.
FILE_HOUR = r"([0-9]{8})-([0-9]{2})\.out\.gz$"
# Last column of the radiation field; lines that end before it are cut off.
RADIATION_END = 169


def effect_within_cells(series: DataFrame, zone: str = study.AMSTERDAM) -> DataFrame:
    """(measure, effect, stderr, p, n, cells) of sentiment on each measure of an hourly series.

    The slope of a least-squares fit with an intercept of its own for every pair
    of local hour of day and month, from deviations from the means of these
    cells. All three figures are null where a measure never varies within a cell.
    """
    local = F.from_utc_timestamp("time", zone)
    long = series.select(F.hour(local).alias("hour"), F.month(local).alias("month"), F.col("sentiment").alias("y"), F.explode(
        F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("x")) for m in MEASURES))).alias("m")).select(
        "hour", "month", "y", "m.*").where("x IS NOT NULL AND y IS NOT NULL")
    cell = ["measure", "hour", "month"]
    # Equal values leave no rounding error behind.
    means = long.groupBy(*cell).agg(F.when(F.min("x") == F.max("x"), F.min("x")).otherwise(F.avg("x")).alias("mx"), F.avg("y").alias("my"))
    dx, dy = F.col("x") - F.col("mx"), F.col("y") - F.col("my")
    sums = long.join(means, cell).groupBy("measure").agg(
        F.sum(dx * dx).alias("xx"), F.sum(dx * dy).alias("xy"), F.sum(dy * dy).alias("yy"), F.count(F.lit(1)).alias("n"),
        F.count_distinct("hour", "month").alias("cells"))
    effect, df = F.when(F.col("xx") > 0, F.col("xy") / F.col("xx")), F.col("n") - F.col("cells") - 1
    rest = F.greatest(F.col("yy") - F.col("effect") * F.col("xy"), F.lit(0.0))
    out = sums.withColumn("effect", effect).withColumn("stderr", F.when(df >= 1, F.sqrt(F.try_divide(rest / df, F.col("xx")))))
    t = F.when(F.col("stderr") > 0, F.col("effect") / F.col("stderr"))
    return out.select("measure", "effect", "stderr", t_two_sided_col(t, df.cast("double")).alias("p"), "n", "cells")


def radiation_effect_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effect of measured radiation on hourly sentiment, hour of day and month held fixed; hours without a reading don't count."""
    lines = read_table(spark, tables_dir, "station_lines")
    means = stations.station_mean(stations.station_readings(lines)[0])
    measured = ts.resample_hourly(means, "time", "radiation").where("radiation IS NOT NULL").select("time")
    hourly = study.hourly_sentiment(read_table(spark, tables_dir, "post_archive"), study.lexicon_load(read_table(spark, tables_dir, "sentiment_lexicon")))
    return effect_within_cells(stored(hourly.join(study.hourly_radiation(lines), "time").join(measured, "time", "left_semi"), "measured_hours"))


def landing_audit(posts: DataFrame) -> DataFrame:
    """(hour, landed, rows, repeats, posts, redelivered, late, no_text) for every hour from the first landed file's to the last's.

    Redelivered posts also stand in an earlier hour's file; late rows are of
    posts written before the hour. Rows of files that name no hour are counted under a null hour.
    """
    day, hour = (F.regexp_extract("source_file", FILE_HOUR, k) for k in (1, 2))
    named = F.try_to_timestamp(F.concat_ws(" ", day, hour), F.lit("yyyyMMdd HH"))
    row = F.sha2(F.to_json(F.struct(*posts.columns), {"ignoreNullFields": "false"}), 256)
    rows = posts.select(named.alias("hour"), "id_str", (post_time() < named).alias("late"), F.col("text").isNull().alias("empty"), row.alias("row"))
    same = stored(rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n")), "landed_rows")
    counts = same.groupBy("hour").agg(
        F.sum("n").alias("rows"), (F.sum("n") - F.count(F.lit(1))).alias("repeats"), F.count_distinct("id_str").alias("posts"),
        F.sum(F.when(F.col("late"), F.col("n")).otherwise(0)).alias("late"), F.sum(F.when(F.col("empty"), F.col("n")).otherwise(0)).alias("no_text"))
    held = same.where("hour IS NOT NULL").select("hour", "id_str").distinct()
    first = held.groupBy("id_str").agg(F.min("hour").alias("first"))
    again = held.join(first, "id_str").where("hour > first").groupBy("hour").agg(F.count(F.lit(1)).alias("redelivered"))
    filled = ts.hourly_grid(counts.where("hour IS NOT NULL"), "hour").where("hour IS NOT NULL").join(counts, "hour", "left").join(again, "hour", "left")
    columns = ["rows", "repeats", "posts", "redelivered", "late", "no_text"]
    known = filled.select("hour", F.col("rows").isNotNull().alias("landed"), *(F.coalesce(c, F.lit(0)).alias(c) for c in columns))
    nothing = F.lit(None).cast("long")
    unnamed = counts.where("hour IS NULL").select("hour", F.lit(True).alias("landed"), "rows", "repeats", "posts", nothing, nothing, "no_text")
    return known.union(unnamed)


def landing_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness of the landed post archive by hour."""
    return landing_audit(read_table(spark, tables_dir, "post_archive"))


def station_coverage(lines: DataFrame) -> DataFrame:
    """(station, day, readings, gap_hours, malformed, interpolated_hours) for every station code and day between the first and last reading.

    gap_hours are the day's hours without a reading of the station,
    interpolated_hours those that no home-country station covers, which the
    hourly series has to fill. Malformed lines without station or time are counted under null.
    """
    parsed = stations.parse_readings(stations.data_lines(lines))
    filled = F.length(F.trim(F.substring("line", *stations.FIELDS["radiation"]))) > 0
    bad = ((F.length("line") < RADIATION_END) | F.col("time").isNull() | F.col("code").isNull() | F.col("latitude").isNull()
           | (filled & F.col("radiation").isNull()))
    rows = stored(parsed.select(F.col("code").alias("station"), F.to_date("time").alias("day"), "time", "latitude", "radiation", bad.alias("bad")), "station_rows")
    good = ~F.col("bad") & F.col("radiation").isNotNull()
    counts = rows.groupBy("station", "day").agg(
        F.count_distinct(F.when(good, F.col("time"))).alias("readings"), F.collect_set(F.when(good, F.hour("time"))).alias("hours"),
        F.sum(F.col("bad").cast("long")).alias("malformed"))
    every = F.sequence(F.lit(0), F.lit(23))
    days = rows.agg(F.min("day").alias("low"), F.max("day").alias("high")).where("low IS NOT NULL").select(F.explode(F.sequence("low", "high")).alias("day"))
    series = ts.resample_hourly(stations.station_mean(rows), "time", "radiation").where("radiation IS NULL")
    empty = series.groupBy(F.to_date("time").alias("day")).agg(F.array_sort(F.collect_set(F.hour("time"))).alias("open"))
    none = F.array().cast("array<int>")
    # One row per day, joined on a constant key with every station.
    days = days.join(empty, "day", "left").withColumn("_k", F.lit(0))
    grid = rows.where("station IS NOT NULL").select("station").distinct().withColumn("_k", F.lit(0)).join(days, "_k").drop("_k")
    known = grid.join(counts, ["station", "day"], "left").select(
        "station", "day", F.coalesce("readings", F.lit(0)).alias("readings"), F.array_except(every, F.coalesce("hours", none)).alias("gap_hours"),
        F.coalesce("malformed", F.lit(0)).alias("malformed"), F.coalesce("open", none).alias("interpolated_hours"))
    lost = counts.where("(station IS NULL OR day IS NULL) AND malformed > 0").select(
        "station", "day", F.lit(None).cast("long"), F.lit(None).cast("array<int>"), "malformed", F.lit(None).cast("array<int>"))
    return known.union(lost)


def station_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, gaps and malformed lines per station and day."""
    return station_coverage(read_table(spark, tables_dir, "station_lines"))
