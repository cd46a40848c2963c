"""The study: hourly post sentiment against solar radiation and the calendar.

Two chains meet here:

* posts → time and score per post → mean and count per UTC hour (labelled by
  the hour's end) → outlier filter → moving averages and calendar profiles;
* station lines → readings → mean over home-country stations per reading time
  → hourly grid (labelled by the hour's start) → trailing moving averages →
  linear gap filling.

The series are joined on equal timestamps, so posts of the hour ending at t
meet the radiation of the hour starting at t, and correlated.

Functions named ``*_job`` take ``(spark, tables_dir)``: they read the Parquet
tables `post_archive`, `sentiment_lexicon` and `station_lines` below
``tables_dir`` and return the query result. Jobs that write files write them
below the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliomood.functions.dates import epoch_ms_to_millis, parse_created_at, parse_iso_instant, post_era, post_time
from heliomood.functions.text import collapse_space, flood_cap, is_latin
from heliomood.operators import stats as st
from heliomood.operators import timeseries as ts
from heliomood.operators.sentiment import DUTCH, lexicon_load, polarity_of, score_texts
from heliomood.session import read_table, scratch_path
from heliomood.sources import files, stations
from heliomood.sources.posts import flatten_posts

AMSTERDAM = "Europe/Amsterdam"
PROFILE_NAMES = ["hour", "weekday", "day_of_month", "week", "month"]


# ---------------------------------------------------------------- building blocks

def hourly_sentiment(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(time, sentiment, num_tweets) per UTC hour, labelled by the hour's end.

    ``posts`` carries `timestamp_ms`, `created_at` and `text`; ``lexicon`` is
    cleaned (see ``lexicon_load``). A null or one-character text scores 0.0
    and counts in the mean but not in num_tweets; rows without a time are dropped.
    """
    timed = posts.select(post_time().alias("time"), "text")
    scored = polarity_of(timed, lexicon, "text", DUTCH, "score")
    return ts.hourly_mean(scored, "time", "score", "text", label="end",
                          value_name="sentiment", count_name="num_tweets")


def hourly_radiation(lines: DataFrame) -> DataFrame:
    """(time, radiation, ma_7d, ma_30d) on a gap-free hourly grid labelled by hour start.

    Moving averages over 168 and 720 grid rows are taken before gaps are
    filled by linear interpolation on row position.
    """
    readings, _ = stations.station_readings(lines)
    means = stations.station_mean(readings)
    grid = ts.resample_hourly(means, "time", "radiation")
    grid = ts.moving_avg_rows(grid, "radiation", 168, out_col="ma_7d")
    grid = ts.moving_avg_rows(grid, "radiation", 720, out_col="ma_30d")
    return ts.interpolate_linear(grid, ["radiation", "ma_7d", "ma_30d"]).select("time", "radiation", "ma_7d", "ma_30d")


def clean_series(hourly: DataFrame, ddof: int) -> DataFrame:
    """Hourly sentiment without 3-sigma outliers (sample deviation for ddof=1, population for 0)."""
    return ts.sigma_outliers(hourly, "sentiment", 3.0, ddof).where(~F.col("is_outlier")).drop("is_outlier")


def sentiment_moving_averages(clean: DataFrame) -> DataFrame:
    """Trailing 7- and 30-day time-window means of a cleaned hourly series."""
    out = ts.moving_avg_time(clean, "sentiment", 7, out_col="sentiment_7d")
    return ts.moving_avg_time(out, "sentiment", 30, out_col="sentiment_30d")


def pearson_summary(hourly: DataFrame, radiation: DataFrame) -> DataFrame:
    """(measure, r, n) of hourly sentiment against radiation, ma_7d and ma_30d."""
    joined = hourly.join(radiation, "time", "inner")
    return st.pearson_pairs(joined, {m: ("sentiment", m) for m in ("radiation", "ma_7d", "ma_30d")})


def spearman_summary(clean_sample: DataFrame, radiation: DataFrame) -> DataFrame:
    """(pair, rho, p, n) of cleaned sentiment (raw, 7-day, 30-day) against radiation alike."""
    smoothed = sentiment_moving_averages(clean_sample)
    joined = smoothed.join(radiation, "time", "left")
    return st.spearman_pairs(joined, {
        "radiation": ("sentiment", "radiation"),
        "ma_7d": ("sentiment_7d", "ma_7d"),
        "ma_30d": ("sentiment_30d", "ma_30d"),
    })


def calendar_profiles(clean: DataFrame, zone: str = AMSTERDAM) -> DataFrame:
    """(profile, bucket, mean_sentiment, hours) in local time, plus a null-bucket row per profile.

    Buckets: hour 0-23, weekday Monday=0, day_of_month, ISO week, month. All
    five profiles come from one aggregation over exploded (profile, bucket) keys.
    """
    local = F.from_utc_timestamp(F.col("time"), zone)
    keys = F.array(
        F.struct(F.lit("hour").alias("profile"), F.hour(local).alias("bucket")),
        F.struct(F.lit("weekday").alias("profile"), F.weekday(local).alias("bucket")),
        F.struct(F.lit("day_of_month").alias("profile"), F.dayofmonth(local).alias("bucket")),
        F.struct(F.lit("week").alias("profile"), F.weekofyear(local).alias("bucket")),
        F.struct(F.lit("month").alias("profile"), F.month(local).alias("bucket")),
    )
    long = clean.select(F.explode(keys).alias("k"), "sentiment").select("k.profile", "k.bucket", "sentiment")
    buckets = long.groupBy("profile", "bucket").agg(F.avg("sentiment").alias("mean_sentiment"),
                                                    F.count(F.lit(1)).alias("hours"))
    overall = buckets.groupBy("profile").agg(F.avg("mean_sentiment").alias("mean_sentiment"),
                                             F.sum("hours").alias("hours"))
    overall = overall.select("profile", F.lit(None).cast("int").alias("bucket"), "mean_sentiment", "hours")
    return buckets.select("profile", F.col("bucket").cast("int").alias("bucket"), "mean_sentiment",
                          F.col("hours").cast("long").alias("hours")).unionByName(overall)


def calendar_uniformity(profiles: DataFrame, lo: float, hi: float) -> DataFrame:
    """KS test of each profile's bucket means against Uniform(lo, hi); also days 1-5 of the month."""
    b = profiles.where(F.col("bucket").isNotNull())
    days = b.where((F.col("profile") == "day_of_month") & F.col("bucket").between(1, 5)) \
        .withColumn("profile", F.lit("day_of_month_1_5"))
    samples = b.unionByName(days).select(F.col("profile").alias("test"), "mean_sentiment")
    return st.ks_uniform(samples, "mean_sentiment", lo, hi, ["test"]).select("test", "n", "d", "p")


def quietest_hours(hourly: DataFrame, radiation: DataFrame, k: int = 25) -> DataFrame:
    """The k joined hours with the fewest posts (ties by earlier time), ranked from 1."""
    joined = hourly.join(radiation, "time", "inner")
    top = joined.orderBy("num_tweets", "time").limit(k)
    w = F.row_number().over(Window.orderBy("num_tweets", "time"))
    return top.select(w.cast("int").alias("rank"), "time", "num_tweets", "sentiment", "radiation")


def column_counts(df: DataFrame) -> DataFrame:
    """Non-null values per top-level column, plus `*` with the row count, in one pass."""
    aggs = [F.count(F.col(f"`{c}`")).alias(c) for c in df.columns] + [F.count(F.lit(1)).alias("*")]
    wide = df.agg(*aggs)
    names = df.columns + ["*"]
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").alias("non_null"))
                               for c in names]))
    return wide.select(rows.alias("r")).select("r.column", F.col("r.non_null").cast("long").alias("non_null"))


def sample_multiword(df: DataFrame, fraction: float = 0.025, seed: int = 42,
                     text_col: str = "text", file_col: str = "source_file") -> DataFrame:
    """Keep each multi-word text row independently with probability ``fraction``.

    The draw is a hash of the seed, the row's content and its occurrence
    number among identical rows, so it does not depend on partitioning or
    task retries, and repeated rows are drawn separately.
    """
    eligible = df.where(F.col(text_col).isNotNull() & F.col(text_col).contains(" "))
    cols = [c for c in eligible.columns]
    occ = F.row_number().over(Window.partitionBy(*cols).orderBy(F.lit(1)))
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols], occ)
    u = F.pmod(h, F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    return eligible.withColumn("_u", u).where(F.col("_u") < F.lit(fraction)).drop("_u")


# ---------------------------------------------------------------- jobs

def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "post_archive")


def _lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lexicon_load(read_table(spark, tables_dir, "sentiment_lexicon"))


def _hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_sentiment(_posts(spark, tables_dir).select("timestamp_ms", "created_at", "text"),
                            _lexicon(spark, tables_dir))


def _radiation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_radiation(read_table(spark, tables_dir, "station_lines"))


def lexicon_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean sentiment lexicon, one averaged entry per (lang, form, pos)."""
    return _lexicon(spark, tables_dir).select("lang", "form", "pos", "polarity", "subjectivity",
                                              "intensity", "senses")


def post_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time and schema era of every landed post row."""
    return _posts(spark, tables_dir).select(F.col("id_str").alias("id"), post_time().alias("time"),
                                            post_era().alias("era"), "source_file")


def post_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polarity, subjectivity and positive flag of every post (Dutch profile)."""
    posts = _posts(spark, tables_dir).select(F.col("id_str").alias("id"), "text")
    return score_texts(posts, _lexicon(spark, tables_dir), "text", DUTCH).select(
        "id", "polarity", "subjectivity", "positive")


def hourly_sentiment_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly series computed straight from the post table (no file landing)."""
    return _hourly(spark, tables_dir)


def flatten_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat post rows: id, author, time, language, shares, repost flag and full text."""
    return flatten_posts(_posts(spark, tables_dir))


def parse_post_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creation time from epoch milliseconds, the textual form or ISO form, with the rule used."""
    p = _posts(spark, tables_dir)
    epoch, rfc, iso = epoch_ms_to_millis("timestamp_ms"), parse_created_at("created_at"), parse_iso_instant("created_at")
    fmt = (F.when(epoch.isNotNull(), F.lit("epoch")).when(rfc.isNotNull(), F.lit("rfc"))
           .when(iso.isNotNull(), F.lit("iso")))
    return p.select(F.col("id_str").alias("id"), F.coalesce(epoch, rfc, iso).alias("time"), fmt.alias("format"))


def normalize_post_text_job(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Cleaned post texts (flood cap, collapsed white space) with a Latin-script flag."""
    p = _posts(spark, tables_dir).where(F.col("text").isNotNull())
    clean = collapse_space(flood_cap("text", n))
    return p.select(F.col("id_str").alias("id"), clean.alias("clean")).withColumn("is_latin", is_latin("clean"))


def column_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null count of every top-level post column and the total row count."""
    return column_counts(_posts(spark, tables_dir))


def archive_range_scan_job(spark: SparkSession, tables_dir: str, begin_year: int = 2012,
                           end_year: int = 2014) -> DataFrame:
    """Rows per landed file whose file year lies in [begin_year, end_year]."""
    p = _posts(spark, tables_dir).select("source_file")
    year = F.substring("source_file", 1, 4).try_cast("int")
    return p.where(year.between(begin_year, end_year)).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"))


def archive_sample_export_job(spark: SparkSession, tables_dir: str, fraction: float = 0.025,
                              seed: int = 42) -> DataFrame:
    """Repeatable sample of multi-word texts, written as gzip JSON lines in a folder per file."""
    out = scratch_path(spark, "archive_sample")
    sample = sample_multiword(_posts(spark, tables_dir).select("source_file", "id_str", "text"), fraction, seed)
    (sample.select("source_file", "text").repartition("source_file")
     .write.mode("overwrite").partitionBy("source_file").option("compression", "gzip").json(out))
    return spark.read.schema("text string, source_file string").json(out).select("source_file", "text")


def station_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings of the data lines; malformed lines go to a side table."""
    readings, bad = stations.station_readings(read_table(spark, tables_dir, "station_lines"))
    bad.write.mode("overwrite").parquet(scratch_path(spark, "station_malformed"))
    return readings


def station_mean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean radiation over home-country stations per 10-minute reading time."""
    readings, _ = stations.station_readings(read_table(spark, tables_dir, "station_lines"))
    return stations.station_mean(readings)


def radiation_resample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly radiation on a gap-free grid, labelled by the hour start."""
    readings, _ = stations.station_readings(read_table(spark, tables_dir, "station_lines"))
    return ts.resample_hourly(stations.station_mean(readings), "time", "radiation").select("time", "radiation")


def radiation_hourly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly radiation with 7- and 30-day moving averages, gaps filled; written as CSV with header."""
    out = scratch_path(spark, "radiation_hourly")
    files.write_csv(_radiation(spark, tables_dir), out, order_by="time",
                    header_names=files.HOURLY_RADIATION_HEADER)
    return files.read_csv(spark, out, files.HOURLY_RADIATION_SCHEMA)


def moving_avg_centered_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Centred moving average of hourly radiation over k rows on each side."""
    return ts.moving_avg_centered(_radiation(spark, tables_dir).select("time", "radiation"), "radiation", k)


def cumulative_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of posts over the hourly series."""
    return ts.cumulative_sum(_hourly(spark, tables_dir).select("time", "num_tweets"), "num_tweets")


def sentiment_outlier_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly series with a 3-sample-sigma outlier flag; inliers written as CSV, outliers kept aside."""
    flagged = ts.sigma_outliers(_hourly(spark, tables_dir), "sentiment", 3.0, 1)
    out = scratch_path(spark, "sentiment_clean")
    flagged.write.mode("overwrite").parquet(out + "/flagged")
    flagged = spark.read.parquet(out + "/flagged")
    files.write_csv(flagged.where(~F.col("is_outlier")).select("time", "sentiment", "num_tweets"),
                    out + "/inliers", order_by="time")
    flagged.where("is_outlier").write.mode("overwrite").parquet(out + "/outliers")
    return flagged.select("time", "sentiment", "num_tweets", "is_outlier")


def sentiment_radiation_pearson_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r of hourly sentiment with radiation and its moving averages."""
    return pearson_summary(_hourly(spark, tables_dir), _radiation(spark, tables_dir))


def sentiment_radiation_spearman_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spearman rho and p between cleaned sentiment and radiation, raw and smoothed alike."""
    return spearman_summary(clean_series(_hourly(spark, tables_dir), 1), _radiation(spark, tables_dir))


def calendar_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean hourly sentiment per calendar bucket in Amsterdam local time."""
    return calendar_profiles(clean_series(_hourly(spark, tables_dir), 0))


def calendar_uniformity_test_job(spark: SparkSession, tables_dir: str, lo: float = 0.0,
                                 hi: float = 100.0) -> DataFrame:
    """KS test of the calendar profiles' bucket means against Uniform(lo, hi)."""
    return calendar_uniformity(calendar_profiles(clean_series(_hourly(spark, tables_dir), 0)), lo, hi)


def sentiment_moving_averages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 7- and 30-day means of the cleaned hourly series."""
    return sentiment_moving_averages(clean_series(_hourly(spark, tables_dir), 0)).select(
        "time", "sentiment", "sentiment_7d", "sentiment_30d")


def quietest_hours_job(spark: SparkSession, tables_dir: str, k: int = 25) -> DataFrame:
    """The k joined sentiment-radiation hours with the fewest posts."""
    return quietest_hours(_hourly(spark, tables_dir), _radiation(spark, tables_dir), k)


# ---------------------------------------------------------------- jobs over landed files

def hourly_sentiment_from_files(spark: SparkSession, landing_root: str, lexicon_raw: DataFrame,
                                out_path: str) -> DataFrame:
    """The study's main job: landed post files → hourly series, written as one gzip CSV.

    Every landed file below ``landing_root`` (both schema eras) is read once
    with a declared schema; only the three needed fields are parsed. The
    series is written time-ordered without header to ``out_path``
    (overwritten) and returned as read back from there.
    """
    from heliomood.sources.posts import read_landed_posts

    posts = read_landed_posts(spark, landing_root, fields=["created_at", "timestamp_ms", "text"])
    series = hourly_sentiment(posts, lexicon_load(lexicon_raw))
    files.write_csv(series, out_path, order_by="time", header=False, gzip=True)
    return files.read_csv(spark, out_path, files.HOURLY_SENTIMENT_SCHEMA, header=False)


def study_end_to_end(spark: SparkSession, landing_root: str, station_lines: DataFrame,
                     lexicon_raw: DataFrame, out_root: str, lo: float = 0.0, hi: float = 100.0) -> DataFrame:
    """Run the whole study from landed post files and station lines; write every output.

    Outputs below ``out_root`` (each overwritten): `hourly_sentiment` (gzip CSV,
    no header), `hourly_radiation` (CSV with header), `sentiment_clean` and
    `sentiment_outliers` (CSV with header), `calendar_profiles` and
    `calendar_uniformity` (CSV with header), `correlations` (Parquet).
    Each later step reads the written series, so lineage stays short and a
    lost executor only recomputes from the last written table.
    Returns (method, pair, value, p, n) for the Pearson and Spearman results.
    """
    root = out_root.rstrip("/")
    hourly = hourly_sentiment_from_files(spark, landing_root, lexicon_raw, f"{root}/hourly_sentiment")
    files.write_csv(hourly_radiation(station_lines), f"{root}/hourly_radiation", order_by="time",
                    header_names=files.HOURLY_RADIATION_HEADER)
    radiation = files.read_csv(spark, f"{root}/hourly_radiation", files.HOURLY_RADIATION_SCHEMA)

    flagged = ts.sigma_outliers(hourly, "sentiment", 3.0, 1)
    files.write_csv(flagged.where(~F.col("is_outlier")).drop("is_outlier"), f"{root}/sentiment_clean",
                    order_by="time")
    files.write_csv(flagged.where("is_outlier").drop("is_outlier"), f"{root}/sentiment_outliers",
                    order_by="time")
    clean_sample = files.read_csv(spark, f"{root}/sentiment_clean", files.HOURLY_SENTIMENT_SCHEMA)

    profiles = calendar_profiles(clean_series(hourly, 0))
    files.write_csv(profiles, f"{root}/calendar_profiles", order_by="profile")
    profiles = files.read_csv(spark, f"{root}/calendar_profiles",
                              "profile string, bucket int, mean_sentiment double, hours long")
    files.write_csv(calendar_uniformity(profiles, lo, hi), f"{root}/calendar_uniformity", order_by="test")

    pear = pearson_summary(hourly, radiation).select(
        F.lit("pearson").alias("method"), F.col("measure").alias("pair"), F.col("r").alias("value"),
        F.lit(None).cast("double").alias("p"), "n")
    spear = spearman_summary(clean_sample, radiation).select(
        F.lit("spearman").alias("method"), "pair", F.col("rho").alias("value"), "p", "n")
    pear.unionByName(spear).write.mode("overwrite").parquet(f"{root}/correlations")
    return spark.read.parquet(f"{root}/correlations")


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL stating what some jobs return, over the tables registered as views
# under their own names; the tests compare the jobs with them.

LEXICON_LOAD_SQL = """
WITH d AS (SELECT DISTINCT * FROM sentiment_lexicon)
SELECT lang, lower(trim(form)) AS form, pos,
       avg(coalesce(polarity, 0.0)) AS polarity,
       avg(coalesce(subjectivity, 0.0)) AS subjectivity,
       avg(coalesce(intensity, 1.0)) AS intensity,
       count(*) AS senses
FROM d GROUP BY lang, lower(trim(form)), pos
"""

COLUMN_COUNTS_SQL = """
SELECT * FROM (
  SELECT 'id_str' AS "column", count(id_str) AS non_null FROM post_archive UNION ALL
  SELECT 'created_at', count(created_at) FROM post_archive UNION ALL
  SELECT 'timestamp_ms', count(timestamp_ms) FROM post_archive UNION ALL
  SELECT 'text', count(text) FROM post_archive UNION ALL
  SELECT 'extended_tweet', count(extended_tweet) FROM post_archive UNION ALL
  SELECT 'user', count("user") FROM post_archive UNION ALL
  SELECT 'metadata', count(metadata) FROM post_archive UNION ALL
  SELECT 'retweet_count', count(retweet_count) FROM post_archive UNION ALL
  SELECT 'retweeted_status', count(retweeted_status) FROM post_archive UNION ALL
  SELECT 'source_file', count(source_file) FROM post_archive UNION ALL
  SELECT '*', count(*) FROM post_archive)
"""

ARCHIVE_RANGE_SCAN_SQL = """
SELECT source_file, count(*) AS "rows" FROM post_archive
WHERE TRY_CAST(substr(source_file, 1, 4) AS INTEGER) BETWEEN 2012 AND 2014
GROUP BY source_file
"""

STATION_MEAN_SQL = """
WITH d AS (
  SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM station_lines
  WHERE NOT starts_with(line, '#') AND length(trim(line)) > 0),
f AS (
  SELECT
    CASE WHEN length(line) >= 21 THEN try_strptime(trim(substr(line, 1, 21)), '%Y-%m-%d %H:%M:%S') END AS time,
    CASE WHEN length(line) >= 109 THEN TRY_CAST(nullif(trim(substr(line, 90, 20)), '') AS DOUBLE) END AS latitude,
    CASE WHEN length(line) >= 169 THEN TRY_CAST(nullif(trim(substr(line, 150, 20)), '') AS DOUBLE) END AS radiation
  FROM d)
SELECT time, avg(radiation) AS radiation, count(radiation) AS stations
FROM f WHERE latitude > 50 AND time IS NOT NULL GROUP BY time
"""

POST_TIMES_SQL = """
SELECT id_str AS id,
  coalesce(
    CASE WHEN regexp_full_match(timestamp_ms, '[0-9]+')
         THEN make_timestamp((TRY_CAST(timestamp_ms AS BIGINT) // 1000) * 1000000) END,
    try_strptime(regexp_extract(created_at, '^\\S+ (.+)$', 1), '%b %d %H:%M:%S %z %Y')::TIMESTAMP) AS time,
  CASE WHEN timestamp_ms IS NOT NULL THEN 'new' ELSE 'old' END AS era,
  source_file
FROM post_archive
"""
