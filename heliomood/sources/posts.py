"""Landed post files: declared schema, reader and flattening.

Posts land as gzip JSON-lines files, one per hour, in month folders
(`YYYYMM/YYYYMMDD-HH.out.gz`). Two schema eras exist: older rows carry only a
textual `created_at`, newer ones also `timestamp_ms`. One declared schema
covers both, so every file is read exactly once with no schema inference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliomood.functions.dates import post_era, post_time

# Fields of a landed post record that the jobs use (both eras).
POST_SCHEMA = T.StructType([
    T.StructField("id_str", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("timestamp_ms", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("extended_tweet", T.StructType([T.StructField("full_text", T.StringType())])),
    T.StructField("user", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("profile_image_url", T.StringType()),
    ])),
    T.StructField("metadata", T.StructType([T.StructField("iso_language_code", T.StringType())])),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("retweeted_status", T.StructType([
        T.StructField("id_str", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("user", T.StructType([T.StructField("screen_name", T.StringType())])),
    ])),
])

# Landed file name relative to the landing root: month folder and hourly file.
SOURCE_FILE_PATTERN = r"([0-9]{6}/[^/]+)$"


def source_file_of_path(path: Column) -> Column:
    """`YYYYMM/YYYYMMDD-HH.out.gz` from a full file path."""
    return F.regexp_extract(path, SOURCE_FILE_PATTERN, 1)


def year_folders(root: str, begin_year: int, end_year: int) -> list[str]:
    """Month folders of the years begin_year..end_year (both included) below a landing root.

    Selecting folders by path lets the listing skip other years entirely.
    """
    root = root.rstrip("/")
    return [f"{root}/{y}{m:02d}" for y in range(begin_year, end_year + 1) for m in range(1, 13)]


def read_landed_posts(spark: SparkSession, roots: str | list[str], schema: T.StructType = POST_SCHEMA,
                      fields: list[str] | None = None) -> DataFrame:
    """Read every landed `*.out.gz` JSON-lines file below the given folders, once each.

    The schema is declared (no inference pass); ``fields`` narrows it to the
    named top-level fields, so the JSON parser skips the rest. Folders are
    listed recursively in parallel rather than expanded as a glob, which
    matters with tens of thousands of hourly files. Adds `source_file`, taken
    from each row's file path.
    """
    if fields is not None:
        schema = T.StructType([f for f in schema.fields if f.name in fields])
    roots = [roots] if isinstance(roots, str) else list(roots)
    df = (spark.read.schema(schema).option("mode", "PERMISSIVE")
          .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.out.gz").json(roots))
    return df.withColumn("source_file", source_file_of_path(F.col("_metadata.file_path")))


def with_time(df: DataFrame) -> DataFrame:
    """Add `time` (UTC event time) and `era` to landed post rows."""
    return df.withColumn("time", post_time()).withColumn("era", post_era())


def flatten_posts(df: DataFrame, *keep: str) -> DataFrame:
    """Nested post records → (id, author, time, language, shares, is_repost, text).

    The text is the extended text when present, else the plain text; a repost
    is rebuilt as `RT @author: original text`. Columns named in ``keep`` are added as they are.
    """
    rs = F.col("retweeted_status")
    is_repost = rs.isNotNull()
    own = F.coalesce(F.col("extended_tweet.full_text"), F.col("text"))
    repost_text = F.concat(F.lit("RT @"), rs["user"]["screen_name"], F.lit(": "), rs["text"])
    return df.select(
        F.col("id_str").alias("id"),
        F.col("user.screen_name").alias("author"),
        post_time().alias("time"),
        F.lower(F.col("metadata.iso_language_code")).alias("language"),
        F.col("retweet_count").cast("long").alias("shares"),
        is_repost.alias("is_repost"),
        F.when(is_repost, repost_text).otherwise(own).alias("text"),
        *keep,
    )
