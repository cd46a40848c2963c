"""Continuous ingest of landed post files into a flat post table, flagging keyword matches.

The stream reads the landing folder with the declared post schema, flattens
each record and appends it to a Parquet table through the file sink, whose
commit log in the checkpoint folder makes every file count exactly once
across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from heliomood.sources.posts import flatten_posts
from heliomood.streaming.hourly import landed_stream

_WORD = r"[\p{L}\p{N}_]"


def keyword_pattern(keyword: str) -> str:
    """Case-insensitive whole-word pattern of a keyword."""
    special = set("\\.[]{}()*+-?^$|")
    k = "".join("\\" + c if c in special else c for c in keyword)
    return f"(?i)(?<!{_WORD}){k}(?!{_WORD})"


def first_keyword(text: Column, keywords: list[str]) -> Column:
    """The first listed keyword found in the text as a whole word, else null."""
    out = F.lit(None).cast("string")
    for k in reversed(keywords):
        out = F.when(text.rlike(keyword_pattern(k)), F.lit(k)).otherwise(out)
    return out


def tag_posts(posts: DataFrame, keywords: list[str]) -> DataFrame:
    """Flattened posts with text, plus matched and keyword columns."""
    flat = flatten_posts(posts).where(F.col("text").isNotNull())
    kw = first_keyword(F.col("text"), keywords)
    return flat.select("id", "author", "time", "language", "shares", "text",
                       kw.isNotNull().alias("matched"), kw.alias("keyword"))


def start(spark: SparkSession, landing_root: str, keywords: list[str], out_path: str, checkpoint: str,
          available_now: bool = True, max_files: int = 1000) -> StreamingQuery:
    """Start appending tagged posts to ``out_path``."""
    w = (tag_posts(landed_stream(spark, landing_root, max_files), keywords).writeStream
         .format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
         .outputMode("append"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()
