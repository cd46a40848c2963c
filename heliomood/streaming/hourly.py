"""The hourly sentiment job run incrementally over post files as they land.

Each micro-batch of newly landed files is scored and reduced to partial sums
per UTC hour (sum of scores, timed rows, rows with text). Partials are stored
partitioned by (month, batch id) and written with dynamic partition overwrite,
so a batch replayed after a restart replaces exactly its own partials. Then
every month the batch touched is recomputed from all partials of that month
and its hour rows are rewritten, which revises an hour when late rows arrive.

Progress (which files were processed, which batches committed) lives in the
query's checkpoint folder; a restart resumes from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from heliomood.functions.dates import post_time
from heliomood.operators.sentiment import DUTCH, lexicon_load, polarity_of
from heliomood.operators.timeseries import hour_end
from heliomood.sources.posts import POST_SCHEMA, source_file_of_path


def landed_stream(spark: SparkSession, landing_root: str, max_files: int = 1000) -> DataFrame:
    """Streaming DataFrame of landed post files (declared schema, oldest files first)."""
    return (spark.readStream.schema(POST_SCHEMA).option("maxFilesPerTrigger", max_files)
            .option("latestFirst", "false").json(f"{landing_root.rstrip('/')}/*/*.out.gz")
            .withColumn("source_file", source_file_of_path(F.col("_metadata.file_path"))))


def _partials(batch: DataFrame, lexicon: DataFrame) -> DataFrame:
    timed = batch.select(post_time().alias("time"), "text").where(F.col("time").isNotNull())
    scored = polarity_of(timed, lexicon, "text", DUTCH, "score")
    hours = scored.groupBy(hour_end("time").alias("time")).agg(
        F.sum("score").alias("score_sum"), F.count(F.lit(1)).alias("rows"), F.count("text").alias("num_tweets"))
    return hours.withColumn("month", F.date_format("time", "yyyy-MM"))


def hours_from_partials(partials: DataFrame) -> DataFrame:
    """(time, sentiment, num_tweets, month) from stored partial sums."""
    h = partials.groupBy("month", "time").agg(F.sum("score_sum").alias("_s"), F.sum("rows").alias("_r"),
                                            F.sum("num_tweets").alias("num_tweets"))
    return h.select("time", (F.col("_s") / F.col("_r")).alias("sentiment"),
                    F.col("num_tweets").cast("long").alias("num_tweets"), "month")


def start(spark: SparkSession, landing_root: str, lexicon_raw: DataFrame, out_root: str, checkpoint: str,
          available_now: bool = True, max_files: int = 1000) -> StreamingQuery:
    """Start the incremental job; hour rows go to ``out_root``/hours (Parquet, partitioned by month)."""
    lexicon = lexicon_load(lexicon_raw)
    partial_path, hours_path = f"{out_root}/partials", f"{out_root}/hours"

    def merge(batch: DataFrame, batch_id: int) -> None:
        p = _partials(batch, lexicon).withColumn("batch", F.lit(batch_id))
        (p.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month", "batch").parquet(partial_path))
        stored = batch.sparkSession.read.parquet(partial_path)
        months = stored.where(F.col("batch") == batch_id).select("month").distinct()
        touched = stored.join(F.broadcast(months), "month", "left_semi")
        (hours_from_partials(touched).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month").parquet(hours_path))

    w = landed_stream(spark, landing_root, max_files).writeStream.foreachBatch(merge) \
        .option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_hours(spark: SparkSession, out_root: str) -> DataFrame:
    """The current hour rows: (time, sentiment, num_tweets)."""
    return spark.read.parquet(f"{out_root}/hours").select("time", "sentiment", "num_tweets")
