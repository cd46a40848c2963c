"""CSV and JSON sinks of the study outputs, and readers for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def write_csv(df: DataFrame, path: str, order_by: str | None = None, header: bool = True,
              gzip: bool = False, single_file: bool = True, header_names: list[str] | None = None) -> None:
    """Write ``df`` as CSV, overwriting ``path``.

    ``single_file`` moves the rows into one task through a shuffle (so the
    stages before it keep their parallelism) and sorts them there; use it for
    series whose length is bounded, such as one row per hour.
    """
    if header_names:
        df = df.toDF(*header_names)
    if single_file:
        df = df.repartition(1)
        if order_by:
            df = df.sortWithinPartitions(order_by)
    elif order_by:
        df = df.orderBy(order_by)
    w = (df.write.mode("overwrite").option("header", str(header).lower())
         .option("timestampFormat", TIMESTAMP_FORMAT))
    if gzip:
        w = w.option("compression", "gzip")
    w.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str, header: bool = True) -> DataFrame:
    """Read CSV written by :func:`write_csv` with a declared schema."""
    return (spark.read.schema(schema).option("header", str(header).lower())
            .option("timestampFormat", TIMESTAMP_FORMAT).option("mode", "PERMISSIVE").csv(path))


HOURLY_SENTIMENT_SCHEMA = T.StructType([
    T.StructField("time", T.TimestampType()),
    T.StructField("sentiment", T.DoubleType()),
    T.StructField("num_tweets", T.LongType()),
])

HOURLY_RADIATION_SCHEMA = T.StructType([
    T.StructField("time", T.TimestampType()),
    T.StructField("radiation", T.DoubleType()),
    T.StructField("ma_7d", T.DoubleType()),
    T.StructField("ma_30d", T.DoubleType()),
])
# Header of the hourly radiation file.
HOURLY_RADIATION_HEADER = ["time", "radiation", "7d_ma", "30d_ma"]
