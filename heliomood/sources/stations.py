"""Daily fixed-width radiation files of the weather stations.

Each data line holds fields of widths 21, 20, 48 and then seven of 20, right
aligned after the first: time, station code, station name, latitude,
longitude, altitude, mean global radiation (W/m²), its minimum and maximum,
and sunshine minutes. Lines starting with `#` are comments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Width of a complete data line (21 + 20 + 48 + 7 * 20 characters).
LINE_WIDTH = 229
# Used fields as 1-based (start, length).
FIELDS = {"time": (1, 21), "code": (22, 20), "station": (42, 48), "latitude": (90, 20), "radiation": (150, 20)}
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _field(line: Column, name: str) -> Column:
    """Trimmed field text; null when the line is too short to hold the whole field or it is blank."""
    start, length = FIELDS[name]
    raw = F.trim(F.substring(line, start, length))
    return F.when((F.length(line) >= start + length - 1) & (F.length(raw) > 0), raw)


def read_station_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read station files as (file_name, line_no, line).

    Each daily file is small, so it is read whole and split into numbered
    lines; files are distributed over tasks.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    whole = spark.read.option("wholetext", "true").text(paths)
    name = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1)
    lines = whole.select(name.alias("file_name"),
                         F.posexplode(F.split(F.col("value"), r"\r?\n")).alias("line_no", "line"))
    return lines.withColumn("line_no", F.col("line_no").cast("long"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Drop comment and blank lines; keep one row per (file_name, line_no)."""
    keep = ~F.col("line").startswith("#") & (F.length(F.trim(F.col("line"))) > 0)
    return lines.where(keep).dropDuplicates(["file_name", "line_no"])


def parse_readings(lines: DataFrame) -> DataFrame:
    """Typed fields of data lines plus a `malformed` flag.

    A field that is empty, cut off by a short line, or not a number or time is
    null. A line is malformed when it is shorter than a full line, its time
    does not parse, or a non-empty numeric field does not parse.
    """
    line = F.col("line")
    t_raw, lat_raw, rad_raw = _field(line, "time"), _field(line, "latitude"), _field(line, "radiation")
    time = F.try_to_timestamp(t_raw, F.lit(TIME_FORMAT))
    lat, rad = lat_raw.try_cast("double"), rad_raw.try_cast("double")
    malformed = ((F.length(line) < LINE_WIDTH) | time.isNull()
                 | (lat_raw.isNotNull() & lat.isNull()) | (rad_raw.isNotNull() & rad.isNull()))
    return lines.select(
        "file_name", F.col("line_no").cast("long").alias("line_no"), time.alias("time"),
        _field(line, "code").alias("code"), _field(line, "station").alias("station"), lat.alias("latitude"), rad.alias("radiation"),
        malformed.alias("malformed"), "line",
    )


def station_readings(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(readings, malformed) from raw station lines.

    readings: (file_name, line_no, time, station, latitude, radiation) for every data line;
    malformed: (file_name, line_no, line) of short or unparsable data lines.
    """
    parsed = parse_readings(data_lines(lines))
    readings = parsed.select("file_name", "line_no", "time", "station", "latitude", "radiation")
    bad = parsed.where("malformed").select("file_name", "line_no", "line")
    return readings, bad


def station_mean(readings: DataFrame, min_latitude: float = 50.0) -> DataFrame:
    """Mean radiation per reading time over stations north of ``min_latitude``.

    Returns (time, radiation, stations) where stations counts non-null values.
    """
    r = readings.where((F.col("latitude") > min_latitude) & F.col("time").isNotNull())
    return r.groupBy("time").agg(F.avg("radiation").alias("radiation"),
                                 F.count("radiation").alias("stations"))
