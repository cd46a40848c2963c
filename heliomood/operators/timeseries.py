"""Time-series operators: hourly binning, regular grids, moving averages, gap filling.

Series here are tables with an explicit time column and optional series keys
(``by``). Window functions partition by those keys; an hourly series without
keys has one row per hour, so its length is bounded by the time span, not by
the volume of the data behind it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_MICROS = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_start(t) -> Column:
    """Start of the UTC hour holding ``t`` (independent of the session zone)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(t)) / HOUR_SECONDS) * HOUR_SECONDS)


def hour_end(t) -> Column:
    """End of the UTC hour holding ``t``: an hour is [start, start + 1 h)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(t)) / HOUR_SECONDS) * HOUR_SECONDS + HOUR_SECONDS)


def hourly_mean(df: DataFrame, time_col: str, value_col: str, count_col: str | None = None,
                label: str = "end", value_name: str = "value", count_name: str = "n") -> DataFrame:
    """Mean of ``value_col`` per UTC hour and count of non-null ``count_col``.

    Rows with a null time are dropped; hours without rows give no row. The
    hour is labelled by its end (``label='end'``) or start. The aggregation is
    partial per partition before the shuffle, so only one row per hour and
    partition crosses the network.
    """
    key = hour_end(time_col) if label == "end" else hour_start(time_col)
    aggs = [F.avg(value_col).alias(value_name)]
    if count_col is not None:
        aggs.append(F.count(count_col).alias(count_name))
    return df.where(F.col(time_col).isNotNull()).groupBy(key.alias(time_col)).agg(*aggs)


def hourly_grid(df: DataFrame, time_col: str = "time", by: list[str] | None = None) -> DataFrame:
    """Every hour start from the first to the last hour present in ``df`` (per ``by`` group)."""
    by = by or []
    bounds = df.groupBy(*by).agg(F.min(hour_start(time_col)).alias("_lo"), F.max(hour_start(time_col)).alias("_hi"))
    return bounds.select(*by, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR"))).alias(time_col))


def resample_hourly(df: DataFrame, time_col: str, value_col: str, by: list[str] | None = None) -> DataFrame:
    """Hourly mean labelled by the hour start, on a gap-free grid (empty hours are null)."""
    by = by or []
    means = df.groupBy(*by, hour_start(time_col).alias(time_col)).agg(F.avg(value_col).alias(value_col))
    grid = hourly_grid(df, time_col, by)
    return grid.join(means, [*by, time_col], "left")


def _ordered(by: list[str] | None, order_col: str):
    w = Window.partitionBy(*by) if by else Window
    return w.orderBy(order_col)


def moving_avg_rows(df: DataFrame, value_col: str, n: int, order_col: str = "time",
                    by: list[str] | None = None, out_col: str | None = None) -> DataFrame:
    """Trailing mean over the last ``n`` rows (fewer at the start), nulls skipped."""
    w = _ordered(by, order_col).rowsBetween(1 - n, 0)
    return df.withColumn(out_col or f"{value_col}_ma{n}", F.avg(value_col).over(w))


def moving_avg_centered(df: DataFrame, value_col: str, k: int = 10, order_col: str = "time",
                        by: list[str] | None = None, out_col: str = "smoothed") -> DataFrame:
    """Mean over the row and up to ``k`` rows on each side, nulls skipped."""
    w = _ordered(by, order_col).rowsBetween(-k, k)
    return df.withColumn(out_col, F.avg(value_col).over(w))


def moving_avg_time(df: DataFrame, value_col: str, days: int, time_col: str = "time",
                    by: list[str] | None = None, out_col: str | None = None) -> DataFrame:
    """Trailing mean over the time range (t - days, t]: lower bound excluded, row included."""
    micros = F.unix_micros(F.col(time_col))
    w = (Window.partitionBy(*by) if by else Window).orderBy(micros).rangeBetween(1 - days * DAY_MICROS, 0)
    return df.withColumn(out_col or f"{value_col}_{days}d", F.avg(value_col).over(w))


def cumulative_sum(df: DataFrame, value_col: str, order_col: str = "time", by: list[str] | None = None,
                   out_col: str = "total") -> DataFrame:
    """Running total of ``value_col`` up to and including each row's order value."""
    w = _ordered(by, order_col).rangeBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out_col, F.sum(value_col).over(w))


def interpolate_linear(df: DataFrame, cols: list[str], order_col: str = "time",
                       by: list[str] | None = None) -> DataFrame:
    """Fill nulls by linear interpolation on row position.

    Nulls between two known values are interpolated; trailing nulls take the
    last known value; leading nulls stay null.
    """
    base = _ordered(by, order_col)
    df = df.withColumn("_pos", F.row_number().over(base))
    # Both look-ups use growing frames (from the partition start to the row),
    # once in ascending and once in descending order, so each is linear; a
    # frame running to the partition end would be re-aggregated for every row.
    before = base.rowsBetween(Window.unboundedPreceding, 0)
    w = Window.partitionBy(*by) if by else Window
    after = w.orderBy(F.col("_pos").desc()).rowsBetween(Window.unboundedPreceding, 0)
    for c in cols:
        known_pos = F.when(F.col(c).isNotNull(), F.col("_pos"))
        pv, pp = F.last(c, ignorenulls=True).over(before), F.last(known_pos, ignorenulls=True).over(before)
        nv, np_ = F.last(c, ignorenulls=True).over(after), F.last(known_pos, ignorenulls=True).over(after)
        df = df.withColumns({"_pv": pv, "_pp": pp, "_nv": nv, "_np": np_})
        filled = (F.when(F.col(c).isNotNull(), F.col(c))
                  .when(F.col("_pv").isNull(), F.lit(None))
                  .when(F.col("_nv").isNull(), F.col("_pv"))
                  .otherwise(F.col("_pv") + (F.col("_nv") - F.col("_pv"))
                             * (F.col("_pos") - F.col("_pp")) / (F.col("_np") - F.col("_pp"))))
        df = df.withColumn(c, filled.cast("double")).drop("_pv", "_pp", "_nv", "_np")
    return df.drop("_pos")


def sigma_outliers(df: DataFrame, value_col: str, k: float = 3.0, ddof: int = 1,
                   by: list[str] | None = None, out_col: str = "is_outlier") -> DataFrame:
    """Flag values more than ``k`` standard deviations from their group's mean.

    ``ddof=1`` uses the sample deviation, ``ddof=0`` the population one. Values
    exactly on a bound and null values are inliers; a group whose deviation is
    undefined has no outliers. The per-group statistics are one small row per
    group, joined back on the group keys (a constant key when ``by`` is empty).
    """
    by = list(by or [])
    keys = by or ["_grp"]
    src = df if by else df.withColumn("_grp", F.lit(0))
    sd = F.stddev_samp(value_col) if ddof == 1 else F.stddev_pop(value_col)
    stats = src.groupBy(*keys).agg(F.avg(value_col).alias("_m"), sd.alias("_s"))
    v = F.col(value_col)
    lo, hi = F.col("_m") - k * F.col("_s"), F.col("_m") + k * F.col("_s")
    flag = F.coalesce((v < lo) | (v > hi), F.lit(False))
    out = src.join(F.broadcast(stats) if not by else stats, keys, "left").withColumn(out_col, flag)
    return out.drop("_m", "_s", *([] if by else ["_grp"]))
