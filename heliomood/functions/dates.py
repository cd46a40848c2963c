"""Column expressions that turn the post archive's date fields into UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Textual creation date of the archive, `Sat Jan 01 00:10:00 +0000 2011`, read
# without its leading weekday name (the weekday is not checked).
CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"
# ISO form some rows carry instead, `2013-07-02T13:56:45Z`.
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_digits(ms) -> Column:
    """True where the value is a non-empty run of decimal digits."""
    return _col(ms).rlike("^[0-9]+$")


def epoch_ms_to_seconds(ms) -> Column:
    """Epoch milliseconds given as digits, cut to whole seconds; null otherwise."""
    ms = _col(ms)
    v = F.when(epoch_digits(ms), ms.try_cast("bigint"))
    return F.timestamp_seconds(F.floor(v / F.lit(1000)))


def epoch_ms_to_millis(ms) -> Column:
    """Epoch milliseconds given as digits, kept to the millisecond; null otherwise."""
    ms = _col(ms)
    return F.timestamp_millis(F.when(epoch_digits(ms), ms.try_cast("bigint")))


def parse_created_at(created_at) -> Column:
    """Parse `EEE MMM dd HH:mm:ss +0000 yyyy` in UTC; any other form gives null.

    The weekday name is cut off first, because the week-based `EEE` pattern
    cannot be parsed by Spark's datetime parser.
    """
    rest = F.regexp_extract(_col(created_at), r"^\S+ (.+)$", 1)
    return F.try_to_timestamp(rest, F.lit(CREATED_AT_FORMAT))


def parse_iso_instant(value) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ssZ`; null otherwise."""
    return F.try_to_timestamp(_col(value), F.lit(ISO_FORMAT))


def post_time(timestamp_ms="timestamp_ms", created_at="created_at") -> Column:
    """Event time of a landed post: epoch milliseconds when given, else the textual date."""
    return F.coalesce(epoch_ms_to_seconds(timestamp_ms), parse_created_at(created_at))


def post_era(timestamp_ms="timestamp_ms") -> Column:
    """'new' for rows of the newer schema (they carry timestamp_ms), else 'old'."""
    return F.when(_col(timestamp_ms).isNotNull(), F.lit("new")).otherwise(F.lit("old"))
