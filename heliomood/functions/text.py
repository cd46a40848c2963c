"""Column expressions for cleaning texts, built from Spark SQL string functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flood_cap(text, n: int = 3) -> Column:
    """Cut every run of more than n equal characters to n."""
    return F.regexp_replace(_col(text), r"(?s)(.)\1{%d,}" % n, "$1" * n)


def collapse_space(text) -> Column:
    """Replace runs of spaces, tabs and line breaks by one space and trim."""
    return F.trim(F.regexp_replace(_col(text), r"[ \t\r\n\f\u000B]+", " "))


def is_latin(text) -> Column:
    """True when every letter is in the Latin script; a text without letters is Latin."""
    return ~_col(text).rlike(r"(?U)[\p{L}&&[^\p{IsLatin}]]")


def decamel(text) -> Column:
    """Split camel case: a lower-case letter followed by an upper-case one gets a space."""
    return F.regexp_replace(_col(text), r"(\p{Ll})(\p{Lu})", "$1 $2")
