"""Secrets in texts: known forms by pattern, unknown ones by how random their characters look.

Three patterns find assigned credentials, access key ids and long hexadecimal
strings. Beyond them, every long run of key characters is scored by two Markov
models of character pairs, one trained on random strings and one on ordinary
identifiers. A run whose log-likelihood ratio outweighs the odds against a
secret is reported too. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliomood.session import read_table

# Kinds in reporting order: pattern, least length, and the group that the length counts.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    "access": (r"AKIA[A-Z0-9]+", 20, 0),
    "hex": (r"[0-9a-f]{24,}", 24, 0),
}
RANDOM = "random"
# Runs that the Markov models score, and the log-odds that a run must reach: a million to one.
RUN = r"[A-Za-z0-9+/_=-]{16,}"
LOG_ODDS = math.log(1e6)
CODES = 128
SMOOTHING = 0.5
# Most documents whose known secrets are samples of random strings, and most whose words are ordinary samples.
SECRET_DOCS, WORD_DOCS = 20_000, 2_000
REDACTED = "[secret]"
SPAN = "array<struct<start:int,kind:int,end:int,value:string>>"


def _matches(text: Column, pattern: str, kind: int, group: int = 0) -> Column:
    """Leftmost non-overlapping matches as (start, kind, end, value), in characters, end excluded.

    The texts between the matches give their places.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else hits
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    found = F.zip_with(F.arrays_zip(gaps.alias("gap"), hits.alias("hit")), values, lambda x, v: F.struct(
        x["gap"].alias("gap"), F.length(x["hit"]).alias("size"), v.alias("value")))
    none = F.array().cast(SPAN)

    def place(acc: Column, x: Column) -> Column:
        start = acc["at"] + x["gap"]
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), (start + x["size"]).alias("end"),
                        x["value"].alias("value"))
        return F.struct((start + x["size"]).alias("at"), F.concat(acc["spans"], F.array(span).cast(SPAN)).alias("spans"))

    placed = F.aggregate(F.filter(found, lambda x: x["size"].isNotNull()),
                         F.struct(F.lit(0).alias("at"), none.alias("spans")), place)["spans"]
    return F.when(text.rlike(pattern), placed).otherwise(none)


def known_secrets(text: Column) -> Column:
    """Matches of the patterns that are long enough, by start and then kind."""
    def long_enough(least: int):
        return lambda s: F.length(s["value"]) >= least

    found = [F.filter(_matches(text, pattern, k, group), long_enough(least))
             for k, (pattern, least, group) in enumerate(KINDS.values())]
    return F.array_sort(F.concat(*found))


def _pairs(samples: DataFrame) -> DataFrame:
    """(label, first, second, n): counts of neighbouring characters, as codes, in (label, value)."""
    pair = F.explode(F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.substring("value", i, 2)))
    return (samples.where(F.length("value") > 1).select("label", pair.alias("pair"))
            .select("label", F.ascii("pair").alias("first"), F.ascii(F.substring("pair", 2, 1)).alias("second"))
            .where(f"first < {CODES} and second < {CODES}").groupBy("label", "first", "second")
            .agg(F.count(F.lit(1)).alias("n")))


def fit(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of character codes, random (label 1) against ordinary (label 0).

    ``samples`` is (label, value). The counts that reach the driver are bounded
    by the number of code pairs. Without samples of both labels all ratios are 0.
    """
    counts = {(r.label, r["first"], r["second"]): r.n for r in _pairs(samples).collect()}
    if len({label for label, _, _ in counts}) < 2:
        return [0.0] * CODES * CODES
    rows = {}
    for (label, first, _), n in counts.items():
        rows[label, first] = rows.get((label, first), 0) + n

    def likelihood(label: int, first: int, second: int) -> float:
        n = counts.get((label, first, second), 0) + SMOOTHING
        return math.log(n / (rows.get((label, first), 0) + SMOOTHING * CODES))

    return [likelihood(1, a, b) - likelihood(0, a, b) for a in range(CODES) for b in range(CODES)]


def labelled_samples(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(label, value): values of known secrets as random strings, the other long words as ordinary identifiers.

    All documents are searched for known secrets. SECRET_DOCS of those that have
    one and WORD_DOCS of all are taken, chosen by a hash of their id.
    """
    def some(of: DataFrame, n: int) -> DataFrame:
        ids = of.select(id_col).orderBy(F.xxhash64(id_col), id_col).limit(n)
        return docs.join(F.broadcast(ids), id_col, "left_semi").select(F.col(text_col).alias("text"))

    holders = docs.where(F.size(known_secrets(F.col(text_col))) > 0)
    secret = some(holders, SECRET_DOCS).select(F.explode(known_secrets(F.col("text"))["value"]).alias("value"))
    plain = F.regexp_replace("text", "|".join(f"({p})" for p, _, _ in KINDS.values()), " ")
    word = some(docs, WORD_DOCS).select(F.explode(F.regexp_extract_all(plain, F.lit(r"[A-Za-z0-9+/_=-]{4,}"), F.lit(0))).alias("value"))
    return secret.select(F.lit(1).alias("label"), "value").unionByName(word.select(F.lit(0).alias("label"), "value"))


def _log_ratio(value: Column, table: Column) -> Column:
    """Sum of the table's ratios over the neighbouring characters of an ASCII string."""
    code = lambda i: F.ascii(F.substring(value, i, 1))
    return F.aggregate(F.sequence(F.lit(1), F.length(value) - 1), F.lit(0.0),
                       lambda acc, i: acc + F.get(table, code(i) * CODES + code(i + 1)))


def unused(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to differ from all columns."""
    while name.lower() in map(str.lower, docs.columns):
        name = "_" + name
    return name


def scan(docs: DataFrame, ratios: list[float], text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """``docs`` with the column ``spans_col``: every secret as (start, kind, end, value), by start and then kind.

    kind counts the entries of KINDS; the number after them marks runs found by
    the Markov models, reported where no pattern matched. A null text has no spans.
    """
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    text = F.coalesce(F.col(text_col), F.lit(""))
    known_col = unused(docs, "_known")
    known = docs.withColumn(known_col, known_secrets(text))
    runs = F.filter(_matches(text, RUN, len(KINDS)), lambda s: _log_ratio(s["value"], table) >= LOG_ODDS)
    new = F.filter(runs, lambda r: ~F.exists(known_col, lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])))
    return known.withColumn(spans_col, F.array_sort(F.concat(known_col, new))).drop(known_col)


def redacted(scanned: DataFrame, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """The rows of :func:`scan` with every secret replaced by a mark, without the column ``spans_col``."""
    text = F.col(text_col)
    cut = F.aggregate(
        spans_col, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(s["start"] >= acc["at"], F.concat(acc["parts"], F.array(
                F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(REDACTED)))).otherwise(acc["parts"]).alias("parts")),
        lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substring(text, acc["at"] + 1, F.length(text))))
    return scanned.withColumn(text_col, F.when(F.size(spans_col) > 0, cut).otherwise(text)).drop(spans_col)


def _listed(spans: Column) -> Column:
    """kind:start:end of every span, comma-joined."""
    names = F.array(*map(F.lit, [*KINDS, RANDOM]))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: secrets of each known kind, a digest of their places, and the places of all secrets."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = scan(docs, fit(labelled_samples(docs)))
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    known = F.filter("spans", lambda s: s["kind"] < len(KINDS))
    return found.select("doc_id", *(count(k).alias(f"n_{name}") for k, name in enumerate(KINDS)),
                        F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
