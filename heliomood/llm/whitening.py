"""Whitening of embeddings: uncorrelated components of variance 1, from exact whole-number covariances.

The covariance of two dimensions follows from three variances, as
Var(a + b) = Var(a) + Var(b) + 2 Cov(a, b) (polarisation). So the only things
summed over the rows are squares of centred values: of every dimension, and of
the sum of every two. Entries are whole numbers, centred on the whole number
next to their mean; the rest of the mean is taken off exactly at the end. No
rounding enters before the small covariance matrix is complete.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliomood.llm.topk import quantized
from heliomood.session import read_table

COMPONENTS = 8
# Added to every entry of an embedding, so that all are positive.
SHIFT = 100_000
# Rows summed at a time, and the largest centred entry whose squares then fit 64 bits.
ROWS, SMALL = 2048, 1 << 25


def _batch(**columns: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)


def _whole(numbers: Iterable[int]) -> pa.Array:
    return pa.array([Decimal(int(x)) for x in numbers], pa.decimal128(38))


def _pieces(batches: Iterator[pa.RecordBatch], width: int = 0) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Up to ROWS rows at a time, and their vectors as a matrix; zeros follow the entries of short ones."""
    for whole in batches:
        for first in range(0, len(whole), ROWS):
            b = whole.slice(first, ROWS)
            vectors = b.column("weights")
            sizes = vectors.value_lengths().to_numpy()
            out = np.zeros((len(b), max(width, int(sizes.max(initial=0)))), np.int64)
            out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
            yield b, out


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(dim, total) per task; at -1 the number of rows."""
    rows, total = 0, np.zeros(0, object)
    for _, x in _pieces(batches):
        short, long = sorted((x.astype(object).sum(0), total), key=len)
        total = long.copy()
        total[:len(short)] += short
        rows += len(x)
    yield _batch(dim=pa.array(range(-1, len(total)), pa.int32()), total=_whole([rows, *total]))


def _exact(y: np.ndarray) -> np.ndarray:
    """Whole numbers whose squares can be summed without overflow."""
    return y if np.abs(y).max(initial=0) < SMALL else y.astype(object)


def _squares(centre: np.ndarray):
    """(a, b, total) per task: squares of centred entries a (where a = b) and of sums of entries a and b."""
    a, b = np.triu_indices(len(centre))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(a), object)
        for _, x in _pieces(batches, len(centre)):
            y = np.ascontiguousarray(_exact(x - centre).T)
            found = []
            for i, row in enumerate(y):
                sums = y[i:] + row
                sums[0] = row
                found.append((sums * sums).sum(1))
            total += np.concatenate(found)
        yield _batch(a=a.astype(np.int32), b=b.astype(np.int32), total=_whole(total))
    return run


def covariance(squares: np.ndarray, rest: np.ndarray, n: int) -> np.ndarray:
    """Covariances of the dimensions from whole numbers.

    ``squares`` holds the sums of squares of centred entries (diagonal) and of
    sums of two of them (above it), ``rest`` the sums of the centred entries.
    """
    width = len(rest)
    spread = np.zeros((width, width), object)
    for a, b in zip(*np.triu_indices(width)):
        mean = rest[a] if a == b else rest[a] + rest[b]
        spread[a, b] = n * squares[a, b] - mean * mean
    own = spread.diagonal()
    out = np.zeros((width, width))
    for a, b in zip(*np.triu_indices(width)):
        twice = 2 * own[a] if a == b else spread[a, b] - own[a] - own[b]
        out[a, b] = out[b, a] = twice / (2 * n * n)
    return out


def _summed(df: DataFrame, keys: list[str]) -> list:
    return df.groupBy(*keys).agg(F.sum("total").alias("total")).collect()


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whiten (id, weights array<long>) on its largest principal components.

    Returns a row per vector and component: id, component (from 1, by falling
    variance), n (vectors), deviation (decimal: sum over dimensions of
    (n x entry - total of the dimension)^2, exact), whitened, explained (the
    component's share of all variance) and identity_error (how far the measured
    covariances of ``whitened`` are from the identity, the same in every row).

    Short vectors count as ending in zeros; repeated rows each count. Components
    without variance can't be scaled and are left out, so that a single vector,
    or equal ones only, give no rows. So do no vectors at all.
    """
    kind = vectors.schema["id"].dataType.simpleString()
    columns = f"id {kind}, component int, squares decimal(38,0), crossed decimal(38,0), whitened double, explained double"
    totals = {r.dim: int(r.total) for r in _summed(vectors.select("weights").mapInArrow(_totals, "dim int, total decimal(38,0)"), ["dim"])}
    n, sums = totals.pop(-1, 0), [totals[d] for d in sorted(totals) if d >= 0]
    centre = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
    rest = np.array([s - n * int(c) for s, c in zip(sums, centre)], object)

    squares = np.zeros((len(sums), len(sums)), object)
    found = vectors.select("weights").mapInArrow(_squares(centre), "a int, b int, total decimal(38,0)")
    for r in _summed(found, ["a", "b"]) if sums else []:
        squares[r.a, r.b] = int(r.total)
    values, axes = np.linalg.eigh(covariance(squares, rest, n)) if sums else (np.zeros(0), np.zeros((0, 0)))
    values, axes = values[::-1], axes[:, ::-1]
    count = min(components, int((values > values.max(initial=0) * len(values) * np.finfo(float).eps).sum()))
    scaled = axes[:, :count] / np.sqrt(values[:count])
    mean, explained = (rest / max(n, 1)).astype(float), values[:count] / values.sum()
    rest_whole = rest.astype(np.int64)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, count))
        for _, x in _pieces(batches, len(centre)):
            z = (x - centre - mean) @ scaled
            total += z.T @ z
        a, b = np.indices(total.shape, np.int32)
        yield _batch(a=a.ravel(), b=b.ravel(), total=total.ravel())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b, x in _pieces(batches, len(centre)):
            y = _exact(x - centre)
            each = np.repeat(np.arange(len(b)), count)
            yield _batch(
                id=b.column("id").take(pa.array(each)), component=np.tile(np.arange(1, count + 1, dtype=np.int32), len(b)),
                squares=_whole((y * y).sum(1)).take(pa.array(each)), crossed=_whole(y @ rest_whole).take(pa.array(each)),
                whitened=((x - centre - mean) @ scaled).ravel(), explained=np.tile(explained, len(b)))

    error = max((abs(r.total / n - (r.a == r.b)) for r in _summed(
        vectors.select("weights").mapInArrow(products, "a int, b int, total double"), ["a", "b"])), default=0.0) if count else 0.0
    # (n y - r)^2 summed over the dimensions, y being the centred entry and r what centring left over.
    whole = lambda x: F.lit(Decimal(int(x)))
    deviation = whole(n * n) * F.col("squares") - whole(2 * n) * F.col("crossed") + whole(sum(r * r for r in rest))
    found = vectors.select("id", "weights") if count else vectors.select("id", "weights").limit(0)
    return found.mapInArrow(rows, columns).select(
        "id", "component", F.lit(n).cast("long").alias("n"), deviation.cast("decimal(38,0)").alias("deviation"), "whitened", "explained",
        F.lit(float(error)).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their eight largest components; a deviation too large for 64 bits is null."""
    vectors = quantized(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding").select(
        "id", F.transform("weights", lambda x: x + SHIFT).alias("weights"))
    return whitened(vectors).withColumn("deviation", F.expr("try_cast(deviation AS bigint)")).withColumnRenamed("id", "vec_id")
