"""Changes to stored tables: merging redelivered rows, checked loading, bulk update and delete.

Parquet tables are not changed in place. Each function returns the table's next
version, which the caller writes to a new folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merged(table: DataFrame | None, batch: DataFrame, key: str, newest: list[str]) -> DataFrame:
    """``table`` with the rows of ``batch`` put in or updated; one row per non-null ``key``.

    Of several versions of a row the largest by the columns ``newest`` stays,
    nulls lowest, then by the other columns. So batches may come in any order,
    and more than once.
    """
    rows = batch if table is None else table.unionByName(batch)
    order = newest + [c for c in rows.columns if c not in (key, *newest)]
    latest = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(*order)).alias("_row"))
    return latest.select(*(key if c == key else F.col("_row")[c].alias(c) for c in rows.columns))


def checked(rows: DataFrame, key: str, required: list[str], oldest: list[str]) -> DataFrame:
    """``rows`` with the column ``reason``: why a row may not be loaded, or null.

    A row needs ``key`` and the ``required`` columns, and must be the first of its
    key by the columns ``oldest``, nulls lowest, then by the others.
    """
    order = oldest + [c for c in rows.columns if c not in (key, *oldest)]
    first = F.row_number().over(Window.partitionBy(key).orderBy(*order)) == 1
    reason = F.when(~first, F.lit("repeated " + key))
    for c in reversed(required):
        reason = F.when(F.col(c).isNull(), F.lit("null " + c)).otherwise(reason)
    # Rows without a key stay out of the window, where they would form one group.
    without = rows.where(F.col(key).isNull()).withColumn("reason", F.lit("null " + key))
    return rows.where(F.col(key).isNotNull()).withColumn("reason", reason).unionByName(without)


def rewritten(table: DataFrame, delete: Column | None = None, update: Column | None = None,
              values: dict[str, Column] | None = None) -> DataFrame:
    """``table`` without the rows where ``delete`` is true, and with ``values`` where ``update`` is true.

    A condition that is null leaves its row alone. New values are worked out from the old row.
    """
    kept = table if delete is None else table.where(~F.coalesce(delete, F.lit(False)))
    if update is None:
        return kept
    return kept.select(*(
        F.when(update, values[f.name].cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name) if f.name in (values or {})
        else f.name for f in table.schema.fields))
