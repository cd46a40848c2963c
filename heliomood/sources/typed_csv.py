"""CSV files whose header names each column's type, such as ``score (INTEGER)``.

Files are UTF-8 with a byte-order mark, all values are quoted and null is written
as ``None``. A text that reads ``None`` itself, with or without backslashes
before it, gets one more backslash, so it comes back as text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Type names in headers, and the column types they are read as.
TYPES = {"INTEGER": "bigint", "FLOAT": "double", "TEXT": "string", "BOOLEAN": "boolean", "DATE": "date", "TIMESTAMP": "timestamp"}
# Other column types that can be written, and the type name they get.
WIDENED = {"tinyint": "INTEGER", "smallint": "INTEGER", "int": "INTEGER", "float": "FLOAT"}
BOM = "﻿"


def _quoted(value: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))


def write_typed_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to the new folder ``path``; each file in it is a whole typed CSV file with its own header."""
    names = {kind: name for name, kind in TYPES.items()} | WIDENED
    unknown = [f"{c} {kind}" for c, kind in df.dtypes if kind not in names]
    if unknown:
        raise ValueError(f"no header type for {', '.join(unknown)}")
    header = BOM + ",".join('"%s (%s)"' % (c.replace('"', '""'), names[kind]) for c, kind in df.dtypes)

    def cell(position: int, kind: str) -> Column:
        value = F.col(f"c{position}").cast("string")
        text = F.regexp_replace(value, r"\A(\\*None)\z", r"\\$1") if kind == "string" else value
        return _quoted(F.coalesce(text, F.lit("None")))

    def with_header(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"line": [header]})
        yield from batches

    cells = [cell(i, kind) for i, (_, kind) in enumerate(df.dtypes)]
    rows = df.toDF(*(f"c{i}" for i in range(len(cells)))).select(F.concat_ws(",", *cells).alias("line"))
    rows.mapInPandas(with_header, "line string").write.text(path)


def read_typed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read typed CSV files that share a header; the header gives names and types, and a column without a type is text."""
    reader = spark.read.options(header=True, multiLine=True, escape='"', lineSep="\n", encoding="UTF-8", nullValue="None",
                                enforceSchema=True)
    header = [re.fullmatch(r"(.*?)(?: \((\w+)\))?", name, re.S).groups() for name in reader.csv(path).columns]
    rows = reader.schema(", ".join(f"c{i} string" for i in range(len(header)))).csv(path)

    def value(position: int, kind: str) -> Column:
        text = F.col(f"c{position}")
        return F.regexp_replace(text, r"\A\\(\\*None)\z", "$1") if kind == "string" else text.cast(kind)

    return rows.select(*(value(i, TYPES.get((kind or "TEXT").upper(), "string")).alias(name.removeprefix(BOM))
                         for i, (name, kind) in enumerate(header)))
