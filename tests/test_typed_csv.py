import datetime
import glob

import pytest

from heliomood.session import scratch_path
from heliomood.sources.typed_csv import read_typed_csv, write_typed_csv

# Made-up texts that CSV files often lose or change.
TEXTS = ["plain", "", " ", "  padded\t", 'say "hi", twice', '"', '""', "two\nlines", "\n", "a\r\nb", "ends\r", "None", "\\None", "\\\\None",
         "none", "null", "back\\slash", '\\"', "é 😀 ñ", "a,b", None, "#x", "'", "﻿mark"]


def test_all_values_come_back(spark):
    rows = [(i, i % 3 if i % 5 else None, t, i / 3, i % 2 == 0, datetime.date(2015, 1, 1 + i), None) for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, 'id long, score int, `odd "name" (x)` string, share double, ok boolean, day date, empty string')
    path = scratch_path(spark, "typed")
    write_typed_csv(df.repartition(3), path)
    back = read_typed_csv(spark, path)
    assert back.columns == df.columns
    assert [k for _, k in back.dtypes] == ["bigint", "bigint", "string", "double", "boolean", "date", "string"]
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == rows
    for name in glob.glob(path.removeprefix("file:") + "/part-*"):
        assert open(name, "rb").read().startswith(b'\xef\xbb\xbf"id (INTEGER)","score (INTEGER)","odd ""name"" (x) (TEXT)"')


def test_tables_without_rows_and_types_without_a_name(spark):
    path = scratch_path(spark, "typed")
    write_typed_csv(spark.createDataFrame([], "id long, text string"), path)
    assert read_typed_csv(spark, path).dtypes == [("id", "bigint"), ("text", "string")]
    assert read_typed_csv(spark, path).count() == 0
    with pytest.raises(ValueError, match="places array<int>"):
        write_typed_csv(spark.createDataFrame([], "places array<int>"), path)
