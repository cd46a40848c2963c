"""Changes to stored tables."""

from pyspark.sql import functions as F

from heliomood.operators import tables

SCHEMA = "id string, text string, shares long, file string"
ROWS = [("1", "a", 3, "f1"), ("1", "a", 5, "f2"), ("1", "b", None, "f2"), ("2", "c", None, "f1"), ("2", "c", None, "f1"),
        ("3", None, 1, "f1"), (None, "d", 1, "f1")]
LATEST = {("1", "a", 5, "f2"), ("2", "c", None, "f1"), ("3", None, 1, "f1")}


def test_merging_gives_the_same_table_in_any_order_and_when_repeated(spark):
    batches = [spark.createDataFrame(part, SCHEMA) for part in (ROWS[:2], ROWS[2:5], ROWS[5:])]
    for order in ([0, 1, 2], [2, 1, 0], [1, 0, 1, 2, 2]):
        table = None
        for n in order:
            table = tables.merged(table, batches[n], "id", ["file", "shares"])
        rows = [tuple(r) for r in table.collect()]
        assert len(rows) == 3 and set(rows) == LATEST


def test_checked_rows_have_one_first_row_per_key(spark):
    rows = tables.checked(spark.createDataFrame(ROWS, SCHEMA), "id", ["text"], ["file", "shares"]).collect()
    assert sorted((r.id or "", r.reason or "") for r in rows) == [
        ("", "null id"), ("1", ""), ("1", "repeated id"), ("1", "repeated id"), ("2", ""), ("2", "repeated id"), ("3", "null text")]
    assert [r.shares for r in rows if r.id == "1" and r.reason is None] == [3]


def test_rewriting_leaves_rows_alone_where_a_condition_is_null(spark):
    table = spark.createDataFrame([("x", 1), ("", 2), (None, 3), ("y", None), ("x", 1)], "name string, n int")
    new = tables.rewritten(table, F.col("name") == "", F.col("n") < 3, {"n": F.col("n") + 10, "name": F.col("n").cast("string")})
    assert sorted(map(str, (tuple(r) for r in new.collect()))) == sorted(map(str, [("1", 11), ("1", 11), (None, 3), ("y", None)]))
    assert new.schema == table.schema
