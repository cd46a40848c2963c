"""Names in texts, shared phrases, neighbour votes, ROC areas and exact tests against plain versions of the same sums."""

import math
import random

import pytest
from heliomood.operators import text
from heliomood.plans import reviews


def test_longest_names_from_left_to_right(spark):
    names = spark.createDataFrame([("New York", "LOC"), ("york", "ORG"), ("York", "PERS"), (" New  York Times ", "ORG"), ("Times", None),
                                   ("  ", "LOC")], "entry string, kind string")
    posts = spark.createDataFrame([("a", "NEW york, new York times York"), ("b", "York New"), ("c", None), ("d", ""), ("e", "times! Times")],
                                  "id string, text string")
    found = sorted(map(tuple, text.entity_mentions(posts, names, "id", "text").collect()))
    assert found == [("a", 0, "NEW york", "LOC"), ("a", 3, "new York times", "ORG"), ("a", 6, "York", "PERS"), ("b", 0, "York", "PERS"),
                     ("e", 0, "times", None), ("e", 2, "Times", None)]


def test_shared_phrases(spark):
    texts = spark.createDataFrame([(1, "a b c d"), (2, "A, b c x a b c"), (3, "b c d"), (4, "b c"), (5, None), (6, "")], "id long, text string")
    found = {(r.a, r.b): r.overlap for r in text.shared_phrases(texts, "id", "text", 3).collect()}
    assert found == {(1, 2): 0.5, (2, 1): 0.2, (1, 3): 0.5, (3, 1): 1.0}


def test_shared_phrases_are_not_sent_through_the_driver(spark, capsys):
    texts = spark.createDataFrame([(1, "a b c d"), (2, "a b c")], "id long, text string")
    text.shared_phrases(texts, "id", "text", 3).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_balanced_classes_keep_the_smallest_ids(spark, tmp_path):
    rows = [(i, 1 if i % 3 else -1, "text" if i % 5 else " ") for i in range(60)] + [(60, None, "text"), (61, 1, None)]
    spark.createDataFrame(rows, "review_id long, score int, review string").write.parquet(str(tmp_path / "labelled_reviews.parquet"))
    by_class = {x: [i for i, s, t in rows if s == x and t == "text"] for x in (1, -1)}
    n = min(map(len, by_class.values()))
    assert {tuple(r) for r in reviews.class_rebalance_job(spark, str(tmp_path)).collect()} == {
        (i, x) for x, ids in by_class.items() for i in ids[:n]}
