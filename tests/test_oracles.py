import math

import duckdb
import pytest

from heliomood.plans import study

CASES = [
    ("lexicon_load", study.lexicon_load_job, study.LEXICON_LOAD_SQL, ["sentiment_lexicon"]),
    ("column_counts", study.column_counts_job, study.COLUMN_COUNTS_SQL, ["post_archive"]),
    ("archive_range_scan", study.archive_range_scan_job, study.ARCHIVE_RANGE_SCAN_SQL, ["post_archive"]),
    ("station_mean", study.station_mean_job, study.STATION_MEAN_SQL, ["station_lines"]),
    ("post_times", study.post_times_job, study.POST_TIMES_SQL, ["post_archive"]),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name,job,sql,tables", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, name, job, sql, tables):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    want = _rows(con.execute(sql).fetchall())
    got = _rows([tuple(r) for r in job(spark, sf001).collect()])
    assert len(got) == len(want)
    assert got == want
