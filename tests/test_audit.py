import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from heliomood.plans import audit


def test_effect_equals_a_fit_with_an_intercept_per_cell(spark):
    rnd = random.Random(3)
    start = dt.datetime(2012, 3, 24)
    rows = []
    for i in range(900):
        x = rnd.random() * 100
        rows.append((start + dt.timedelta(hours=i), 0.01 * x + (i % 24) * 0.3 + rnd.gauss(0, 1), x, float(i % 24), None if i % 5 else x * x))
    df = spark.createDataFrame(rows, "time timestamp, sentiment double, radiation double, ma_7d double, ma_30d double")
    got = {r.measure: r for r in audit.effect_within_cells(df, "UTC").collect()}
    for name, k in (("radiation", 2), ("ma_30d", 4)):
        used = [r for r in rows if r[k] is not None]
        cells = sorted({(r[0].hour, r[0].month) for r in used})
        x = np.array([[r[k]] + [float((r[0].hour, r[0].month) == c) for c in cells] for r in used])
        y = np.array([r[1] for r in used])
        fit, rest, *_ = np.linalg.lstsq(x, y, rcond=None)
        df_ = len(used) - len(cells) - 1
        r = got[name]
        assert (r.n, r.cells) == (len(used), len(cells)) and r.effect == pytest.approx(fit[0])
        assert r.stderr == pytest.approx(float(np.sqrt(rest[0] / df_ * np.linalg.inv(x.T @ x)[0, 0])))
        assert 0 <= r.p <= 1
    assert (got["ma_7d"].effect, got["ma_7d"].stderr, got["ma_7d"].p) == (None, None, None)


def test_landing_audit(spark):
    at = lambda h: str(int(dt.datetime(2014, 10, 5, h, 30, tzinfo=dt.timezone.utc).timestamp() * 1000))
    file = lambda h: f"201410/20141005-{h}.out.gz"
    rows = [("1", at(10), "a", file(10)), ("1", at(10), "a", file(10)), ("2", at(9), None, file(10)), ("1", at(10), "a", file(13)),
            ("3", at(12), "c", file(13)), ("3", at(13), "c", file(13)), ("4", at(1), None, "other"), ("5", at(1), "x", file(99))]
    df = spark.createDataFrame(rows, "id_str string, timestamp_ms string, text string, source_file string").withColumn("created_at", F.lit(None).cast("string"))
    got = {r.hour and r.hour.hour: tuple(r)[1:] for r in audit.landing_audit(df).collect()}
    assert got == {10: (True, 3, 1, 2, 0, 1, 1), 11: (False, 0, 0, 0, 0, 0, 0), 12: (False, 0, 0, 0, 0, 0, 0),
                   13: (True, 3, 0, 2, 1, 2, 0), None: (True, 2, 0, 2, None, None, 1)}


def line(time, code, latitude, radiation):
    return f"{time:<21}{code:>20}{'Place':>48}{latitude:>20}{'5.0':>20}{'0':>20}{radiation:>20}" + "0".rjust(20) * 3


def test_station_coverage(spark):
    lines = [line("2012-05-01 00:10:00", "A", "52.0", "7"), line("2012-05-01 00:20:00", "A", "52.0", "8"), line("2012-05-01 00:20:00", "A", "52.0", "8"),
             line("2012-05-01 02:00:00", "A", "52.0", ""), line("2012-05-01 03:00:00", "A", "52.0", "****"), line("2012-05-03 01:00:00", "B", "12.2", "9"),
             line("2012-05-02 23:00:00", "A", "52.0", "5"), line("no time", "A", "52.0", "5"), line("2012-05-01 05:00:00", "", "52.0", "5")[:120], "# comment"]
    df = spark.createDataFrame([("f", i, l) for i, l in enumerate(lines)], "file_name string, line_no long, line string")
    got = {(r.station, r.day and r.day.day): tuple(r)[2:] for r in audit.station_coverage(df.unionByName(df)).collect()}
    hours = lambda *has: [h for h in range(24) if h not in has]
    # The hourly series runs from midnight of the first day to the last reading time, on the third day, of any home station.
    assert got[("A", 1)][:3] == (2, hours(0), 1) and got[("A", 2)][:3] == (1, hours(23), 0)
    assert got[("B", 3)][:3] == (1, hours(1), 0) and got[("B", 1)][:3] == (0, hours(), 0) and got[("A", 3)][:3] == (0, hours(), 0)
    assert got[("A", 1)][3] == got[("B", 1)][3] and 0 not in got[("A", 1)][3] and 1 in got[("A", 1)][3]
    assert got[("A", None)] == (None, None, 1, None) and got[(None, 1)] == (None, None, 1, None)
    assert len(got) == 8
