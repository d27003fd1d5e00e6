"""Breaks planted into invented daily counts are found, and steady feeds show none."""

import datetime as dt

import numpy as np

from clinmorph.plans import feeds

START = dt.date(2020, 1, 1)


def _counts(seed, days=900, mean=60.0):
    """Counts that grow by a half over the time and fall to a third on weekends."""
    rng = np.random.default_rng(seed)
    return [int(rng.poisson(mean * (1 + i / days / 2) * (1 / 3 if (START + dt.timedelta(i)).weekday() >= 5 else 1))) for i in range(days)]


def _found(spark, tables):
    rows = [(t, START + dt.timedelta(i), n) for t, counts in tables.items() for i, n in enumerate(counts)]
    daily = spark.createDataFrame(rows, "table_name string, day date, rows long")
    return {(r.table_name, (r.day - START).days, r.kind): r for r in feeds.feed_breaks(daily).collect()}


def test_steady_feeds_have_no_breaks(spark):
    tables = {f"t{i}": _counts(i, mean=m) for i, m in enumerate([0.5, 3, 20, 60, 400, 5000])}
    assert _found(spark, tables | {"short": [5, 9], "constant": [7] * 200, "one": [3]}) == {}


def test_planted_breaks_are_found_on_their_day(spark):
    missing, doubled, halved = _counts(11), _counts(12), _counts(13)
    missing[401] = 0
    doubled[899] *= 3
    halved[500:] = [n // 2 for n in halved[500:]]
    found = _found(spark, {"missing": missing, "doubled": doubled, "halved": halved})
    assert {k for k in found if k[0] != "halved"} == {("missing", 401, "day"), ("doubled", 899, "day")}
    assert found["missing", 401, "day"].score < -5 and found["doubled", 899, "day"].score > 5
    levels = [k[1] for k in found if k[0] == "halved" and k[2] == "level"]
    assert len(levels) == 1 and abs(levels[0] - 500) <= 2
    change = found["halved", levels[0], "level"]
    assert 0.4 < change.rows / change.expected < 0.6 and change.score < -5


def test_days_without_rows_count_as_zero(spark):
    raw = {"visit": spark.sql("SELECT * FROM VALUES (timestamp_ntz'2020-01-01 10:00:00'), (timestamp_ntz'2020-01-01 23:59:59'), "
                              "(timestamp_ntz'2020-01-04 00:00:00'), (NULL) AS t(contact_date)"),
           "problem": spark.sql("SELECT timestamp_ntz'2020-01-01 10:00:00' AS noted_date").limit(0)}
    got = [(r.table_name, r.day.day, r.rows) for r in feeds.daily_rows(raw).orderBy("day").collect()]
    assert got == [("visit", 1, 2), ("visit", 2, 0), ("visit", 3, 0), ("visit", 4, 1)]
    assert feeds.feed_breaks(feeds.daily_rows(raw)).collect() == []
