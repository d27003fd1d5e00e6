"""As-of lookups against scanning every event."""

import random

import pytest

from clinmorph.operators.asof import last_known


@pytest.mark.parametrize("slot", [7, 1000])
def test_last_known_equals_scan(spark, slot):
    rnd = random.Random(8)
    owner = lambda: rnd.choice([1, 1, 1, 2, 3, None])
    events = [(owner(), rnd.choice(["a", "b", None]), rnd.choice([None, *range(-50, 300)]), rnd.choice([None, 1.0, 2.5, -3.0])) for _ in range(400)]
    moments = [(owner(), rnd.choice([None, *range(-60, 320)])) for _ in range(200)]
    moments += moments[:20]
    want = set()
    for o, t in moments:
        for s in ("a", "b", None):
            known = [(at, v) for who, series, at, v in events if None not in (o, t, at, v) and (who, series) == (o, s) and at <= t]
            if known:
                want.add((o, t, s, *max(known)))
    got = last_known(spark.createDataFrame(moments, "who long, t long"), spark.createDataFrame(events, "who long, test string, t long, v double"),
                     "who", "test", "t", "v", slot)
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(want) > 200 and set(rows) == want
