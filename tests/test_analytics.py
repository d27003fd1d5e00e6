"""Sequence analyses against brute-force Python on small hand-built tables with odd rows."""

import datetime as dt
import random

from clinmorph.plans import analytics as A

D = dt.date


def _encounters(spark, n=160, seed=5):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        patid = rnd.choice([1, 2, 3, 4])
        day = None if rnd.random() < 0.08 else D(2020, 1, 1) + dt.timedelta(days=rnd.choice(range(0, 900, 7)))
        time = rnd.choice([None, "00:00", "08:30", "13:15"])
        enc_type = rnd.choice(["IP", "EI", "AV", None])
        discharge = None if day is None or rnd.random() < 0.1 else day + dt.timedelta(days=rnd.choice([0, 1, 3]))
        rows.append((10_000 + i, patid, day, time, discharge, enc_type))
    schema = "encounterid bigint, patid bigint, admit_date date, admit_time string, discharge_date date, enc_type string"
    return rows, spark.createDataFrame(rows, schema)


def _key(day, time, eid):
    return (day is not None, day or D(1, 1, 1), time is not None, time or "", eid)


def test_encounter_intervals(spark):
    rows, df = _encounters(spark)
    want = {}
    for patid in {r[1] for r in rows}:
        mine = sorted((r for r in rows if r[1] == patid), key=lambda r: _key(r[2], r[3], r[0]))
        prev = None
        for r in mine:
            days = (r[2] - prev[2]).days if prev is not None and r[2] is not None and prev[2] is not None else None
            want[r[0]] = (prev[0] if prev else None, days)
            prev = r
    got = {r.encounterid: (r.prev_encounterid, r.days_since_prev) for r in A.encounter_intervals(df).collect()}
    assert got == want


def test_readmission_30d(spark):
    rows, df = _encounters(spark)
    ip = [r for r in rows if r[5] in ("IP", "EI") and r[2] is not None]
    want = {}
    for r in ip:
        later = [o for o in ip if o[1] == r[1] and 1 <= (o[2] - r[2]).days <= 30]
        best = min(later, key=lambda o: (o[2], o[0])) if later else None
        want[r[0]] = (best[0], (best[2] - r[2]).days) if best else (None, None)
    got = {r.encounterid: (r.readmit_encounterid, r.days_to_readmit) for r in A.readmission_30d(df).collect()}
    assert got == want


def test_enrollment_episodes(spark):
    rows, df = _encounters(spark)
    want = {}
    for patid in {r[1] for r in rows}:
        mine = sorted((r for r in rows if r[1] == patid and r[2] is not None), key=lambda r: r[2])
        episodes, last = [], None
        for r in mine:
            if last is None or (r[2] - last).days > 365:
                episodes.append([])
            episodes[-1].append(r)
            last = r[2]
        for no, ep in enumerate(episodes, 1):
            discharges = [r[4] for r in ep if r[4] is not None]
            end = max(discharges) if discharges else max(r[2] for r in ep)
            want[(patid, no)] = (ep[0][2], end, len(ep))
    got = {(r.patid, r.episode_no): (r.start_date, r.end_date, r.encounters)
           for r in A.enrollment_episodes(df, 365).collect()}
    assert got == want


def test_concurrent_prescriptions(spark):
    rnd = random.Random(9)
    rows = []
    for _ in range(120):
        start = None if rnd.random() < 0.05 else D(2021, 1, 1) + dt.timedelta(days=rnd.randrange(60))
        end = None if start is None or rnd.random() < 0.05 else start + dt.timedelta(days=rnd.randrange(-2, 20))
        rows.append((rnd.choice([1, 2, 3]), start, end))
    df = spark.createDataFrame(rows, "patid bigint, start_date date, end_date date")
    want = {}
    for patid in {r[0] for r in rows}:
        counts = {}
        for _, s, e in (r for r in rows if r[0] == patid):
            if s is None or e is None or e < s:
                continue
            for k in range((e - s).days + 1):
                day = s + dt.timedelta(days=k)
                counts[day] = counts.get(day, 0) + 1
        if counts:
            peak = max(counts.values())
            want[patid] = (peak, min(d for d, c in counts.items() if c == peak))
    got = {r.patid: (r.max_active, r.first_peak_date) for r in A.concurrent_prescriptions(df).collect()}
    assert got == want


def test_lab_value_trend_and_unit_variants(spark):
    rows = [
        (1, "L1", "5", D(2020, 1, 1), None, "mg"), (1, "L1", "3", D(2020, 1, 1), None, "mg"),
        (1, "L1", "9", D(2020, 1, 1), "10:00", "g"), (1, "L1", "7", D(2020, 3, 1), "09:00", "mg"),
        (1, "L1", "8", D(2020, 3, 1), "09:00", None), (2, "L1", "4", D(2020, 1, 1), "10:00", "mg"),
        (2, None, "1", D(2020, 1, 1), "10:00", "x"), (2, None, "2", D(2020, 1, 2), "10:00", "y"),
        (3, "L2", None, D(2020, 1, 1), "10:00", "mg"), (3, "L2", "6", None, None, "mg"),
    ]
    df = spark.createDataFrame(rows, "patid bigint, lab_loinc string, result_num string, specimen_date date, "
                                     "specimen_time string, result_unit string")
    got = {(r.patid, r.lab_loinc): (r.n, r.first_value, r.last_value, r.change)
           for r in A.lab_value_trend(df).collect()}
    assert got == {(1, "L1"): (5, 3.0, 8.0, 5.0), (2, None): (2, 1.0, 2.0, 1.0)}
    units = {r.lab_loinc: (r.units, r.top_unit, r.top_share) for r in A.lab_unit_variants(df).collect()}
    assert units == {"L1": (2, "mg", 0.8), None: (2, "x", 0.5)}


def test_cohort_followup_window(spark):
    cohort = spark.createDataFrame([(1, D(2020, 1, 1)), (2, None), (3, D(2020, 6, 1))], "patid bigint, first_dx_date date")
    labs = spark.createDataFrame([
        (1, "L", D(2019, 12, 31)), (1, "L", D(2020, 1, 1)), (1, "L", D(2020, 3, 31)), (1, "L", D(2020, 4, 1)),
        (1, "M", D(2020, 1, 5)), (2, "L", D(2020, 1, 5)), (3, "L", D(2020, 8, 30)),
    ], "patid bigint, lab_loinc string, specimen_date date")
    got = {r.patid: (r.followups, r.first_followup_date) for r in A.cohort_lab_followup(cohort, labs, "L").collect()}
    assert got == {1: (2, D(2020, 1, 1)), 2: (0, None), 3: (1, D(2020, 8, 30))}
    assert A.most_common_loinc(labs) == "L"


def test_unit_factors_recover_conversions(spark):
    rnd = random.Random(11)
    values = [rnd.uniform(2, 9) for _ in range(900)]
    rows = [("glucose", "mmol/L", f"{v:.4f}") for v in values] + [("glucose", "mg/dL", f"{v * 18:.4f}") for v in values[:400]]
    rows += [("glucose", "MMOL/L", f"{v:.4f}") for v in values[:300]] + [("glucose", "zero", "0")] * 5
    rows += [("glucose", None, "1"), ("glucose", "mg/dL", None), (None, "x", "1"), ("one", "x", "1"), ("tie", "b", "4"), ("tie", "a", "2")]
    got = {(r.lab_loinc, r.result_unit): r for r in A.lab_unit_factors(spark.createDataFrame(
        rows, "lab_loinc string, result_unit string, result_num string")).collect()}
    assert set(got) == {("glucose", "mg/dL"), ("glucose", "MMOL/L"), ("glucose", "zero"), ("tie", "b")}
    for unit, factor, n in (("mg/dL", 1 / 18, 400), ("MMOL/L", 1, 300)):
        r = got["glucose", unit]
        assert r.main_unit == "mmol/L" and r.n == n and all(abs(f / factor - 1) < 0.15 for f in (r.factor_25, r.factor_50, r.factor_75))
    assert got["glucose", "zero"].factor_50 is None and tuple(got["tie", "b"][2:]) == ("a", 1, 0.5, 0.5, 0.5)
