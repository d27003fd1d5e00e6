"""Laws of loads on top of earlier loads, and of keeping a stored table up to date."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clinmorph.operators import versions
from clinmorph.operators.versions import latest_version, update_table
from clinmorph.plans import later_loads
from clinmorph.plans.later_loads import ROW_NUMBERS, add_load, research_table, withdraw_patients
from clinmorph.plans.load import CdmLoad
from clinmorph.sources.raw import load_raw
from clinmorph.sources.schemas import CDM_TABLES, CROSSWALK

SECRET = "test-secret"


def _stored(spark, location):
    return spark.read.parquet(latest_version(spark, location)[0])


def test_update_keeps_appends_and_withdraws(spark):
    location = os.path.join(tempfile.mkdtemp(prefix="versions-"), "t")

    def state(values):
        return spark.createDataFrame([(None, v, 0.5) for v in values], "conditionid long, a string, b double")

    steps = [(["x", "x", None, "y"], (0, 4, 0, 4)), (["x", "x", None, "y", None, "z"], (4, 2, 0, 6)),
             (["x", None, None, "z"], (6, 0, 2, 4)), (["x", None, None, "z"], (4, 0, 0, 4)), ([], (4, 0, 4, 0))]
    ids = {}
    for values, expected in steps:
        assert tuple(update_table(location, state(values), SECRET, "conditionid").values()) == expected
        rows = _stored(spark, location).collect()
        assert Counter(r.a for r in rows) == Counter(values)
        assert len({r.conditionid for r in rows}) == len(rows) and None not in {r.conditionid for r in rows}
        now = {r.a: r.conditionid for r in rows if values.count(r.a) == 1}
        assert all(ids[a] == i for a, i in now.items() if a in ids and a != "x")
        ids = now


def test_first_rows_are_not_compared_with_anything(spark, monkeypatch):
    monkeypatch.setattr(versions, "compare_rows", lambda *_: pytest.fail("there is nothing to compare with"))
    location = os.path.join(tempfile.mkdtemp(prefix="versions-"), "t")
    rows = spark.createDataFrame([(None, a) for a in ("x", "x", None)], "conditionid long, a string")
    assert tuple(update_table(location, rows, SECRET, "conditionid").values()) == (0, 3, 0, 3)
    stored = _stored(spark, location).collect()
    assert Counter(r.a for r in stored) == Counter(["x", "x", None]) and len({r.conditionid for r in stored}) == 3


def test_second_load_equals_one_load_of_everything(spark, sf0001):
    raw = load_raw(spark, sf0001)
    early = {"patient": "crc32(pat_id) % 3 <> 0", "visit": "pat_enc_csn_id % 3 <> 0", "charge_txn": "crc32(cpt_code) % 2 = 0"}
    first = {t: raw[t].where(f"coalesce({early[t]}, false)") if t in early else raw[t] for t in raw}
    second = {t: raw[t].where(f"NOT coalesce({early[t]}, false)") if t in early else
              raw[t] if t == "code_map" else raw[t].limit(0) for t in raw}
    base = tempfile.mkdtemp(prefix="loads-")
    research, private = os.path.join(base, "research"), os.path.join(base, "private")

    def keys(number, name):
        return spark.read.parquet(os.path.join(private, "crosswalks", f"load={number}", name))

    add_load(spark, first, 1, research, private, SECRET, "SITE1")
    changes = add_load(spark, second, 2, research, private, SECRET, "SITE1").collect()
    assert [r.table_name for r in changes] == CDM_TABLES
    assert all(r.row_count == r.first_rows + r.added_rows - r.removed_rows for r in changes)
    for name in CROSSWALK:
        assert keys(1, name).exceptAll(keys(2, name)).count() == 0
    whole = CdmLoad(spark, sf0001, SECRET, "SITE1", raw=raw, earlier_crosswalks=os.path.join(private, "crosswalks", "load=2"))
    for r in changes:
        drop = ROW_NUMBERS.get(r.table_name, "")
        stored, fresh = research_table(spark, research, r.table_name), whole.table(r.table_name, numbered=False)
        assert stored.count() == r.row_count
        assert stored.drop(drop).exceptAll(fresh.drop(drop)).count() == 0 == fresh.drop(drop).exceptAll(stored.drop(drop)).count()
        if drop:
            assert stored.select(drop).distinct().count() == r.row_count
    again = add_load(spark, second, 2, research, private, SECRET, "SITE1").collect()
    assert all(r.added_rows == r.removed_rows == 0 for r in again)


def test_withdrawn_patients_leave_and_stay_out(spark, sf0001):
    raw = load_raw(spark, sf0001)
    base = tempfile.mkdtemp(prefix="withdrawal-")
    research, private = os.path.join(base, "research"), os.path.join(base, "private")

    def crosswalk(number, name):
        return spark.read.parquet(os.path.join(private, "crosswalks", f"load={number}", name))

    add_load(spark, raw, 1, research, private, SECRET, "SITE1")
    before = {name: research_table(spark, research, name) for name in CDM_TABLES}
    leaving = raw["patient"].where("crc32(pat_id) % 4 = 0").select("pat_id")
    listed = leaving.unionByName(leaving).unionByName(spark.createDataFrame([("nobody",), (None,)], "pat_id string"))
    report = {r.table_name: r for r in withdraw_patients(spark, listed, 2, research, private).collect()}
    assert set(report) == {*CDM_TABLES, "patient_crosswalk", "encounter_crosswalk"}
    patids = {r.patid for r in crosswalk(1, "patient_crosswalk").join(leaving, leaving["pat_id"] == F.col("patid_ide")).collect()}
    visits = raw["visit"].join(leaving, "pat_id").join(crosswalk(1, "encounter_crosswalk"), F.col("pat_enc_csn_id") == F.col("encounterid_ide"))
    encounters = {r.encounterid for r in visits.collect()}
    assert report["patient_crosswalk"].removed_rows == len(patids) > 0 and report["encounter_crosswalk"].removed_rows == len(encounters) > 0
    left = {}
    for name in CDM_TABLES:
        expected = Counter(r for r in before[name].collect() if r.patid not in patids and getattr(r, "encounterid", None) not in encounters)
        left[name] = Counter(research_table(spark, research, name).collect())
        assert left[name] == expected
        assert (report[name].removed_rows, report[name].row_count) == (before[name].count() - expected.total(), expected.total())
    again = withdraw_patients(spark, listed, 3, research, private).collect()
    assert all(r.removed_rows == 0 for r in again)
    # Nothing but a new visit and diagnosis of a withdrawn patient arrives; all tables are computed over all rows again.
    visit = raw["visit"].join(leaving, "pat_id", "left_semi").where("visit_provider_id IS NOT NULL").select(*raw["visit"].columns).limit(1)
    new = {t: rows if t == "code_map" else rows.limit(0) for t, rows in raw.items()}
    new["visit"] = visit.withColumn("pat_enc_csn_id", F.lit(999_999_999_999))
    new["visit_dx"] = spark.createDataFrame([(999_999_999_999, "250.0")], raw["visit_dx"].schema)
    changes = add_load(spark, new, 4, research, private, SECRET, "SITE1").collect()
    assert all(r.added_rows == r.removed_rows == 0 for r in changes)
    assert all(Counter(research_table(spark, research, name).collect()) == left[name] for name in CDM_TABLES)
    assert crosswalk(4, "encounter_crosswalk").count() == report["encounter_crosswalk"].row_count


def test_few_withdrawals_do_not_shuffle_whole_tables(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="withdrawal-")
    research, private = os.path.join(base, "research"), os.path.join(base, "private")
    people = spark.range(20_000).selectExpr("concat('p', id) AS pat_id", "id AS pat_enc_csn_id")
    people.write.parquet(os.path.join(private, "raw", "visit", "load=1"))
    keys = {"patient_crosswalk": ("concat('p', id) AS patid_ide", "id + 1000000 AS patid", "-1 AS date_shift"),
            "encounter_crosswalk": ("id AS encounterid_ide", "id + 500 AS encounterid"),
            "provider_crosswalk": ("concat('d', id) AS providerid_ide", "id AS providerid")}
    for name, columns in keys.items():
        spark.range(20_000).selectExpr(*columns).write.parquet(os.path.join(private, "crosswalks", "load=1", name))
    for name in CDM_TABLES:
        spark.range(20_000).selectExpr("id + 1000000 AS patid", "id + 500 AS encounterid").write.parquet(
            os.path.join(research, name, "v=1"))
    plans = []
    monkeypatch.setattr(later_loads, "write_table", lambda rows, _: plans.append(rows._jdf.queryExecution().executedPlan().toString()))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        report = withdraw_patients(spark, people.where("pat_enc_csn_id < 3"), 2, research, private).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert all(r.removed_rows == 3 for r in report)
    assert len(plans) == len(CDM_TABLES) and not any("SortMergeJoin" in plan for plan in plans)


def test_only_days_with_changes_are_compared(spark, monkeypatch):
    compared, compare = [], versions.compare_rows
    monkeypatch.setattr(versions, "compare_rows", lambda *tables: compared.append([t.count() for t in tables]) or compare(*tables))
    day = [None, *(dt.date(2020, 1, n) for n in range(1, 7))]
    same = [(day[1], "a", None)] * 3 + [(day[2], None, None), (None, "a", "b")]
    # Equal numbers of rows that differ in copies or in the place of a NULL only.
    before = [*same, (day[3], "a", None), *[(day[4], "a", "a")] * 2, (day[4], "b", "b"), (day[5], "x", "")]
    after = [*same, (day[3], None, "a"), (day[4], "a", "a"), *[(day[4], "b", "b")] * 2, (day[6], "x", "")]
    schema = "id long, day date, one string, other string"
    tables = [spark.createDataFrame([(i + shift, *row) for i, row in enumerate(rows)], schema) for rows, shift in ((before, 0), (after, 50))]
    found = {tuple(r) for r in versions.changed_rows(*tables, ignore=("id",)).collect()}
    assert found == {(day[3], "a", None, 1, 0), (day[3], None, "a", 0, 1), (day[4], "a", "a", 2, 1), (day[4], "b", "b", 1, 2),
                     (day[5], "x", "", 1, 0), (day[6], "x", "", 0, 1)}
    assert compared == [[5, 5]]
    lost = tables[0].where("day IS NOT NULL")
    assert [tuple(r) for r in versions.changed_rows(*(t.drop("id") for t in (tables[0], lost))).collect()] == [(None, "a", "b", 1, 0)]
    assert compared[1:] == [[1, 0]]
