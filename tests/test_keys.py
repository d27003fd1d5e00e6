"""Dense numbering, pseudonyms and date offsets."""

import pytest
from pyspark.sql import functions as F

from clinmorph.operators import keys
from clinmorph.plans import crosswalks

SECRET = "test-secret"


def _ids(df, col):
    return sorted(r[col] for r in df.select(col).collect())


def test_row_ids_dense_and_repeatable_across_partitionings(spark):
    base = spark.range(0, 500).select((F.col("id") % 37).alias("k"), (F.col("id") % 5).cast("string").alias("s"))
    one = keys.row_ids(base.repartition(1), "rid", SECRET, 1000, None)
    many = keys.row_ids(base.repartition(7), "rid", SECRET, 1000, None)
    assert _ids(one, "rid") == list(range(1000, 1500))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_row_ids_identical_rows_get_consecutive_ids(spark):
    df = spark.createDataFrame([("a",)] * 4 + [("b",)] * 2 + [(None,)] * 3, "v string")
    out = keys.row_ids(df, "rid", SECRET, 10, None)
    assert _ids(out, "rid") == list(range(10, 19))
    by_value = {}
    for r in out.collect():
        by_value.setdefault(r.v, []).append(r.rid)
    for ids in by_value.values():
        assert sorted(ids) == list(range(min(ids), min(ids) + len(ids)))


def test_row_ids_hot_row_is_expanded_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(keys, "EXPAND_CHUNK", 3)
    df = spark.createDataFrame([("hot",)] * 10 + [("cold",)], "v string")
    out = keys.row_ids(df, "rid", SECRET, 0, None)
    assert _ids(out, "rid") == list(range(11))
    assert out.where("v = 'hot'").count() == 10


def test_row_ids_store_rows_once_and_move_no_digest(spark):
    """The rows are stored without a second shuffle, and the sort's shuffle carries only their columns and bucket."""
    df = spark.createDataFrame([(n % 7, str(n % 3)) for n in range(50)], "k bigint, s string")
    out = keys.row_ids(df, "rid", SECRET, 0, None)
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    below = plan.split("RepartitionByExpression")[1]
    assert "LogicalRDD" not in plan and "sha2" not in below and "sha2" in plan
    assert _ids(out, "rid") == list(range(50))


def test_row_ids_fail_past_maximum(spark):
    df = spark.range(0, 5).select(F.col("id").alias("k"))
    with pytest.raises(Exception, match="exceed"):
        keys.row_ids(df, "rid", SECRET, 10, 13, unique=True).collect()
    assert _ids(keys.row_ids(df, "rid", SECRET, 10, 14, unique=True), "rid") == list(range(10, 15))


def test_patient_crosswalk_is_one_to_one_in_range_and_repeatable(spark):
    patients = spark.range(0, 3000).select(F.concat(F.lit("Z"), F.col("id").cast("string")).alias("pat_id"))
    a = crosswalks.patient_crosswalk(patients.repartition(1), SECRET)
    b = crosswalks.patient_crosswalk(patients.repartition(5), SECRET)
    rows = a.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, b.collect()))
    ids = [r.patid for r in rows]
    assert len(set(ids)) == len(ids) == 3000
    assert all(999_999 <= i < 9_999_999_999 for i in ids)
    assert all(-364 <= r.date_shift <= -1 for r in rows)
    other = crosswalks.patient_crosswalk(patients, "another-secret").collect()
    assert {r.patid_ide: r.patid for r in other} != {r.patid_ide: r.patid for r in rows}


def test_provider_crosswalk_keeps_the_missing_provider(spark):
    visits = spark.createDataFrame([("P1",), ("P1",), (None,), ("P2",), ("p1",)], "visit_provider_id string")
    out = crosswalks.provider_crosswalk(visits, SECRET).collect()
    assert sorted(r.providerid for r in out) == [10000, 10001, 10002, 10003]
    assert {r.providerid_ide for r in out} == {"P1", "P2", "p1", None}
