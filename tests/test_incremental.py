"""Laws of the incremental loads: order-independent merges and append-only crosswalks."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from clinmorph.plans import crosswalks, incremental
from clinmorph.sources.schemas import RAW

SECRET = "test-secret"


def _lab_rows(n=300, seed=11):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        rows.append((rnd.choice([1, 2, 3]), rnd.choice([7, 8]), rnd.choice([1, 3, None]),
                     dt.datetime(2020, 1, 1), None, rnd.choice([Decimal("1.5"), Decimal("2"), None]),
                     rnd.choice(["a", "B", None]), None, None, None, rnd.choice([1, 2, None]),
                     dt.datetime(2020, 1, 1) + dt.timedelta(hours=rnd.randrange(5))))
    return rows + rows[:20]


def test_merge_ignores_batch_boundaries_and_replays(spark):
    rows = _lab_rows()
    schema = RAW["lab_component"]
    whole = incremental.merge_current_state(None, spark.createDataFrame(rows, schema))
    shuffled = rows[:]
    random.Random(1).shuffle(shuffled)
    state = None
    for i in range(0, len(shuffled), 70):
        batch = spark.createDataFrame(shuffled[i:i + 70], schema)
        state = incremental.merge_current_state(state, batch)
        state = incremental.merge_current_state(state, batch)
    assert sorted(map(tuple, state.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)
    assert whole.count() == whole.select("order_proc_id", "component_id").distinct().count()


def test_later_preliminary_never_replaces_final_with_later_update(spark):
    schema = RAW["lab_component"]
    final = (1, 7, 3, None, None, Decimal("5"), "5", None, None, None, 1, dt.datetime(2020, 2, 1))
    prelim = (1, 7, 1, None, None, Decimal("4"), "4", None, None, None, 1, dt.datetime(2020, 1, 1))
    state = incremental.merge_current_state(spark.createDataFrame([final], schema), spark.createDataFrame([prelim], schema))
    assert state.first().result_status_c == 3


def test_patient_crosswalk_extension_keeps_existing_rows(spark):
    ids = [f"Z{i}" for i in range(400)]
    first = spark.createDataFrame([(i,) for i in ids[:250]], "pat_id string")
    everyone = spark.createDataFrame([(i,) for i in ids], "pat_id string")
    xw1 = crosswalks.patient_crosswalk(first, SECRET).checkpoint()
    added = incremental.extend_patient_crosswalk(xw1, everyone, SECRET).checkpoint()
    assert added.count() == 150
    full = xw1.unionByName(added)
    assert full.select("patid").distinct().count() == 400
    assert full.where((F.col("patid") < 999_999) | (F.col("patid") >= 9_999_999_999)).count() == 0
    again = incremental.extend_patient_crosswalk(full, everyone, SECRET)
    assert again.count() == 0
    repeat = incremental.extend_patient_crosswalk(xw1, everyone, SECRET)
    assert sorted(map(tuple, repeat.collect())) == sorted(map(tuple, added.collect()))


def test_encounter_crosswalk_extension_is_dense_and_after_existing(spark):
    visits = spark.range(0, 300).select(F.col("id").alias("pat_enc_csn_id"))
    xw1 = incremental.extend_encounter_crosswalk(None, visits.where("pat_enc_csn_id < 200"), SECRET).checkpoint()
    added = incremental.extend_encounter_crosswalk(xw1, visits, SECRET).checkpoint()
    ids = sorted(r.encounterid for r in xw1.unionByName(added).collect())
    assert ids == list(range(9_999_999, 9_999_999 + 300))
    assert min(r.encounterid for r in added.collect()) > max(r.encounterid for r in xw1.collect())
    assert incremental.extend_encounter_crosswalk(xw1.unionByName(added), visits, SECRET).count() == 0


def test_lab_state_passes_over_a_version_that_was_not_finished(spark, tmp_path):
    schema, rows = RAW["lab_component"], _lab_rows()
    incremental.apply_lab_batch(str(tmp_path), spark.createDataFrame(rows[:200], schema))
    (tmp_path / "v=2").mkdir()
    got = incremental.apply_lab_batch(str(tmp_path), spark.createDataFrame(rows[200:], schema))
    want = incremental.merge_current_state(None, spark.createDataFrame(rows, schema))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
