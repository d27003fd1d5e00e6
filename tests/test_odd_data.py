"""Every job runs on the small tables with NULLs, repeated rows and repeated keys,
and research tables keep their keys unique."""

import inspect
import os
from functools import reduce

import pytest
from pyspark.sql import functions as F

from clinmorph.plans import runs

JOBS = sorted(
    name for name, fn in vars(runs).items()
    if inspect.isfunction(fn) and fn.__module__ == runs.__name__
    and list(inspect.signature(fn).parameters) == ["spark", "source_dir"]
    and not name.startswith("_") and name != "new_load"
)

KEYS = {
    "patient_crosswalk": ["patid_ide"], "encounter_crosswalk": ["encounterid_ide"],
    "provider_crosswalk": ["providerid_ide"], "encounter": ["encounterid"], "enrollment": ["patid"],
    "diagnosis": ["diagnosisid"], "vital": ["vitalid"], "death": ["patid"], "procedures": ["proceduresid"],
    "prescribing": ["prescribingid"], "lab_result": ["lab_result_cm_id"], "condition": ["conditionid"],
    "lab_component_upsert": ["order_proc_id", "component_id"], "charge_slip_conflicts": ["charge_slip_number"],
}


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.mark.parametrize("job", JOBS)
def test_job_runs_on_odd_tables(spark, odd_dir, job):
    df = getattr(runs, job)(spark, odd_dir)
    n = df.count()
    if job in KEYS:
        assert df.select(*KEYS[job]).distinct().count() == n
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in KEYS[job]])
        assert df.where(any_null).count() <= 1


def test_audit_finds_no_violations(spark, sf0001):
    got = {r.check_name: r.violations for r in runs.deid_audit(spark, sf0001).collect()}
    assert got == {"source_key_in_output": 0, "crosswalk_not_one_to_one": 0, "patient_missing_from_crosswalk": 0,
                   "date_not_shifted": 0, "id_out_of_range": 0}


def test_quarantine_accounts_for_every_lab_row(spark, sf0001):
    kept = runs.lab_result(spark, sf0001).count()
    left_out = runs.lab_quarantine(spark, sf0001).agg(F.sum("rows")).first()[0]
    total = spark.read.parquet(os.path.join(sf0001, "lab_component.parquet")).count()
    assert kept + left_out == total


def test_audit_catches_unshifted_dates_and_leaked_keys(spark, sf0001):
    from clinmorph.plans import audit
    from clinmorph.sources.schemas import CDM_TABLES

    load = runs.new_load(spark, sf0001)
    tables = {name: load.stored_table(name) for name in CDM_TABLES}
    xws = {"patient_crosswalk": load.patient_crosswalk(), "encounter_crosswalk": load.encounter_crosswalk(),
           "provider_crosswalk": load.provider_crosswalk()}
    leaked_id = load.raw["patient"].select("pat_id").first().pat_id
    tampered = dict(tables)
    tampered["encounter"] = tables["encounter"].withColumn("admit_date", F.date_add("admit_date", 1))
    tampered["death"] = tables["death"].withColumn("death_source", F.lit(leaked_id))
    got = {r.check_name: r.violations for r in audit.deid_audit(tampered, xws, load.raw).collect()}
    assert got["date_not_shifted"] == tables["encounter"].where(F.col("admit_date").isNotNull()).count()
    assert got["source_key_in_output"] == tables["death"].count()
    assert got["id_out_of_range"] == 0
    lost = F.when(F.col("encounterid") % 2 == 0, F.col("admit_date")).alias("admit_date")
    tampered = tables | {"encounter": tables["encounter"].withColumn("admit_date", lost),
                         "lab_result": tables["lab_result"].withColumns({c: F.date_add(c, 7) for c in ("lab_order_date", "specimen_date", "result_date")})}
    got = {r.check_name: r.violations for r in audit.deid_audit(tampered, xws, load.raw).collect()}
    assert got["date_not_shifted"] == tables["encounter"].where("encounterid % 2 = 1 AND admit_date IS NOT NULL").count() + tables["lab_result"].count()
