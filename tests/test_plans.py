"""Physical plans: no cartesian products or per-row Python, pruned and filtered scans."""

import pytest

from clinmorph.plans import runs
from clinmorph.plans.load import CdmLoad

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]
JOBS = ["encounter", "enrollment", "diagnosis", "vital", "procedures", "prescribing", "lab_result", "condition",
        "encounter_intervals", "readmission_30d", "enrollment_episodes", "concurrent_prescriptions",
        "patient_profile", "lab_quarantine", "orphan_references", "unmapped_codes", "implausible_dates",
        "top_diagnoses", "lab_value_trend"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS)
def test_no_cartesian_or_row_python(spark, sf0001, job):
    plan = _plan(getattr(runs, job)(spark, sf0001))
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_lab_turnaround_scan_is_pruned_and_filtered(spark, sf0001):
    plan = _plan(runs.lab_turnaround(spark, sf0001))
    scan = next(line for line in plan.splitlines() if "lab_component" in line and "FileScan" in line)
    assert "ReadSchema: struct<order_proc_id:bigint,component_id:bigint,result_status_c:int," \
           "result_date:timestamp_ntz>" in scan
    assert "EqualTo(result_status_c,3)" in scan


def test_fact_numbering_reads_the_hub_not_the_raw_visits_again(spark, sf0001):
    load = CdmLoad(spark, sf0001, "test-secret", "SITE1")  # made-up secret for the test
    plan = _plan(load.table("diagnosis"))
    assert "visit.parquet" not in plan
