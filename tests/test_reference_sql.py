"""Every job with reference SQL returns exactly the rows the SQL states."""

import pytest

from clinmorph.plans import runs
from clinmorph.plans.reference_sql import jobs_with_reference_sql, reference_sql
from tests.compare import assert_same_rows


@pytest.mark.parametrize("job", jobs_with_reference_sql())
def test_job_matches_reference_sql(spark, sf001, job):
    df = getattr(runs, job)(spark, sf001)
    sql = reference_sql(job, runs.run_secret(spark), runs.run_site(spark))
    assert_same_rows(df, sql, sf001)
