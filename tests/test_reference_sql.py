"""Every job that plain SQL can state equals that SQL, row for row."""

import pytest

from compare import data_dir, diff
from ratecard.jobs import JOBS
from ratecard.plans.reference_sql import BY_JOB


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", sorted(BY_JOB))
def test_job_equals_reference_sql(spark, job, scale):
    folder = data_dir(scale)
    assert diff(JOBS[job](spark, folder), folder, BY_JOB[job]) is None
