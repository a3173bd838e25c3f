import os

import pytest

from oracle import assert_matches
from stresslens.plans import cohort

CASES = [
    (cohort.employee_cohort, cohort.EMPLOYEE_COHORT_SQL),
    (cohort.household_stress_label, cohort.HOUSEHOLD_STRESS_LABEL_SQL),
    (cohort.cohort_funnel, cohort.COHORT_FUNNEL_SQL),
    (cohort.region_code_audit, cohort.REGION_CODE_AUDIT_SQL),
    (cohort.class_balance, cohort.CLASS_BALANCE_SQL),
    (cohort.regional_stress_estimates, cohort.REGIONAL_STRESS_ESTIMATES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    n = assert_matches(job(spark, data_dir), sql, data_dir)
    assert n > 0
