import os

import pytest

from oracle import assert_matches
from stresslens.plans import features

CASES = [
    (features.housing_burden, features.HOUSING_BURDEN_SQL),
    (features.overburden_share, features.OVERBURDEN_SHARE_SQL),
    (features.precarious_work, features.PRECARIOUS_WORK_SQL),
    (features.log_money, features.LOG_MONEY_SQL),
    (features.skew_report, features.SKEW_REPORT_SQL),
    (features.age_bands, features.AGE_BANDS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert assert_matches(job(spark, data_dir), sql, data_dir) > 0
