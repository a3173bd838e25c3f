import os

import pytest

from oracle import assert_matches
from stresslens.plans import cleaning

CASES = [
    (cleaning.clean_household_flags, cleaning.CLEAN_HOUSEHOLD_FLAGS_SQL),
    (cleaning.clean_adult_flags, cleaning.CLEAN_ADULT_FLAGS_SQL),
    (cleaning.coerce_amounts, cleaning.COERCE_AMOUNTS_SQL),
    (cleaning.decode_codes, cleaning.DECODE_CODES_SQL),
    (cleaning.regroup_education, cleaning.REGROUP_EDUCATION_SQL),
    (cleaning.encode_binary_answers, cleaning.ENCODE_BINARY_SQL),
    (cleaning.drop_sparse_columns, cleaning.DROP_SPARSE_COLUMNS_SQL),
    (cleaning.equivalised_income, cleaning.EQUIVALISED_INCOME_SQL),
    (cleaning.household_consumption_units, cleaning.HOUSEHOLD_CONSUMPTION_UNITS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert assert_matches(job(spark, data_dir), sql, data_dir) > 0
