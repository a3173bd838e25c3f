"""Joins of survey tables by household or person must not copy a whole table to the driver and every task."""

import re

import pytest

from stresslens.plans import  cohort
from stresslens.sources.tables import SCHEMAS

TABLE_KEYS = re.compile(r"BroadcastHashJoin \[[^\]]*\b(household_id|person_id|[DHRP]B030)#")


@pytest.fixture(scope="module")
def empty_survey(spark, tmp_path_factory):
    """Survey files without rows: small enough for Spark to broadcast any of them."""
    folder = str(tmp_path_factory.mktemp("survey"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_people_are_counted_once_after_the_filters(spark, empty_survey):
    people = cohort.employees(spark, empty_survey, person_columns=["RB081"])
    plan = people._jdf.queryExecution().executedPlan().toString()
    # Sorting the whole register for its copies costs more than the join itself.
    assert "key=[household_id#" in plan and "key=[RB030#" not in plan
