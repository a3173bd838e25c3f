import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches
from stresslens.plans import answers

CASES = [
    (answers.validate_answers, answers.VALIDATE_ANSWERS_SQL),
    (answers.deprivation_flags, answers.DEPRIVATION_FLAGS_SQL),
    (answers.answer_consumption_units, answers.ANSWER_CONSUMPTION_UNITS_SQL),
    (answers.salary_from_peers, answers.SALARY_FROM_PEERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert assert_matches(job(spark, data_dir), sql, data_dir) > 0


def test_deprivation_hand_cases(spark):
    # Made-up answers for the test: mixed case, padding, repeats and "none of these".
    rows = [(1, [" Holiday ", "heating"]), (2, ["holiday", "none of these"]), (3, []), (4, None),
            (5, ["PROTEIN MEAL", "protein meal", "unknown"])]
    df = spark.createDataFrame(rows, "response_id long, cannot_afford array<string>")
    cols = answers.deprivation_columns(F.col("cannot_afford"))
    got = {r["response_id"]: tuple(r[n] for n in cols) for r in
           df.select("response_id", *[c.alias(n) for n, c in cols.items()]).collect()}
    assert got[1] == (1, 0, 1, 0, 1)
    assert got[2] == got[3] == got[4] == (0, 0, 0, 0, 0)
    assert got[5] == (0, 1, 0, 0, 1)


def test_peer_salary_hand_cases(spark):
    medians = spark.createDataFrame(
        [("full", 20, "1", "permanent", 20000.0, 5)], "level string, occ_group int, schedule string, contract string, median double, n long")
    rows = [(1, "professionals", "full time", "permanent", 5), (2, "professionals", "full time", "permanent", 30),
            (3, "managers", "full time", "permanent", 0), (4, "professionals", "full time", "permanent", None)]
    df = spark.createDataFrame(rows, "response_id long, job_family string, schedule string, contract string, years_worked int")
    got = {r["response_id"]: (r["estimate"], r["source"]) for r in answers.with_peer_salary(df, medians).collect()}
    assert got[1] == (20800.0, "full")
    assert got[2] == (23000.0, "full")
    assert got[3] == (18000.0, "default")
    assert got[4] == (20000.0, "full")


def test_household_types_follow_the_survey(spark):
    # Members from 14, members under 14, children, age, sex -> type.
    cases = [(1, 0, 0, 29, "male", "1"), (1, 0, 0, 30, " Male ", "2"), (1, 0, 0, 65, "male", "3"),
             (1, 0, 0, 29, "female", "4"), (1, 0, 0, 64, "female", "5"), (1, 0, 0, 65, "female", "6"),
             (2, 0, 0, 65, "male", "7"), (2, 0, 0, 64, "male", "8"), (3, 0, 0, 40, "male", "9"),
             (1, 1, 1, 35, "female", "10"), (2, 0, 1, 50, "female", "10"), (2, 1, 1, 35, "male", "11"),
             (2, 2, 2, 35, "male", "12"), (3, 2, 3, 45, "male", "13"), (3, 1, 1, 50, "male", "14"),
             (1, 0, 0, 40, None, None), (None, 0, 0, 40, "male", None)]
    df = spark.createDataFrame(
        cases, "members_14_up int, members_under_14 int, children int, age int, sex string, want string")
    code, name = answers.household_type_columns()
    for r in df.select("*", code.alias("code"), name.alias("name")).collect():
        assert r["code"] == r["want"], r
        assert r["name"] == answers.HOUSEHOLD_TYPES.get(r["want"])


def test_answers_to_features_only_valid(spark, small_dir):
    feats = answers.answers_to_features(spark, small_dir)
    valid = answers.validate_answers(spark, small_dir).where("valid").count()
    assert feats.count() == valid
    assert feats.where(F.col("salary").isNull()).count() == 0
    assert feats.where("can_replace_furniture IS NOT NULL OR household_type IS NULL").count() == 0
