"""How far questionnaire answers have moved from the survey the model learned from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.functions.codes import plain_decimal
from stresslens.operators.ranks import prefix_sums
from stresslens.plans.answers import VALIDATE_ANSWERS_SQL, distinct_answers, with_violations
from stresslens.plans.cohort import employees
from stresslens.plans.sqltext import EMPLOYEES, dec

# Feature: (answer expression, survey column).  Household income is monthly in answers, yearly in the survey.
COMPARED = {
    "age": ("age", "RB081"),
    "weekly_hours": ("weekly_hours", "PL060"),
    "years_worked": ("years_worked", "PL200"),
    "rooms": ("rooms", "HH030"),
    "members": ("members_14_up + members_under_14", "HX040"),
    "housing_cost": ("housing_cost", "HH070"),
    "household_income": ("12 * household_income", "HY020"),
}


def largest_share_gaps(new: DataFrame, base: DataFrame, group: str, feature: str, value: str) -> DataFrame:
    """Greatest gap between the cumulative shares of ``new`` and ``base`` per group and feature.

    This is the two-sample Kolmogorov-Smirnov distance.  Between two values of
    ``new`` its own share stands still while that of ``base`` only rises, so the
    gap is greatest at a value of ``new`` or just before one: ``base`` is ranked
    once for all groups.  Both tables are counted per value first.  Null values
    are left out.  Rows: ``group, feature, n_new, n_base, distance``; the distance
    is null where ``base`` has no value.
    """
    seen = new.where(F.col(value).isNotNull()).groupBy(group, feature, value).agg(F.count("*").alias("a"))
    known = base.where(F.col(value).isNotNull()).groupBy(feature, value).agg(F.count("*").alias("b"))
    places = known.unionByName(seen.select(feature, value, F.lit(0).cast("long").alias("b")))
    places = prefix_sums(places.groupBy(feature, value).agg(F.sum("b").alias("b")), [feature], value, ["b"])
    ranked = prefix_sums(seen, [group, feature], value, ["a"]).join(places, [feature, value])
    ranked = ranked.join(seen.groupBy(group, feature).agg(F.sum("a").alias("n_new")), [group, feature])
    ranked = ranked.join(known.groupBy(feature).agg(F.sum("b").alias("n_base")), feature, "left")

    def gap(a, b):
        return F.abs(a / F.col("n_new") - b / F.col("n_base"))

    at, before = gap(F.col("a_before") + F.col("a"), F.col("b_before") + F.col("b")), gap(F.col("a_before"), F.col("b_before"))
    return ranked.groupBy(group, feature).agg(
        F.first("n_new").alias("n_new"), F.coalesce(F.first("n_base"), F.lit(0)).alias("n_base"),
        F.max(F.greatest(at, before)).alias("distance"))


def _features(columns: dict[str, Column]) -> Column:
    return F.explode(F.array(*[
        F.struct(F.lit(name).alias("feature"), F.bround(value.cast("double"), 2).alias("value"))
        for name, value in columns.items()]))


def answer_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of each month's valid answers from the survey's employees, per numeric feature."""
    valid = with_violations(distinct_answers(spark, data_dir)).where("valid")
    month = F.trunc("submitted_at", "month").alias("month")
    answers = valid.select(month, _features({f: F.expr(a) for f, (a, _) in COMPARED.items()}).alias("x")).select("month", "x.*")
    survey = employees(spark, data_dir, adult_columns=["PL060", "PL200"], person_columns=["RB081"],
                       household_columns=["HH030", "HX040", "HH070", "HY020"])
    survey = survey.select(_features({f: plain_decimal(s) for f, (_, s) in COMPARED.items()}).alias("x")).select("x.*")
    gaps = largest_share_gaps(answers, survey, "month", "feature", "value")
    return gaps.select("month", "feature", F.col("n_new").alias("answers"), F.col("n_base").alias("employees"), "distance")


def _answer_drift_sql() -> str:
    def rows(columns):
        return ", ".join(f"{{'feature': '{f}', 'value': round_even(CAST({c} AS DOUBLE), 2)}}" for f, c in columns.items())

    return EMPLOYEES + f""", valid AS ({VALIDATE_ANSWERS_SQL}),
answers AS (SELECT month, x.feature AS feature, x.value AS value FROM (
  SELECT CAST(date_trunc('month', submitted_at) AS DATE) AS month, unnest([{rows({f: a for f, (a, _) in COMPARED.items()})}]) AS x
  FROM (SELECT DISTINCT * FROM responses) WHERE response_id IN (SELECT response_id FROM valid WHERE valid))),
persons AS (SELECT DISTINCT RB030, RB081 FROM person_register),
survey AS (SELECT x.feature AS feature, x.value AS value FROM (
  SELECT unnest([{rows({f: dec(s) for f, (_, s) in COMPARED.items()})}]) AS x FROM emp JOIN persons ON RB030 = person_id)
  WHERE x.value IS NOT NULL),
months AS (SELECT DISTINCT month FROM answers),
together AS (
  SELECT month, feature, value, 1 AS a, 0 AS b FROM answers
  UNION ALL SELECT month, feature, value, 0, 1 FROM survey, months),
running AS (SELECT month, feature, sum(a) OVER below AS a, sum(b) OVER below AS b, sum(a) OVER every AS na, sum(b) OVER every AS nb
  FROM together WINDOW below AS (PARTITION BY month, feature ORDER BY value), every AS (PARTITION BY month, feature))
SELECT month, feature, CAST(max(na) AS BIGINT) AS answers, CAST(max(nb) AS BIGINT) AS employees,
  max(CASE WHEN nb > 0 THEN abs(a / na - b / nb) END) AS distance
FROM running GROUP BY month, feature"""


ANSWER_DRIFT_SQL = _answer_drift_sql()
