"""The employee cohort and the household stress label.

Every model and report works on one population: salaried workers of one
region (``ES30``) found in all four survey files.  The cohort is built by
joining households (register with detail) and persons (register with adult
interview), then filtering; Catalyst pushes the region and employment
predicates below the joins, a plain test of the region into the Parquet scan,
and rows that the joins repeat count once.

The label marks a household as financially stressed when at least two of
five hardship conditions hold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.functions.codes import clean_code, code_in, parent_id, strip_ws
from stresslens.operators.derive import count_present, count_true, k_of_n_label
from stresslens.plans.sqltext import COHORT_CTE, EMPLOYEES, HOUSEHOLD_LABEL_CTE, is_in, strip, with_ctes
from stresslens.sources.tables import read_table, shuffled

REGION = "ES30"
WORKING = "1"
EMPLOYEE = "3"

# Household columns the label reads.
LABEL_COLUMNS = ("HS120", "HS060", "HS011", "HS011_F", "HS021", "HS021_F", "HS031", "HS031_F")


def flagged_no(value: str, flag: str) -> Column:
    """Arrears code with the not-applicable flag (-2) read as '3' (no)."""
    return F.when(F.col(flag) == -2, F.lit("3")).otherwise(clean_code(value))


def stress_conditions() -> list[Column]:
    """The five hardship conditions: hard to make ends meet, cannot face an
    unexpected expense, arrears on housing, on bills, on other debt."""
    return [
        clean_code("HS120").isin("1", "2"),
        clean_code("HS060") == "2",
        flagged_no("HS011", "HS011_F").isin("1", "2"),
        flagged_no("HS021", "HS021_F").isin("1", "2"),
        flagged_no("HS031", "HS031_F").isin("1", "2"),
    ]


def observed_conditions() -> Column:
    return count_present([
        clean_code("HS120"), clean_code("HS060"),
        flagged_no("HS011", "HS011_F"), flagged_no("HS021", "HS021_F"), flagged_no("HS031", "HS031_F"),
    ])


def with_stress_label(df: DataFrame, out: str = "label") -> DataFrame:
    """Append the 0/1 stress label computed from the household columns."""
    return df.withColumn(out, k_of_n_label(stress_conditions(), k=2))


def household_stress_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per responding household: conditions met, conditions observed, label."""
    hd = read_table(spark, data_dir, "household_detail", ["HB030", *LABEL_COLUMNS]).dropDuplicates(["HB030"])
    return hd.select(
        F.col("HB030").alias("household_id"),
        count_true(stress_conditions()).alias("conditions_met"),
        observed_conditions().alias("observed"),
        k_of_n_label(stress_conditions(), k=2).alias("label"),
    )


HOUSEHOLD_STRESS_LABEL_SQL = with_ctes(HOUSEHOLD_LABEL_CTE) + """
SELECT household_id, conditions_met, observed,
       CASE WHEN conditions_met >= 2 THEN 1 ELSE 0 END AS label
FROM hlabel"""


def employees(
    spark: SparkSession,
    data_dir: str,
    adult_columns: Sequence[str] = (),
    household_columns: Sequence[str] = (),
    person_columns: Sequence[str] = (),
    label: bool = False,
    every_region: bool = False,
) -> DataFrame:
    """Cohort rows with the requested raw columns, one row per person.

    Output: ``person_id``, ``household_id``, optional ``label`` and the raw
    adult, household and person columns asked for.  With ``every_region``, the
    employees of the whole country and their raw region ``DB040``.  Identical repeated adult
    rows count once; the de-duplication runs after the filters on
    ``(household_id, person_id)`` so it reuses the join's partitioning.
    """
    hd_cols = list(dict.fromkeys(["HB030", *household_columns, *(LABEL_COLUMNS if label else ())]))
    ad_cols = list(dict.fromkeys(["PB030", "PL032", "PL040A", *adult_columns]))
    hr = read_table(spark, data_dir, "household_register", ["DB030", "DB040"])
    hd = read_table(spark, data_dir, "household_detail", hd_cols)
    pr = read_table(spark, data_dir, "person_register", ["RB030", *person_columns])
    ad = read_table(spark, data_dir, "adult_detail", ad_cols)

    households = hr.join(shuffled(hd), hr["DB030"] == hd["HB030"], "inner")
    if person_columns:
        # Copies of a person go with those of the adult, once the filters have left few rows.
        adults = ad.join(shuffled(pr), ad["PB030"] == pr["RB030"], "inner")
    else:
        adults = ad.join(shuffled(pr), ad["PB030"] == pr["RB030"], "left_semi")
    adults = adults.withColumn("household_id", parent_id("PB030"))
    joined = adults.join(shuffled(households), adults["household_id"] == households["HB030"], "inner")
    cohort = joined.where(code_in("PL032", [WORKING]) & code_in("PL040A", [EMPLOYEE]))
    if not every_region:
        # Parquet can test whether a code contains the region, but not strip it first.
        cohort = cohort.where(F.col("DB040").contains(REGION) & (strip_ws("DB040") == REGION))
    cohort = cohort.dropDuplicates(["household_id", "PB030"]).withColumnRenamed("PB030", "person_id")
    keep = ["person_id", "household_id", *(["DB040"] if every_region else [])]
    if label:
        cohort = with_stress_label(cohort)
        keep.append("label")
    extra = [c for c in dict.fromkeys([*adult_columns, *household_columns, *person_columns]) if c not in keep]
    return cohort.select(*keep, *extra)


def employee_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salaried workers of the region present in all four survey files."""
    return employees(spark, data_dir)


EMPLOYEE_COHORT_SQL = with_ctes(COHORT_CTE) + "SELECT person_id, household_id FROM cohort"


def cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after the joins, after the region filter and after the
    employment filter, counted in one pass."""
    hr = read_table(spark, data_dir, "household_register", ["DB030", "DB040"])
    hd = read_table(spark, data_dir, "household_detail", ["HB030"])
    pr = read_table(spark, data_dir, "person_register", ["RB030"])
    ad = read_table(spark, data_dir, "adult_detail", ["PB030", "PL032", "PL040A"])
    households = hr.join(shuffled(hd), hr["DB030"] == hd["HB030"], "left_semi")
    adults = ad.join(shuffled(pr), ad["PB030"] == pr["RB030"], "left_semi").withColumn("household_id", parent_id("PB030"))
    joined = adults.join(shuffled(households), adults["household_id"] == households["DB030"], "inner")
    steps = joined.select(
        "household_id", "PB030",
        (strip_ws("DB040") == REGION).alias("in_region"),
        (code_in("PL032", [WORKING]) & code_in("PL040A", [EMPLOYEE])).alias("is_employee"),
    ).dropDuplicates(["household_id", "PB030"])
    counts = steps.agg(
        F.count(F.lit(1)).alias("joined"),
        F.count_if(F.col("in_region")).alias("region"),
        F.count_if(F.col("in_region") & F.col("is_employee")).alias("employee"),
    )
    return counts.select(
        F.explode(F.array(
            F.struct(F.lit("joined").alias("step"), F.lit(1).alias("step_order"), F.col("joined").alias("rows")),
            F.struct(F.lit("region").alias("step"), F.lit(2).alias("step_order"), F.col("region").alias("rows")),
            F.struct(F.lit("employee").alias("step"), F.lit(3).alias("step_order"), F.col("employee").alias("rows")),
        )).alias("s")
    ).select("s.step", "s.step_order", "s.rows")


COHORT_FUNNEL_SQL = f"""
WITH joined AS (
  SELECT DISTINCT a.PB030,
    {strip('r.DB040')} = 'ES30' AS in_region,
    {is_in('a.PL032', ('1',))} AND {is_in('a.PL040A', ('3',))} AS is_employee
  FROM adult_detail a
  JOIN household_register r ON r.DB030 = a.PB030 // 100
  WHERE a.PB030 IN (SELECT RB030 FROM person_register)
    AND r.DB030 IN (SELECT HB030 FROM household_detail)
)
SELECT 'joined' AS step, 1 AS step_order, count(*) AS rows FROM joined
UNION ALL SELECT 'region', 2, count(*) FILTER (WHERE in_region) FROM joined
UNION ALL SELECT 'employee', 3, count(*) FILTER (WHERE in_region AND is_employee) FROM joined"""


def region_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the region filter treats each raw region spelling."""
    hr = read_table(spark, data_dir, "household_register", ["DB040"])
    return (
        hr.groupBy(F.col("DB040").alias("raw_code"))
        .agg(F.count(F.lit(1)).alias("households"))
        .select(
            "raw_code",
            strip_ws("raw_code").alias("trimmed"),
            "households",
            F.coalesce(strip_ws("raw_code") == REGION, F.lit(False)).alias("matches_filter"),
        )
    )


REGION_CODE_AUDIT_SQL = f"""
SELECT DB040 AS raw_code, {strip('DB040')} AS trimmed, count(*) AS households,
       coalesce({strip('DB040')} = 'ES30', false) AS matches_filter
FROM household_register GROUP BY DB040"""


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees per stress class, share, and the imbalance ratio n0 / n1."""
    emp = employees(spark, data_dir, label=True)
    counts = emp.groupBy("label").agg(F.count(F.lit(1)).alias("employees"))
    totals = counts.agg(
        F.sum("employees").alias("_total"),
        F.sum(F.when(F.col("label") == 0, F.col("employees"))).alias("_n0"),
        F.sum(F.when(F.col("label") == 1, F.col("employees"))).alias("_n1"),
    )
    return counts.crossJoin(F.broadcast(totals)).select(
        "label", "employees",
        (F.col("employees") / F.col("_total")).alias("share"),
        F.try_divide(F.coalesce(F.col("_n0"), F.lit(0)).cast("double"), F.when(F.col("_n1") != 0, F.col("_n1"))).alias(
            "imbalance"
        ),
    )


CLASS_BALANCE_SQL = EMPLOYEES + """
, counts AS (SELECT label, count(*) AS employees FROM emp GROUP BY label)
SELECT label, employees, employees / (SELECT sum(employees) FROM counts) AS share,
  coalesce((SELECT sum(employees) FILTER (WHERE label = 0) FROM counts), 0)::DOUBLE
    / nullif((SELECT sum(employees) FILTER (WHERE label = 1) FROM counts), 0) AS imbalance
FROM counts"""


def regional_stress_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees and stress rate of every region, counted and weighted by the
    number of people each employee stands for; spellings of a region are joined."""
    emp = employees(spark, data_dir, adult_columns=["PB040"], label=True, every_region=True)
    weight = F.when((F.col("PB040") > 0) & (F.col("PB040") < float("inf")), F.col("PB040")).otherwise(F.lit(0.0))
    sums = emp.groupBy(F.upper(strip_ws("DB040")).alias("region")).agg(
        F.count(F.lit(1)).alias("employees"),
        F.sum("label").cast("bigint").alias("stressed"),
        F.sum(weight).alias("est_employees"),
        F.sum(weight * F.col("label")).alias("est_stressed"),
    )
    return sums.select(
        "region", "employees", "stressed", (100.0 * F.col("stressed") / F.col("employees")).alias("rate"),
        "est_employees", "est_stressed", F.try_divide(100.0 * F.col("est_stressed"), F.col("est_employees")).alias("est_rate"))


REGIONAL_STRESS_ESTIMATES_SQL = with_ctes(HOUSEHOLD_LABEL_CTE) + f"""
, people AS (
  SELECT DISTINCT a.PB030, upper({strip('r.DB040')}) AS region, CAST(l.conditions_met >= 2 AS INT) AS label,
    CASE WHEN a.PB040 > 0 AND isfinite(a.PB040) THEN a.PB040 ELSE 0 END AS weight
  FROM adult_detail a
  JOIN household_register r ON r.DB030 = a.PB030 // 100
  JOIN hlabel l ON l.household_id = a.PB030 // 100
  WHERE a.PB030 IN (SELECT RB030 FROM person_register) AND {is_in('a.PL032', ('1',))} AND {is_in('a.PL040A', ('3',))})
SELECT region, count(*) AS employees, CAST(sum(label) AS BIGINT) AS stressed, 100.0 * sum(label) / count(*) AS rate,
  sum(weight) AS est_employees, sum(weight * label) AS est_stressed,
  100 * sum(weight * label) / nullif(sum(weight), 0) AS est_rate
FROM people GROUP BY region"""


__all__ = [
    "employees", "employee_cohort", "household_stress_label", "cohort_funnel",
    "region_code_audit", "class_balance", "regional_stress_estimates", "with_stress_label", "stress_conditions",
]
