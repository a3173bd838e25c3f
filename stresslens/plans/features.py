"""Employee features: housing burden, precarious work, money logs, age bands.

These are the derived inputs of the stress model and the figures that
justify them.  Each job starts from the employee cohort and reads only the
raw columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.functions.codes import code_in, parent_id, plain_decimal, whole_number
from stresslens.operators.clean import apply_flag_rule
from stresslens.operators.derive import bin_label, burden_ratio, cap_at_quantile, log1p_clip, safe_ratio
from stresslens.operators.profile import sample_skewness
from stresslens.plans.cleaning import HOUSEHOLD_FLAG_RULES
from stresslens.plans.cohort import LABEL_COLUMNS, employees, with_stress_label
from stresslens.plans.sqltext import EMPLOYEES, HOUSEHOLD_LABEL_CTE, dec, is_in, whole, with_ctes
from stresslens.sources.tables import read_table, shuffled

OVERBURDEN_CUT = 0.30
BURDEN_CAP_QUANTILE = 0.99
AGE_EDGES = (16, 25, 35, 45, 55, 65)
AGE_LABELS = ("16-24", "25-34", "35-44", "45-54", "55-64")
TEMPORARY = ("11", "12")
PERMANENT = ("21", "22")
PART_TIME = ("2",)

_RULES = {r.column: r for r in HOUSEHOLD_FLAG_RULES}


def housing_burden_frame(spark: SparkSession, data_dir: str, extra_adult=(), extra_household=(),
                         label: bool = False) -> DataFrame:
    """Employees with ``ratio`` (12 housing cost / salary) and ``capped``.

    The cap is the interpolated 99th percentile of the cohort's ratios.
    """
    emp = employees(
        spark, data_dir,
        adult_columns=["PY010N", *extra_adult],
        household_columns=["HH070", *extra_household],
        label=label,
    )
    emp = emp.withColumn("ratio", burden_ratio(plain_decimal("HH070"), plain_decimal("PY010N")))
    return cap_at_quantile(emp, "ratio", "capped", q=BURDEN_CAP_QUANTILE)


def housing_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's housing burden, capped at the cohort's 99th percentile."""
    return housing_burden_frame(spark, data_dir).select("person_id", "ratio", "capped")


_BURDEN_SQL = EMPLOYEES + f"""
, b AS (SELECT person_id, CASE WHEN {dec('PY010N')} > 0 THEN 12 * {dec('HH070')} / {dec('PY010N')} END AS ratio
        FROM emp),
capv AS (SELECT quantile_cont(ratio, 0.99) AS cap FROM b),
burden AS (SELECT person_id, ratio, CASE WHEN ratio > cap THEN cap ELSE ratio END AS capped FROM b, capv)
"""
HOUSING_BURDEN_SQL = _BURDEN_SQL + "SELECT person_id, ratio, capped FROM burden"


def overburden_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose capped burden is above 30%; null ratios stay counted."""
    hb = housing_burden_frame(spark, data_dir)
    return hb.agg(
        F.count(F.lit(1)).alias("employees"),
        F.count_if(F.col("capped") > OVERBURDEN_CUT).alias("overburdened"),
        F.try_divide(F.count_if(F.col("capped") > OVERBURDEN_CUT).cast("double"), F.count(F.lit(1))).alias("share"),
        F.count_if(F.col("capped").isNull()).alias("missing"),
    )


OVERBURDEN_SHARE_SQL = _BURDEN_SQL + """
SELECT count(*) AS employees, count(*) FILTER (WHERE capped > 0.30) AS overburdened,
  (count(*) FILTER (WHERE capped > 0.30))::DOUBLE / nullif(count(*), 0) AS share,
  count(*) FILTER (WHERE capped IS NULL) AS missing
FROM burden"""


def precarious_flag():
    """Temporary contract or part-time schedule; missing codes count as false."""
    return (code_in("PL141", TEMPORARY) | code_in("PL145", PART_TIME)).cast("int")


def precarious_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each employee in precarious work."""
    emp = employees(spark, data_dir, adult_columns=["PL141", "PL145"])
    return emp.select("person_id", precarious_flag().alias("precarious"))


PRECARIOUS_WORK_SQL = EMPLOYEES + f"""
SELECT person_id, CAST({is_in('PL141', TEMPORARY)} OR {is_in('PL145', PART_TIME)} AS INT) AS precarious FROM emp"""

# The seven money inputs: name of the output and how to read it.
MONEY_COLUMNS = ("PY010N", "PY020N", "HY020", "HH060", "HH070", "cuotahip", "per_unit")


def money_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with the seven money values parsed (after flag rules)."""
    emp = employees(
        spark, data_dir,
        adult_columns=["PY010N", "PY020N"],
        household_columns=["HY020", "HX240", "HH060", "HH060_F", "HH070", "cuotahip", "cuotahip_F"],
    )
    return emp.select(
        "person_id",
        plain_decimal("PY010N").alias("PY010N"),
        plain_decimal("PY020N").alias("PY020N"),
        plain_decimal("HY020").alias("HY020"),
        apply_flag_rule(_RULES["HH060"]).alias("HH060"),
        plain_decimal("HH070").alias("HH070"),
        apply_flag_rule(_RULES["cuotahip"]).alias("cuotahip"),
        safe_ratio(plain_decimal("HY020"), plain_decimal("HX240")).alias("per_unit"),
    )


def log_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ln(1 + max(x, 0))`` of the seven money features of each employee."""
    money = money_frame(spark, data_dir)
    return money.select("person_id", *[log1p_clip(F.col(c)).alias(f"log_{c.lower()}") for c in MONEY_COLUMNS])


_MONEY_SQL = EMPLOYEES + f"""
, money AS (SELECT person_id, {dec('PY010N')} AS PY010N, {dec('PY020N')} AS PY020N, {dec('HY020')} AS HY020,
    CASE WHEN HH060_F = -2 THEN 0.0 ELSE {dec('HH060')} END AS HH060, {dec('HH070')} AS HH070,
    CASE WHEN cuotahip_F = -2 THEN 0.0 ELSE {dec('cuotahip')} END AS cuotahip,
    {dec('HY020')} / nullif({dec('HX240')}, 0) AS per_unit FROM emp)
"""


def _ln(c: str) -> str:
    return f"ln(1 + CASE WHEN {c} < 0 THEN 0 ELSE {c} END)"


LOG_MONEY_SQL = _MONEY_SQL + "SELECT person_id, " + ", ".join(
    f"{_ln(c)} AS log_{c.lower()}" for c in MONEY_COLUMNS
) + " FROM money"


def skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample skewness of each money feature before and after the log."""
    money = money_frame(spark, data_dir)
    aggs = []
    for c in MONEY_COLUMNS:
        x = F.col(c)
        aggs += [
            F.count(x).alias(f"{c}__n"),
            sample_skewness(x).alias(f"{c}__raw"),
            sample_skewness(log1p_clip(x)).alias(f"{c}__log"),
        ]
    wide = money.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("variable"), F.col(f"{c}__n").alias("n"),
                 F.col(f"{c}__raw").alias("skew_raw"), F.col(f"{c}__log").alias("skew_log"))
        for c in MONEY_COLUMNS
    ])
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def _skew_report_sql() -> str:
    parts = []
    for c in MONEY_COLUMNS:
        parts.append(f"""SELECT '{c}' AS variable, count(x) AS n,
  CASE WHEN count(x) >= 3 AND var_pop(x) > 0 THEN
    (avg(power(x - mx, 3)) / power(avg(power(x - mx, 2)), 1.5)) * sqrt(count(x) * (count(x) - 1)) / (count(x) - 2) END AS skew_raw,
  CASE WHEN count(lx) >= 3 AND var_pop(lx) > 0 THEN
    (avg(power(lx - mlx, 3)) / power(avg(power(lx - mlx, 2)), 1.5)) * sqrt(count(lx) * (count(lx) - 1)) / (count(lx) - 2) END AS skew_log
FROM (SELECT {c} AS x, {_ln(c)} AS lx, avg({c}) OVER () AS mx, avg({_ln(c)}) OVER () AS mlx FROM money)""")
    return _MONEY_SQL + "\nUNION ALL\n".join(parts)


SKEW_REPORT_SQL = _skew_report_sql()


def age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adults and their household stress rate by ten-year age band."""
    ad = read_table(spark, data_dir, "adult_detail", ["PB030"])
    pr = read_table(spark, data_dir, "person_register", ["RB030", "RB081"]).dropDuplicates(["RB030"])
    hd = read_table(spark, data_dir, "household_detail", ["HB030", *LABEL_COLUMNS])
    households = with_stress_label(hd).select("HB030", "label")
    adults = ad.join(shuffled(pr), ad["PB030"] == pr["RB030"], "inner").dropDuplicates(["PB030"])
    adults = adults.withColumn("household_id", parent_id("PB030"))
    joined = adults.join(shuffled(households), adults["household_id"] == households["HB030"], "inner")
    band = bin_label(whole_number("RB081"), AGE_EDGES, AGE_LABELS)
    return joined.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("adults"),
        (F.lit(100.0) * F.avg("label")).alias("stress_rate"),
    )


def _band_sql(expr: str) -> str:
    whens = " ".join(
        f"WHEN {expr} >= {lo} AND {expr} < {hi} THEN '{lab}'"
        for lo, hi, lab in zip(AGE_EDGES[:-1], AGE_EDGES[1:], AGE_LABELS)
    )
    return f"CASE {whens} END"


AGE_BANDS_SQL = with_ctes(HOUSEHOLD_LABEL_CTE) + f"""
, ad AS (SELECT DISTINCT PB030 FROM adult_detail),
pr AS (SELECT DISTINCT RB030, RB081 FROM person_register),
x AS (SELECT ad.PB030, {whole('pr.RB081')} AS age,
        CASE WHEN l.conditions_met >= 2 THEN 1 ELSE 0 END AS label
      FROM ad JOIN pr ON pr.RB030 = ad.PB030 JOIN hlabel l ON l.household_id = ad.PB030 // 100)
SELECT {_band_sql('age')} AS band, count(*) AS adults, 100.0 * avg(label) AS stress_rate FROM x GROUP BY 1"""
