"""Train/test split, cross-validation folds, class weights and the fitted
preprocessing steps, each learned on a fit table and applied to any rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.functions.codes import clean_code, plain_decimal
from stresslens.operators import preprocess
from stresslens.operators.clean import apply_flag_rule
from stresslens.operators.sampling import class_weight_table, stratified_group_folds, stratified_group_split
from stresslens.plans.cleaning import ADULT_FLAG_RULES, HOUSEHOLD_FLAG_RULES
from stresslens.plans.cohort import employees
from stresslens.plans.outputs import dataset_path, write_and_reload
from stresslens.plans.sqltext import EMPLOYEES, code, dec
from stresslens.sources.tables import read_table

SEED = 42
TEST_SHARE = 0.2
FOLDS = 5

_HH_RULES = {r.column: r for r in HOUSEHOLD_FLAG_RULES}
_AD_RULES = {r.column: r for r in ADULT_FLAG_RULES}


def labelled_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with household and label, one row each."""
    return employees(spark, data_dir, label=True)


def split_frame(rows: DataFrame, seed: int = SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Household-grouped, class-stratified train/test split of labelled rows."""
    return stratified_group_split(rows, "household_id", "label", test_share=test_share, seed=seed)


def split_train_test(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Seeded 80/20 split of the cohort keeping households together, stored
    as a table partitioned by split (a rerun overwrites it)."""
    rows = split_frame(labelled_cohort(spark, data_dir), seed=seed).select("person_id", "household_id", "label", "split")
    stored = write_and_reload(rows, dataset_path(spark, data_dir, "split_train_test"), partition_by=("split",))
    return stored.select("person_id", "household_id", "label", "split")


def stratified_folds(spark: SparkSession, data_dir: str, seed: int = SEED, k: int = FOLDS) -> DataFrame:
    """Five class-stratified folds of cohort households."""
    rows = labelled_cohort(spark, data_dir)
    return stratified_group_folds(rows, "household_id", "label", k=k, seed=seed).select(
        "person_id", "household_id", "label", "fold")


def split_balance_frame(split: DataFrame) -> DataFrame:
    """Households per class, employees and stress rate per side, and the gap."""
    per = split.groupBy("split").agg(
        F.countDistinct(F.when(F.col("label") == 0, F.col("household_id"))).alias("households_0"),
        F.countDistinct(F.when(F.col("label") == 1, F.col("household_id"))).alias("households_1"),
        F.count(F.lit(1)).alias("employees"),
        F.avg("label").alias("rate"),
    )
    gap = per.agg((F.max("rate") - F.min("rate")).alias("gap"))
    return per.crossJoin(F.broadcast(gap)).withColumn("within", F.col("gap") < 0.005)


def split_balance(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Check the train/test split: class balance of each side."""
    return split_balance_frame(split_frame(labelled_cohort(spark, data_dir), seed=seed))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced and ratio class weights of the labelled cohort."""
    return class_weight_table(labelled_cohort(spark, data_dir))


CLASS_WEIGHTS_SQL = EMPLOYEES + """
, c AS (SELECT label, count(*) AS rows FROM emp GROUP BY label),
t AS (SELECT sum(rows) AS n, coalesce(sum(rows) FILTER (WHERE label = 0), 0) AS n0, sum(rows) FILTER (WHERE label = 1) AS n1 FROM c)
SELECT label, rows, n / (2.0 * rows) AS balanced,
  CASE WHEN label = 0 THEN 1.0 ELSE floor(n0 / nullif(n1, 0)) END AS ratio FROM c, t"""


def _imputation_rows(spark, data_dir) -> DataFrame:
    emp = employees(spark, data_dir, adult_columns=["PL060", "PL060_F", "PY020N"], household_columns=["HH070"])
    return emp.select("person_id", apply_flag_rule(_AD_RULES["PL060"]).alias("hours"),
                      plain_decimal("PY020N").alias("benefits"), plain_decimal("HH070").alias("cost"))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing numeric features filled with the fit table's median."""
    rows = _imputation_rows(spark, data_dir)
    medians = preprocess.fit_medians(rows, ["hours", "benefits", "cost"])
    return rows.select("person_id", *preprocess.impute_exprs(medians))


IMPUTE_MEDIAN_SQL = EMPLOYEES + f"""
, x AS (SELECT person_id, CASE WHEN PL060_F IN (-1, -6) THEN NULL ELSE {dec('PL060')} END AS hours,
          {dec('PY020N')} AS benefits, {dec('HH070')} AS cost FROM emp)
SELECT person_id, coalesce(hours, (SELECT quantile_cont(hours, 0.5) FROM x)) AS hours,
  coalesce(benefits, (SELECT quantile_cont(benefits, 0.5) FROM x)) AS benefits,
  coalesce(cost, (SELECT quantile_cont(cost, 0.5) FROM x)) AS cost FROM x"""

MODE_COLUMNS = {"contract": "PL141", "schedule": "PL145", "tenure": "HH021", "education": "PE041"}


def _mode_rows(spark, data_dir) -> DataFrame:
    emp = employees(spark, data_dir, adult_columns=["PL141", "PL145", "PE041"], household_columns=["HH021"])
    return emp.select("person_id", *[clean_code(raw).alias(name) for name, raw in MODE_COLUMNS.items()])


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing coded answers filled with the fit table's most frequent level."""
    rows = _mode_rows(spark, data_dir)
    modes = preprocess.fit_modes(rows, list(MODE_COLUMNS))
    return rows.select("person_id", *preprocess.impute_exprs(modes))


_MODE_SQL = EMPLOYEES + ", x AS (SELECT person_id, " + ", ".join(
    f"{code(raw)} AS {name}" for name, raw in MODE_COLUMNS.items()) + " FROM emp),\n" + ",\n".join(
    f"m_{name} AS (SELECT {name} AS v FROM x WHERE {name} IS NOT NULL GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1)"
    for name in MODE_COLUMNS) + "\n"
IMPUTE_MODE_SQL = _MODE_SQL + "SELECT person_id, " + ", ".join(
    f"coalesce({name}, (SELECT v FROM m_{name})) AS {name}" for name in MODE_COLUMNS) + " FROM x"


def _moment_rows(spark, data_dir) -> DataFrame:
    emp = employees(spark, data_dir, adult_columns=["PL200", "PL060", "PL060_F"])
    return emp.select("person_id", plain_decimal("PL200").alias("years"), apply_flag_rule(_AD_RULES["PL060"]).alias("hours"))


def standardise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features centred and scaled by the fit table's moments."""
    rows = _moment_rows(spark, data_dir)
    moments = preprocess.fit_moments(rows, ["years", "hours"])
    return rows.select("person_id", *preprocess.standardise_exprs(moments))


STANDARDISE_SQL = EMPLOYEES + f"""
, x AS (SELECT person_id, {dec('PL200')} AS years,
          CASE WHEN PL060_F IN (-1, -6) THEN NULL ELSE {dec('PL060')} END AS hours FROM emp),
m AS (SELECT avg(years) AS my, coalesce(nullif(stddev_pop(years), 0), 1) AS sy,
             avg(hours) AS mh, coalesce(nullif(stddev_pop(hours), 0), 1) AS sh FROM x)
SELECT person_id, (years - coalesce(my, 0)) / sy AS years, (hours - coalesce(mh, 0)) / sh AS hours FROM x, m"""

ONE_HOT_COLUMNS = {"tenure": "HH021", "schedule": "PL145"}


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators per fitted level of tenure and schedule, long form."""
    emp = employees(spark, data_dir, adult_columns=["PL145"], household_columns=["HH021"])
    rows = emp.select("person_id", *[clean_code(raw).alias(name) for name, raw in ONE_HOT_COLUMNS.items()])
    modes = preprocess.fit_modes(rows, list(ONE_HOT_COLUMNS))
    filled = rows.select("person_id", *preprocess.impute_exprs(modes))
    levels = preprocess.fit_levels(filled, list(ONE_HOT_COLUMNS))
    structs = []
    for name, lv in levels.items():
        for level in preprocess.emitted_levels(lv):
            structs.append(F.struct(F.lit(name).alias("variable"), F.lit(level).alias("level"),
                                    F.coalesce((F.col(name) == F.lit(level)).cast("int"), F.lit(0)).alias("value")))
    if not structs:
        return filled.select("person_id", F.lit(None).cast("string").alias("variable"),
                             F.lit(None).cast("string").alias("level"), F.lit(None).cast("int").alias("value")).limit(0)
    return filled.select("person_id", F.explode(F.array(*structs)).alias("x")).select("person_id", "x.*")


def _one_hot_sql() -> str:
    x = ", ".join(f"{code(raw)} AS {name}" for name, raw in ONE_HOT_COLUMNS.items())
    modes = ",\n".join(
        f"m_{n} AS (SELECT {n} AS v FROM x WHERE {n} IS NOT NULL GROUP BY {n} ORDER BY count(*) DESC, {n} LIMIT 1)"
        for n in ONE_HOT_COLUMNS)
    filled = ", ".join(f"coalesce({n}, (SELECT v FROM m_{n})) AS {n}" for n in ONE_HOT_COLUMNS)
    per = " UNION ALL ".join(f"SELECT person_id, '{n}' AS variable, {n} AS code FROM f" for n in ONE_HOT_COLUMNS)
    return EMPLOYEES + f""", x AS (SELECT person_id, {x} FROM emp),
{modes},
f AS (SELECT person_id, {filled} FROM x),
l AS ({per}),
lv AS (SELECT DISTINCT variable, code AS level FROM l WHERE code IS NOT NULL),
r AS (SELECT variable, level, row_number() OVER (PARTITION BY variable ORDER BY level) AS k,
        count(*) OVER (PARTITION BY variable) AS nl FROM lv),
e AS (SELECT variable, level FROM r WHERE NOT (nl = 2 AND k = 1))
SELECT l.person_id, e.variable, e.level, CAST(coalesce(l.code = e.level, false) AS INT) AS value
FROM l JOIN e ON e.variable = l.variable"""


ONE_HOT_SQL = _one_hot_sql()

ORDINAL_HOUSEHOLD = ("HS150", "HI040", "HS210", "HS220")


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered answers as their zero-based place in the codebook order."""
    flags = [c for c in (f"{v}_F" for v in ORDINAL_HOUSEHOLD) if c in {r.flag_column for r in HOUSEHOLD_FLAG_RULES}]
    emp = employees(spark, data_dir, adult_columns=["PE041"], household_columns=[*ORDINAL_HOUSEHOLD, *flags])

    def cleaned(v):
        return apply_flag_rule(_HH_RULES[v]) if v in _HH_RULES else clean_code(v)

    structs = [F.struct(F.lit(v).alias("variable"), cleaned(v).alias("code")) for v in ORDINAL_HOUSEHOLD]
    structs.append(F.struct(F.lit("PE041").alias("variable"), clean_code("PE041").alias("code")))
    long = emp.select("person_id", F.explode(F.array(*structs)).alias("x")).select("person_id", "x.*")
    book = read_table(spark, data_dir, "codebook", ["variable", "code", "position"]).dropDuplicates(["variable", "code"])
    j = long.join(F.broadcast(book), ["variable", "code"], "left")
    value = F.when(F.col("code").isNull(), F.lit(None).cast("int")).when(F.col("position").isNull(), F.lit(-1)).otherwise(
        F.col("position"))
    return j.select("person_id", "variable", value.cast("int").alias("value"))


def _ordinal_sql() -> str:
    def cleaned(v):
        if v in _HH_RULES:
            return f"CASE WHEN {v}_F = -2 THEN '{_HH_RULES[v].value}' ELSE {code(v)} END"
        return code(v)

    per = " UNION ALL ".join(f"SELECT person_id, '{v}' AS variable, {cleaned(v)} AS code FROM emp"
                             for v in (*ORDINAL_HOUSEHOLD, "PE041"))
    return EMPLOYEES + f""", l AS ({per}),
book AS (SELECT DISTINCT variable, code, position FROM codebook)
SELECT l.person_id, l.variable, CAST(CASE WHEN l.code IS NULL THEN NULL WHEN b.position IS NULL THEN -1 ELSE b.position END AS INT) AS value
FROM l LEFT JOIN book b ON b.variable = l.variable AND b.code = l.code"""


ORDINAL_ENCODE_SQL = _ordinal_sql()
