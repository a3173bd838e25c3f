"""Cleaning jobs over the raw survey files.

Each job reads only the columns it needs; the rules are data (lists of
``FlagRule``, code groups) so the same operators serve any survey wave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.functions.codes import clean_code, parent_id, plain_decimal, strip_ws, whole_number
from stresslens.operators.clean import (
    FlagRule,
    apply_flag_rules,
    coerce_report,
    decode_counts,
    encode_binary,
    fill_counts,
    regroup,
    unpivot_codes,
)
from stresslens.operators.derive import consumption_units, safe_ratio
from stresslens.plans.sqltext import blank, code, dec, strip, whole
from stresslens.sources.tables import read_table, shuffled

# What a not-applicable flag (-2) means for each household answer: arrears
# and loan questions read as 'no', health-cost burdens as 'not used', rent
# and mortgage as zero, income-change reasons as absent.
HOUSEHOLD_FLAG_RULES = (
    FlagRule("HS011", value="3"),
    FlagRule("HS021", value="3"),
    FlagRule("HS031", value="3"),
    FlagRule("HS150", value="3"),
    FlagRule("HS200", value="4"),
    FlagRule("HS210", value="4"),
    FlagRule("HS220", value="4"),
    FlagRule("HI020", value=None),
    FlagRule("HI030", value=None),
    FlagRule("HH060", value=0.0, kind="number"),
    FlagRule("cuotahip", value=0.0, kind="number"),
)

# Adult answers: weekly hours are missing on -1 or -6; months unemployed in
# five years are 0 when not applicable; unmet medical need is 'no' (2).
ADULT_FLAG_RULES = (
    FlagRule("PL060", codes=(-1, -6), value=None, kind="number"),
    FlagRule("PL271", value=0.0, kind="number"),
    FlagRule("PH040", value="2"),
)


def _distinct(df: DataFrame, key: str) -> DataFrame:
    """Rows equal in the key are identical copies, so de-duplicate by key."""
    return df.dropDuplicates([key])


def clean_household_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household answers with the not-applicable rules applied."""
    cols = [r.column for r in HOUSEHOLD_FLAG_RULES]
    flags = [r.flag_column for r in HOUSEHOLD_FLAG_RULES]
    hd = _distinct(read_table(spark, data_dir, "household_detail", ["HB030", *cols, *flags]), "HB030")
    return apply_flag_rules(hd.withColumnRenamed("HB030", "household_id"), HOUSEHOLD_FLAG_RULES, keep=["household_id"])


def _sql_fill(col: str, value: str | None, number: bool = False) -> str:
    base = dec(col) if number else code(col)
    repl = "NULL" if value is None else (f"{value}::DOUBLE" if number else f"'{value}'")
    return f"CASE WHEN {col}_F = -2 THEN {repl} ELSE {base} END AS {col}"


CLEAN_HOUSEHOLD_FLAGS_SQL = f"""
SELECT DISTINCT HB030 AS household_id,
  {_sql_fill('HS011', '3')}, {_sql_fill('HS021', '3')}, {_sql_fill('HS031', '3')}, {_sql_fill('HS150', '3')},
  {_sql_fill('HS200', '4')}, {_sql_fill('HS210', '4')}, {_sql_fill('HS220', '4')},
  {_sql_fill('HI020', None)}, {_sql_fill('HI030', None)},
  {_sql_fill('HH060', '0', True)}, {_sql_fill('cuotahip', '0', True)}
FROM household_detail"""


def clean_adult_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adult answers with the flag rules applied: hours, months, unmet need."""
    cols = ["PB030", "PL060", "PL060_F", "PL271", "PL271_F", "PH040", "PH040_F"]
    ad = _distinct(read_table(spark, data_dir, "adult_detail", cols), "PB030")
    out = apply_flag_rules(ad.withColumnRenamed("PB030", "person_id"), ADULT_FLAG_RULES, keep=["person_id"])
    return out.select(
        "person_id",
        F.col("PL060").alias("hours"),
        F.col("PL271").alias("months_5y"),
        F.col("PH040").alias("unmet_need"),
    )


CLEAN_ADULT_FLAGS_SQL = f"""
SELECT DISTINCT PB030 AS person_id,
  CASE WHEN PL060_F IN (-1, -6) THEN NULL ELSE {dec('PL060')} END AS hours,
  CASE WHEN PL271_F = -2 THEN 0.0 ELSE {dec('PL271')} END AS months_5y,
  CASE WHEN PH040_F = -2 THEN '2' ELSE {code('PH040')} END AS unmet_need
FROM adult_detail"""

AMOUNT_COLUMNS = ("HY020", "vhRentaa", "HX240", "HX040", "HH030", "HH060", "HH070", "cuotahip")


def coerce_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse household money and count columns; count what was rejected."""
    hd = _distinct(read_table(spark, data_dir, "household_detail", ["HB030", *AMOUNT_COLUMNS]), "HB030")
    return coerce_report(hd, AMOUNT_COLUMNS)


COERCE_AMOUNTS_SQL = "WITH hd AS (SELECT DISTINCT * FROM household_detail)\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count(*) AS cells, count({dec(c)}) AS parsed,
  count(*) FILTER (WHERE {blank(c)}) AS blank,
  count(*) - count({dec(c)}) - count(*) FILTER (WHERE {blank(c)}) AS rejected,
  sum({dec(c)}) AS total FROM hd"""
    for c in AMOUNT_COLUMNS
)


def _codebook_variables(spark: SparkSession, data_dir: str) -> list[str]:
    """Variable names of the codebook (bounded by the number of columns)."""
    book = read_table(spark, data_dir, "codebook", ["variable"]).distinct()
    return sorted(r["variable"] for r in book.collect())


def decode_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded, unknown ('?') and missing (null) cells per variable and label."""
    book = read_table(spark, data_dir, "codebook")
    variables = set(_codebook_variables(spark, data_dir))
    parts = []
    for table, key in (("household_detail", "HB030"), ("adult_detail", "PB030")):
        df = read_table(spark, data_dir, table)
        present = [c for c in df.columns if c in variables]
        if not present:
            continue
        rows = _distinct(df.select(key, *present), key)
        parts.append(unpivot_codes(rows, present))
    long_codes = parts[0]
    for p in parts[1:]:
        long_codes = long_codes.unionByName(p)
    return decode_counts(long_codes, book).select("variable", "label", "cells")


def decode_codes_sql(household_vars: list[str], adult_vars: list[str]) -> str:
    """Reference SQL for ``decode_codes`` over the given coded columns."""
    unions = [f"SELECT '{v}' AS variable, {code(v)} AS code FROM hd" for v in household_vars]
    unions += [f"SELECT '{v}' AS variable, {code(v)} AS code FROM ad" for v in adult_vars]
    return f"""
WITH hd AS (SELECT DISTINCT * FROM household_detail), ad AS (SELECT DISTINCT * FROM adult_detail),
book AS (SELECT DISTINCT variable, code, label FROM codebook),
cells AS ({' UNION ALL '.join(unions)})
SELECT c.variable,
  CASE WHEN c.code IS NULL THEN NULL WHEN b.label IS NULL THEN '?' ELSE b.label END AS label,
  count(*) AS cells
FROM cells c LEFT JOIN book b ON b.variable = c.variable AND b.code = c.code
GROUP BY ALL"""


# The coded variables of the household and adult files, for the reference query.
DECODED_HOUSEHOLD_VARIABLES = [
    "HX060", "vhPobreza", "vhMATDEP", "HS011", "HS021", "HS031", "HS060", "HS120", "HS040", "HS050",
    "HS090", "HS110", "HS150", "HD080", "HH050", "HH010", "HH021", "HI010", "HI040", "HS200", "HS210", "HS220",
]
DECODED_ADULT_VARIABLES = [
    "PB150", "PL032", "PL040A", "PL145", "PL141", "PL150", "PL111AA", "PE041", "PH010", "PH020", "PH030", "PH040",
]
DECODE_CODES_SQL = decode_codes_sql(DECODED_HOUSEHOLD_VARIABLES, DECODED_ADULT_VARIABLES)

# Detailed education codes grouped into four levels.
EDUCATION_GROUPS = {
    "primary or less": ("000", "100"),
    "lower secondary": ("200",),
    "upper secondary": ("300", "340", "344", "350", "353", "354", "400", "450"),
    "tertiary": ("500", "600", "700", "800", "900"),
}


def education_group(c) -> "F.Column":
    """Education level from the stripped code; other codes are 'unmapped'."""
    t = strip_ws(c)
    return regroup(F.when(t != "", t), EDUCATION_GROUPS, other="unmapped")


def regroup_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adults per education level, unmapped codes kept visible."""
    ad = _distinct(read_table(spark, data_dir, "adult_detail", ["PB030", "PE041"]), "PB030")
    return ad.groupBy(education_group("PE041").alias("education_group")).agg(F.count(F.lit(1)).alias("adults"))


def _sql_groups(expr: str) -> str:
    whens = " ".join(
        f"WHEN {expr} IN ({', '.join(repr(c) for c in codes)}) THEN '{label}'" for label, codes in EDUCATION_GROUPS.items()
    )
    return f"CASE WHEN {expr} IS NULL THEN NULL {whens} ELSE 'unmapped' END"


REGROUP_EDUCATION_SQL = f"""
SELECT {_sql_groups(f"nullif({strip('PE041')}, '')")} AS education_group, count(*) AS adults
FROM (SELECT DISTINCT * FROM adult_detail) GROUP BY 1"""

BINARY_VARIABLES = ("HS040", "HS050", "HS060", "HH050")


def encode_binary_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yes/no household answers as 1.0 / 0.0, anything else null."""
    hd = _distinct(read_table(spark, data_dir, "household_detail", ["HB030", *BINARY_VARIABLES]), "HB030")
    return hd.select(F.col("HB030").alias("household_id"), *[encode_binary(clean_code(c)).alias(c) for c in BINARY_VARIABLES])


ENCODE_BINARY_SQL = "SELECT DISTINCT HB030 AS household_id, " + ", ".join(
    f"CASE {code(c)} WHEN '1' THEN 1.0 WHEN '2' THEN 0.0 END AS {c}" for c in BINARY_VARIABLES
) + " FROM household_detail"


def drop_sparse_columns(spark: SparkSession, data_dir: str, min_fill: float = 0.8) -> DataFrame:
    """Which adult-interview columns are filled enough to keep."""
    ad = _distinct(read_table(spark, data_dir, "adult_detail"), "PB030")
    counts = fill_counts(ad)
    return counts.select(
        "column", "filled", (F.col("filled") >= F.floor(F.lit(min_fill) * F.col("n"))).alias("kept")
    )


def drop_sparse_columns_sql(columns: list[tuple[str, bool]]) -> str:
    parts = []
    for name, is_text in columns:
        cond = f"NOT {blank(name)}" if is_text else f"{name} IS NOT NULL"
        parts.append(
            f"SELECT '{name}' AS \"column\", count(*) FILTER (WHERE {cond}) AS filled, "
            f"count(*) FILTER (WHERE {cond}) >= floor(0.8 * count(*)) AS kept FROM ad"
        )
    return "WITH ad AS (SELECT DISTINCT * FROM adult_detail)\n" + "\nUNION ALL\n".join(parts)


def _adult_columns_for_sql() -> list[tuple[str, bool]]:
    from pyspark.sql import types as T

    from stresslens.sources.tables import SCHEMAS

    return [(f.name, isinstance(f.dataType, T.StringType)) for f in SCHEMAS["adult_detail"].fields]


DROP_SPARSE_COLUMNS_SQL = drop_sparse_columns_sql(_adult_columns_for_sql())


def equivalised_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household income per consumption unit."""
    hd = _distinct(read_table(spark, data_dir, "household_detail", ["HB030", "HY020", "HX240"]), "HB030")
    income, units = plain_decimal("HY020"), plain_decimal("HX240")
    return hd.select(
        F.col("HB030").alias("household_id"),
        income.alias("income"),
        units.alias("units"),
        safe_ratio(income, units).alias("per_unit"),
    )


EQUIVALISED_INCOME_SQL = f"""
SELECT DISTINCT HB030 AS household_id, {dec('HY020')} AS income, {dec('HX240')} AS units,
  {dec('HY020')} / nullif({dec('HX240')}, 0) AS per_unit
FROM household_detail"""


def household_consumption_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household size and consumption units recomputed from person rows,
    compared with the stated units.

    Persons are hash-partitioned once by household; de-duplication and the
    per-household counts then share that partitioning (one shuffle).
    """
    pr = read_table(spark, data_dir, "person_register", ["RB030", "RB081"])
    persons = (
        pr.withColumn("household_id", parent_id("RB030"))
        .repartition("household_id")
        .dropDuplicates(["household_id", "RB030"])
        .withColumn("age", whole_number("RB081"))
    )
    per_household = persons.groupBy("household_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.col("age") >= 14).alias("a"),
        F.count_if(F.col("age") < 14).alias("c"),
    )
    hd = _distinct(read_table(spark, data_dir, "household_detail", ["HB030", "HX240"]), "HB030")
    joined = hd.join(shuffled(per_household), hd["HB030"] == per_household["household_id"], "left")
    units = F.when(F.col("a") >= 1, consumption_units(F.col("a"), F.col("c")))
    stated = plain_decimal("HX240")
    out = joined.select(
        F.col("HB030").alias("household_id"),
        F.coalesce(F.col("members"), F.lit(0)).cast("bigint").alias("members"),
        units.alias("units"),
        stated.alias("stated_units"),
    )
    return out.withColumn(
        "units_match",
        F.when(
            F.col("units").isNotNull() & F.col("stated_units").isNotNull(),
            F.abs(F.col("units") - F.col("stated_units")) <= 0.01,
        ),
    )


HOUSEHOLD_CONSUMPTION_UNITS_SQL = f"""
WITH p AS (SELECT DISTINCT RB030, RB030 // 100 AS hh, {whole('RB081')} AS age FROM person_register),
agg AS (SELECT hh, count(*) AS members, count(*) FILTER (WHERE age >= 14) AS a,
               count(*) FILTER (WHERE age < 14) AS c FROM p GROUP BY hh),
h AS (SELECT DISTINCT HB030, {dec('HX240')} AS stated FROM household_detail),
j AS (SELECT h.HB030 AS household_id, coalesce(agg.members, 0) AS members,
        CASE WHEN agg.a >= 1 THEN 1 + 0.5 * (agg.a - 1) + 0.3 * agg.c END AS units,
        h.stated AS stated_units
      FROM h LEFT JOIN agg ON agg.hh = h.HB030)
SELECT household_id, members, units, stated_units,
  CASE WHEN units IS NOT NULL AND stated_units IS NOT NULL THEN abs(units - stated_units) <= 0.01 END AS units_match
FROM j"""
