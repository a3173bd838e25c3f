"""The analytic employee table: one typed, decoded row per employee.

Raw to analytic in one plan: the four files are joined (employee cohort),
status-flag rules applied, text amounts parsed, codes decoded through the
codebook, the stress label and its five conditions attached, and the derived
features computed (income per consumption unit, housing burden, precarious
work).  The codebook is small and of fixed size, so it is read once into
literal maps that Catalyst folds into the projection; no per-row lookup
join is needed.

Columns are named in plain English; ``RAW_SOURCES`` says which survey
column each one comes from, so screening results on raw names map onto
model features.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.functions.codes import clean_code, code_in, plain_decimal, whole_number
from stresslens.operators.clean import apply_flag_rule
from stresslens.operators.derive import any_of, burden_ratio, safe_ratio
from stresslens.plans.cleaning import ADULT_FLAG_RULES, EDUCATION_GROUPS, HOUSEHOLD_FLAG_RULES, education_group
from stresslens.plans.cohort import LABEL_COLUMNS, employees
from stresslens.plans.features import PART_TIME, TEMPORARY
from stresslens.plans.outputs import dataset_path, source_mark, write_and_reload, write_once
from stresslens.plans.profiling import contract_class
from stresslens.operators.sampling import stratified_group_split
from stresslens.sources.tables import read_table, shuffled

_HH = {r.column: r for r in HOUSEHOLD_FLAG_RULES}
_AD = {r.column: r for r in ADULT_FLAG_RULES}

# Numeric features: name -> (survey column, how it is read).
NUMERIC_FEATURES = {
    "age": "RB081",
    "years_worked": "PL200",
    "salary": "PY010N",
    "benefits": "PY020N",
    "weekly_hours": "PL060",
    "months_unemployed": "PL080",
    "months_unemployed_5y": "PL271",
    "occupation": "PL051A",
    "household_income": "HY020",
    "indicator_income": "vhRentaa",
    "consumption_units": "HX240",
    "members": "HX040",
    "rooms": "HH030",
    "rent": "HH060",
    "housing_cost": "HH070",
    "mortgage": "cuotahip",
    "income_per_unit": "HY020/HX240",
    "housing_burden": "HH070/PY010N",
    "precarious": "PL141/PL145",
}

# Coded features decoded through the codebook: name -> survey column.
CODED_FEATURES = {
    "sex": "PB150",
    "contract": "PL141",
    "schedule": "PL145",
    "supervises": "PL150",
    "sector": "PL111AA",
    "education": "PE041",
    "health": "PH010",
    "chronic_illness": "PH020",
    "activity_limitation": "PH030",
    "unmet_medical_need": "PH040",
    "country_of_birth": "RB280",
    "citizenship": "RB290",
    "low_work_intensity": "vrLOWJOB",
    "at_risk_2020": "vrEU2020",
    "severe_deprivation": "vrMATSOCDEP",
    "at_risk_2030": "vrEU2030_nuevo",
    "household_type": "HX060",
    "poverty_risk": "vhPobreza",
    "material_deprivation": "vhMATDEP",
    "can_afford_holiday": "HS040",
    "can_afford_protein": "HS050",
    "has_computer": "HS090",
    "has_car": "HS110",
    "loan_burden": "HS150",
    "can_replace_furniture": "HD080",
    "can_heat_home": "HH050",
    "dwelling_type": "HH010",
    "tenure": "HH021",
    "income_change": "HI010",
    "income_rise_reason": "HI020",
    "income_fall_reason": "HI030",
    "income_outlook": "HI040",
    "medical_burden": "HS200",
    "dental_burden": "HS210",
    "medicine_burden": "HS220",
    "urbanisation": "DB100",
}

# The label's five conditions, decoded; kept in the table, never features.
CONDITION_COLUMNS = {
    "ends_meet": "HS120",
    "unexpected_expense": "HS060",
    "arrears_housing": "HS011",
    "arrears_bills": "HS021",
    "arrears_other": "HS031",
}

# Ordered scales among the coded features; their order comes from the
# codebook positions, except the regrouped education levels.
ORDINAL_FEATURES = ("education", "loan_burden", "dental_burden", "medicine_burden", "income_change",
                    "income_outlook", "health", "activity_limitation", "medical_burden")
EDUCATION_ORDER = tuple(EDUCATION_GROUPS)

# Money features that get ``ln(1 + max(x, 0))`` before scaling.
MONEY_FEATURES = ("salary", "benefits", "household_income", "indicator_income", "rent", "housing_cost", "mortgage",
                  "income_per_unit")

RAW_SOURCES = {**NUMERIC_FEATURES, **CODED_FEATURES}
FEATURE_OF_RAW = {raw: name for name, raw in RAW_SOURCES.items() if "/" not in raw}

_ADULT_RAW = ["PB040", "PB150", "PL141", "PL145", "PL150", "PL111AA", "PE041", "PH010", "PH020", "PH030", "PH040",
              "PH040_F", "PL200", "PY010N", "PY020N", "PL060", "PL060_F", "PL080", "PL271", "PL271_F", "PL051A"]
_PERSON_RAW = ["RB081", "RB280", "RB290", "vrLOWJOB", "vrEU2020", "vrMATSOCDEP", "vrEU2030_nuevo"]
_HOUSEHOLD_RAW = ["HX060", "vhPobreza", "vhMATDEP", "HS040", "HS050", "HS090", "HS110", "HS150", "HS150_F", "HD080",
                  "HH050", "HH010", "HH021", "HI010", "HI020", "HI020_F", "HI030", "HI030_F", "HI040", "HS200",
                  "HS200_F", "HS210", "HS210_F", "HS220", "HS220_F", "HY020", "vhRentaa", "HX240", "HX040", "HH030", "HH060",
                  "HH060_F", "HH070", "cuotahip", "cuotahip_F", "HS120", "HS060"]


def codebook_maps(spark: SparkSession, data_dir: str) -> dict[str, dict[str, str]]:
    """Codebook as ``{variable: {code: label}}`` (fixed, small table)."""
    rows = read_table(spark, data_dir, "codebook", ["variable", "code", "label"]).dropDuplicates(["variable", "code"])
    maps: dict[str, dict[str, str]] = {}
    for r in rows.collect():
        maps.setdefault(r["variable"], {})[r["code"]] = r["label"]
    return maps


def codebook_orders(spark: SparkSession, data_dir: str) -> dict[str, list[str]]:
    """Labels of each ordered variable in codebook position order."""
    rows = read_table(spark, data_dir, "codebook").dropDuplicates(["variable", "code"]).where(
        F.col("position").isNotNull()).collect()
    orders: dict[str, list[tuple[int, str]]] = {}
    for r in rows:
        orders.setdefault(r["variable"], []).append((r["position"], r["label"]))
    return {v: [lab for _, lab in sorted(items)] for v, items in orders.items()}


def feature_orders(spark: SparkSession, data_dir: str) -> dict[str, list[str]]:
    """Declared order of each ordinal model feature."""
    by_raw = codebook_orders(spark, data_dir)
    out = {}
    for name in ORDINAL_FEATURES:
        if name == "education":
            out[name] = list(EDUCATION_ORDER)
        elif CODED_FEATURES[name] in by_raw:
            out[name] = by_raw[CODED_FEATURES[name]]
    return out


def decode(code: Column, mapping: dict[str, str]) -> Column:
    """Label of a cleaned code; unknown or null gives null.  A variable
    without codebook entries keeps its codes."""
    if not mapping:
        return code
    lit_map = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in sorted(mapping.items())))
    return F.try_element_at(lit_map, code)


def _cleaned_code(raw: str) -> Column:
    if raw in _HH and _HH[raw].kind == "code":
        return apply_flag_rule(_HH[raw])
    if raw in _AD and _AD[raw].kind == "code":
        return apply_flag_rule(_AD[raw])
    return clean_code(raw)


def analytic_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decoded employee table (not stored)."""
    maps = codebook_maps(spark, data_dir)
    emp = employees(spark, data_dir, adult_columns=_ADULT_RAW, household_columns=[*_HOUSEHOLD_RAW, *LABEL_COLUMNS],
                    person_columns=_PERSON_RAW, label=True)
    hr = read_table(spark, data_dir, "household_register", ["DB030", "DB100"])
    emp = emp.join(shuffled(hr), emp["household_id"] == hr["DB030"], "left").drop("DB030")
    salary = plain_decimal("PY010N")
    numeric = {
        "age": whole_number("RB081").cast("double"),
        "years_worked": plain_decimal("PL200"),
        "salary": salary,
        "benefits": plain_decimal("PY020N"),
        "weekly_hours": apply_flag_rule(_AD["PL060"]),
        "months_unemployed": plain_decimal("PL080"),
        "months_unemployed_5y": apply_flag_rule(_AD["PL271"]),
        "occupation": F.floor(plain_decimal("PL051A") / 10) * 10.0,
        "household_income": plain_decimal("HY020"),
        "indicator_income": plain_decimal("vhRentaa"),
        "consumption_units": plain_decimal("HX240"),
        "members": plain_decimal("HX040"),
        "rooms": plain_decimal("HH030"),
        "rent": apply_flag_rule(_HH["HH060"]),
        "housing_cost": plain_decimal("HH070"),
        "mortgage": apply_flag_rule(_HH["cuotahip"]),
        "income_per_unit": safe_ratio(plain_decimal("HY020"), plain_decimal("HX240")),
        "housing_burden": burden_ratio(plain_decimal("HH070"), salary),
        "precarious": any_of([code_in("PL141", TEMPORARY), code_in("PL145", PART_TIME)]).cast("double"),
    }
    coded = {}
    for name, raw in CODED_FEATURES.items():
        if name == "education":
            coded[name] = education_group("PE041")
        elif name == "contract":
            coded[name] = contract_class()
        else:
            coded[name] = decode(_cleaned_code(raw), maps.get(raw, {}))
    conditions = {name: decode(_cleaned_code(raw), maps.get(raw, {})) for name, raw in CONDITION_COLUMNS.items()}
    return emp.select(
        "person_id", "household_id", F.col("PB040").alias("person_weight"), "label",
        *[e.alias(n) for n, e in conditions.items()],
        *[e.alias(n) for n, e in numeric.items()],
        *[e.alias(n) for n, e in coded.items()],
    )


def build_analytic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw files to the stored analytic table (one typed row per employee)."""
    return write_and_reload(analytic_rows(spark, data_dir), dataset_path(spark, data_dir, "analytic_employees"))


SURVEY_TABLES = ("household_register", "household_detail", "person_register", "adult_detail", "codebook")


def stored_analytic_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analytic rows as a table, built once for the present raw files.

    Splits, folds and model fits read their rows several times; from here that
    costs a scan instead of all joins and cleaning rules.
    """
    path = dataset_path(spark, data_dir, "analytic_rows", source_mark(spark, data_dir, SURVEY_TABLES))
    return write_once(spark, path, lambda: analytic_rows(spark, data_dir))


def analytic_with_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Analytic rows with the household-grouped train/test split."""
    return stratified_group_split(stored_analytic_rows(spark, data_dir), "household_id", "label", 0.2, seed=seed)


def write_analytic_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the analytic table partitioned by split and read it back.

    The returned table is the stored one; its schema and rows equal the
    written rows (the split column comes back from the folder names).
    """
    rows = analytic_with_split(spark, data_dir)
    stored = write_and_reload(rows, dataset_path(spark, data_dir, "analytic_by_split"), partition_by=("split",))
    return stored.select(*rows.columns)


ALL_FEATURES = tuple(n for n in NUMERIC_FEATURES) + tuple(CODED_FEATURES)
