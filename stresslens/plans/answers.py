"""Questionnaire answers: validation, feature derivation and scoring.

An answer is one row of the ``responses`` table.  Validation lists every
broken rule per answer; valid answers are turned into the model's inputs in
the same vocabulary as the analytic table (one codebook for training and
scoring), with a peer-median salary looked up from the survey cohort by
(occupation group, schedule, contract) with fallbacks.  The peer table is
small (one row per key) and broadcast; answers never pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.operators import models
from stresslens.functions.codes import strip_ws
from stresslens.operators.derive import consumption_units, first_match, risk_band, safe_ratio
from stresslens.plans import analytic, reporting
from stresslens.plans.modelling import stored_risk_model
from stresslens.plans.outputs import dataset_path, source_mark, write_and_reload, write_once
from stresslens.plans.profiling import SALARY_GROUP_MEDIANS_SQL, salary_group_medians
from stresslens.plans.sqltext import strip
from stresslens.sources.tables import read_table

# Inclusive ranges of the numeric answers; a null number fails its rule.
NUMBER_RULES = (
    ("age", 16, 90), ("children", 0, 10), ("weekly_hours", 0, 60), ("years_worked", 0, 50), ("rooms", 0, 10),
    ("members_14_up", 1, 10), ("members_under_14", 0, 10), ("mortgage", 0, 3000), ("rent", 0, 4000),
    ("housing_cost", 0, 5000), ("household_income", 0, 30000),
)
# Answers that must be present.
REQUIRED_ANSWERS = ("sex", "marital_status", "education", "contract", "schedule", "job_family", "income_change",
                    "income_outlook", "tenure", "debt_burden", "dental_burden", "medicine_burden")
RULE_ORDER = ("consent", "signature", "employee_id", *[r[0] for r in NUMBER_RULES], "answers")


def distinct_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses with resent identical rows once (equal ids are copies)."""
    return read_table(spark, data_dir, "responses").dropDuplicates(["response_id"])


def rule_checks(df: DataFrame) -> list[tuple[str, Column]]:
    """``(rule, failed)`` in the declared order."""
    def filled(c):
        return F.coalesce(strip_ws(c) != "", F.lit(False))

    checks = [
        ("consent", ~F.coalesce(F.col("consent"), F.lit(False))),
        ("signature", ~filled("signature")),
        ("employee_id", ~filled("employee_id")),
    ]
    for name, lo, hi in NUMBER_RULES:
        checks.append((name, ~F.coalesce(F.col(name).between(lo, hi), F.lit(False))))
    present = F.lit(True)
    for c in REQUIRED_ANSWERS:
        present = present & F.col(c).isNotNull()
    checks.append(("answers", ~present))
    return checks


def with_violations(df: DataFrame) -> DataFrame:
    """Append ``violations`` (failed rule names, in order) and ``valid``."""
    names = F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in rule_checks(df)]))
    return df.withColumn("violations", names).withColumn("valid", F.size("violations") == 0)


def validate_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct answer with its broken rules; invalid ones are also
    written to a quarantine table with their violations."""
    checked = with_violations(distinct_answers(spark, data_dir))
    quarantine = checked.where(~F.col("valid"))
    quarantine.write.mode("overwrite").parquet(dataset_path(spark, data_dir, "answers_quarantine"))
    return checked.select("response_id", "valid", "violations")


def _validate_sql() -> str:
    def filled(c):
        return f"coalesce({strip(c)} <> '', false)"

    parts = ["CASE WHEN NOT coalesce(consent, false) THEN 'consent' END",
             f"CASE WHEN NOT {filled('signature')} THEN 'signature' END",
             f"CASE WHEN NOT {filled('employee_id')} THEN 'employee_id' END"]
    parts += [f"CASE WHEN NOT coalesce({n} BETWEEN {lo} AND {hi}, false) THEN '{n}' END" for n, lo, hi in NUMBER_RULES]
    parts.append("CASE WHEN " + " OR ".join(f"{c} IS NULL" for c in REQUIRED_ANSWERS) + " THEN 'answers' END")
    arr = "list_filter([" + ", ".join(parts) + "], lambda x: x IS NOT NULL)"
    return f"""WITH r AS (SELECT DISTINCT * FROM responses), v AS (SELECT response_id, {arr} AS violations FROM r)
SELECT response_id, len(violations) = 0 AS valid, violations FROM v"""


VALIDATE_ANSWERS_SQL = _validate_sql()

# The multi-select "cannot afford" items behind each deprivation flag.
DEPRIVATION_ITEMS = {"holiday": "holiday", "protein": "protein meal", "heating": "heating",
                     "unexpected": "unexpected expense"}
NONE_ITEM = "none of these"


def deprivation_columns(items: Column) -> dict[str, Column]:
    """Four deprivation flags and the any-flag from a list of choices."""
    norm = F.transform(items, lambda x: F.lower(strip_ws(x)))
    cleared = items.isNull() | (F.size(items) == 0) | F.coalesce(F.array_contains(norm, NONE_ITEM), F.lit(False))
    flags = {name: F.when(cleared, F.lit(0)).otherwise(F.coalesce(F.array_contains(norm, item), F.lit(False)).cast("int"))
             for name, item in DEPRIVATION_ITEMS.items()}
    anyf = F.greatest(*flags.values())
    return {**flags, "any_flag": anyf}


def deprivation_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deprivation flags per distinct answer."""
    df = distinct_answers(spark, data_dir)
    cols = deprivation_columns(F.col("cannot_afford"))
    return df.select("response_id", *[c.alias(n) for n, c in cols.items()])


def _deprivation_sql() -> str:
    norm = "list_transform(cannot_afford, lambda x: lower(" + strip("x") + "))"
    cleared = f"(cannot_afford IS NULL OR len(cannot_afford) = 0 OR coalesce(list_contains({norm}, '{NONE_ITEM}'), false))"
    flags = [f"CASE WHEN {cleared} THEN 0 ELSE CAST(coalesce(list_contains({norm}, '{item}'), false) AS INT) END AS {name}"
             for name, item in DEPRIVATION_ITEMS.items()]
    return f"""WITH f AS (SELECT response_id, {', '.join(flags)} FROM (SELECT DISTINCT * FROM responses))
SELECT *, greatest(holiday, protein, heating, unexpected) AS any_flag FROM f"""


DEPRIVATION_FLAGS_SQL = _deprivation_sql()


def answer_consumption_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household size and consumption units per distinct answer."""
    df = distinct_answers(spark, data_dir)
    a, c = F.col("members_14_up"), F.col("members_under_14")
    return df.select("response_id", (a + c).cast("int").alias("members"), consumption_units(a, c).alias("units"))


ANSWER_CONSUMPTION_UNITS_SQL = """
SELECT response_id, CAST(members_14_up + members_under_14 AS INT) AS members,
  1 + 0.5 * (members_14_up - 1) + 0.3 * members_under_14 AS units FROM (SELECT DISTINCT * FROM responses)"""

# Household types by the survey's codes.
HOUSEHOLD_TYPES = {
    "1": "one person: man under 30",
    "2": "one person: man 30 to 64",
    "3": "one person: man 65 or over",
    "4": "one person: woman under 30",
    "5": "one person: woman 30 to 64",
    "6": "one person: woman 65 or over",
    "7": "two adults, no children, one 65 or over",
    "8": "two adults under 65, no children",
    "9": "other household without children",
    "10": "one adult with children",
    "11": "two adults, one child",
    "12": "two adults, two children",
    "13": "two adults, three or more children",
    "14": "other household with children",
}


def household_type_columns() -> tuple[Column, Column]:
    """Code and name of the first composition rule that an answer's household
    meets; null when it lacks the numbers, or a lone person's sex or age."""
    members = F.col("members_14_up") + F.col("members_under_14")
    kids, age, sex = F.col("children"), F.col("age"), F.lower(strip_ws("sex"))
    adults = members - kids
    lone = [((members == 1) & (sex == who) & in_age, code) for who, codes in (("male", "123"), ("female", "456"))
            for in_age, code in zip((age < 30, age < 65, age >= 65), codes)]
    code = first_match([
        *lone,
        (members.isNull() | kids.isNull() | (members == 1), None),
        ((kids == 0) & (members == 2) & (age >= 65), "7"),
        ((kids == 0) & (members == 2), "8"),
        (kids == 0, "9"),
        (adults == 1, "10"),
        ((adults == 2) & (kids == 1), "11"),
        ((adults == 2) & (kids == 2), "12"),
        (adults == 2, "13"),
    ], "14")
    names = F.create_map(*[F.lit(x) for pair in HOUSEHOLD_TYPES.items() for x in pair])
    return code, F.try_element_at(names, code)


def household_type_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household type of each distinct answer by first-matching rules."""
    code, name = household_type_columns()
    return distinct_answers(spark, data_dir).select("response_id", code.alias("type_code"), name.alias("household_type"))


# Job families in occupation-group order (group = place x 10).
JOB_FAMILIES = ("managers", "professionals", "technicians", "clerical support", "services and sales",
                "skilled agriculture", "crafts and trades", "machine operators", "elementary")
DEFAULT_SALARY = 18000.0
SENIORITY_STEP = 0.008
SENIORITY_CAP = 0.15


def peer_keys() -> dict[str, Column]:
    fam = F.lower(strip_ws("job_family"))
    place = F.array_position(F.array(*[F.lit(j) for j in JOB_FAMILIES]), fam)
    return {
        "occ_group": F.when(place > 0, place * 10).otherwise(F.lit(90)).cast("int"),
        "schedule": F.when(F.lower(strip_ws("schedule")) == "part time", F.lit("2")).otherwise(F.lit("1")),
        "contract": F.when(F.lower(strip_ws("contract")) == "temporary", F.lit("temporary")).otherwise(
            F.lit("permanent")),
    }


def with_peer_salary(answers: DataFrame, medians: DataFrame) -> DataFrame:
    """Attach ``estimate`` and ``source`` from the peer medians (broadcast:
    one row per key of the survey's code domains)."""
    keyed = answers.withColumns(peer_keys())
    full = medians.where(F.col("level") == "full").select(
        "occ_group", "schedule", "contract", F.col("median").alias("_full"))
    occ = medians.where(F.col("level") == "occupation").select("occ_group", F.col("median").alias("_occ"))
    j = keyed.join(F.broadcast(full), ["occ_group", "schedule", "contract"], "left").join(
        F.broadcast(occ), ["occ_group"], "left")
    base = F.coalesce(F.col("_full"), F.col("_occ"), F.lit(DEFAULT_SALARY))
    step = F.lit(SENIORITY_STEP) * F.col("years_worked")
    # ``least`` would skip a null; a null seniority gives no uplift.
    uplift = F.lit(1.0) + F.when(step.isNull(), F.lit(0.0)).when(step > SENIORITY_CAP, F.lit(SENIORITY_CAP)).otherwise(step)
    source = F.when(F.col("_full").isNotNull(), "full").when(F.col("_occ").isNotNull(), "occupation").otherwise(
        "default")
    return j.withColumn("estimate", F.bround(base * uplift, 0)).withColumn("source", source).drop("_full", "_occ")


def stored_peer_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """The peer medians as a table, computed once for the present raw files; answers look them up twice."""
    path = dataset_path(spark, data_dir, "peer_medians", source_mark(spark, data_dir, analytic.SURVEY_TABLES))
    return write_once(spark, path, lambda: salary_group_medians(spark, data_dir))


def salary_from_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual net salary estimate of each answer from its peers' median."""
    medians = stored_peer_medians(spark, data_dir)
    out = with_peer_salary(distinct_answers(spark, data_dir), medians)
    return out.select("response_id", "estimate", "source")


def _salary_from_peers_sql() -> str:
    fam = f"lower({strip('job_family')})"
    places = " ".join(f"WHEN '{j}' THEN {10 * (i + 1)}" for i, j in enumerate(JOB_FAMILIES))
    return f"""WITH med AS ({SALARY_GROUP_MEDIANS_SQL.strip()}),
r AS (SELECT DISTINCT * FROM responses),
k AS (SELECT response_id, years_worked, CASE {fam} {places} ELSE 90 END AS occ_group,
        CASE WHEN lower({strip('schedule')}) = 'part time' THEN '2' ELSE '1' END AS schedule,
        CASE WHEN lower({strip('contract')}) = 'temporary' THEN 'temporary' ELSE 'permanent' END AS contract FROM r),
j AS (SELECT k.*, f.median AS full_m, o.median AS occ_m FROM k
      LEFT JOIN med f ON f.level = 'full' AND f.occ_group = k.occ_group AND f.schedule = k.schedule AND f.contract = k.contract
      LEFT JOIN med o ON o.level = 'occupation' AND o.occ_group = k.occ_group)
SELECT response_id,
  round_even(coalesce(full_m, occ_m, {DEFAULT_SALARY}) * (1 + CASE WHEN years_worked IS NULL THEN 0.0
    WHEN {SENIORITY_STEP}::DOUBLE * years_worked > {SENIORITY_CAP} THEN {SENIORITY_CAP}
    ELSE {SENIORITY_STEP}::DOUBLE * years_worked END), 0) AS estimate,
  CASE WHEN full_m IS NOT NULL THEN 'full' WHEN occ_m IS NOT NULL THEN 'occupation' ELSE 'default' END AS source
FROM j"""


SALARY_FROM_PEERS_SQL = _salary_from_peers_sql()


# Questionnaire vocabulary -> survey labels (one codebook for training and scoring).
EDUCATION_OF_ANSWER = {"primary": "primary or less", "lower secondary": "lower secondary",
                       "upper secondary": "upper secondary", "vocational": "upper secondary", "tertiary": "tertiary"}
TENURE_OF_ANSWER = {"owner": "owner outright", "owner with mortgage": "owner with mortgage",
                    "tenant": "tenant market rent", "reduced rent": "tenant reduced rent", "free use": "free use"}
BURDEN_OF_ANSWER = {"heavy": "heavy burden", "some": "some burden", "none": "no burden"}
OUTLOOK_OF_ANSWER = {"improve": "improve", "same": "unchanged", "worsen": "worsen"}
CHANGE_OF_ANSWER = {"increased": "increased", "unchanged": "unchanged", "decreased": "decreased"}


def _lookup(c: str, mapping: dict[str, str]) -> Column:
    m = F.create_map(*[x for k, v in sorted(mapping.items()) for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, F.lower(strip_ws(c)))


def features_of_answers(answers: DataFrame, medians: DataFrame, type_labels: dict[str, str]) -> DataFrame:
    """The model inputs of each answer, in the analytic table's vocabulary.

    Amounts are monthly in the questionnaire; household income is annual in
    the survey, so it is multiplied by 12.  Rent and mortgage count only for
    tenures that pay them.  The questionnaire does not ask about furniture, so
    the model imputes that answer.
    """
    a = with_peer_salary(answers, medians)
    dep = deprivation_columns(F.col("cannot_afford"))
    type_code, _ = household_type_columns()
    type_map = F.create_map(*[x for k, v in sorted(type_labels.items()) for x in (F.lit(k), F.lit(v))])
    members14, under14 = F.col("members_14_up"), F.col("members_under_14")
    units = consumption_units(members14, under14)
    annual_income = F.col("household_income") * 12
    tenure = _lookup("tenure", TENURE_OF_ANSWER)
    pays_rent = tenure.isin("tenant market rent", "tenant reduced rent")
    pays_mortgage = tenure == "owner with mortgage"

    def yes_no(flag: Column) -> Column:
        return F.when(flag == 1, F.lit("no")).otherwise(F.lit("yes"))

    numeric = {
        "age": F.col("age").cast("double"),
        "years_worked": F.col("years_worked").cast("double"),
        "salary": F.col("estimate"),
        "mortgage": F.when(pays_mortgage, F.col("mortgage")).otherwise(F.lit(0.0)),
        "rent": F.when(pays_rent, F.col("rent")).otherwise(F.lit(0.0)),
        "housing_cost": F.col("housing_cost"),
        "household_income": annual_income,
        "members": (members14 + under14).cast("double"),
        "housing_burden": F.when(F.col("estimate") > 0, 12 * F.col("housing_cost") / F.col("estimate")),
        "occupation": F.col("occ_group").cast("double"),
        "income_per_unit": safe_ratio(annual_income, units),
        "rooms": F.col("rooms").cast("double"),
        "consumption_units": units,
        "benefits": F.lit(None).cast("double"),
        "weekly_hours": F.col("weekly_hours").cast("double"),
    }
    categorical = {
        "education": _lookup("education", EDUCATION_OF_ANSWER),
        "contract": F.when(F.col("contract").isNotNull(), F.col("contract")),
        "schedule": F.lower(strip_ws("schedule")),
        "tenure": tenure,
        "loan_burden": _lookup("debt_burden", BURDEN_OF_ANSWER),
        "household_type": F.try_element_at(type_map, type_code),
        "can_afford_protein": yes_no(dep["protein"]),
        "can_afford_holiday": yes_no(dep["holiday"]),
        "can_replace_furniture": F.lit(None).cast("string"),
        "can_heat_home": yes_no(dep["heating"]),
        "dental_burden": _lookup("dental_burden", BURDEN_OF_ANSWER),
        "medicine_burden": _lookup("medicine_burden", BURDEN_OF_ANSWER),
        "material_deprivation": F.when(dep["any_flag"] == 1, F.lit("deprived")).otherwise(F.lit("not deprived")),
        "income_change": _lookup("income_change", CHANGE_OF_ANSWER),
        "income_outlook": _lookup("income_outlook", OUTLOOK_OF_ANSWER),
    }
    return a.select(
        "response_id",
        F.upper(strip_ws("employee_id")).alias("employee_id"),
        F.date_trunc("minute", F.col("submitted_at")).cast("timestamp_ntz").alias("submitted_minute"),
        "submitted_at", "received_at",
        *[e.alias(n) for n, e in numeric.items()],
        *[e.alias(n) for n, e in categorical.items()],
    )


def household_type_labels(spark: SparkSession, data_dir: str) -> dict[str, str]:
    return analytic.codebook_maps(spark, data_dir).get("HX060", {})


def answers_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid answers as model inputs with peer salary, minute and identity."""
    valid = with_violations(distinct_answers(spark, data_dir)).where("valid")
    medians = stored_peer_medians(spark, data_dir)
    return features_of_answers(valid, medians, household_type_labels(spark, data_dir))


def with_model_inputs(features: DataFrame, meta: dict) -> DataFrame:
    """Add every model input the answers do not carry as a typed null; the
    fitted pipeline imputes it like any missing survey answer."""
    numeric = set(meta.get("features_numeric", []))
    missing = [c for c in meta.get("inputs", []) if c not in features.columns]
    return features.withColumns({c: F.lit(None).cast("double" if c in numeric else "string") for c in missing})


def score_features(model, features: DataFrame, meta: dict | None = None) -> DataFrame:
    """Positive-class probability (4 places) and band of each feature row."""
    if meta is not None:
        features = with_model_inputs(features, meta)
    scored = models.score(model, features.withColumn(models.WEIGHT_COL, F.lit(1.0)), out="_raw")
    return scored.withColumn("band", _band("_raw")).withColumn("score", F.bround(F.col("_raw"), 4))


def _band(c: str) -> Column:
    return risk_band(F.col(c))


def score_answers_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid answers with the stored risk model and store the result.

    Fails when ``train_risk_model`` has stored no model for the data folder.
    """
    model, meta = stored_risk_model(spark, data_dir)
    scored = score_features(model, answers_to_features(spark, data_dir), meta)
    out = scored.select("response_id", "employee_id", "score", "band")
    return write_and_reload(out, dataset_path(spark, data_dir, "scored_answers"))


def risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report job over scored answers: headline figures, band means, high-band
    mix and priority list, each stored as a table; returns the headline rows."""
    model, meta = stored_risk_model(spark, data_dir)
    feats = answers_to_features(spark, data_dir)
    scored = score_features(model, feats, meta).select(
        F.col("response_id").alias("person_id"), F.col("_raw").alias("s"), "band", F.col("salary"),
        F.col("housing_burden").alias("capped"), "contract",
        F.col("income_outlook").alias("outlook"))
    scored = write_and_reload(scored, dataset_path(spark, data_dir, "risk_report", "scored"))
    parts = {
        "kpis": reporting.risk_kpis_frame(scored),
        "band_means": reporting.band_means_frame(scored),
        "band_composition": reporting.band_composition_frame(scored),
        "priority_list": reporting.priority_list_frame(scored),
    }
    for name, df in parts.items():
        df.write.mode("overwrite").parquet(dataset_path(spark, data_dir, "risk_report", name))
    return spark.read.parquet(dataset_path(spark, data_dir, "risk_report", "kpis"))
