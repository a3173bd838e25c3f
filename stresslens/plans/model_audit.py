"""How well the stress model serves each group of employees.

A model can rank the whole workforce well and still fail one group of it.
Everyone is scored by a model that never saw their household, so the figures
hold for new people; one grouped pass then measures all groups.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.functions.codes import clean_code, whole_number
from stresslens.operators import metrics
from stresslens.operators.derive import bin_label
from stresslens.plans import analytic
from stresslens.plans.cohort import employees
from stresslens.plans.features import AGE_EDGES, AGE_LABELS
from stresslens.plans.model_search import FOLDS, Trial, fold_study
from stresslens.plans.modelling import FINAL_PARAMS, THRESHOLD
from stresslens.sources.tables import read_table, shuffled

#: Attributes that are survey codes, and their columns; the age band and the whole workforce come on top.
CODED_ATTRIBUTES = {"sex": "PB150", "citizenship": "RB290", "urbanisation": "DB100", "schedule": "PL145"}


def employee_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """``person_id`` and one column per attribute; blank and missing codes are null."""
    people = employees(spark, data_dir, adult_columns=["PB150", "PL145"], person_columns=["RB290", "RB081"])
    places = read_table(spark, data_dir, "household_register", ["DB030", "DB100"])
    return people.join(shuffled(places), people["household_id"] == places["DB030"]).select(
        "person_id", *[clean_code(raw).alias(name) for name, raw in CODED_ATTRIBUTES.items()],
        bin_label(whole_number("RB081"), AGE_EDGES, AGE_LABELS).alias("age"))


def audit_groups(scored: DataFrame, cut: float = THRESHOLD) -> DataFrame:
    """Quality of ``score`` for every value of every attribute of ``scored``.

    ``scored`` has ``label``, ``score`` and one text column per attribute.  Null
    is a value like any other, and ``all`` stands for all rows.  The area under
    the ROC curve is null unless a group has both labels; precision, recall and
    F1 are 0 where they would divide by zero.
    """
    attributes = [c for c in scored.columns if c not in ("person_id", "label", "score")]
    by = ["attribute", "value"]
    # Groups of a metric have no null, and no cleaned code is empty.
    groups = F.array(F.struct(F.lit("all").alias("attribute"), F.lit("all").alias("value")), *[
        F.struct(F.lit(c).alias("attribute"), F.coalesce(F.col(c), F.lit("")).alias("value")) for c in attributes])
    rows = scored.select("label", "score", F.explode(groups).alias("g")).select("label", "score", "g.*")
    outcomes = metrics.confusion_counts(rows, cut, by=by)
    stressed = metrics.classification_report(outcomes, by=by).where(F.col("row") == "1").drop("row", "support")
    return metrics.roc_auc(rows, by=by).join(stressed, by).select(
        "attribute", F.when(F.col("value") != "", F.col("value")).alias("value"),
        (F.col("positives") + F.col("negatives")).alias("employees"), F.col("positives").alias("stressed"),
        F.col("auc").alias("roc_auc"), "precision", "recall", "f1")


def audit_model_by_group(spark: SparkSession, data_dir: str, k: int = FOLDS, params: Mapping = FINAL_PARAMS) -> DataFrame:
    """Quality of the stress model by sex, citizenship, urbanisation, schedule and age.

    The model is fitted ``k`` times, each time without one fold of the
    households, and scores that fold.
    """
    folds = fold_study(spark, data_dir, k, everyone=True)
    scores = folds.cross_validate([Trial("final", "boosted", params)], {"all": analytic.ALL_FEATURES})
    return audit_groups(scores.select("person_id", "label", "score").join(employee_groups(spark, data_dir), "person_id"))
