import os

import pytest
from pyspark.sql import functions as F

from stresslens.plans import answers, modelling
from stresslens.plans.cohort import employee_cohort


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def risk_metrics(spark, data_dir):
    """Metrics of the risk model, trained and stored once for all tests here."""
    return {r["metric"]: r["value"] for r in modelling.train_risk_model(spark, data_dir).collect()}


def test_risk_model_separates_the_classes(spark, data_dir, risk_metrics):
    counts = {k: risk_metrics[k] for k in ("n_train", "n_test")}
    assert sum(counts.values()) == employee_cohort(spark, data_dir).count()
    assert all(0 <= v <= 1 for k, v in risk_metrics.items() if k not in counts)
    assert risk_metrics["roc_auc"] >= 0.70, risk_metrics


def test_reloaded_model_repeats_every_test_score(spark, data_dir, risk_metrics):
    model, _ = modelling.stored_risk_model(spark, data_dir)
    _, test = modelling.split_rows(spark, data_dir)
    again = {r["person_id"]: r["score"] for r in modelling.models.score(model, test).select("person_id", "score").collect()}
    stored = spark.read.parquet(f"{modelling.model_path(spark, data_dir)}/test_scores")
    assert again == {r["person_id"]: r["score"] for r in stored.collect()}


def test_gain_shares_sum_to_one(spark, data_dir, risk_metrics):
    rows = sorted(modelling.importance_summary(spark, data_dir).collect(), key=lambda r: r["rank"])
    assert sum(r["gain_share"] for r in rows) == pytest.approx(1)
    running = [r["cumulative"] for r in rows]
    assert running == sorted(running) and running[-1] == pytest.approx(1)
    assert [r["top10"] for r in rows] == [i < 10 for i in range(len(rows))]


def test_every_valid_answer_is_scored_once(spark, data_dir, risk_metrics):
    scored = answers.score_answers_batch(spark, data_dir)
    valid = answers.validate_answers(spark, data_dir).where("valid").select("response_id")
    assert scored.count() == valid.count() == scored.join(valid, "response_id").distinct().count()
    assert scored.where(~F.col("score").between(0, 1)).isEmpty()
    # The band follows the unrounded score, so only scores at a cut can differ.
    band = F.when(F.col("score") >= 0.7, "high").when(F.col("score") >= 0.4, "medium").otherwise("low")
    assert scored.where((F.col("band") != band) & ~F.col("score").isin(0.7, 0.4)).isEmpty()
