import os
import random

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches
from stresslens.operators import metrics
from stresslens.plans import evaluation

CASES = [
    (evaluation.risk_band_query, evaluation.RISK_BAND_SQL),
    (evaluation.roc_curve, evaluation.ROC_CURVE_SQL),
    (evaluation.roc_auc, evaluation.ROC_AUC_SQL),
    (evaluation.pr_curve, evaluation.PR_CURVE_SQL),
    (evaluation.average_precision, evaluation.AVERAGE_PRECISION_SQL),
    (evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    (evaluation.classification_report, evaluation.CLASSIFICATION_REPORT_SQL),
    (evaluation.threshold_sweep, evaluation.THRESHOLD_SWEEP_SQL),
    (evaluation.pareto_front, evaluation.PARETO_FRONT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert assert_matches(job(spark, data_dir), sql, data_dir) > 0


@pytest.fixture()
def hand_scores(spark):
    rows = [(0, 0.1), (0, 0.4), (0, 0.7), (1, 0.35), (1, 0.4), (1, 0.8)]
    return spark.createDataFrame(rows, "label int, score double")


def test_auc_and_average_precision_hand_case(hand_scores):
    auc = metrics.roc_auc(hand_scores).collect()[0]
    assert (auc["positives"], auc["negatives"]) == (3, 3) and round(auc["auc"], 6) == 0.611111
    assert round(metrics.average_precision(hand_scores).collect()[0]["ap"], 6) == 0.7


def test_threshold_sweep_hand_case(hand_scores):
    rows = {r["cut"]: r for r in metrics.threshold_sweep(hand_scores).collect()}
    best = [c for c, r in rows.items() if r["best"]]
    assert best == [0.11] and rows[0.11]["f1"] == 0.75 and round(rows[0.5]["f1"], 6) == 0.4
    assert [c for c, r in rows.items() if r["is_default"]] == [0.5]


def test_pareto_front_hand_case(spark):
    cand = spark.createDataFrame([(1, 0.9, 0.7), (2, 0.8, 0.8), (3, 0.8, 0.7), (4, 0.9, 0.7)],
                                 "cut int, precision double, recall double")
    kept = sorted(r["cut"] for r in metrics.pareto_front(cand, "cut", "precision", "recall").collect())
    assert kept == [1, 2, 4]


def test_roc_curve_starts_at_origin_and_ends_at_one(hand_scores):
    pts = sorted(metrics.roc_curve(hand_scores).collect(), key=lambda r: r["point"])
    assert (pts[0]["fpr"], pts[0]["tpr"]) == (0.0, 0.0)
    assert (pts[-1]["fpr"], pts[-1]["tpr"]) == (1.0, 1.0)


def test_auc_equals_mann_whitney_identity(spark):
    import random

    rnd = random.Random(3)
    rows = [(rnd.randint(0, 1), round(rnd.random(), 2)) for _ in range(500)]
    df = spark.createDataFrame(rows, "label int, score double")
    auc = metrics.roc_auc(df).collect()[0]["auc"]
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert abs(auc - brute) < 1e-12


BY = ["model", "fold"]
GROUPED = {
    "roc_curve": lambda df, by: metrics.roc_curve(df, by=by),
    "roc_auc": lambda df, by: metrics.roc_auc(df, by=by),
    "pr_curve": lambda df, by: metrics.pr_curve(df, by=by),
    "average_precision": lambda df, by: metrics.average_precision(df, by=by),
    "confusion_counts": lambda df, by: metrics.confusion_counts(df, by=by),
    "classification_report": lambda df, by: metrics.classification_report(metrics.confusion_counts(df, by=by), by=by),
    "threshold_sweep": lambda df, by: metrics.threshold_sweep(df, [0.2, 0.5, 0.8], by=by),
}


@pytest.mark.parametrize("name", GROUPED)
def test_each_group_gets_what_its_rows_alone_would(spark, name):
    draw = random.Random(8)
    rows = [(m, f, draw.randint(0, 1), draw.choice([None, *[i / 20 for i in range(21)]])) for m in "ab" for f in (0, 1) for _ in range(60)]
    rows += [("c", 0, 0, 0.3), ("c", 0, 0, 0.6), ("c", 1, 1, 0.3), (None, 0, 1, 0.9), ("d", 0, 1, None)]
    scored = spark.createDataFrame(rows, "model string, fold int, label int, score double")
    found = {}
    for r in GROUPED[name](scored, BY).collect():
        found.setdefault(r[:2], []).append(tuple(r[2:]))
    assert found.keys() == {(m, f) for m in "abc" for f in (0, 1)}
    for (m, f), group in found.items():
        alone = [tuple(r) for r in GROUPED[name](scored.where((F.col("model") == m) & (F.col("fold") == f)), []).collect()]
        assert sorted(group, key=str) == sorted(alone, key=str)


def test_pareto_front_equals_comparing_all_pairs(spark):
    pick = random.Random(4)
    rows = [(i, pick.randint(0, 12) / 4, pick.randint(0, 12) / 4) for i in range(150)] + [(200, None, 9.0), (201, 9.0, None)]
    whole = [r for r in rows if None not in r]
    free = [r for r in whole if not any(o[1] >= r[1] and o[2] >= r[2] and o[1:] != r[1:] for o in whole)]
    found = metrics.pareto_front(spark.createDataFrame(rows, "id int, a double, b double"), "id", "a", "b").orderBy("rank").collect()
    assert [(r["id"], r["rank"]) for r in found] == [(r[0], n + 1) for n, r in enumerate(sorted(free, key=lambda r: (-r[2], r[0])))]
