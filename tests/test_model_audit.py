"""The quality of scores per group of employees, against plain Python."""

import os
import random

import pytest

from stresslens.plans import cohort, model_audit


def quality(rows):
    pos, neg = ([s for y, s in rows if y == label] for label in (1, 0))
    wins = sum((p > n) + (p == n) / 2 for p in pos for n in neg)
    tp, fp = (sum(s >= 0.5 for s in side) for side in (pos, neg))
    precision, recall = tp / (tp + fp) if tp + fp else 0.0, tp / len(pos) if pos else 0.0
    f1 = 2 * precision * recall / (precision + recall) if tp else 0.0
    return len(rows), len(pos), wins / len(pos) / len(neg) if pos and neg else None, precision, recall, f1


def test_groups_equal_plain_python(spark):
    pick = random.Random(5)
    people = [(pick.choice(["1", "2", None]), pick.choice("abc"), int(pick.random() < 0.3), round(pick.random(), 1)) for _ in range(200)]
    people += [("3", "a", 0, 0.1), ("3", "b", 0, 0.9), ("4", "a", 1, 0.2)]  # one label only
    found = {tuple(r)[:2]: tuple(r)[2:] for r in model_audit.audit_groups(
        spark.createDataFrame(people, "sex string, area string, label int, score double")).collect()}
    groups = {("all", "all"): people}
    for i, name in enumerate(("sex", "area")):
        for p in people:
            groups.setdefault((name, p[i]), []).append(p)
    assert found.keys() == groups.keys()
    for key, rows in groups.items():
        assert found[key] == pytest.approx(quality([r[2:] for r in rows])), key


def test_every_employee_counts_once_per_attribute(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = model_audit.audit_model_by_group(spark, data_dir, k=2, params={"trees": 3, "depth": 3, "rate": 0.3}).collect()
    everyone = cohort.employees(spark, data_dir, label=True)
    expected = (everyone.count(), everyone.where("label = 1").count())
    for name in ("all", "sex", "citizenship", "urbanisation", "schedule", "age"):
        assert tuple(sum(r[c] for r in rows if r["attribute"] == name) for c in ("employees", "stressed")) == expected
    assert next(r for r in rows if r["attribute"] == "all")["roc_auc"] > 0.6
