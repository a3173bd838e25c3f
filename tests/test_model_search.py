"""Comparison and search of models, with few trees and two folds."""

import os

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from stresslens.operators import models

FEW = {"logistic": {}, "boosted": {"trees": 3, "depth": 2}}
SMALL_GRID = {"trees": (2, 4), "rate": (0.3,), "depth": (2, 3), "min_leaf": (1,)}


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_training_rows_keep_a_cluster_busy():
    assert models.training_partitions(0) == models.training_partitions(20_000) == 1
    assert models.training_partitions(1_300_000) >= 48


def test_first_trees_score_like_a_shorter_fit(spark):
    rows = spark.range(200).selectExpr("cast(id % 3 = 0 OR id % 7 = 1 AS int) AS label", "1.0D AS weight", "array(id % 3, id % 7, id % 11) AS x")
    from pyspark.ml.functions import array_to_vector

    rows = rows.withColumn("features", array_to_vector(F.col("x").cast("array<double>"))).coalesce(1).cache()
    long, short = (models.boosted(trees=n, depth=2).fit(rows) for n in (6, 2))
    cut = models.first_trees(spark, long, 2)
    scores = [[r[0] for r in m.transform(rows).select(vector_to_array("probability")[1]).collect()] for m in (long, short, cut)]
    assert scores[1] == scores[2] != scores[0]
