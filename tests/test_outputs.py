import os

import pytest
from pyspark.sql import functions as F

from stresslens.functions.codes import whole_number
from stresslens.plans import analytic, answers, sampling


def test_a_second_dataset_leaves_the_first_result_intact(spark, data_root):
    first = sampling.split_train_test(spark, os.path.join(data_root, "sf0.001"))
    rows = sorted(first.collect())
    sampling.split_train_test(spark, os.path.join(data_root, "odd"))
    assert sorted(first.collect()) == rows


def test_scoring_fails_without_a_stored_model(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="train_risk_model"):
        answers.score_answers_batch(spark, str(tmp_path))


def test_variable_without_codebook_entries_keeps_its_codes(spark):
    df = spark.createDataFrame([("1",), ("x",), (None,)], "c string")
    assert [r[0] for r in df.select(analytic.decode(F.col("c"), {})).collect()] == ["1", "x", None]
    assert [r[0] for r in df.select(analytic.decode(F.col("c"), {"1": "yes"})).collect()] == ["yes", None, None]


def test_too_large_whole_number_is_null(spark):
    df = spark.createDataFrame([("99999999999999999999",), ("12",)], "c string")
    assert [r[0] for r in df.select(whole_number("c")).collect()] == [None, 12]
