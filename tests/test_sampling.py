import math
import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches
from stresslens.operators import preprocess
from stresslens.operators.sampling import stratified_group_folds, stratified_group_split
from stresslens.plans import sampling

CASES = [
    (sampling.class_weights, sampling.CLASS_WEIGHTS_SQL),
    (sampling.impute_median, sampling.IMPUTE_MEDIAN_SQL),
    (sampling.impute_mode, sampling.IMPUTE_MODE_SQL),
    (sampling.standardise, sampling.STANDARDISE_SQL),
    (sampling.one_hot, sampling.ONE_HOT_SQL),
    (sampling.ordinal_encode, sampling.ORDINAL_ENCODE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert assert_matches(job(spark, data_dir), sql, data_dir) > 0


def test_split_quota_hand_case(spark):
    rows = spark.createDataFrame([(i, 0) for i in range(84)] + [(100 + i, 1) for i in range(16)],
                                 "household_id long, label int")
    split = stratified_group_split(rows, "household_id", "label", 0.2, seed=7)
    got = {(r["label"], r["split"]): r["count"] for r in split.groupBy("label", "split").count().collect()}
    assert got[(0, "test")] == 17 and got[(1, "test")] == 3


def test_split_is_seeded_partition_free_and_grouped(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = sampling.labelled_cohort(spark, data_dir)
    a = {r["person_id"]: r["split"] for r in sampling.split_frame(rows, seed=3).collect()}
    b = {r["person_id"]: r["split"] for r in sampling.split_frame(rows.repartition(7), seed=3).collect()}
    assert a == b
    hh = sampling.split_frame(rows, seed=3).groupBy("household_id").agg(F.countDistinct("split").alias("k"))
    assert hh.where("k > 1").count() == 0
    groups = rows.select("household_id", "label").distinct().collect()
    g = len(groups)
    t = math.ceil(0.2 * g)
    test_groups = sampling.split_frame(rows, seed=3).where("split = 'test'").select("household_id").distinct().count()
    assert test_groups == t


def test_split_train_test_writes_partitioned_table(spark, small_dir):
    first = sorted(sampling.split_train_test(spark, small_dir).collect())
    assert {r["split"] for r in first} <= {"train", "test"}
    again = sorted(sampling.split_train_test(spark, small_dir).collect())
    assert first == again


def test_folds_balance_per_class(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = sampling.labelled_cohort(spark, data_dir)
    folds = stratified_group_folds(rows, "household_id", "label", k=5, seed=42)
    per = folds.select("household_id", "label", "fold").distinct().groupBy("label", "fold").count().collect()
    for label in (0, 1):
        counts = [r["count"] for r in per if r["label"] == label]
        assert max(counts) - min(counts) <= 1


def test_preprocess_hand_cases(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, "b"), (10.0, "a"), (None, None)], "x double, c string")
    assert preprocess.fit_medians(df, ["x"]) == {"x": 2.5}
    assert preprocess.fit_modes(df, ["c"]) == {"c": "a"}
    mean, sd = preprocess.fit_moments(df, ["x"])["x"]
    assert round(sd, 6) == 3.535534
    assert preprocess.emitted_levels(["no", "yes"]) == ["yes"]
    enc = spark.createDataFrame([("high",), ("other",), (None,)], "c string").select(
        preprocess.ordinal_expr(F.col("c"), ["low", "mid", "high"]).alias("v")).collect()
    assert [r["v"] for r in enc] == [2, -1, None]


def test_analytic_partitions_round_trip(spark, small_dir):
    from stresslens.plans import analytic

    stored = analytic.write_analytic_partitions(spark, small_dir)
    rows = analytic.analytic_with_split(spark, small_dir)
    assert stored.schema.simpleString() == rows.schema.simpleString()
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, rows.collect()))
