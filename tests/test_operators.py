"""Hand-sized cases of the row-level operators."""

from pyspark.sql import functions as F

from stresslens.functions.codes import clean_code, parent_id, plain_decimal, whole_number
from stresslens.operators import preprocess
from stresslens.operators.clean import FlagRule, apply_flag_rule, encode_binary, regroup
from stresslens.operators.derive import (
    bin_label,
    burden_ratio,
    cap_at_quantile,
    consumption_units,
    count_present,
    count_true,
    k_of_n_label,
    log1p_clip,
    risk_band,
    score_shown,
)


def test_codes_and_amounts(spark):
    rows = [(" 1.0 ",), ("\t000",), (" ",), (None,), ("12.5",), ("1.234,50",), ("NaN",), ("-3",), ("n/a",)]
    df = spark.createDataFrame(rows, "v string")
    got = df.select(clean_code("v").alias("c"), plain_decimal("v").alias("d"), whole_number("v").alias("w")).collect()
    assert [r["c"] for r in got] == ["1", "000", None, None, "12.5", "1.234,50", "NaN", "-3", "n/a"]
    assert [r["d"] for r in got] == [1.0, 0.0, None, None, 12.5, None, None, -3.0, None]
    assert [r["w"] for r in got] == [None, 0, None, None, None, None, None, -3, None]


def test_flag_rules(spark):
    df = spark.createDataFrame([(None, -2), ("500", -2), (None, -1), ("7", None)], "v string, v_F int")
    rule = FlagRule("v", value=0.0, kind="number", flag="v_F")
    assert [r[0] for r in df.select(apply_flag_rule(rule)).collect()] == [0.0, 0.0, None, 7.0]


def test_parent_id_floor_division(spark):
    df = spark.createDataFrame([(1201,), (1202,), (1301,), (-7,)], "id long")
    assert [r[0] for r in df.select(parent_id("id")).collect()] == [12, 12, 13, -1]


def test_label_with_and_without_min_observed(spark):
    df = spark.createDataFrame([(2, 2), (1, 5), (1, 3), (0, 0)], "met int, obs int")
    conds = [F.col("met") >= i for i in (1, 2)]
    plain = [r[0] for r in df.select(k_of_n_label(conds, k=2)).collect()]
    strict = [r[0] for r in df.select(k_of_n_label(conds, k=2, observed=F.col("obs"), min_observed=4)).collect()]
    assert plain == [1, 0, 0, 0]
    assert strict == [1, 0, None, None]
    flags = spark.createDataFrame([(True, None, False)], "a boolean, b boolean, c boolean")
    assert flags.select(count_true([F.col("a"), F.col("b"), F.col("c")]), count_present(
        [F.col("a"), F.col("b"), F.col("c")])).collect()[0] == (1, 2)


def test_burden_cap_bins_logs_units(spark):
    df = spark.createDataFrame([(500.0, 24000.0), (500.0, 0.0), (500.0, -1.0), (500.0, None)], "c double, i double")
    assert [r[0] for r in df.select(burden_ratio(F.col("c"), F.col("i"))).collect()] == [0.25, None, None, None]
    vals = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    capped = [r["y"] for r in cap_at_quantile(vals, "x", "y", 0.99).orderBy(F.col("x").asc_nulls_last()).collect()]
    assert capped[:3] == [1.0, 2.0, 3.0] and abs(capped[3] - 9.79) < 1e-9 and capped[4] is None
    ages = spark.createDataFrame([(15,), (16,), (25,), (64,), (65,)], "a int")
    bands = [r[0] for r in ages.select(bin_label(F.col("a"), (16, 25, 35, 45, 55, 65),
                                                 ("16-24", "25-34", "35-44", "45-54", "55-64"))).collect()]
    assert bands == [None, "16-24", "25-34", "55-64", None]
    logs = spark.createDataFrame([(-5.0,), (0.0,), (None,)], "x double").select(log1p_clip(F.col("x"))).collect()
    assert [r[0] for r in logs] == [0.0, 0.0, None]
    units = spark.range(1).select(consumption_units(F.lit(2), F.lit(2))).collect()[0][0]
    assert abs(units - 2.1) < 1e-12


def test_risk_bands_use_unrounded_score(spark):
    df = spark.createDataFrame([(0.3999,), (0.4,), (0.69996,), (0.7,), (None,)], "s double")
    got = df.select(risk_band(F.col("s")).alias("b"), score_shown(F.col("s")).alias("v")).collect()
    assert [r["b"] for r in got] == ["low", "medium", "medium", "high", None]
    assert got[2]["v"] == 0.7


def test_regroup_and_binary(spark):
    df = spark.createDataFrame([("000",), ("200",), ("999",), (None,)], "c string")
    groups = {"low": ("000", "100"), "mid": ("200",)}
    assert [r[0] for r in df.select(regroup(F.col("c"), groups, other="unmapped")).collect()] == [
        "low", "mid", "unmapped", None]
    yn = spark.createDataFrame([("1",), ("2",), ("3",), (None,)], "c string")
    assert [r[0] for r in yn.select(encode_binary(F.col("c"))).collect()] == [1.0, 0.0, None, None]


def test_one_hot_unseen_level(spark):
    fit = spark.createDataFrame([("no",), ("yes",)], "c string")
    levels = preprocess.fit_levels(fit, ["c"])
    assert preprocess.emitted_levels(levels["c"]) == ["yes"]
    apply = spark.createDataFrame([("no",), ("yes",), ("maybe",)], "c string")
    assert [r[0] for r in apply.select(preprocess.one_hot_exprs(levels)).collect()] == [0, 1, 0]
    modes = preprocess.fit_modes(spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "c string"), ["c"])
    assert modes == {"c": "a"}
