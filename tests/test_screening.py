import math
import os
import random

import duckdb
import pandas as pd
import pytest
from stresslens.operators.ranks import midranks, prefix_maxima, prefix_sums, value_counts

def _one(sql):
    return duckdb.connect().execute(sql).fetchone()[0]


def test_prefix_sums_match_brute_force_across_buckets(spark):
    import random

    rnd = random.Random(7)
    data = [(g, rnd.randint(0, 300), rnd.randint(1, 5)) for g in ("a", "b") for _ in range(2000)]
    df = spark.createDataFrame(data, "g string, v long, w long").groupBy("g", "v").agg({"w": "sum"}) \
        .withColumnRenamed("sum(w)", "w")
    got = {(r["g"], r["v"]): r["w_before"] for r in prefix_sums(df, ["g"], "v", ["w"], per_range=16).collect()}
    totals = {}
    for g, v, w in data:
        totals[(g, v)] = totals.get((g, v), 0) + w
    for (g, v), before in got.items():
        assert before == sum(w for (gg, vv), w in totals.items() if gg == g and vv < v)
    glob = prefix_sums(df.groupBy("v").agg({"w": "sum"}).withColumnRenamed("sum(w)", "w"), [], "v", ["w"], per_range=30)
    assert glob.count() == len({v for _, v in totals})


def test_midranks_with_ties_and_nulls(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (None,), (3.0,)], "x double").withColumn("g", __import__(
        "pyspark.sql.functions", fromlist=["lit"]).lit("k"))
    ranks = {r["x"]: r["midrank"] for r in midranks(value_counts(df, ["g"], "x"), ["g"], "x").collect()}
    assert ranks == {1.0: 1.0, 2.0: 2.5, 3.0: 4.0}


def test_prefix_maxima_match_brute_force_across_ranges(spark):
    pick = random.Random(9)
    rows = [(g, v, pick.randint(0, 1000)) for g in "ab" for v in range(200)]
    found = prefix_maxima(spark.createDataFrame(rows, "g string, v int, w int"), ["g"], "v", ["w"], per_range=16).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r["w_before"] == max((w for g, v, w in rows if g == r["g"] and v < r["v"]), default=None)
