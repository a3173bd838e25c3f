import random

from pyspark.sql import functions as F

from stresslens.operators.ranks import exact_quantiles, global_positions


def test_exact_quantiles_match_percentile_with_a_hot_group(spark):
    rnd = random.Random(11)
    # One group holds most rows; values repeat; some are missing.
    rows = [("hot" if i % 10 else f"g{i % 7}", float(rnd.randint(0, 80)) if i % 13 else None) for i in range(4000)]
    rows.append(("single", 3.5))
    df = spark.createDataFrame(rows, "g string, x double")
    qs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0]
    got = {(r["g"], r["q"]): r["value"] for r in exact_quantiles(df, ["g"], "x", qs, per_range=10).collect()}
    want = {}
    for r in df.groupBy("g").agg(F.percentile("x", F.array(*[F.lit(q) for q in qs])).alias("p")).collect():
        for q, v in zip(qs, r["p"]):
            want[(r["g"], q)] = v
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-9, k


def test_exact_quantiles_without_groups_and_all_null(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    got = {r["q"]: r["value"] for r in exact_quantiles(df, [], "x", [0.5, 0.99]).collect()}
    assert got[0.5] == 2.5 and abs(got[0.99] - 9.79) < 1e-9
    empty = spark.createDataFrame([(None,)], "x double")
    assert exact_quantiles(empty, [], "x", [0.5]).count() == 0


def test_positions_of_many_rows_are_each_given_once(spark):
    n = 400_000
    # A third of the rows share one score; the other columns ride along.
    df = spark.range(n, numPartitions=8).select(
        "id", F.when(F.col("id") % 3 == 0, 0.5).otherwise(F.rand(3)).alias("s"),
        F.concat(F.lit("note "), F.col("id")).alias("note")).repartition(8, "note")
    got = global_positions(df, [-F.col("s"), F.col("id")], per_range=20_000).toPandas()
    want = got.sort_values(["s", "id"], ascending=[False, True])
    assert want["position"].tolist() == list(range(1, n + 1))
    assert (got["note"] == "note " + got["id"].astype(str)).all()
