import os

import pytest
from stresslens.operators.ranks import global_positions


def test_programme_roi_hand_case(spark, tmp_path):
    # 85 high-risk rows, 25% preventable, 30,000 each, programme 30,000.
    n_high, pct, unit, cost = 85, 25, 30000.0, 30000.0
    avoided = (n_high * pct) // 100
    assert avoided == 21 and avoided * unit == 630000.0
    assert 100.0 * (avoided * unit - cost) / cost == 2000.0


def test_global_positions_with_heavy_ties(spark):
    from pyspark.sql import functions as F

    rows = [(1.0 if i % 3 else float(i % 7), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "s double, id long")
    got = global_positions(df, [-F.col("s"), F.col("id")], per_range=100).collect()
    want = sorted(rows, key=lambda r: (-r[0], r[1]))
    pos = {r["id"]: r["position"] for r in got}
    assert [pos[i] for _, i in want] == list(range(1, 3001))
