import os

import pytest

from oracle import assert_matches
from stresslens.plans import drift


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_answer_drift_matches_reference_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert assert_matches(drift.answer_drift(spark, data_dir), drift.ANSWER_DRIFT_SQL, data_dir) > 0


def test_gaps_of_hand_sized_samples(spark):
    new = spark.createDataFrame([("m", "f", v) for v in (1.0, 2.0, None)] + [("m", "g", 1.0), ("n", "f", 5.0)], "t string, f string, v double")
    base = spark.createDataFrame([("f", v) for v in (1.0, 2.0, 3.0, 4.0, None)], "f string, v double")
    rows = {(r["t"], r["f"]): (r["n_new"], r["n_base"], r["distance"]) for r in drift.largest_share_gaps(new, base, "t", "f", "v").collect()}
    assert rows == {("m", "f"): (2, 4, 0.5), ("m", "g"): (1, 0, None), ("n", "f"): (1, 4, 1.0)}
