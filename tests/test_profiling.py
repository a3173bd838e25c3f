import os

import pytest

from oracle import assert_matches, duck
from stresslens.plans import profiling

CASES = [
    (profiling.profile_columns, profiling.PROFILE_COLUMNS_SQL),
    (profiling.null_report, profiling.NULL_REPORT_SQL),
    (profiling.value_frequencies, profiling.VALUE_FREQUENCIES_SQL),
    (profiling.raw_token_audit, profiling.RAW_TOKEN_AUDIT_SQL),
    (profiling.stress_rate_by_category, profiling.STRESS_RATE_BY_CATEGORY_SQL),
    (profiling.top_risk_segments, profiling.TOP_RISK_SEGMENTS_SQL),
    (profiling.segment_stats, profiling.SEGMENT_STATS_SQL),
    (profiling.quantiles_by_class, profiling.QUANTILES_BY_CLASS_SQL),
    (profiling.means_by_class, profiling.MEANS_BY_CLASS_SQL),
    (profiling.histogram, profiling.HISTOGRAM_SQL),
    (profiling.box_stats, profiling.BOX_STATS_SQL),
    (profiling.component_prevalence, profiling.COMPONENT_PREVALENCE_SQL),
    (profiling.contingency_table, profiling.CONTINGENCY_TABLE_SQL),
    (profiling.missingness_vs_label, profiling.MISSINGNESS_VS_LABEL_SQL),
    (profiling.salary_group_medians, profiling.SALARY_GROUP_MEDIANS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert assert_matches(job(spark, data_dir), sql, data_dir) > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_group_medians_within_rank_error(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {
        (r["occ_group"], r["schedule"], r["contract"]): (r["n"], r["approx_median"])
        for r in profiling.approx_group_medians(spark, data_dir).collect()
    }
    want = duck(data_dir).execute(profiling.APPROX_MEDIAN_RANK_CHECK_SQL).fetchall()
    assert len(got) == len(want)
    for occ, sched, contract, n, salaries in want:
        got_n, median = got[(occ, sched, contract)]
        assert got_n == n
        below = sum(1 for s in salaries if s < median)
        above = sum(1 for s in salaries if s > median)
        assert abs(below - n / 2) <= 0.01 * n + 1 or below <= n / 2 <= n - above
        assert abs(above - n / 2) <= 0.01 * n + 1 or above <= n / 2 <= n - below


def test_approx_column_profile_close_to_exact(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    approx = {r["column"]: r for r in profiling.approx_column_profile(spark, data_dir).collect()}
    exact = {r["column"]: r for r in profiling.profile_columns(spark, data_dir).collect()}
    assert set(approx) == set(exact)
    for name, row in exact.items():
        d = row["distinct"]
        assert abs(approx[name]["approx_distinct"] - d) <= max(1, 0.05 * d), name


def test_unknown_schedules_form_no_group(spark):
    codes = ["1", " 2.0 ", "9", "", None]
    rows = spark.createDataFrame([(c,) for c in codes], "PL145 string").select(profiling.schedule_code()).collect()
    assert [r[0] for r in rows] == ["1", "2", None, None, None]
