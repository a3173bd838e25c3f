import os

import pytest

from oracle import assert_matches
from stresslens.plans import ingest
from stresslens.plans.outputs import dataset_path


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_counts_match_reference_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert assert_matches(ingest.ingest_survey_files(spark, data_dir), ingest.INGEST_SURVEY_FILES_SQL, data_dir) == 4


def test_ingest_writes_bronze_and_quarantine_and_reruns_replace(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    first = {r["file"]: r for r in ingest.ingest_survey_files(spark, data_dir).collect()}
    second = {r["file"]: r for r in ingest.ingest_survey_files(spark, data_dir).collect()}
    assert first == second
    for name, row in second.items():
        bronze = spark.read.parquet(dataset_path(spark, data_dir, "bronze", name))
        assert bronze.count() == row["rows_written"]
        assert bronze.schema == ingest.SCHEMAS[name]
        bad = spark.read.parquet(dataset_path(spark, data_dir, "bronze_quarantine", name))
        assert bad.count() == row["rows_quarantined"]
