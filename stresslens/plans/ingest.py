"""Bronze ingest of the four raw survey files.

Each file is read with its declared schema (no inference: codes stay text),
identical repeated rows are dropped, and the remaining rows are checked:
a null key, a key shared by two different rows, or a row whose parent is
missing (household detail without register, person without household
detail, adult without person) is quarantined with its reason.  Clean rows
and quarantined rows are written as separate tables; a rerun overwrites
both.  Parent checks use the keys as delivered, before any quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stresslens.functions.codes import parent_id
from stresslens.plans.outputs import dataset_path
from stresslens.sources.tables import KEYS, SCHEMAS, read_table, shuffled

SURVEY_FILES = ("household_register", "household_detail", "person_register", "adult_detail")

# Parent of each file: (parent file, how the child's key names its parent).
PARENTS = {
    "household_detail": ("household_register", lambda k: F.col(k)),
    "person_register": ("household_detail", lambda k: parent_id(k)),
    "adult_detail": ("person_register", lambda k: F.col(k)),
}


def _parent_keys(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    key = KEYS[name]
    return read_table(spark, data_dir, name, [key]).where(F.col(key).isNotNull()).distinct() \
        .withColumnRenamed(key, "_parent")


def checked_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Distinct rows of one file with ``_copies`` and a quarantine ``reason``."""
    key = KEYS[name]
    raw = read_table(spark, data_dir, name)
    cols = raw.columns
    distinct = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    same_key = F.count(F.lit(1)).over(Window.partitionBy(key))
    distinct = distinct.withColumn("_same_key", same_key)
    reason: Column = F.when(F.col(key).isNull(), F.lit("null key")).when(F.col("_same_key") > 1, F.lit("duplicate key"))
    if name in PARENTS:
        parent, link = PARENTS[name]
        parents = _parent_keys(spark, data_dir, parent)
        distinct = distinct.withColumn("_link", link(key))
        distinct = distinct.join(shuffled(parents.withColumn("_has_parent", F.lit(True))), distinct["_link"] == parents["_parent"],
                                 "left").drop("_parent", "_link")
        reason = reason.when(F.col("_has_parent").isNull(), F.lit("orphan"))
    return distinct.withColumn("reason", reason).select(*cols, "_copies", "reason")


def ingest_file(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Write one file's bronze and quarantine tables; return its counts."""
    rows = checked_rows(spark, data_dir, name).cache()
    cols = SCHEMAS[name].fieldNames()
    rows.where(F.col("reason").isNull()).select(*cols).write.mode("overwrite").parquet(
        dataset_path(spark, data_dir, "bronze", name))
    rows.where(F.col("reason").isNotNull()).select(*cols, "reason").write.mode("overwrite").parquet(
        dataset_path(spark, data_dir, "bronze_quarantine", name))
    counts = rows.agg(
        F.sum("_copies").alias("rows_read"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeats_dropped"),
        F.count_if(F.col("reason").isNotNull()).alias("rows_quarantined"),
    )
    out = counts.select(
        F.lit(name).alias("file"), F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce("repeats_dropped", F.lit(0)).cast("bigint").alias("repeats_dropped"),
        F.col("rows_quarantined").cast("bigint").alias("rows_quarantined"),
    ).withColumn("rows_written", F.col("rows_read") - F.col("repeats_dropped") - F.col("rows_quarantined"))
    result = spark.createDataFrame(out.collect(), out.schema)
    rows.unpersist()
    return result


def ingest_survey_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze ingest of all four survey files; one row of counts per file."""
    parts = [ingest_file(spark, data_dir, name) for name in SURVEY_FILES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _ingest_sql() -> str:
    parts = []
    for name in SURVEY_FILES:
        key = KEYS[name]
        orphan = "false"
        if name == "household_detail":
            orphan = f"{key} NOT IN (SELECT DB030 FROM household_register WHERE DB030 IS NOT NULL)"
        elif name == "person_register":
            orphan = f"{key} // 100 NOT IN (SELECT HB030 FROM household_detail WHERE HB030 IS NOT NULL)"
        elif name == "adult_detail":
            orphan = f"{key} NOT IN (SELECT RB030 FROM person_register WHERE RB030 IS NOT NULL)"
        parts.append(f"""SELECT '{name}' AS file, (SELECT count(*) FROM {name}) AS rows_read,
  (SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS repeats_dropped,
  (SELECT count(*) FROM (SELECT d.*, count(*) OVER (PARTITION BY {key}) AS same_key FROM (SELECT DISTINCT * FROM {name}) d)
     WHERE {key} IS NULL OR same_key > 1 OR coalesce({orphan}, true)) AS rows_quarantined""")
    union = "\nUNION ALL\n".join(parts)
    return f"""WITH c AS ({union})
SELECT file, rows_read, repeats_dropped, rows_quarantined, rows_read - repeats_dropped - rows_quarantined AS rows_written
FROM c"""


INGEST_SURVEY_FILES_SQL = _ingest_sql()
