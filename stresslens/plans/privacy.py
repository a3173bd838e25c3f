"""Take the identity out of stored questionnaire answers once they are old."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.functions.codes import strip_ws
from stresslens.plans.outputs import is_complete, write_and_reload

IDENTITY = ("response_id", "employee_id", "signature", "received_at")
PROFILE = ("age", "sex", "marital_status", "job_family")
KEPT_MONTHS = 12
SMALLEST_PROFILE = 5


def anonymise(answers: DataFrame, run_date: str, months: int = KEPT_MONTHS, smallest: int = SMALLEST_PROFILE) -> DataFrame:
    """Answers with ``expired``; those older than ``months`` lose what identifies the employee.

    Expired answers keep the month of submission and the age in steps of ten
    years.  A profile (age, sex, marital status, job family) is blanked unless at
    least ``smallest`` employees share it, now or in an earlier run.  Rows that an
    earlier run marked as expired stay as they are; others that are equal in every
    column count once.
    """
    if "expired" not in answers.columns:
        answers = answers.withColumn("expired", F.lit(False))
    earlier, stored = answers.where("expired"), answers.where("NOT expired").dropDuplicates()
    limit = F.add_months(F.lit(run_date).cast("date"), -months).cast("timestamp_ntz")
    old = F.coalesce(F.col("submitted_at") < limit, F.lit(False))

    who = F.upper(strip_ws("employee_id"))
    expired = stored.where(old).withColumn("age", (F.floor(F.col("age") / 10) * 10).cast("int")).withColumns({
        "_who": F.when(who != "", who), "_profile": F.struct(*PROFILE)})
    shared = expired.groupBy("_profile").agg(F.count_distinct("_who").alias("n")).where(F.col("n") >= smallest).select("_profile")
    known = shared.unionByName(earlier.select(F.struct(*PROFILE).alias("_profile"))).distinct().withColumn("_shared", F.lit(True))
    blanked = expired.join(known, "_profile", "left").withColumns({
        **{c: F.when(F.col("_shared"), F.col(c)) for c in PROFILE},
        **{c: F.lit(None).cast(answers.schema[c].dataType) for c in IDENTITY},
        "submitted_at": F.trunc("submitted_at", "month").cast("timestamp_ntz"),
        "expired": F.lit(True)})
    return stored.where(~old).unionByName(blanked.select(*answers.columns)).unionByName(earlier)


def anonymise_stored_answers(spark: SparkSession, path: str, run_date: str) -> DataFrame:
    """Replace the answers stored at ``path`` by their anonymised form.

    The new table is written beside the old one first.  A run that stops while it
    replaces the old one is completed by the next, and no answer is lost.
    """
    staged = f"{path.rstrip('/')}-anonymised"
    if not is_complete(spark, path) and is_complete(spark, staged):
        write_and_reload(spark.read.parquet(staged), path)
    new = write_and_reload(anonymise(spark.read.parquet(path), run_date), staged)
    stored = write_and_reload(new, path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(staged)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return stored
