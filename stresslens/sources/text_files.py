"""Comma-separated text files whose encodings nobody recorded.

A file that is valid UTF-8 throughout is read as UTF-8, any other as Latin-1.
Spark checks the raw bytes of all files in one parallel pass; the calling process
learns one flag per file.
"""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ENCODINGS = {True: "utf-8", False: "latin-1"}
# What the parser returns for a field without quotes and text, which keeps it apart from an empty text.
_ABSENT = "\0 no text \0"
ANSWER_FILE_COLUMNS = (
    "response_id bigint, employee_id string, signature string, age int, household_income double, `año` int"
)


def file_encodings(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Files of ``folder`` by encoding."""
    lines = spark.read.text(folder).select("_metadata.file_path", F.is_valid_utf8("value").alias("valid"))
    found: dict[str, list[str]] = {}
    for row in lines.groupBy("file_path").agg(F.every("valid").alias("valid")).collect():
        # Spark reports paths as URLs and reads them as patterns.
        path = re.sub(r"([\\*?{}\[\]])", r"\\\1", unquote(row["file_path"]))
        found.setdefault(ENCODINGS[row["valid"]], []).append(path)
    return found


def read_text_tables(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Rows of all comma-separated files in ``folder``, with the ``encoding`` of each row's file.

    Files start with a header and hold the columns of ``schema`` in its order.
    Quoted fields may hold commas, line breaks and doubled quotes.  White space is
    kept.  A field without quotes and text is null; ``""`` is an empty text.
    Numbers that don't parse are null.
    """
    parts = [
        spark.read.schema(schema)
        .options(header=True, multiLine=True, quote='"', escape='"', nullValue=_ABSENT, emptyValue="",
                 encoding="UTF-8" if name == "utf-8" else "ISO-8859-1")
        .csv(sorted(paths)).withColumn("encoding", F.lit(name))
        for name, paths in sorted(file_encodings(spark, folder).items())
    ]
    if not parts:
        return spark.createDataFrame([], StructType.fromDDL(f"{schema}, encoding string"))
    return reduce(DataFrame.unionByName, parts)


def import_answer_files(spark: SparkSession, folder: str) -> DataFrame:
    """Questionnaire answers delivered as text files, as one typed table."""
    return read_text_tables(spark, folder, ANSWER_FILE_COLUMNS).select(
        "response_id", "employee_id", "signature", "age", "household_income", F.col("año").alias("year"), "encoding")
