"""Where jobs write the tables and models they keep.

Jobs that must persist output (splits, models, bronze tables, logs) write
under one shared root read from the session: ``spark.stresslens.output.dir``
when set, else the checkpoint folder.  Each data folder has a place of its
own below it, so a job over one dataset never replaces the tables of another.
Writing and reading back also cuts long lineages, so a lost executor never
forces a job to recompute from the raw files.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stresslens.session import checkpoint_root

OUTPUT_CONF = "spark.stresslens.output.dir"


def dataset_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Storage path for what a job keeps about ``data_dir``."""
    root = spark.conf.get(OUTPUT_CONF, None) or checkpoint_root(spark)
    dataset = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return "/".join([root.rstrip("/"), "stresslens", dataset, *parts])


def source_mark(spark: SparkSession, data_dir: str, tables: tuple[str, ...]) -> str:
    """Name for the present contents of some raw tables: another one once their files change."""
    facts = []
    for table in tables:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{data_dir}/{table}.parquet")
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        size = files.getContentSummary(path)
        facts.append((table, size.getLength(), size.getFileCount(), files.getFileStatus(path).getModificationTime()))
    return hashlib.sha1(repr(facts).encode()).hexdigest()[:12]


def write_and_reload(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), fmt: str = "parquet") -> DataFrame:
    """Overwrite ``path`` with ``df`` (a rerun replaces, never appends) and
    return the stored table."""
    writer = df.write.mode("overwrite").format(fmt)
    reader = df.sparkSession.read.format(fmt)
    if partition_by:
        # Without rows there is no file that could tell the columns.
        writer, reader = writer.partitionBy(*partition_by), reader.schema(df.schema)
    writer.save(path)
    return reader.load(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether the job that wrote the table at ``path`` has ended."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done)


def write_once(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``; made and written first unless a complete one is there.

    A table counts as complete once its writing job has ended, so work that was
    stopped is done again and finished work is not.
    """
    if not is_complete(spark, path):
        return write_and_reload(make(), path)
    return spark.read.parquet(path)
