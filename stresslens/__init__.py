"""Spark-native analytics for household living-conditions survey microdata.

The package turns the raw survey files (household register, household detail,
person register, adult interviews) into an analytic employee table, labels
financial stress, profiles and statistically screens features, trains and
evaluates class-weighted classifiers with Spark MLlib, and scores questionnaire
answers in batch or as a stream into risk bands and reports.

Layout:
    functions/  column expressions shared by every job (code cleaning, parsing)
    sources/    table readers, declared schemas, bronze ingest, model storage
    operators/  DataFrame -> DataFrame building blocks, grouped by concern
    plans/      whole jobs over a data folder: ``job(spark, data_dir) -> DataFrame``
    streaming/  Structured Streaming scoring and live summaries
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
