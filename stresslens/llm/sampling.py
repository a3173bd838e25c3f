"""Bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_UNITS = 1 << 40


def hash_sample(rows: DataFrame, key: str, about: int) -> DataFrame:
    """About ``about`` rows, or all if there are fewer, chosen by the hash of ``key``.

    The choice is made inside the scan, so neither tasks nor the calling process
    hold more rows than the sample.  Rows without a key are left out.
    """
    rows = rows.where(F.col(key).isNotNull())
    share = min(1.0, about / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(key), F.lit(_UNITS)) < int(share * _UNITS))


def labelled_texts(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, most_rows: int) -> list[tuple[str, int]]:
    """At most ``most_rows`` pairs of text and label, in a fixed order; null texts count as empty.

    Labels are chosen first, so only the chosen texts leave the scan.
    """
    chosen = hash_sample(labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("int").alias("_label")), key, most_rows)
    chosen = F.broadcast(chosen.orderBy(F.xxhash64(key), "_label").limit(most_rows))
    rows = docs.select(key, F.coalesce(text, F.lit("")).alias("_text")).join(chosen, key)
    return sorted((r["_text"], r["_label"]) for r in rows.collect())
