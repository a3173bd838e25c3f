"""Profiling building blocks: long-form reshapes, exact distributed top-k,
quantiles and moments by group.

Wide profiles use one aggregate over all columns (one scan) and reshape the
single result row into one row per column.  Per-value work (distinct counts,
token frequencies) goes through a long ``(column, value)`` form whose
``groupBy`` gets map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def long_form(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (), name: str = "variable",
              value: str = "value", cast: str | None = "string") -> DataFrame:
    """Explode ``columns`` into ``(keep..., name, value)`` rows."""
    def v(c: str) -> Column:
        col = F.col(f"`{c}`")
        return col.cast(cast) if cast else col

    pairs = F.array(*[F.struct(F.lit(c).alias(name), v(c).alias(value)) for c in columns])
    return df.select(*keep, F.explode(pairs).alias("_lf")).select(*keep, f"_lf.{name}", f"_lf.{value}")


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    shards: int = 64,
    shard_key: Column | None = None,
) -> DataFrame:
    """Exact top ``k`` rows per group, ranked from 1.

    A window over a whole group would put a large group in one task.
    Instead rows are first ranked inside ``shards`` hash shards of each group
    and only each shard's top ``k`` survive; the overall top ``k`` is always
    among those survivors, so the final window sees at most ``shards * k``
    rows per group.  ``order_cols`` must give a total order.
    """
    key = shard_key if shard_key is not None else F.xxhash64(*[F.col(c) for c in df.columns])
    sharded = df.withColumn("_shard", F.pmod(key, F.lit(shards)))
    w1 = Window.partitionBy(*group_cols, "_shard").orderBy(*order_cols)
    survivors = sharded.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop("_r1", "_shard")
    w2 = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return survivors.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)


def sample_skewness(x: Column) -> Column:
    """Bias-corrected sample skewness ``g1 sqrt(m (m-1)) / (m - 2)``.

    Spark's ``skewness`` is the population form ``g1``.  Null when fewer than
    three values or no spread.
    """
    m = F.count(x)
    g1 = F.skewness(x)
    return F.when((m >= 3) & (F.var_pop(x) > 0), g1 * F.sqrt(m * (m - 1)) / (m - 2))
