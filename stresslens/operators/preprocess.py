"""Fitted preprocessing: imputation, scaling, one-hot and ordinal encoding.

Each ``fit_*`` learns its statistics from a fit table with Spark aggregates
(results bounded by the number of columns or levels) and returns plain
Python constants; ``*_exprs`` turn those constants into column expressions
applied to any table.  Held-out rows therefore never change fitted values,
and the constants can be written into a saved pipeline.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stresslens.operators.ranks import exact_quantiles


def fit_medians(fit: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Interpolated median of each column's non-null values (1, 2, 3, 10 gives 2.5)."""
    if not cols:
        return {}
    long = fit.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("v")) for c in cols
    ])).alias("x")).select("x.*")
    found = {r["c"]: r["value"] for r in exact_quantiles(long, ["c"], "v", [0.5]).collect()}
    return {c: found.get(c) for c in cols}


def fit_modes(fit: DataFrame, cols: Sequence[str]) -> dict[str, str | None]:
    """Most frequent non-null level of each column; ties go to the smallest as text.

    Counted per (column, level) with partial aggregation, then the best
    level per column is picked with ``max_by`` over a bounded table.
    """
    if not cols:
        return {}
    long = fit.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in cols
    ])).alias("x")).select("x.*").where(F.col("v").isNotNull())
    counts = long.groupBy("c", "v").agg(F.count(F.lit(1)).alias("n"))
    # Highest count, then smallest text: order key (n, reversed text).
    best = counts.groupBy("c").agg(F.min_by("v", F.struct(-F.col("n"), F.col("v"))).alias("mode"))
    found = {r["c"]: r["mode"] for r in best.collect()}
    return {c: found.get(c) for c in cols}


def fit_moments(fit: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation of each column."""
    if not cols:
        return {}
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}__m"), F.stddev_pop(c).alias(f"{c}__s")]
    row = fit.agg(*aggs).collect()[0]
    return {c: (row[f"{c}__m"], row[f"{c}__s"]) for c in cols}


def fit_levels(fit: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Sorted distinct non-null levels of each column (as text)."""
    if not cols:
        return {}
    long = fit.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in cols
    ])).alias("x")).select("x.*").where(F.col("v").isNotNull()).distinct()
    levels = long.groupBy("c").agg(F.sort_array(F.collect_list("v")).alias("levels")).collect()
    found = {r["c"]: list(r["levels"]) for r in levels}
    return {c: found.get(c, []) for c in cols}


def impute_exprs(values: Mapping[str, object]) -> list[Column]:
    """``coalesce(col, fitted value)``; a column with no fitted value stays as is."""
    out = []
    for c, v in values.items():
        out.append(F.coalesce(F.col(c), F.lit(v)).alias(c) if v is not None else F.col(c).alias(c))
    return out


def standardise_exprs(moments: Mapping[str, tuple[float | None, float | None]]) -> list[Column]:
    """``(x - mean) / sd``; a zero (or undefined) deviation divides by 1."""
    out = []
    for c, (mean, sd) in moments.items():
        m = 0.0 if mean is None else float(mean)
        s = 1.0 if not sd else float(sd)
        out.append(((F.col(c) - F.lit(m)) / F.lit(s)).alias(c))
    return out


def emitted_levels(levels: Sequence[str]) -> list[str]:
    """One indicator per level; a two-level variable keeps only the second."""
    return list(levels[1:]) if len(levels) == 2 else list(levels)


def one_hot_exprs(levels: Mapping[str, Sequence[str]], sep: str = "=") -> list[Column]:
    """0/1 indicator per emitted level; unseen or null codes give all zeros."""
    out = []
    for c, lv in levels.items():
        for level in emitted_levels(lv):
            out.append(F.coalesce((F.col(c).cast("string") == F.lit(level)).cast("int"), F.lit(0)).alias(f"{c}{sep}{level}"))
    return out


def ordinal_expr(c: Column, order: Sequence[str]) -> Column:
    """Zero-based place in ``order``; unseen gives -1, null stays null."""
    arr = F.array(*[F.lit(v) for v in order])
    return F.when(c.isNull(), F.lit(None).cast("int")).otherwise((F.array_position(arr, c) - 1).cast("int"))
