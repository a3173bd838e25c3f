"""Derived columns: labels, ratios, bands and flags.

All of these are narrow, row-local expressions (no shuffle) except
``cap_at_quantile``, which needs one global quantile: it is computed with
distributed ranks and attached with a one-row broadcast join, so no value is
ever collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stresslens.functions.codes import half_even
from stresslens.operators.ranks import exact_quantiles


def count_true(conditions: Sequence[Column]) -> Column:
    """How many of ``conditions`` hold; a null condition counts as not met."""
    total = F.lit(0)
    for cond in conditions:
        total = total + F.coalesce(cond, F.lit(False)).cast("int")
    return total


def count_present(values: Sequence[Column]) -> Column:
    """How many of ``values`` are non-null."""
    total = F.lit(0)
    for v in values:
        total = total + v.isNotNull().cast("int")
    return total


def k_of_n_label(
    conditions: Sequence[Column],
    k: int = 2,
    observed: Column | None = None,
    min_observed: int | None = None,
) -> Column:
    """1 when at least ``k`` conditions hold, else 0.

    With ``min_observed`` the label is null (unknown) when fewer than ``k``
    hold and fewer than ``min_observed`` conditions were observed at all.
    """
    met = count_true(conditions)
    label = F.when(met >= k, F.lit(1)).otherwise(F.lit(0))
    if min_observed is not None and observed is not None:
        label = F.when((met < k) & (observed < min_observed), F.lit(None).cast("int")).otherwise(label)
    return label


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``; null when either is null or the divisor is 0."""
    return F.try_divide(numerator, F.when(denominator != 0, denominator))


def burden_ratio(cost: Column, income: Column, periods: int = 12) -> Column:
    """``periods * cost / income`` when income is positive, else null."""
    return F.when(income > 0, F.lit(periods) * cost / income)


def clip_upper(c: Column, cap: Column) -> Column:
    """``cap`` where ``c > cap``, else ``c``; null stays null (``least`` would not)."""
    return F.when(c > cap, cap).otherwise(c)


def cap_at_quantile(
    df: DataFrame,
    col: str,
    out: str,
    q: float = 0.99,
    fit: DataFrame | None = None,
) -> DataFrame:
    """Clip ``col`` at its interpolated ``q`` quantile, learned on ``fit``.

    The quantile is exact and linear between neighbours, computed with
    distributed ranks; the one-row cap is attached by a broadcast cross join
    of a single row, which is safe at any scale.
    """
    fit_df = df if fit is None else fit
    cap = exact_quantiles(fit_df.select(col), [], col, [q]).select(F.col("value").alias("_cap"))
    cap = fit_df.sparkSession.range(1).join(cap, how="left").select("_cap")
    joined = df.crossJoin(F.broadcast(cap))
    return joined.withColumn(out, clip_upper(F.col(col), F.col("_cap"))).drop("_cap")


def any_of(conditions: Sequence[Column]) -> Column:
    """1 when any condition holds, else 0; nulls count as false."""
    out = F.lit(False)
    for cond in conditions:
        out = out | F.coalesce(cond, F.lit(False))
    return out.cast("int")


def bin_label(c: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Left-closed bins ``[edges[i], edges[i+1])``; outside gives null."""
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per bin")
    expr = None
    for lo, hi, lab in zip(edges[:-1], edges[1:], labels):
        cond = (c >= lo) & (c < hi)
        expr = F.when(cond, F.lit(lab)) if expr is None else expr.when(cond, F.lit(lab))
    return expr


def log1p_clip(c: Column) -> Column:
    """``ln(1 + max(x, 0))``; null stays null."""
    return F.log1p(F.when(c < 0, F.lit(0.0)).otherwise(c))


RISK_CUTS = (("high", 0.70), ("medium", 0.40))


def risk_band(score: Column, cuts: Sequence[tuple[str, float]] = RISK_CUTS, default: str = "low") -> Column:
    """Band a score: the first cut it reaches, else ``default``; null stays null."""
    expr = None
    for name, cut in cuts:
        expr = F.when(score >= cut, F.lit(name)) if expr is None else expr.when(score >= cut, F.lit(name))
    return F.when(score.isNotNull(), expr.otherwise(F.lit(default)))


def consumption_units(aged_14_up: Column, under_14: Column) -> Column:
    """Equivalence scale: 1 for the first adult, 0.5 per further person aged
    14 or more, 0.3 per child under 14."""
    return F.lit(1.0) + F.lit(0.5) * (aged_14_up - F.lit(1)) + F.lit(0.3) * under_14


def first_match(rules: Sequence[tuple[Column, str | None]], default: str) -> Column:
    """Ordered rules: the label of the first condition that holds."""
    expr = None
    for cond, label in rules:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, F.lit(label)) if expr is None else expr.when(c, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def score_shown(score: Column, places: int = 4) -> Column:
    """The score as displayed: rounded half-even; bands use the raw score."""
    return half_even(score, places)
