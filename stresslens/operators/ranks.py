"""Distributed running totals and maxima, midranks, positions and quantiles.

A window ordered over a whole group (or over the whole table) runs in one
task.  ``prefix_sums`` instead splits each group into contiguous ranges of
about ``VALUES_PER_RANGE`` values, totals the ranges, turns the totals into
offsets, and runs the window only inside each range.  The number of ranges
grows with the data, so the work of one task does not.

The limits between ranges are values picked by their hash.  The same data
therefore always give the same limits, and a plan branch that Spark computes
again (or a task repeated after a lost executor) agrees with the others.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# One value in this many limits a range.
VALUES_PER_RANGE = 100_000


def _range_limits(df: DataFrame, groups: list[str], order_col: str, per_range: int) -> DataFrame:
    """Sorted limits of each group that has any, and every ``_stride``-th of them."""
    picked = df.where(F.col(order_col).isNotNull() & (F.pmod(F.xxhash64(order_col), F.lit(per_range)) == 0))
    limits = picked.groupBy(*groups).agg(F.sort_array(F.collect_list(order_col)).alias("_limits"))
    return limits.withColumn("_stride", F.ceil(F.sqrt(F.size("_limits"))).cast("int")).withColumn(
        "_steps", F.filter("_limits", lambda _, i: (i + 1) % F.col("_stride") == 0))


def _range_number(value: Column) -> Column:
    """How many limits lie below ``value``; 0 where the group has none.

    The steps are compared first, then only the limits between two of them,
    so a value meets about twice the square root of all limits.
    """
    def below(limits: Column) -> Column:
        return F.size(F.filter(limits, lambda limit: limit < value))

    passed = below(F.col("_steps")) * F.col("_stride")
    number = passed + below(F.slice("_limits", passed + 1, F.col("_stride") - 1))
    return F.when(F.col("_limits").isNotNull(), number).otherwise(F.lit(0))


def prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    per_range: int = VALUES_PER_RANGE,
    suffix: str = "_before",
) -> DataFrame:
    """Add, per row, the sum of each value column over rows of the same group
    with a strictly smaller ``order_col``.

    ``df`` must hold at most one row per ``(group, order value)`` (aggregate
    first).  Adds ``<value><suffix>`` columns.

    Limits and offsets are broadcast.  Both hold one entry per ``per_range``
    values of ``df``; groups without a limit have neither.
    """
    def add(before: Column, local: Column) -> Column:
        return F.coalesce(before, F.lit(0)) + F.coalesce(local, F.lit(0))

    return _running(df, group_cols, order_col, value_cols, per_range, suffix, F.sum, add)


def prefix_maxima(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    per_range: int = VALUES_PER_RANGE,
    suffix: str = "_before",
) -> DataFrame:
    """Like ``prefix_sums`` with the largest value instead of the sum; null for the first row of a group."""
    return _running(df, group_cols, order_col, value_cols, per_range, suffix, F.max, F.greatest)


def _running(df: DataFrame, group_cols: Sequence[str], order_col: str, value_cols: Sequence[str], per_range: int, suffix: str,
             total: Callable[[str], Column], merge: Callable[[Column, Column], Column]) -> DataFrame:
    """``total`` of the rows before each row, merged from earlier ranges and the row's own."""
    groups = list(group_cols) or ["_g"]
    base = df if group_cols else df.withColumn("_g", F.lit(0))
    limits = _range_limits(base, groups, order_col, per_range)

    def in_ranges(how: str) -> DataFrame:
        return base.join(F.broadcast(limits), groups, how).withColumn("_range", _range_number(F.col(order_col)))

    # A group without limits is one range and needs no offset.
    totals = in_ranges("inner").groupBy(*groups, "_range").agg(*[total(v).alias(v) for v in value_cols])
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, "_range", *[total(v).over(earlier).alias(f"_o_{v}") for v in value_cols])
    smaller = Window.partitionBy(*groups, "_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = in_ranges("left").select(
        *base.columns, "_range", *[total(v).over(smaller).alias(f"_l_{v}") for v in value_cols])
    joined = local.join(F.broadcast(offsets.where("_range > 0")), [*groups, "_range"], "left")
    return joined.select(*df.columns, *[
        merge(F.col(f"_o_{v}"), F.col(f"_l_{v}")).alias(f"{v}{suffix}") for v in value_cols])


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str, label_col: str | None = None) -> DataFrame:
    """Rows per ``(group, value)``, and positives when a 0/1 label is given.

    Nulls in ``value_col`` are dropped.  Map-side partial aggregation keeps
    the shuffle to one row per distinct value per task.
    """
    aggs = [F.count(F.lit(1)).alias("t")]
    if label_col is not None:
        aggs.append(F.sum(F.col(label_col)).cast("bigint").alias("pos"))
    return df.where(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).agg(*aggs)


def midranks(counts: DataFrame, group_cols: Sequence[str], value_col: str, per_range: int = VALUES_PER_RANGE) -> DataFrame:
    """Midrank of each distinct value: rows before it plus (ties + 1) / 2.

    ``counts`` holds ``t`` (rows per value); this is pandas' average rank.
    """
    with_before = prefix_sums(counts, group_cols, value_col, ["t"], per_range=per_range)
    return with_before.withColumn("midrank", F.col("t_before") + (F.col("t") + F.lit(1)) / F.lit(2.0))


def global_positions(df: DataFrame, order_by: Sequence[Column], out: str = "position",
                     per_range: int = VALUES_PER_RANGE) -> DataFrame:
    """1-based position of each row in a total order, without a single-task window.

    ``order_by`` holds ascending expressions (negate a number to put large
    ones first) and ends with a unique key, so rows that tie on the leading
    expressions are still spread over ranges.
    """
    keyed = df.withColumns({"_key": F.struct(*order_by), "_rows": F.lit(1)})
    return prefix_sums(keyed, [], "_key", ["_rows"], per_range=per_range).select(
        *df.columns, (F.col("_rows_before") + 1).alias(out))


def exact_quantiles(df: DataFrame, group_cols, value_col: str, qs, per_range: int = VALUES_PER_RANGE) -> DataFrame:
    """Interpolated quantiles per group without holding a group in one task.

    ``percentile`` keeps every distinct value of a group in one aggregation
    buffer, so one very large group lands on one task.  Here values are
    counted per ``(group, value)``, ranked with the distributed prefix sums,
    and the values at the two ranks around position ``q (n - 1)`` are found
    by a join with a small target table (groups x quantiles, broadcast);
    the result is ``lo + (hi - lo) * frac`` exactly as the linear rule.
    Returns ``(group..., q, value)``; groups with no non-null value are absent.
    """
    groups = list(group_cols)
    gcols = groups if groups else ["_g"]
    base = df if groups else df.withColumn("_g", F.lit(0))
    counts = base.where(F.col(value_col).isNotNull()).groupBy(*gcols, value_col).agg(F.count(F.lit(1)).alias("t"))
    ranked = prefix_sums(counts, gcols, value_col, ["t"], per_range=per_range)
    totals = counts.groupBy(*gcols).agg(F.sum("t").alias("_n"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    targets = totals.select(*gcols, "_n", F.explode(qarr).alias("q")).withColumn(
        "_pos", F.col("q") * (F.col("_n") - 1))
    targets = targets.select(*gcols, "q", F.floor("_pos").cast("bigint").alias("_lo"),
                             F.ceil("_pos").cast("bigint").alias("_hi"),
                             (F.col("_pos") - F.floor("_pos")).alias("_frac"))

    def value_at(rank_col: str, out: str) -> DataFrame:
        tg = targets.select(*[F.col(c).alias(f"_k_{c}") for c in gcols], "q", F.col(rank_col).alias("_r"))
        cond = [F.col(c) == F.col(f"_k_{c}") for c in gcols]
        cond += [F.col("t_before") <= F.col("_r"), F.col("_r") < F.col("t_before") + F.col("t")]
        joined = ranked.join(F.broadcast(tg), cond)
        return joined.select(*[F.col(f"_k_{c}").alias(c) for c in gcols], "q", F.col(value_col).alias(out))

    lo = value_at("_lo", "_vlo")
    hi = value_at("_hi", "_vhi")
    both = lo.join(hi, [*gcols, "q"]).join(targets.select(*gcols, "q", "_frac"), [*gcols, "q"])
    value = F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")
    out = both.select(*gcols, "q", value.alias("value"))
    return out.drop("_g") if not groups else out
