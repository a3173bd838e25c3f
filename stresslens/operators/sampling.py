"""Seeded, stratified, group-aware splits and folds.

Households (groups) are ordered inside each class by a seeded hash of their
id; the order is turned into exact ranks with distributed prefix sums (a
window over a whole class would run in one task), and ranks are compared
with per-class quotas.  The same seed gives the same assignment on any
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stresslens.operators.ranks import prefix_sums
from stresslens.sources.tables import shuffled


def seeded_hash(key: str, seed: int) -> Column:
    """Non-negative 63-bit hash of ``seed:key``."""
    return F.xxhash64(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"))).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def group_ranks(groups: DataFrame, group_key: str, label: str, seed: int) -> DataFrame:
    """1-based rank of each group inside its class, ordered by seeded hash.

    Groups sharing a hash value (possible with billions of groups) are
    ordered by their key, so ranks are always a permutation.
    """
    keyed = groups.select(group_key, label, seeded_hash(group_key, seed).alias("_h"))
    counts = keyed.groupBy(label, "_h").agg(F.count(F.lit(1)).alias("_t"))
    before = prefix_sums(counts, [label], "_h", ["_t"]).select(label, "_h", "_t_before")
    within = F.row_number().over(Window.partitionBy(label, "_h").orderBy(group_key))
    return keyed.join(shuffled(before), [label, "_h"]).select(group_key, label, (F.col("_t_before") + within).alias("_rank"))


def test_quotas(groups: DataFrame, label: str, test_share: float) -> DataFrame:
    """Per class: test quota by largest remainder of ``ceil(share * G)``.

    Bounded by the number of classes.
    """
    per = groups.groupBy(label).agg(F.count(F.lit(1)).alias("_gc"))
    tot = per.agg(F.sum("_gc").alias("_g"))
    j = per.crossJoin(tot).withColumn("_t", F.ceil(F.lit(test_share) * F.col("_g")))
    exact = F.col("_t") * F.col("_gc") / F.col("_g")
    j = j.withColumn("_floor", F.floor(exact)).withColumn("_rem", exact - F.floor(exact))
    everyone = Window.partitionBy()
    left = F.col("_t") - F.sum("_floor").over(everyone)
    order = F.row_number().over(Window.orderBy(F.col("_rem").desc(), F.col(label).asc()))
    return j.select(label, (F.col("_floor") + F.when(order <= left, 1).otherwise(0)).alias("_quota"))


def stratified_group_split(rows: DataFrame, group_key: str, label: str, test_share: float = 0.2,
                           seed: int = 42) -> DataFrame:
    """Add ``split`` ('train' / 'test'); every row of a group shares its side."""
    groups = rows.select(group_key, label).dropDuplicates([group_key])
    ranks = group_ranks(groups, group_key, label, seed)
    quotas = test_quotas(groups, label, test_share)
    assigned = ranks.join(F.broadcast(quotas), label).select(
        group_key, F.when(F.col("_rank") <= F.col("_quota"), "test").otherwise("train").alias("split"))
    return rows.join(shuffled(assigned), group_key)


def stratified_group_folds(rows: DataFrame, group_key: str, label: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..k-1: groups dealt in hash order within each class."""
    groups = rows.select(group_key, label).dropDuplicates([group_key])
    ranks = group_ranks(groups, group_key, label, seed)
    folds = ranks.select(group_key, F.pmod(F.col("_rank") - 1, F.lit(k)).cast("int").alias("fold"))
    return rows.join(shuffled(folds), group_key)


def class_weight_table(rows: DataFrame, label: str = "label") -> DataFrame:
    """Per class: rows, balanced weight ``n / (2 n_c)`` and ratio weight
    (1 for class 0, ``floor(n0 / n1)`` for class 1)."""
    per = rows.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    tot = per.agg(
        F.sum("rows").alias("_n"),
        F.sum(F.when(F.col(label) == 0, F.col("rows"))).alias("_n0"),
        F.sum(F.when(F.col(label) == 1, F.col("rows"))).alias("_n1"),
    )
    j = per.crossJoin(F.broadcast(tot))
    n0 = F.coalesce(F.col("_n0"), F.lit(0)).cast("double")
    ratio = F.when(F.col(label) == 0, F.lit(1.0)).otherwise(
        F.floor(F.try_divide(n0, F.when(F.col("_n1") != 0, F.col("_n1")))).cast("double"))
    return j.select(label, "rows", (F.col("_n") / (2.0 * F.col("rows"))).alias("balanced"), ratio.alias("ratio"))


def with_balanced_weight(rows: DataFrame, label: str = "label", out: str = "weight") -> DataFrame:
    """Attach the balanced class weight of each row's class (broadcast, one
    row per class)."""
    w = class_weight_table(rows, label).select(label, F.col("balanced").alias(out))
    return rows.join(F.broadcast(w), label)
