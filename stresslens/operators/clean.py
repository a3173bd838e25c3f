"""Cleaning operators: status-flag rules, blanks, parsing, decoding.

A survey value ``X`` may come with a status flag ``X_F`` (1 collected,
-1 missing, -2 not applicable, -6 not collected by design).  Rules say what a
flag means for its value.  All rules of a table are applied in one
``select`` so Catalyst fuses them into a single generated projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stresslens.functions.codes import clean_code, is_blank, plain_decimal, strip_ws


@dataclass(frozen=True)
class FlagRule:
    """When ``flag`` is one of ``codes``, replace the value.

    ``kind`` is ``"code"`` (text code), ``"number"`` (plain decimal) or
    ``"text"``.  ``value`` is the replacement; ``None`` nulls the value.
    """

    column: str
    codes: tuple[int, ...] = (-2,)
    value: object = None
    kind: str = "code"
    flag: str | None = None

    @property
    def flag_column(self) -> str:
        return self.flag or f"{self.column}_F"


def parsed(column: str, kind: str) -> Column:
    if kind == "code":
        return clean_code(column)
    if kind == "number":
        return plain_decimal(column)
    if kind == "text":
        return F.when(~is_blank(column), strip_ws(column))
    raise ValueError(f"unknown kind {kind!r}")


def apply_flag_rule(rule: FlagRule) -> Column:
    """The cleaned value with the rule applied; a null flag changes nothing."""
    base = parsed(rule.column, rule.kind)
    if rule.value is None:
        replacement = F.lit(None).cast("double" if rule.kind == "number" else "string")
    else:
        replacement = F.lit(rule.value)
        if rule.kind == "number":
            replacement = replacement.cast("double")
    hit = F.coalesce(F.col(rule.flag_column).isin(list(rule.codes)), F.lit(False))
    return F.when(hit, replacement).otherwise(base)


def apply_flag_rules(df: DataFrame, rules: Sequence[FlagRule], keep: Sequence[str] = ()) -> DataFrame:
    """Select ``keep`` columns plus every ruled column, cleaned, in one pass."""
    return df.select(*keep, *[apply_flag_rule(r).alias(r.column) for r in rules])


def coerce_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: cells, parsed, blank, rejected and the total of parsed values.

    One aggregate over all columns (a single scan with map-side partial
    aggregation), then one row per column.
    """
    aggs = []
    for c in columns:
        v = plain_decimal(c)
        aggs += [
            F.count_if(v.isNotNull()).alias(f"{c}__parsed"),
            F.count_if(is_blank(c)).alias(f"{c}__blank"),
            F.sum(v).alias(f"{c}__total"),
        ]
    wide = df.agg(F.count(F.lit(1)).alias("__cells"), *aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column"),
            F.col("__cells").alias("cells"),
            F.col(f"{c}__parsed").alias("parsed"),
            F.col(f"{c}__blank").alias("blank"),
            (F.col("__cells") - F.col(f"{c}__parsed") - F.col(f"{c}__blank")).alias("rejected"),
            F.col(f"{c}__total").alias("total"),
        )
        for c in columns
    ])
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def unpivot_codes(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Long form ``(keep..., variable, raw)`` of text columns."""
    pairs = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).cast("string").alias("raw")) for c in columns])
    return df.select(*keep, F.explode(pairs).alias("_p")).select(*keep, "_p.variable", "_p.raw")


def decode_counts(long_codes: DataFrame, codebook: DataFrame, unknown: str = "?") -> DataFrame:
    """Count decoded, unknown and missing cells per (variable, label).

    Cells are first counted per distinct ``(variable, code)`` with map-side
    partial aggregation, so only the small set of distinct codes meets the
    codebook, which is broadcast (it has a fixed, small size).
    """
    counted = (
        long_codes.select("variable", clean_code("raw").alias("code"))
        .groupBy("variable", "code")
        .agg(F.count(F.lit(1)).alias("cells"))
    )
    book = codebook.select("variable", "code", "label").dropDuplicates(["variable", "code"])
    joined = counted.join(F.broadcast(book), ["variable", "code"], "left")
    label = F.when(F.col("code").isNull(), F.lit(None).cast("string")).when(
        F.col("label").isNull(), F.lit(unknown)
    ).otherwise(F.col("label"))
    return joined.groupBy("variable", label.alias("label")).agg(F.sum("cells").alias("cells"))


def regroup(c: Column, groups: dict[str, Sequence[str]], other: str | None = None) -> Column:
    """Many-to-one relabelling.  Null stays null; unmatched gives ``other``."""
    expr = None
    for label, codes in groups.items():
        cond = c.isin(list(codes))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    fallback = F.lit(other) if other is not None else F.lit(None).cast("string")
    return F.when(c.isNotNull(), expr.otherwise(fallback) if expr is not None else fallback)


def encode_binary(c: Column, yes: str = "1", no: str = "2") -> Column:
    """Two-level code to 1.0 / 0.0; anything else null."""
    return F.when(c == yes, F.lit(1.0)).when(c == no, F.lit(0.0)).otherwise(F.lit(None).cast("double"))


def fill_counts(df: DataFrame, key_columns: Sequence[str] = ()) -> DataFrame:
    """Rows and filled cells per column (not null; text not blank), one pass."""
    aggs = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            cond = ~is_blank(f.name)
        else:
            cond = F.col(f.name).isNotNull()
        aggs.append(F.count_if(cond).alias(f.name))
    wide = df.agg(F.count(F.lit(1)).alias("__n"), *aggs)
    rows = F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.col(f"`{f.name}`").alias("filled"), F.col("__n").alias("n"))
        for f in df.schema.fields
    ])
    return wide.select(F.explode(rows).alias("r")).select("r.*")
