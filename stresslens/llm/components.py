"""Connected components of a link table, computed by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stresslens.llm.storage import stored


def _nearest(links: DataFrame) -> DataFrame:
    """Smallest neighbour of every ``u``; partial sums keep hubs out of single tasks."""
    return links.groupBy("u").agg(F.min("v").alias("low"))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Rows ``(id, component_id)`` for every id that has a link to another id.

    ``component_id`` is the smallest id reachable.  Alternates two steps until
    nothing changes: larger neighbours are tied to the smallest neighbour, then
    smaller ones are.  Both keep the components and turn each into a star; the
    number of steps grows with the logarithm of the component size.  Null ids
    and links of an id with itself are left out.
    """
    u, v = F.greatest(left, right), F.least(left, right)
    now = stored(
        links.where(F.col(left) != F.col(right)).select(u.alias("u"), v.alias("v")).distinct(), "links"
    )
    before, mark = None, _fingerprint(now)
    while mark != before:
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = _nearest(both).select("u", F.least("u", "low").alias("low"))
        outward = (
            both.join(low, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("low").alias("v"))
        ).distinct()
        low = _nearest(outward)
        inward = outward.join(low, "u").where(F.col("v") != F.col("low")).select(F.col("v").alias("u"), F.col("low").alias("v"))
        now = stored(inward.union(low.select("u", F.col("low").alias("v"))).distinct(), "links")
        before, mark = mark, _fingerprint(now)
    return now.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(
        now.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
    )
