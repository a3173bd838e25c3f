"""Near-duplicate embeddings through a forest of random-projection trees.

Each tree splits the vectors again and again at the median of a random
direction.  Vectors close to a split go to both sides, so near pairs rarely part,
and what one tree parts another keeps together.  Pairs are compared within
leaves only; every link found is checked by its exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.llm.components import connected_components
from stresslens.llm.exact_search import usable
from stresslens.llm.storage import stored


@dataclass(frozen=True)
class Tree:
    """A complete binary tree: per inner node a unit direction, a threshold and a spill width."""

    directions: np.ndarray
    thresholds: np.ndarray
    spill: float

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(vector number, leaf number) for every leaf that a vector belongs to."""
        rows, nodes = np.arange(len(vectors)), np.zeros(len(vectors), dtype=np.int64)
        while len(nodes) and nodes[0] < len(self.thresholds):
            side = np.einsum("ij,ij->i", vectors[rows], self.directions[nodes]) - self.thresholds[nodes]
            left, right = side <= self.spill, side >= -self.spill
            rows = np.concatenate([rows[left], rows[right]])
            nodes = np.concatenate([2 * nodes[left] + 1, 2 * nodes[right] + 2])
        return rows, nodes - len(self.thresholds)


def fit_forest(sample: np.ndarray, trees: int, depth: int, similarity: float, seed: int = 11) -> list[Tree]:
    """Trees whose thresholds are medians of the sample rows that reach each node.

    The spill is half of what two vectors at the least similarity typically
    differ by along a random direction, so few such pairs part at a split.
    """
    pick = np.random.default_rng(seed)
    spill = math.sqrt(2 * (1 - similarity) / sample.shape[1])
    forest = []
    for _ in range(trees):
        directions = pick.normal(size=(2**depth - 1, sample.shape[1]))
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        thresholds = np.zeros(len(directions))
        here = {0: np.arange(len(sample))}
        for node in range(len(thresholds)):
            rows = here.pop(node)
            side = sample[rows] @ directions[node]
            thresholds[node] = np.median(side) if len(rows) else 0.0
            here[2 * node + 1], here[2 * node + 2] = rows[side <= thresholds[node]], rows[side > thresholds[node]]
        forest.append(Tree(directions, thresholds, spill))
    return forest


def _compare(part: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links of one leaf, or of two blocks of a large leaf.

    A pair that shares an earlier leaf as well has been counted there.
    """
    leaf = int(part["leaf"].iloc[0])
    own = part["block"] == part["cell_low"]
    first, second = part[own], part[~own]
    if len(second) == 0:
        if part["cell_low"].iloc[0] != part["cell_high"].iloc[0]:
            return pd.DataFrame({"id": [], "links": [], "near": []}).astype("int64")
        second = first
    same = second is first
    units = [np.frombuffer(b"".join(rows["unit"]), np.float64).reshape(len(rows), -1) for rows in (first, second)]
    linked = units[0] @ units[1].T >= similarity
    if same:
        np.fill_diagonal(linked, False)
    # Most vectors link with none; the rest of the work is on those that do.
    some = [np.flatnonzero(linked.any(axis=axis)) for axis in (1, 0)]
    linked = linked[np.ix_(*some)]
    first, second = first.iloc[some[0]], second.iloc[some[1]]
    earlier = sorted({x for leaves in first["leaves"] for x in leaves if x < leaf})
    column = {x: i for i, x in enumerate(earlier)}
    met = []
    for rows in (first, second):
        met.append(np.zeros((len(rows), len(earlier)), dtype=np.float32))
        for i, leaves in enumerate(rows["leaves"]):
            met[-1][i, [column[x] for x in leaves if x in column]] = 1
    fresh = linked & (met[0] @ met[1].T == 0)
    low = [rows["id"].to_numpy() for rows in (first, second)]
    far = np.iinfo(np.int64).max
    while len(low[0]):
        second_low = np.minimum(low[1], np.where(linked, low[0][:, None], far).min(axis=0))
        first_low = np.minimum(low[0], np.where(linked, second_low, far).min(axis=1))
        if same:
            first_low = second_low = np.minimum(first_low, second_low)
        if (first_low == low[0]).all() and (second_low == low[1]).all():
            break
        low = [first_low, second_low]
    sides = [(first, fresh @ second["copies"].to_numpy(), low[0])]
    if not same:
        sides.append((second, fresh.T @ first["copies"].to_numpy(), low[1]))
    return pd.concat([pd.DataFrame({"id": rows["id"].to_numpy(), "links": links, "near": near}) for rows, links, near in sides])


def near_vector_links(
    vectors: DataFrame,
    similarity: float = 0.95,
    trees: int = 4,
    leaf_rows: int = 1500,
    sample_rows: int = 20_000,
) -> DataFrame:
    """Number of near vectors and component of each row of ``(id long, vector array)``.

    Vectors link when their cosine is at least ``similarity``.  Equal vectors are
    compared once and counted as often as they occur.  Null, zero and non-finite
    vectors link with nothing, nor do rows without an id.  Vectors of different
    lengths never link; each length has a forest of its own, fitted on at most
    ``sample_rows`` vectors, that places all vectors of the length.  Leaves above
    ``leaf_rows`` are compared in blocks by several tasks.  Rows: ``id, n_links, component_id``,
    one for each input row.
    """
    rows = vectors.select("id", "vector").withColumn(
        "usable", usable("vector") & F.col("id").isNotNull() & F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False))
    )
    twin = [F.when(F.col("usable"), F.xxhash64(F.lit(seed), "vector")).alias(f"twin_{seed}") for seed in (1, 2)]
    rows = rows.select("id", "vector", "usable", *twin)
    distinct = stored(
        rows.where("usable").groupBy("twin_1", "twin_2").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")),
        "vectors",
    )
    sizes = distinct.groupBy(F.size("vector").alias("dim")).agg(F.count("*").alias("n")).orderBy("dim").collect()
    if not sizes:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    fitted, next_leaf = {}, 0
    for dim, n in sizes:
        sample = distinct.where(F.size("vector") == dim).orderBy(F.xxhash64("id")).limit(sample_rows if n > leaf_rows else 1).select("vector").toPandas()["vector"]
        sample = np.array([np.asarray(v, dtype=np.float64) for v in sample])
        sample /= np.linalg.norm(sample, axis=1, keepdims=True)
        depth = max(0, min(math.ceil(math.log2(n / leaf_rows)) + 1, int(math.log2(len(sample) / 16)) if len(sample) > 16 else 0)) if n > leaf_rows else 0
        forest = fit_forest(sample, trees if depth else 1, depth, similarity)
        fitted[dim] = [(tree, next_leaf + i * 2**depth) for i, tree in enumerate(forest)]
        next_leaf += len(forest) * 2**depth
    forests = vectors.sparkSession.sparkContext.broadcast(fitted)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for dim, batch in ((dim, part) for whole in batches for dim, part in whole.groupby(whole["vector"].map(len))):
            unit = np.array([np.asarray(v, dtype=np.float64) for v in batch["vector"]]).reshape(len(batch), -1)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            where = [(*tree.leaves(unit), first) for tree, first in forests.value[dim]]
            numbers = np.concatenate([row for row, _, _ in where])
            leaves = np.concatenate([leaf + first for _, leaf, first in where])
            order = np.argsort(numbers, kind="stable")
            cuts = np.searchsorted(numbers[order], np.arange(1, len(batch)))
            yield pd.DataFrame(
                {"id": batch["id"], "copies": batch["copies"], "unit": [u.tobytes() for u in unit], "leaves": np.split(leaves[order], cuts)}
            )

    placed = stored(
        distinct.select("id", "copies", "vector").mapInPandas(place, "id long, copies long, unit binary, leaves array<long>"), "placed"
    )
    member = placed.withColumn("leaf", F.explode("leaves"))
    blocks = member.groupBy("leaf").agg(F.ceil(F.count("*") / (2 * leaf_rows)).alias("blocks"))
    member = member.join(blocks, "leaf").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    partner = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    cells = member.withColumn("other", partner).select(
        "*", F.least("block", "other").alias("cell_low"), F.greatest("block", "other").alias("cell_high")
    )
    found = stored(
        cells.groupBy("leaf", "cell_low", "cell_high").applyInPandas(lambda part: _compare(part, similarity), "id long, links long, near long"),
        "near",
    )
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("id", "near"), "id", "near").withColumnRenamed("component_id", "group")
    known = distinct.select("twin_1", "twin_2", F.col("id").alias("first"), "copies")
    known = known.join(counts.withColumnRenamed("id", "first"), "first", "left").join(groups.withColumnRenamed("id", "first"), "first", "left")
    return rows.join(known, ["twin_1", "twin_2"], "left").select(
        "id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("group", "first", "id").alias("component_id"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings; the first vector of each group is kept."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    found = near_vector_links(rows.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
