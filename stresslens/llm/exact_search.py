"""Exact top-k search by inner product, as tiled matrix products.

Queries and vectors are packed into blocks.  Every pair of a query block and a
vector block is one matrix product, of which only each query's best entries are
kept; the short lists are then merged in a tree of bounded fan-in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FAN_IN = 16
_BLOCK = "dim int, block long, ids binary, vectors binary"


def usable(vector: str):
    """Whether an array holds numbers only: not null, not empty, no null, no NaN, no infinity."""
    ok = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & (F.size(vector) > 0) & ok, F.lit(False))


def whole_numbers(vector: str, scale: int = 64):
    """Each component x as floor(scale * x), worked out in double precision."""
    return F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))


def _blocks(df: DataFrame, rows: int) -> DataFrame:
    """Pack (id, vector) into blocks of at most ``rows`` vectors of one length, sorted by id."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, list[tuple[int, np.ndarray]]] = {}
        made = 0

        def block(dim: int) -> pd.DataFrame:
            nonlocal made
            made += 1
            part = sorted(held.pop(dim), key=lambda x: x[0])
            ids, vectors = np.array([i for i, _ in part], np.int64), np.array([v for _, v in part], np.int64)
            return pd.DataFrame({"dim": [dim], "block": [hash((int(ids[0]), made))], "ids": [ids.tobytes()], "vectors": [vectors.tobytes()]})

        for batch in batches:
            for key, vector in zip(batch["id"], batch["vector"]):
                held.setdefault(len(vector), []).append((key, vector))
                if len(held[len(vector)]) == rows:
                    yield block(len(vector))
        for dim in list(held):
            yield block(dim)

    return df.mapInPandas(pack, _BLOCK)


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer products; through floating point where every sum fits its 53 bits."""
    reach = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if reach < 2**53:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    return queries @ vectors.T


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k highest scores per row, ties to the left."""
    n = scores.shape[1]
    if n > 4 * k and np.abs(scores).max(initial=0) < 2**62 // n:
        keyed = scores * n - np.arange(n)
        top = np.argpartition(-keyed, k - 1, axis=1)[:, :k]
        return np.take_along_axis(top, np.argsort(-np.take_along_axis(keyed, top, 1), axis=1), 1)
    return np.argsort(-scores, axis=1, kind="stable")[:, :k]


def _tile_lists(k: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tile in batch.itertuples(index=False):
                asked, ids = np.frombuffer(tile.query_ids, np.int64), np.frombuffer(tile.ids, np.int64)
                scores = _products(
                    np.frombuffer(tile.query_vectors, np.int64).reshape(len(asked), -1),
                    np.frombuffer(tile.vectors, np.int64).reshape(len(ids), -1),
                )
                own = asked[:, None] == ids
                scores[own] = scores.min() - 1  # last, and left out below
                top = _best(scores, k)
                worth = np.take_along_axis(scores, top, 1)
                found = ids[top]
                lists = [
                    [{"neg_score": -int(s), "id": int(i)} for i, s in zip(f, w) if i != q] for q, f, w in zip(asked, found, worth)
                ]
                yield pd.DataFrame({"query_id": asked, "block": tile.block, "top": lists})

    return search


def top_k(queries: DataFrame, vectors: DataFrame, k: int, query_rows: int = 2048, vector_rows: int = 2048) -> DataFrame:
    """For each query, the k vectors with the highest integer inner product.

    Both tables have columns ``id`` (long) and ``vector`` (array of long).  A
    query is never its own answer; ties go to the smaller id; a query with fewer
    than k other vectors gets them all.  Only vectors of the same length are
    compared; rows with a null id or vector take no part.  Rows: ``query_id,
    rank, id, score``.
    """
    whole = F.col("id").isNotNull() & F.col("vector").isNotNull()
    shards = _blocks(vectors.where(whole).select("id", "vector"), vector_rows)
    asked = _blocks(queries.where(whole).select("id", "vector"), query_rows)
    asked = asked.select("dim", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
    # Every query block meets every shard of its length once; neither side is small enough to assume a broadcast.
    lanes = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = shards.withColumn("lane", F.pmod(F.xxhash64("block"), F.lit(lanes))).join(
        asked.withColumn("lane", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long")))), ["dim", "lane"]
    )
    lists = tiles.mapInPandas(_tile_lists(k), "query_id long, block long, top array<struct<neg_score:long,id:long>>")
    merge = F.slice(F.sort_array(F.flatten(F.collect_list("top"))), 1, k).alias("top")
    for level in range(3, 0, -1):
        lists = lists.groupBy("query_id", F.pmod(F.xxhash64("block"), F.lit(_FAN_IN**level)).alias("block")).agg(merge)
    best = lists.groupBy("query_id").agg(merge).select("query_id", F.posexplode("top").alias("rank", "hit"))
    return best.select("query_id", (F.col("rank") + 1).alias("rank"), F.col("hit.id").alias("id"), (-F.col("hit.neg_score")).alias("score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best inner products among all embeddings for every twentieth vector."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(usable("embedding"))
    vectors = rows.select(F.col("vec_id").alias("id"), whole_numbers("embedding").alias("vector"))
    found = top_k(vectors.where(F.col("id") % 20 == 0), vectors, 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
