"""Mix document sources to target weights and deal them out to output shards.

Each source is a random order of its documents, cut into blocks of about equal
size.  A source's target decides how many passes over its blocks the mix takes
and where the last, partial pass ends.  The block quotas of all sources are
split between the output shards by a tree of multivariate-hypergeometric draws,
so every shard is a fair sample and every block copy lands in exactly one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from stresslens.llm.storage import stored

_UNITS = 1 << 40


def word_count(text: str):
    """Words between ASCII white space; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fill_targets(sizes: list[int], weights: list[float], most: float = 3.0) -> list[float]:
    """Share the total size by weight, each source at most ``most`` times its own.

    What a full source can't take is shared again among the others by weight.
    """
    total, full = float(sum(sizes)), [False] * len(sizes)
    while True:
        room = total - sum(most * s for s, f in zip(sizes, full) if f)
        share = sum(w for w, f in zip(weights, full) if not f)
        targets = [most * s if f else room * w / share for s, w, f in zip(sizes, weights, full)]
        over = [not f and t > most * s for s, t, f in zip(sizes, targets, full)]
        if not any(over):
            return targets
        full = [f or o for f, o in zip(full, over)]


def shard_slots(quotas: np.ndarray, shards: int, low: int, high: int, seed: int) -> Iterator[tuple[int, int, int, int]]:
    """``(source, shard, first slot, end slot)`` for shards ``low`` to ``high - 1``.

    Walks the splitting tree from its root.  A node passes half of its blocks to
    its left half of shards, drawn without replacement from all sources, and the
    rest to the right.  Each node has a random stream of its own, so tasks that
    walk different parts agree on what they share.
    """
    ahead = [(0, shards, np.zeros(len(quotas), np.int64), np.asarray(quotas, np.int64))]
    while ahead:
        first, end, start, count = ahead.pop()
        if end <= low or first >= high:
            continue
        if end - first == 1:
            for source in np.flatnonzero(count):
                yield int(source), first, int(start[source]), int(start[source] + count[source])
            continue
        middle = (first + end) // 2
        draw = int(count.sum()) * (middle - first) // (end - first)
        left = np.random.default_rng([seed, first, end]).multivariate_hypergeometric(count, draw, method="marginals")
        ahead += [(first, middle, start, left), (middle, end, start + left, count - left)]


def mix_sources(
    docs: DataFrame,
    source: str,
    size: str,
    key: str,
    weights: tuple[float, ...] = (5, 2, 1),
    most: float = 3.0,
    block_size: int = 200_000,
    shard_size: int = 50_000_000,
    seed: int = 17,
) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``shards``, an array with the
    output shard of each copy that the mix takes (empty: not taken).

    ``weights`` go to the sources in code-point order, repeating; null is a source
    of its own, the last.  A source comes within half a document of its target.
    Documents are taken whole, at most ``ceil(most)`` times.  The draw depends on
    ``key`` and ``seed`` only, so reruns agree; repeated rows are drawn each for
    itself.  Columns already named as the new ones are replaced.  The calling
    process holds one row per source.
    """
    spark = docs.sparkSession
    docs = docs.drop("source_size", "target", "shards")
    turn = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_UNITS))
    light = docs.select(F.col(source).alias("_source"), F.col(size).alias("_size"), turn.alias("_turn"))
    found = light.groupBy("_source").agg(F.sum("_size").alias("size"), F.count("*").alias("rows")).collect()
    found.sort(key=lambda r: (r["_source"] is None, (r["_source"] or "").encode()))
    sizes = [int(r["size"]) for r in found]
    targets = fill_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], most) if any(sizes) else [0.0] * len(sizes)
    passes = [int(t // s) if s else 0 for s, t in zip(sizes, targets)]
    rest = [t - p * s for s, t, p in zip(sizes, targets, passes)]
    blocks = [math.ceil((s + r["rows"]) / block_size) for s, r in zip(sizes, found)]

    rows = [(r["_source"], i, s, t, b, w) for i, (r, s, t, b, w) in enumerate(zip(found, sizes, targets, blocks, rest))]
    sources = spark.createDataFrame(rows, "_source string, _number int, source_size long, target double, _blocks long, _rest double")
    block = F.floor(F.col("_turn") * F.col("_blocks") / F.lit(_UNITS)).alias("_block")
    numbered = light.join(sources, light["_source"].eqNullSafe(sources["_source"])).select("_number", "_size", "_turn", "_rest", block)

    # Where the partial pass of each source ends: first the block, then the document in it.
    along = Window.partitionBy("_number").orderBy("_block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = numbered.groupBy("_number", "_block", "_rest").agg(F.sum("_size").alias("held"))
    sums = sums.withColumn("before", F.sum("held").over(along) - F.col("held"))
    edge = sums.where((F.col("before") <= F.col("_rest")) & (F.col("_rest") < F.col("before") + F.col("held"))).select("_number", "_block", "before")
    inside = Window.partitionBy("_number").orderBy("_turn", "_size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = numbered.join(edge, ["_number", "_block"]).withColumn("reached", F.col("before") + F.sum("_size").over(inside) - F.col("_size") / 2)
    ends = {r["_number"]: (r["_block"], r["end"]) for r in last.groupBy("_number", "_block").agg(F.max(F.when(F.col("reached") <= F.col("_rest"), F.col("_turn"))).alias("end")).collect()}
    quotas, cuts = [], []
    for i, (count, full) in enumerate(zip(blocks, passes)):
        last_block, end = ends.get(i, (-1, None))
        quotas.append(full * count + last_block + 1)
        cuts.append((i, full, end if end is not None else last_block * _UNITS // count - 1 if last_block >= 0 else -1))

    shards = max(1, round(sum(targets) / shard_size))
    step = 1024

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in batch["id"] * step:
                yield pd.DataFrame(list(shard_slots(np.array(quotas), shards, low, min(low + step, shards), seed)), columns=["_number", "shard", "first", "end"])

    slots = spark.range(math.ceil(shards / step)).mapInPandas(deal, "_number int, shard int, first long, end long")
    slots = slots.select("_number", "shard", F.explode(F.sequence("first", F.col("end") - 1)).alias("slot"))
    counts = spark.createDataFrame([(i, b) for i, b in enumerate(blocks)], "_number int, _blocks long")
    dealt = slots.join(counts, "_number").select(
        "_number", F.pmod("slot", "_blocks").alias("_block"), F.struct(F.floor(F.col("slot") / F.col("_blocks")).alias("turn"), "shard").alias("copy")
    )
    dealt = dealt.groupBy("_number", "_block").agg(F.sort_array(F.collect_list("copy"))["shard"].alias("_copies"))
    limits = sources.join(spark.createDataFrame(cuts, "_number int, _passes int, _cut long"), "_number").withColumnRenamed("_source", "_from")
    whole = docs.select(F.struct(*docs.columns).alias("_row"), F.col(source).alias("_source"), turn.alias("_turn"))
    placed = whole.join(limits, F.col("_source").eqNullSafe(F.col("_from"))).withColumn("_block", block)
    placed = placed.join(dealt, ["_number", "_block"], "left")
    copies = F.col("_passes") + (F.col("_turn") <= F.col("_cut")).cast("int")
    taken = F.slice(F.coalesce("_copies", F.array().cast("array<int>")), F.lit(1), copies)
    return placed.select("_row.*", "source_size", "target", taken.alias("shards"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a 5 : 2 : 1 mix of all sources takes of each document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "sizes")
    mixed = mix_sources(sized, "source", "size", "doc_id")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")
