"""Join documents whose word-shingle sets overlap almost entirely.

Documents that could be similar meet in a cluster: 120 minimum hashes are taken in
bands, as wide as possible while at most one pair in a million at the least
similarity agrees in no band.  Inside a cluster the comparison is exact.  A
signature tree holds the documents in its leaves; every node keeps the union of
its token bitmaps and its range of set sizes.  Two nodes are compared from the
top down and dropped together as soon as even their greatest possible overlap is
too small.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.llm.components import connected_components
from stresslens.llm.storage import stored
from stresslens.llm.words import mix, shingle_hashes, word_hashes

_HASHES = 120
_TURNS = np.random.default_rng(5).integers(0, 1 << 63, _HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LEAF = 32
_PROFILE = pa.struct([("n", pa.int64()), ("twin_1", pa.int64()), ("twin_2", pa.int64()), ("keys", pa.list_(pa.int64()))])


def shingle_set(text: bytes, length: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word runs, A-Z taken as a-z."""
    return np.unique(shingle_hashes(word_hashes(text.lower())[0], length))


def band_width(percent: int, missed: float = 1e-6) -> int:
    """Most hashes per band that let at most ``missed`` of the pairs at ``percent`` / 100 slip by."""
    wide = [w for w in (12, 10, 8, 6, 5, 4, 3, 2) if (1 - (percent / 100) ** w) ** (_HASHES // w) <= missed]
    return wide[0] if wide else 1


def _band_keys(shingles: np.ndarray, width: int) -> np.ndarray:
    low = np.full(_HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 2048):
        np.minimum(low, (shingles[at : at + 2048, None] * _TURNS).min(axis=0), out=low)
    bands = np.arange(_HASHES // width, dtype=np.uint64)
    for row in low.reshape(-1, width).T:
        bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + row)
    return bands


def profile_column(text: str, length: int, percent: int):
    """Struct column: size of the shingle set, a 128-bit print of it and its band keys.

    Null texts and texts without words have size 0 and no print or keys.
    """

    width = band_width(percent)

    @F.arrow_udf("struct<n:bigint,twin_1:bigint,twin_2:bigint,keys:array<bigint>>")
    def profile(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            found = shingle_set((value.as_py() or "").encode(), length)
            if not len(found):
                out.append({"n": 0, "twin_1": None, "twin_2": None, "keys": []})
                continue
            prints = np.array([found.sum(), mix(found * np.uint64(3)).sum()], dtype=np.uint64).view(np.int64)
            out.append({"n": len(found), "twin_1": int(prints[0]), "twin_2": int(prints[1]), "keys": _band_keys(found, width).view(np.int64)})
        return pa.array(out, _PROFILE)

    return profile.asNondeterministic()(F.col(text))


class SignatureTree:
    """Binary tree over token bitmaps sorted by set size; leaves hold up to 32 sets."""

    def __init__(self, bitmaps: np.ndarray, sizes: np.ndarray, rows: np.ndarray) -> None:
        self.rows, self.low, self.high = rows, int(sizes[rows[0]]), int(sizes[rows[-1]])
        self.children: list[SignatureTree] = []
        if len(rows) > _LEAF:
            half = len(rows) // 2
            self.children = [SignatureTree(bitmaps, sizes, part) for part in (rows[:half], rows[half:])]
            self.union = self.children[0].union | self.children[1].union
        else:
            self.union = np.bitwise_or.reduce(bitmaps[rows], axis=0)

    def may_reach(self, other: SignatureTree, percent: int) -> bool:
        """Whether any pair across both nodes could still be similar enough."""
        if 100 * self.high < percent * other.low or 100 * other.high < percent * self.low:
            return False
        overlap = int(np.bitwise_count(self.union & other.union).sum())
        return (100 + percent) * overlap >= percent * (self.low + other.low)


def similar_sets(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all sets with a Jaccard index of at least ``percent`` / 100.

    With two values in ``side``, only sets of different sides are compared.
    Returns just enough links to connect each group of similar sets.
    """
    sizes = np.array([len(s) for s in sets])
    tokens, code, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(uses > 1) - 1  # a token of one set only can't overlap with another
    owner = np.repeat(np.arange(len(sets)), sizes)
    keep = uses[code] > 1
    width = (int((uses > 1).sum()) + 63) // 64 or 1
    bitmaps = np.zeros((len(sets), width), dtype=np.uint64)
    number = shared[code[keep]]
    np.bitwise_or.at(bitmaps, (owner[keep], number // 64), np.uint64(1) << (number % 64).astype(np.uint64))

    group = np.arange(len(sets))
    links = []
    order = np.argsort(sizes, kind="stable")
    trees = [SignatureTree(bitmaps, sizes, order[side[order] == s]) for s in np.unique(side)]
    ahead = [(trees[0], trees[-1])]
    while ahead:
        a, b = ahead.pop()
        if not a.may_reach(b, percent):
            continue
        if a.children and (not b.children or len(a.rows) >= len(b.rows)):
            if a is b:
                ahead += [(a.children[0], a.children[0]), (a.children[0], a.children[1]), (a.children[1], a.children[1])]
            else:
                ahead += [(child, b) for child in a.children]
        elif b.children:
            ahead += [(a, child) for child in b.children]
        else:
            overlap = np.bitwise_count(bitmaps[a.rows][:, None] & bitmaps[b.rows][None]).sum(axis=2, dtype=np.int64)
            both = sizes[a.rows][:, None] + sizes[b.rows][None]
            for i, j in np.argwhere(100 * overlap >= percent * (both - overlap)):
                x, y = a.rows[i], b.rows[j]
                if group[x] != group[y]:
                    group[group == group[y]] = group[x]
                    links.append((int(x), int(y)))
    return links


def jaccard_components(
    docs: DataFrame, key: str, text: str, length: int = 3, percent: int = 90, block_shingles: int = 500_000
) -> DataFrame:
    """``key, n_shingles, component_id`` for every row of ``docs``.

    Rows link when their sets of ``length``-word shingles have a Jaccard index of
    at least ``percent`` / 100.  A text with fewer words is one shingle; one
    without words, or null, links with nothing.  ``component_id`` is the smallest
    key reachable; a null key links with nothing.  Equal sets are compared once.
    Clusters with more than ``block_shingles`` shingles are compared in blocks by
    several tasks.
    """
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    profiles = stored(docs.select("id", profile_column("text", length, percent).alias("p")).select("id", "p.*"), "profiles")
    known = profiles.where(F.col("id").isNotNull() & (F.col("n") > 0))
    sets = known.groupBy("twin_1", "twin_2").agg(F.min("id").alias("first"))
    heads = known.join(sets, ["twin_1", "twin_2"]).where(F.col("id") == F.col("first"))
    keyed = stored(heads.select("id", F.explode("keys").alias("band")), "bands")
    met = keyed.groupBy("band").agg(F.min("id").alias("head"), F.count("*").alias("uses")).where("uses > 1")
    clusters = connected_components(keyed.join(met, "band").select("id", "head").distinct(), "id", "head")

    clusters = stored(clusters.join(known.select("id", "n").distinct(), "id"), "clusters")
    blocks = clusters.groupBy("component_id").agg(F.ceil(F.sum("n") / block_shingles).alias("blocks"))
    member = clusters.join(blocks, "component_id").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    cells = member.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "id", "component_id", "block", F.least("block", "other").alias("cell_low"), F.greatest("block", "other").alias("cell_high")
    )

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        part = part.drop_duplicates("id")
        side = part["block"].to_numpy()
        if part["cell_low"].iloc[0] != part["cell_high"].iloc[0] and len(set(side)) < 2:
            return pd.DataFrame({"a": [], "b": []}).astype("int64")
        ids = part["id"].to_numpy()
        links = similar_sets([shingle_set(t, length) for t in part["text"]], side, percent)
        return pd.DataFrame({"a": [ids[i] for i, _ in links], "b": [ids[j] for _, j in links]}).astype("int64")

    texts = docs.select("id", F.col("text").cast("binary").alias("text"))
    # Nothing bounds the number of members, so this is a shuffled join at every size.
    found = texts.join(cells.hint("shuffle_merge"), "id").groupBy("component_id", "cell_low", "cell_high").applyInPandas(compare, "a long, b long")
    groups = connected_components(found, "a", "b").withColumnRenamed("id", "first")
    return (
        profiles.join(sets, ["twin_1", "twin_2"], "left")
        .join(groups, "first", "left")
        .select(
            F.col("id").alias(key),
            F.col("n").alias("n_shingles"),
            F.when(F.col("id").isNotNull(), F.coalesce("component_id", "first", "id")).alias("component_id"),
        )
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word shingles."""
    return jaccard_components(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text")
