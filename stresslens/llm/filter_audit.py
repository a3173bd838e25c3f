"""How document filters interact, for every order in which they could run.

Each document fails some of the filters; the set of failures is its mask.  The
counts of all masks of one part of the corpus form a decision diagram: a level
per filter, two branches per node (passed, failed), and on each node the number
of documents that reach it.  The path of passed branches tells what each filter
in turn removes and keeps.  Swapping two adjacent levels gives the diagram of
the next order, so no order needs the documents again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"


class MaskDiagram:
    """Decision diagram over failure masks whose nodes carry totals.

    Bit i of a mask says that ``names[i]`` fails; the last name comes first in
    the initial order.  ``levels[i]`` holds, for each node, the places of its passed and failed
    branch one level below; equal branches are one node.  ``totals[i]`` holds
    the summed counts of the same nodes, and one level more for the masks.
    """

    def __init__(self, names: Sequence[str], counts: dict[int, tuple[int, ...]]):
        self.order = list(reversed(names))
        width = len(next(iter(counts.values())))
        masks = [counts.get(mask, (0,) * width) for mask in range(1 << len(names))]
        places: dict = {}
        row = [places.setdefault(total, len(places)) for total in masks]
        self.levels, self.totals = [], [list(places)]
        for _ in names:  # neighbours in the row differ in the lowest bit left
            places = {}
            row = [places.setdefault(pair, len(places)) for pair in zip(row[::2], row[1::2])]
            self.levels.insert(0, list(places))
            self.totals.insert(0, self._add(places, self.totals[0]))

    @staticmethod
    def _add(nodes, below: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
        return [tuple(map(sum, zip(below[passed], below[failed]))) for passed, failed in nodes]

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the next; nodes above and below stay as they are."""
        below, places = self.levels[level + 1], {}
        self.levels[level] = [
            tuple(places.setdefault((below[passed][side], below[failed][side]), len(places)) for side in (0, 1))
            for passed, failed in self.levels[level]
        ]
        self.levels[level + 1] = list(places)
        self.totals[level + 1] = self._add(places, self.totals[level + 2])
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[str, tuple[int, ...], tuple[int, ...]]]:
        """Per filter in order: its name, what it keeps and what it removes of all that passed so far."""
        node = 0
        for level, name in enumerate(self.order):
            passed, failed = self.levels[level][node]
            yield name, self.totals[level + 1][passed], self.totals[level + 1][failed]
            node = passed


def adjacent_swaps(n: int) -> Iterator[int]:
    """Levels to swap, one after another, so that every order of ``n`` items comes up once."""
    if n < 2:
        return
    down = True
    inner = adjacent_swaps(n - 1)
    while True:
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        step = next(inner, None)
        if step is None:
            return
        yield step + down  # the last item now stands first after moving down
        down = not down


def order_steps(names: Sequence[str], counts: dict[int, tuple[int, ...]]) -> list[dict]:
    """One record per order of the filters and step, from counts ``(documents, *losses)`` per mask.

    Bit i of a mask says that the i-th filter fails.
    """
    diagram = MaskDiagram(names, counts)
    failing = {name: sum(total[0] for mask, total in counts.items() if mask >> i & 1) for i, name in enumerate(names)}
    only = {name: counts.get(1 << i, (0,))[0] for i, name in enumerate(names)}
    records, share = [], dict.fromkeys(names, 0)
    for level in [None, *adjacent_swaps(len(names))]:
        if level is not None:
            diagram.swap(level)
        for step, (name, kept, removed) in enumerate(diagram.steps(), 1):
            share[name] += removed[0]
            records.append({
                "filter_order": "".join(diagram.order), "step": step, "filter": name, "kept": kept[0], "removed": removed[0],
                "redundant": failing[name] - removed[0], "unique_fails": only[name], "losses": removed[1:],
            })
    for record in records:
        record["shapley"] = share[record["filter"]]
    return records


def audit_orders(counts: DataFrame, part: str, names: Sequence[str], losses: Sequence[str]) -> DataFrame:
    """What every filter removes at each step of each order, per part.

    ``counts`` holds ``part`` (string, never null), ``mask`` (bit i: the i-th of ``names``
    fails), ``documents`` and one long column per loss; rows of one part and mask
    add up.  One-letter names make readable orders.  Up to seven filters (5040
    orders) are sensible.  Rows: ``part, filter_order, step, kept, removed,
    redundant`` (fail this filter but were removed earlier), ``unique_fails``
    (fail no other), one column per loss (of the removed), and ``shapley``, the
    filter's removals summed over all orders.  An empty table gives no rows.
    """
    values = ["documents", *losses]
    sums = counts.groupBy(F.col(part).alias("part"), "mask").agg(*[F.sum(v).cast("long").alias(v) for v in values])
    lost = "".join(f", {name} long" for name in losses)

    def audit(group: pd.DataFrame) -> pd.DataFrame:
        masks = {int(row[0]): tuple(map(int, row[1:])) for row in group[["mask", *values]].itertuples(index=False)}
        rows = pd.DataFrame(order_steps(names, masks))
        for i, name in enumerate(losses):
            rows[name] = [record[i] for record in rows["losses"]]
        rows.insert(0, "part", group["part"].iloc[0])
        return rows.drop(columns=["filter", "losses"])

    # At most one row per mask reaches a group, whatever the size of the part.
    return sums.groupBy("part").applyInPandas(
        audit,
        f"part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long{lost}, shapley long",
    )


def text_failures(text: str) -> dict:
    """Conditions under which a whole text fails: too short, repetitive, many capitals, special characters."""
    words, value = F.regexp_extract_all(text, F.lit(WORD), 0), F.col(text)
    capitals = F.length(value) - F.length(F.translate(value, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.length(value),
        "D": value.rlike("[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones per source and failure mask.

    ``docs`` holds ``doc_id, text, source``; ``labels`` holds ``doc_id, quality,
    toxic``.  Null texts count as empty, null sources as the empty name.  The
    last filter, E, fails every text that a smaller ``doc_id`` has as well; of
    rows with equal text and id one counts as first, and rows without an id
    come last.  Copies share all other failures, so each distinct text takes
    back one E failure, and copies never meet in one task.
    """
    known = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    failures = text_failures("text")
    mask = sum((failed.cast("int") * (1 << i) for i, failed in enumerate(failures.values())), F.lit(0))
    marked = texts.select("doc_id", "part", mask.alias("mask"), F.unhex(F.sha2("text", 256)).alias("digest"))
    marked = stored(
        marked.join(known, "doc_id", "left").select(
            "doc_id", "part", "mask", "digest", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")),
        "failures",
    )
    repeat = 1 << len(failures)
    columns = ["part", "mask", "good", "toxic"]
    first = marked.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *columns)).alias("first")).select("first.*")
    moves = F.explode(F.array(
        F.struct(F.col("mask").alias("to"), F.lit(1).alias("documents")), F.struct((F.col("mask") + repeat).alias("to"), F.lit(-1).alias("documents"))))
    all_repeats = marked.select("part", (F.col("mask") + repeat).alias("mask"), "good", "toxic", F.lit(1).alias("documents"))
    moved = first.select("part", moves.alias("move"), "good", "toxic").select(
        "part", F.col("move.to").alias("mask"), "good", "toxic", F.col("move.documents").alias("documents"))
    return all_repeats.union(moved).select(
        "part", "mask", "documents", (F.col("good") * F.col("documents")).alias("good_lost"), (F.col("toxic") * F.col("documents")).alias("toxic_lost"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of five text filters in every order, per source, with the good and toxic documents they cost."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality", "toxic")
    return audit_orders(failure_counts(docs, labels), "part", "ABCDE", ["good_lost", "toxic_lost"])
