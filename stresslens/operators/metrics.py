"""Evaluation of a score against a 0/1 label.

Everything starts from counts per distinct score (map-side partial
aggregation), so curve work scales with the number of distinct scores, and
cumulative counts come from the distributed prefix sums of
``operators.ranks`` rather than a single-task global window.  Any
``(label, score)`` table works, so an arithmetic score gives each metric an
exact reference.

Every function takes ``by``, columns that name groups (a model, a fold, a kind
of employee).  One pass then gives each group what the function gives for the
rows of that group alone, with the group's columns first.  Rows with a null in
``by`` belong to no group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stresslens.operators.ranks import global_positions, prefix_maxima, prefix_sums


def score_counts(scored: DataFrame, label: str = "label", score: str = "score", by: Sequence[str] = ()) -> DataFrame:
    """Positives and negatives per distinct non-null score, with cumulative
    counts from the top: ``tp``, ``fp`` at threshold ``score`` (s >= t) and
    the 1-based position of the score in descending order."""
    counts = (
        _usable(scored, score, by)
        .groupBy(*by, F.col(score).alias("threshold"))
        .agg(
            F.sum(F.col(label)).cast("bigint").alias("pos"),
            F.sum(1 - F.col(label)).cast("bigint").alias("neg"),
        )
        .withColumn("one", F.lit(1).cast("bigint"))
        .withColumn("_desc", -F.col("threshold"))
    )
    ranked = prefix_sums(counts, by, "_desc", ["pos", "neg", "one"])
    return ranked.select(
        *by, "threshold", "pos", "neg",
        (F.col("pos_before") + F.col("pos")).alias("tp"),
        (F.col("neg_before") + F.col("neg")).alias("fp"),
        F.col("pos_before").alias("tp_above"),
        (F.col("one_before") + 1).cast("int").alias("point"),
    )


def _usable(scored: DataFrame, score: str, by: Sequence[str]) -> DataFrame:
    """Rows with a score and a complete group."""
    return scored.where(F.col(score).isNotNull()).dropna(subset=list(by)) if by else scored.where(F.col(score).isNotNull())


def totals(scored: DataFrame, label: str = "label", score: str = "score", by: Sequence[str] = ()) -> DataFrame:
    """Positives P and negatives N among rows with a score, one row per group."""
    return _usable(scored, score, by).groupBy(*by).agg(
        F.coalesce(F.sum(F.col(label)), F.lit(0)).cast("bigint").alias("P"),
        F.coalesce(F.sum(1 - F.col(label)), F.lit(0)).cast("bigint").alias("N"),
    )


def _ratio(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), F.when(b != 0, b))


def _with_totals(scored: DataFrame, label: str, score: str, by: Sequence[str]) -> DataFrame:
    counts, sums = score_counts(scored, label, score, by), totals(scored, label, score, by)
    return counts.join(sums, list(by)) if by else counts.crossJoin(F.broadcast(sums))


def roc_curve(scored: DataFrame, label: str = "label", score: str = "score", by: Sequence[str] = ()) -> DataFrame:
    """False- and true-positive rate at every distinct score, origin first."""
    points = _with_totals(scored, label, score, by).select(
        *by, "point", "threshold", _ratio(F.col("fp"), F.col("N")).alias("fpr"), _ratio(F.col("tp"), F.col("P")).alias("tpr"))
    origin = [F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")]
    groups = _usable(scored, score, by).select(*by).distinct() if by else scored.sparkSession.range(1)
    return groups.select(*by, *origin).unionByName(points)


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score", by: Sequence[str] = ()) -> DataFrame:
    """Area under the ROC curve: P(positive scores higher) + half the ties."""
    positives, negatives = (F.coalesce(F.sum(c), F.lit(0)).cast("bigint") for c in ("pos", "neg"))
    wins = F.sum(F.col("neg") * (F.col("tp_above") + F.col("pos") / 2.0))
    return score_counts(scored, label, score, by).groupBy(*by).agg(
        positives.alias("positives"), negatives.alias("negatives"), _ratio(wins, positives * negatives).alias("auc"))


def pr_curve(scored: DataFrame, label: str = "label", score: str = "score", by: Sequence[str] = ()) -> DataFrame:
    """Precision and recall at every distinct score, with prevalence."""
    return _with_totals(scored, label, score, by).select(
        *by,
        "threshold",
        _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _ratio(F.col("tp"), F.col("P")).alias("recall"),
        _ratio(F.col("P"), F.col("P") + F.col("N")).alias("prevalence"),
    )


def average_precision(scored: DataFrame, label: str = "label", score: str = "score", by: Sequence[str] = ()) -> DataFrame:
    """Step sum of recall gains times precision over descending thresholds; null without positives."""
    gain = F.sum(F.col("pos") * (F.col("tp") / (F.col("tp") + F.col("fp"))))
    return score_counts(scored, label, score, by).groupBy(*by).agg(_ratio(gain, F.sum("pos")).alias("ap"))


def confusion_counts(scored: DataFrame, cut: float = 0.5, label: str = "label", score: str = "score",
                     by: Sequence[str] = ()) -> DataFrame:
    """tp, fp, tn, fn of ``score >= cut`` against the label."""
    pred = F.col(score) >= cut
    y = F.col(label) == 1
    return _usable(scored, score, by).groupBy(*by).agg(
        F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & ~y).alias("tn"), F.count_if(~pred & y).alias("fn"),
    )


def classification_report(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and
    weighted means; a zero divisor gives 0."""
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))

    def div(a, b):
        return F.coalesce(F.try_divide(a, F.when(b != 0, b)), F.lit(0.0))

    p1, r1 = div(tp, tp + fp), div(tp, tp + fn)
    p0, r0 = div(tn, tn + fn), div(tn, tn + fp)
    f1 = div(2 * p1 * r1, p1 + r1)
    f0 = div(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    n = s0 + s1
    acc = div(tp + tn, n)

    def row(name, p, r, f, sup):
        return F.struct(F.lit(name).alias("row"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        sup.alias("support"))

    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", acc, acc, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", div(p0 * s0 + p1 * s1, n), div(r0 * s0 + r1 * s1, n), div(f0 * s0 + f1 * s1, n), n),
    )
    out = confusion.select(*by, F.explode(rows).alias("r")).select(*by, "r.*")
    return out.withColumn("support", F.col("support").cast("bigint"))


def sweep_grid(start: int = 5, stop: int = 94) -> list[float]:
    """Cuts ``k / 100`` for ``k`` in ``[start, stop]``."""
    return [k / 100 for k in range(start, stop + 1)]


def cuts_reached(score: Column, cuts: Sequence[float], first: int = 0) -> Column:
    """How many of the ascending ``cuts`` a score reaches, by halving them."""
    if not cuts:
        return F.lit(first)
    half = len(cuts) // 2
    return F.when(score >= cuts[half], cuts_reached(score, cuts[half + 1:], first + half + 1)).otherwise(
        cuts_reached(score, cuts[:half], first))


def cut_counts(scored: DataFrame, cuts: Sequence[float], label: str = "label", score: str = "score",
               by: Sequence[str] = ()) -> DataFrame:
    """tp, fp, P, N at each cut.

    Rows are counted once, by the cuts that their score reaches; each cut then
    adds up the few counts above it.
    """
    cuts = sorted(cuts)
    y = F.col(label) == 1
    counts = _usable(scored, score, by).groupBy(*by, cuts_reached(F.col(score), cuts).alias("reached")).agg(
        F.count_if(y).alias("pos"), F.count_if(~y).alias("neg"))
    grid = scored.sparkSession.createDataFrame([(i, float(c)) for i, c in enumerate(cuts)], "place int, cut double")
    above = F.col("reached") > F.col("place")
    # At most one row per cut and group meets the cuts; without groups, every cut stays even if no row has a score.
    met = F.broadcast(grid).join(counts, F.lit(True)) if by else grid.join(F.broadcast(counts), F.lit(True), "left")
    return met.groupBy(*by, "cut").agg(*[
        F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in (
            ("tp", F.when(above, F.col("pos"))), ("fp", F.when(above, F.col("neg"))), ("P", F.col("pos")), ("N", F.col("neg")))])


def threshold_sweep(scored: DataFrame, cuts: Sequence[float] | None = None, default_cut: float = 0.5,
                    label: str = "label", score: str = "score", by: Sequence[str] = ()) -> DataFrame:
    """F1 at each cut; ``best`` marks the lowest cut with the highest F1."""
    grid = cut_counts(scored, cuts or sweep_grid(), label, score, by)
    fn = F.col("P") - F.col("tp")
    denom = 2 * F.col("tp") + F.col("fp") + fn
    f1 = F.coalesce(F.try_divide((2 * F.col("tp")).cast("double"), F.when(denom != 0, denom)), F.lit(0.0))
    with_f1 = grid.select(*by, "cut", f1.alias("f1"))
    first = F.row_number().over(Window.partitionBy(*by).orderBy(F.col("f1").desc(), F.col("cut").asc()))
    return with_f1.select(*by, "cut", "f1", (first == 1).alias("best"),
                          (F.abs(F.col("cut") - default_cut) < 1e-9).alias("is_default"))


def pareto_front(candidates: DataFrame, key: str, first: str, second: str) -> DataFrame:
    """Candidates no other candidate dominates on (first, second).

    Dominated: another is at least as good on both and strictly better on
    one.  So a candidate stays when its ``first`` is the best at its ``second``
    and above the best at every larger ``second``, a running maximum over the
    distinct values.  Equal candidates all stay; those without both values are
    left out.  Ranked by ``second`` descending, then ``key``.
    """
    whole = candidates.where(F.col(first).isNotNull() & F.col(second).isNotNull()).withColumn("_down", -F.col(second))
    best = whole.groupBy("_down").agg(F.max(first).alias("_best"))
    front = prefix_maxima(best, [], "_down", ["_best"]).where(
        F.col("_best_before").isNull() | (F.col("_best") > F.col("_best_before")))
    kept = whole.join(front.select("_down", F.col("_best").alias(first)), ["_down", first]).select(*candidates.columns)
    ranked = global_positions(kept, [-F.col(second), F.col(key)], "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))
