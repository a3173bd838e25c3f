"""Risk bands and score evaluation on the housing-burden stand-in score.

The stand-in score of a household is ``min(1, 12 housing cost / income)``:
an arithmetic score with ties, known before any model is trained, so every
metric here has an exact reference.  The same operators evaluate model
scores in the modelling jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.functions.codes import plain_decimal
from stresslens.operators import metrics
from stresslens.operators.derive import burden_ratio, risk_band, score_shown
from stresslens.plans.cohort import LABEL_COLUMNS, with_stress_label
from stresslens.plans.outputs import dataset_path, write_and_reload
from stresslens.plans.sqltext import HOUSEHOLD_LABEL_CTE, dec, with_ctes
from stresslens.sources.tables import read_table


def stand_in_score(cost: str = "HH070", income: str = "HY020"):
    """``min(1, 12 cost / income)``; null when income is null or not positive."""
    ratio = burden_ratio(plain_decimal(cost), plain_decimal(income))
    return F.when(ratio > 1, F.lit(1.0)).otherwise(ratio)


def scored_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct households with label and stand-in score (null scores kept)."""
    hd = read_table(spark, data_dir, "household_detail", ["HB030", "HH070", "HY020", *LABEL_COLUMNS])
    hd = with_stress_label(hd.dropDuplicates(["HB030"]))
    return hd.select(F.col("HB030").alias("household_id"), "label", stand_in_score().alias("score"))


def risk_band_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low / medium / high band of each household's stand-in score."""
    s = scored_households(spark, data_dir)
    return s.select("household_id", score_shown(F.col("score")).alias("score_shown"),
                    risk_band(F.col("score")).alias("band"))


_SCORED_SQL = with_ctes(HOUSEHOLD_LABEL_CTE) + f"""
, hs AS (SELECT DISTINCT HB030 AS household_id,
    CASE WHEN {dec('HY020')} > 0 THEN
      CASE WHEN 12 * {dec('HH070')} / {dec('HY020')} > 1 THEN 1.0 ELSE 12 * {dec('HH070')} / {dec('HY020')} END END AS score
    FROM household_detail),
sc AS (SELECT hs.household_id, CASE WHEN l.conditions_met >= 2 THEN 1 ELSE 0 END AS label, hs.score
       FROM hs JOIN hlabel l USING (household_id)),
s AS (SELECT * FROM sc WHERE score IS NOT NULL),
tot AS (SELECT count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N FROM s),
cnt AS (SELECT score AS threshold, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
        FROM s GROUP BY score),
cum AS (SELECT threshold, pos, neg,
          sum(pos) OVER (ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
          sum(neg) OVER (ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
          row_number() OVER (ORDER BY threshold DESC) AS point FROM cnt)
"""

RISK_BAND_SQL = with_ctes(HOUSEHOLD_LABEL_CTE) + f"""
, hs AS (SELECT DISTINCT HB030 AS household_id,
    CASE WHEN {dec('HY020')} > 0 THEN
      CASE WHEN 12 * {dec('HH070')} / {dec('HY020')} > 1 THEN 1.0 ELSE 12 * {dec('HH070')} / {dec('HY020')} END END AS score
    FROM household_detail)
SELECT household_id, round_even(score, 4) AS score_shown,
  CASE WHEN score IS NULL THEN NULL WHEN score >= 0.70 THEN 'high' WHEN score >= 0.40 THEN 'medium' ELSE 'low' END AS band
FROM hs"""


def _scored(spark, data_dir):
    return scored_households(spark, data_dir).where(F.col("score").isNotNull())


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the stand-in score against the stress label."""
    return metrics.roc_curve(_scored(spark, data_dir))


ROC_CURVE_SQL = _SCORED_SQL + """
SELECT 0 AS point, NULL::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL
SELECT CAST(point AS INT), threshold, fp / nullif(N, 0)::DOUBLE, tp / nullif(P, 0)::DOUBLE FROM cum, tot"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of the stand-in score."""
    return metrics.roc_auc(_scored(spark, data_dir))


ROC_AUC_SQL = _SCORED_SQL + """
SELECT P AS positives, N AS negatives,
  CASE WHEN P > 0 AND N > 0 THEN (SELECT sum(neg * (tp - pos + pos / 2.0)) FROM cum) / (P * N) END AS auc FROM tot"""


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the stand-in score at every threshold."""
    return metrics.pr_curve(_scored(spark, data_dir))


PR_CURVE_SQL = _SCORED_SQL + """
SELECT threshold, tp / nullif(tp + fp, 0)::DOUBLE AS precision, tp / nullif(P, 0)::DOUBLE AS recall,
  P / nullif(P + N, 0)::DOUBLE AS prevalence FROM cum, tot"""


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision of the stand-in score."""
    return metrics.average_precision(_scored(spark, data_dir))


AVERAGE_PRECISION_SQL = _SCORED_SQL + """
SELECT CASE WHEN P > 0 THEN coalesce((SELECT sum(pos / P * tp / (tp + fp)) FROM cum), 0) END AS ap FROM tot"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts of the stand-in score cut at 0.5."""
    return metrics.confusion_counts(_scored(spark, data_dir), 0.5)


_CONFUSION_SQL = _SCORED_SQL + """
, cm AS (SELECT count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp,
  count(*) FILTER (WHERE score >= 0.5 AND label = 0) AS fp,
  count(*) FILTER (WHERE score < 0.5 AND label = 0) AS tn,
  count(*) FILTER (WHERE score < 0.5 AND label = 1) AS fn FROM s)
"""
CONFUSION_MATRIX_SQL = _CONFUSION_SQL + "SELECT tp, fp, tn, fn FROM cm"


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall and F1 at cut 0.5."""
    return metrics.classification_report(confusion_matrix(spark, data_dir))


CLASSIFICATION_REPORT_SQL = _CONFUSION_SQL + """
, q AS (SELECT tp::DOUBLE tp, fp::DOUBLE fp, tn::DOUBLE tn, fn::DOUBLE fn FROM cm),
m AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
        coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
        tp + fn AS s1, tn + fp AS s0 FROM q),
f AS (SELECT *, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0,
        s0 + s1 AS n, coalesce((tp + tn) / nullif(s0 + s1, 0), 0) AS acc FROM m)
SELECT '0' AS row, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(n, 0), 0), coalesce((r0 * s0 + r1 * s1) / nullif(n, 0), 0),
  coalesce((f0 * s0 + f1 * s1) / nullif(n, 0), 0), CAST(n AS BIGINT) FROM f"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 of the stand-in score at cuts 0.05 ... 0.94."""
    return metrics.threshold_sweep(_scored(spark, data_dir))


_SWEEP_SQL = _SCORED_SQL + """
, cuts AS (SELECT k / 100.0 AS cut FROM range(5, 95) t(k)),
cc AS (SELECT cut, count(*) FILTER (WHERE s.score >= cut AND s.label = 1) AS tp,
         count(*) FILTER (WHERE s.score >= cut AND s.label = 0) AS fp FROM cuts LEFT JOIN s ON true GROUP BY cut),
sw AS (SELECT cut::DOUBLE AS cut, tp, fp, P, N, coalesce(2.0 * tp / nullif(2 * tp + fp + (P - tp), 0), 0) AS f1,
         coalesce(tp / nullif(tp + fp, 0)::DOUBLE, 0) AS precision, tp / nullif(P, 0)::DOUBLE AS recall FROM cc, tot)
"""
THRESHOLD_SWEEP_SQL = _SWEEP_SQL + """
SELECT cut, f1, row_number() OVER (ORDER BY f1 DESC, cut ASC) = 1 AS best, abs(cut - 0.5) < 1e-9 AS is_default FROM sw"""


def pareto_front(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall trade-off: cuts no other cut dominates."""
    grid = metrics.cut_counts(_scored(spark, data_dir), metrics.sweep_grid())
    cand = grid.select(
        "cut",
        F.coalesce(F.try_divide(F.col("tp").cast("double"), F.when((F.col("tp") + F.col("fp")) != 0, F.col("tp") + F.col("fp"))),
                   F.lit(0.0)).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.when(F.col("P") != 0, F.col("P"))).alias("recall"),
    )
    cand = write_and_reload(cand, dataset_path(spark, data_dir, "pareto_candidates"))
    return metrics.pareto_front(cand, "cut", "precision", "recall").select("cut", "precision", "recall", "rank")


PARETO_FRONT_SQL = _SWEEP_SQL + """
, kept AS (SELECT a.cut, a.precision, a.recall FROM sw a WHERE NOT EXISTS (
  SELECT 1 FROM sw b WHERE b.precision >= a.precision AND b.recall >= a.recall
    AND (b.precision > a.precision OR b.recall > a.recall)))
SELECT cut, precision, recall, CAST(row_number() OVER (ORDER BY recall DESC, cut ASC) AS INT) AS rank FROM kept"""
