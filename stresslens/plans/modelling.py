"""Training, evaluating, storing and explaining the stress classifier.

Training rows are the analytic employee table's training side (households
kept on one side of the split); class weights are balanced on those rows;
preprocessing is fitted on them only.  Each fit caches the prepared training
rows once so the iterative learners do not re-read the raw files.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stresslens.operators import models
from stresslens.operators.sampling import with_balanced_weight
from stresslens.plans import analytic
from stresslens.plans.outputs import dataset_path

THRESHOLD = 0.5
FINAL_PARAMS = {"trees": 100, "rate": 0.2, "depth": 6, "min_leaf": 1}


def feature_spec(spark: SparkSession, data_dir: str, features: Sequence[str] | None = None) -> models.FeatureSpec:
    """How each analytic feature is treated; ``features`` narrows the set."""
    orders = analytic.feature_orders(spark, data_dir)
    chosen = list(features) if features is not None else list(analytic.ALL_FEATURES)
    numeric = [f for f in chosen if f in analytic.NUMERIC_FEATURES]
    ordinal = {f: orders.get(f, []) for f in chosen if f in analytic.ORDINAL_FEATURES}
    nominal = [f for f in chosen if f in analytic.CODED_FEATURES and f not in ordinal]
    return models.FeatureSpec(
        numeric=numeric, nominal=nominal, ordinal=ordinal,
        money=[f for f in numeric if f in analytic.MONEY_FEATURES],
        capped={"housing_burden": 0.99} if "housing_burden" in numeric else {},
    )


def split_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Training rows (with balanced weights) and test rows, both cached;
    callers unpersist them when done."""
    rows = analytic.analytic_with_split(spark, data_dir)
    train = with_balanced_weight(rows.where(F.col("split") == "train")).cache()
    test = rows.where(F.col("split") == "test").withColumn(models.WEIGHT_COL, F.lit(1.0)).cache()
    return train, test


def learner_for(name: str, n_train: int, params: dict | None = None):
    p = dict(params or {})
    if name == "logistic":
        return models.logistic(n_train)
    if name == "forest":
        return models.forest(trees=p.get("trees", 200), depth=p.get("depth", 12))
    if name == "boosted":
        return models.boosted(trees=p.get("trees", 100), rate=p.get("rate", 0.2), depth=p.get("depth", 6),
                              min_leaf=p.get("min_leaf", 1), subsample=p.get("subsample", 1.0),
                              feature_fraction=p.get("feature_fraction"), min_info_gain=p.get("min_info_gain", 0.0),
                              max_bins=p.get("max_bins", 32), min_weight_fraction=p.get("min_weight_fraction", 0.0))
    if name == "boosted_alt":
        return models.boosted(trees=p.get("trees", 200), rate=p.get("rate", 0.05), depth=p.get("depth", 4),
                              min_leaf=p.get("min_leaf", 5), subsample=p.get("subsample", 0.8))
    raise ValueError(f"unknown learner {name!r}")


def train_and_test(spark: SparkSession, data_dir: str, learner: str = "boosted", params: dict | None = None,
                   features: Sequence[str] | None = None):
    """Fit on the training side, score the test side; returns
    ``(model, fitted preprocessing, scored test rows, metrics)``."""
    train, test = split_rows(spark, data_dir)
    spec = feature_spec(spark, data_dir, features)
    n_train = train.count()
    model, fitted = models.fit_pipeline(train, spec, learner_for(learner, n_train, params), n_rows=n_train)
    scored = models.score(model, test).select("person_id", "household_id", "label", "score").cache()
    values = models.evaluate(scored, n_train=n_train, cut=THRESHOLD)
    train.unpersist()
    test.unpersist()
    return model, fitted, scored, values


def _metrics_rows(spark, values: dict) -> DataFrame:
    order = ("roc_auc", "average_precision", "f1", "precision", "recall", "accuracy", "n_train", "n_test")
    return models.metrics_frame(spark, {k: values[k] for k in order})


def model_path(spark: SparkSession, data_dir: str, name: str = "risk_model") -> str:
    """Storage folder of a model trained on ``data_dir``."""
    return dataset_path(spark, data_dir, "models", name)


def train_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the class-balanced boosted-tree stress model, evaluate it on the
    test side, and store the pipeline, metadata and test scores."""
    model, fitted, scored, values = train_and_test(spark, data_dir, "boosted", FINAL_PARAMS)
    path = model_path(spark, data_dir)
    meta = {
        "learner": "boosted",
        "params": FINAL_PARAMS,
        "class_weight": "balanced",
        "threshold": THRESHOLD,
        "features_numeric": fitted.spec.numeric,
        "features_categorical": [*fitted.spec.nominal, *fitted.spec.ordinal],
        "inputs": fitted.spec.inputs,
        "encoded_features": fitted.feature_names,
        "encoded_sources": fitted.feature_sources,
        "metrics": values,
    }
    models.save_model(model, fitted, meta, path)
    scored.write.mode("overwrite").parquet(f"{path}/test_scores")
    return _metrics_rows(spark, values)


def has_risk_model(spark: SparkSession, data_dir: str) -> bool:
    """Whether a model is stored for ``data_dir``.  Only a missing folder means no; other faults are raised."""
    try:
        spark.read.json(f"{model_path(spark, data_dir)}/meta")
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def ensure_risk_model(spark: SparkSession, data_dir: str) -> str:
    """Folder of the stored risk model for ``data_dir``, training it once
    when none is stored yet."""
    if not has_risk_model(spark, data_dir):
        train_risk_model(spark, data_dir)
    return model_path(spark, data_dir)


def stored_risk_model(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, dict]:
    """The stored risk model and its metadata; scoring never trains one."""
    if not has_risk_model(spark, data_dir):
        raise FileNotFoundError(f"no risk model is stored for {data_dir}: run train_risk_model first")
    return models.load_model(spark, model_path(spark, data_dir))


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced L2 logistic regression baseline (C = 1, 1000 iterations)."""
    return _metrics_rows(spark, train_and_test(spark, data_dir, "logistic")[3])


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced random forest of 200 deep trees."""
    return _metrics_rows(spark, train_and_test(spark, data_dir, "forest", {"trees": 200, "depth": 12})[3])


def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced boosted trees: 100 trees at rate 0.2."""
    return _metrics_rows(spark, train_and_test(spark, data_dir, "boosted", FINAL_PARAMS)[3])


def save_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test side with the model in memory and with the model
    reloaded from storage; count identical scores."""
    model, fitted, scored, values = train_and_test(spark, data_dir, "boosted", FINAL_PARAMS)
    path = model_path(spark, data_dir, "reload_check")
    meta = {"threshold": THRESHOLD, "inputs": fitted.spec.inputs, "params": FINAL_PARAMS, "metrics": values}
    models.save_model(model, fitted, meta, path)
    reloaded, stored_meta = models.load_model(spark, path)
    train, test = split_rows(spark, data_dir)
    train.unpersist()
    again = models.score(reloaded, test).select("person_id", F.col("score").alias("again"))
    both = scored.join(again, "person_id", "inner")
    counts = both.agg(F.count(F.lit(1)).alias("scored"), F.count_if(F.col("score") == F.col("again")).alias("equal"))
    return counts.select(
        "scored", "equal", F.lit(float(stored_meta["threshold"])).alias("threshold"),
        F.lit(len(stored_meta["inputs"])).alias("features"))


def tree_importance_frame(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """Gain (impurity gain times rows reaching the split) and split count per
    encoded feature of a stored tree ensemble, ranked."""
    nodes = models.tree_nodes(f"{path}/model", spark)
    per = nodes.groupBy("feature_index").agg(F.sum(F.col("gain") * F.col("rows")).alias("gain"),
                                             F.count(F.lit(1)).alias("splits"))
    catalogue = spark.createDataFrame(list(enumerate(names)), "feature_index int, feature string")
    out = catalogue.join(per, "feature_index", "left").select(
        "feature", F.coalesce(F.col("gain"), F.lit(0.0)).alias("gain"),
        F.coalesce(F.col("splits"), F.lit(0)).cast("bigint").alias("splits"))
    order = [F.col("gain").desc(), F.col("feature").asc()]
    return out.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def _stored_meta(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.json(f"{path}/meta").collect()[0]["meta"])


def tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain and splits per encoded feature of the stored risk model."""
    path = ensure_risk_model(spark, data_dir)
    meta = _stored_meta(spark, path)
    return tree_importance_frame(spark, path, meta["encoded_features"])


def importance_summary_frame(spark: SparkSession, importance: DataFrame, sources: Sequence[str],
                             names: Sequence[str]) -> DataFrame:
    """Gain share per source column, running share, unused encodings, top 10."""
    src = spark.createDataFrame(list(zip(names, sources)), "feature string, column string")
    j = importance.join(src, "feature")
    per = j.groupBy("column").agg(F.sum("gain").alias("gain"), F.count_if(F.col("splits") == 0).alias("unused"))
    total = F.sum("gain").over(Window.partitionBy())
    shares = per.withColumn("gain_share", F.when(total > 0, F.col("gain") / total).otherwise(F.lit(0.0)))
    order = [F.col("gain_share").desc(), F.col("column").asc()]
    ranked = shares.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    running = F.sum("gain_share").over(Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0))
    return ranked.select("column", "gain_share", running.alias("cumulative"), F.col("unused").cast("bigint"),
                         "rank", (F.col("rank") <= 10).alias("top10"))


def importance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of total gain per source column of the stored risk model."""
    path = ensure_risk_model(spark, data_dir)
    meta = _stored_meta(spark, path)
    imp = tree_importance_frame(spark, path, meta["encoded_features"])
    return importance_summary_frame(spark, imp, meta["encoded_sources"], meta["encoded_features"])


def refit_on_top(spark: SparkSession, data_dir: str, top: int = 30) -> DataFrame:
    """Retrain on the source columns holding most gain; compare with the full model."""
    path = ensure_risk_model(spark, data_dir)
    meta = _stored_meta(spark, path)
    imp = tree_importance_frame(spark, path, meta["encoded_features"])
    summary = importance_summary_frame(spark, imp, meta["encoded_sources"], meta["encoded_features"])
    columns = [r["column"] for r in summary.where(F.col("rank") <= top).orderBy("rank").collect()]
    full = meta["metrics"]
    top_values = train_and_test(spark, data_dir, "boosted", FINAL_PARAMS, features=columns)[3]
    rows = []
    for name, values in (("full", full), ("top", top_values)):
        for metric in ("roc_auc", "average_precision", "f1"):
            rows.append((name, metric, None if values[metric] is None else float(values[metric])))
    return spark.createDataFrame(rows, "model string, metric string, value double")


def fit_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the full preprocessing on training rows and return the encoded
    training matrix with named features (one row per employee and feature)."""
    train, _ = split_rows(spark, data_dir)
    spec = feature_spec(spark, data_dir)
    fitted = models.fit_preprocessing(train, spec)
    exprs = models.feature_sql(fitted)
    encoded = train.select("person_id", *[F.expr(e).alias(n) for n, e in exprs])
    pairs = F.array(*[F.struct(F.lit(name).alias("feature"), F.lit(src).alias("source"), F.col(col).alias("value"))
                      for (col, _), name, src in zip(exprs, fitted.feature_names, fitted.feature_sources)])
    return encoded.select("person_id", F.explode(pairs).alias("x")).select("person_id", "x.*")
