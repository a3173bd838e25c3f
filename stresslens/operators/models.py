"""Model building on Spark MLlib: fitted preprocessing, classifiers,
evaluation, persistence and tree importances.

The preprocessing is learned from training rows only (one bounded aggregate
per step) and frozen into a ``SQLTransformer`` statement, so the fitted
pipeline is an ordinary ``PipelineModel``: it saves and loads with Spark ML
persistence, scores batches and streams alike, and never refits on the rows
it scores.

Numeric inputs: optional cap, median imputation, ``ln(1 + max(x, 0))`` for
money, standardisation by mean and population deviation.  Nominal inputs:
mode imputation and one indicator per sorted level (a two-level input keeps
only the second).  Ordinal inputs: mode imputation and the zero-based place
in the declared order (unseen gives -1).
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.operators import metrics, preprocess
from stresslens.operators.derive import risk_band
from stresslens.operators.ranks import exact_quantiles

FEATURES_COL = "features"
WEIGHT_COL = "weight"


@dataclass
class FeatureSpec:
    """Which columns feed the model and how each kind is treated."""

    numeric: list[str]
    nominal: list[str]
    ordinal: dict[str, list[str]]
    money: list[str] = field(default_factory=list)
    capped: dict[str, float] = field(default_factory=dict)  # column -> quantile of its cap

    @property
    def inputs(self) -> list[str]:
        return [*self.numeric, *self.nominal, *self.ordinal]


@dataclass
class FittedPreprocessing:
    """Constants learned from training rows."""

    spec: FeatureSpec
    caps: dict[str, float | None]
    medians: dict[str, float | None]
    moments: dict[str, tuple[float | None, float | None]]
    modes: dict[str, str | None]
    levels: dict[str, list[str]]
    feature_names: list[str]
    feature_sources: list[str]

    def to_json(self) -> str:
        d = asdict(self)
        d["moments"] = {k: list(v) for k, v in self.moments.items()}
        return json.dumps(d, sort_keys=True)


def _q(v: str) -> str:
    return "'" + str(v).replace("'", "''") + "'"


def _num(v) -> str:
    return "CAST(NULL AS DOUBLE)" if v is None else repr(float(v))


def _numeric_sql(c: str, fitted: FittedPreprocessing, stage: str = "all") -> str:
    x = f"CAST(`{c}` AS DOUBLE)"
    cap = fitted.caps.get(c)
    if cap is not None:
        x = f"(CASE WHEN {x} > {_num(cap)} THEN {_num(cap)} ELSE {x} END)"
    if stage == "capped":
        return x
    med = fitted.medians.get(c)
    if med is not None:
        x = f"coalesce({x}, {_num(med)})"
    if c in fitted.spec.money:
        x = f"ln(1 + (CASE WHEN {x} < 0 THEN 0.0 ELSE {x} END))"
    if stage == "unscaled":
        return x
    mean, sd = fitted.moments.get(c, (None, None))
    m = 0.0 if mean is None else float(mean)
    s = 1.0 if not sd else float(sd)
    return f"(({x}) - {_num(m)}) / {_num(s)}"


def _filled_sql(c: str, fitted: FittedPreprocessing) -> str:
    mode = fitted.modes.get(c)
    x = f"CAST(`{c}` AS STRING)"
    return f"coalesce({x}, {_q(mode)})" if mode is not None else x


def feature_sql(fitted: FittedPreprocessing) -> list[tuple[str, str]]:
    """``(output column, SQL expression)`` for every encoded feature."""
    out = []
    i = 0
    for c in fitted.spec.numeric:
        out.append((f"f_{i}", _numeric_sql(c, fitted)))
        i += 1
    for c in fitted.spec.nominal:
        filled = _filled_sql(c, fitted)
        for level in preprocess.emitted_levels(fitted.levels.get(c, [])):
            out.append((f"f_{i}", f"(CASE WHEN {filled} = {_q(level)} THEN 1.0 ELSE 0.0 END)"))
            i += 1
    for c, order in fitted.spec.ordinal.items():
        filled = _filled_sql(c, fitted)
        whens = " ".join(f"WHEN {_q(v)} THEN {float(k)}" for k, v in enumerate(order))
        out.append((f"f_{i}", f"(CASE {filled} {whens} ELSE -1.0 END)" if order else "-1.0"))
        i += 1
    return out


def fit_preprocessing(train: DataFrame, spec: FeatureSpec) -> FittedPreprocessing:
    """Learn every preprocessing constant from ``train`` (bounded aggregates)."""
    caps = {}
    if spec.capped:
        for c, q in spec.capped.items():
            found = exact_quantiles(train.select(F.col(c).cast("double").alias(c)), [], c, [q]).collect()
            caps[c] = found[0]["value"] if found else None
    partial = FittedPreprocessing(spec, caps, {}, {}, {}, {}, [], [])
    capped = train.select(*[F.expr(_numeric_sql(c, partial, "capped")).alias(c) for c in spec.numeric]) \
        if spec.numeric else train
    medians = preprocess.fit_medians(capped, spec.numeric)
    partial.medians = medians
    unscaled = train.select(*[F.expr(_numeric_sql(c, partial, "unscaled")).alias(c) for c in spec.numeric]) \
        if spec.numeric else train
    moments = preprocess.fit_moments(unscaled, spec.numeric)
    categorical = [*spec.nominal, *spec.ordinal]
    modes = preprocess.fit_modes(train, categorical)
    partial.moments, partial.modes = moments, modes
    filled = train.select(*[F.expr(_filled_sql(c, partial)).alias(c) for c in spec.nominal]) if spec.nominal else train
    levels = preprocess.fit_levels(filled, spec.nominal)
    partial.levels = levels
    names, sources = [], []
    for c in spec.numeric:
        names.append(c)
        sources.append(c)
    for c in spec.nominal:
        for level in preprocess.emitted_levels(levels.get(c, [])):
            names.append(f"{c}={level}")
            sources.append(c)
    for c in spec.ordinal:
        names.append(c)
        sources.append(c)
    partial.feature_names, partial.feature_sources = names, sources
    return partial


def preprocessing_stages(fitted: FittedPreprocessing) -> list:
    """A frozen ``SQLTransformer`` and the ``VectorAssembler`` of the features."""
    exprs = feature_sql(fitted)
    select = ", ".join(f"{e} AS {name}" for name, e in exprs)
    statement = f"SELECT *, {select} FROM __THIS__" if exprs else "SELECT * FROM __THIS__"
    sql = SQLTransformer(statement=statement)
    assembler = VectorAssembler(inputCols=[n for n, _ in exprs], outputCol=FEATURES_COL, handleInvalid="keep")
    return [sql, assembler]


# ----------------------------------------------------------------- learners

def logistic(n_train: int, c: float = 1.0, max_iter: int = 1000) -> LogisticRegression:
    """L2 logistic regression with strength ``c`` on the weighted loss sum."""
    return LogisticRegression(featuresCol=FEATURES_COL, labelCol="label", weightCol=WEIGHT_COL, maxIter=max_iter,
                              regParam=1.0 / (c * max(n_train, 1)), elasticNetParam=0.0, standardization=False)


def forest(trees: int = 200, depth: int = 12, seed: int = 42) -> RandomForestClassifier:
    return RandomForestClassifier(featuresCol=FEATURES_COL, labelCol="label", weightCol=WEIGHT_COL, numTrees=trees,
                                  maxDepth=depth, featureSubsetStrategy="sqrt", seed=seed)


def boosted(trees: int = 100, rate: float = 0.2, depth: int = 6, min_leaf: int = 1, subsample: float = 1.0,
            seed: int = 42, feature_fraction: float | None = None, min_info_gain: float = 0.0, max_bins: int = 32,
            min_weight_fraction: float = 0.0) -> GBTClassifier:
    """Boosted trees; depth 6 stands in for 63-leaf trees (2^6 leaves)."""
    subset = "all" if not feature_fraction or feature_fraction >= 1.0 else repr(float(feature_fraction))
    return GBTClassifier(featuresCol=FEATURES_COL, labelCol="label", weightCol=WEIGHT_COL, maxIter=trees,
                         stepSize=rate, maxDepth=depth, minInstancesPerNode=min_leaf, subsamplingRate=subsample,
                         featureSubsetStrategy=subset, minInfoGain=min_info_gain, maxBins=max_bins,
                         minWeightFractionPerNode=min_weight_fraction, seed=seed)


def first_trees(spark: SparkSession, model: GBTClassificationModel, trees: int) -> GBTClassificationModel:
    """The ensemble as it was after ``trees`` rounds, which equals a fit of that many trees."""
    ml, whole, cut = spark._jvm.org.apache.spark.ml, model._java_obj, []
    for values, kind in ((whole.trees(), ml.regression.DecisionTreeRegressionModel), (whole.treeWeights(), spark._jvm.double)):
        cut.append(spark.sparkContext._gateway.new_array(kind, trees))
        for i in range(trees):
            cut[-1][i] = values[i]
    return GBTClassificationModel(ml.classification.GBTClassificationModel(model.uid, *cut))


#: With more, a million rows leave cores idle; with fewer, starting a task costs more than its rows.
ROWS_PER_PARTITION = 25_000


def training_partitions(n_rows: int) -> int:
    """Partitions for an iterative learner: of bounded size on large inputs,
    few on small ones (each iteration pays a task per partition)."""
    return max(1, -(-n_rows // ROWS_PER_PARTITION))


def fit_pipeline(train: DataFrame, spec: FeatureSpec, learner,
                 n_rows: int | None = None) -> tuple[PipelineModel, FittedPreprocessing]:
    """Fit preprocessing and learner on ``train`` (which has ``weight``).

    Only the assembled feature vector, label and weight are cached for the
    learner's iterations, repartitioned to the size of the input.
    """
    fitted = fit_preprocessing(train, spec)
    stages = preprocessing_stages(fitted)
    n = n_rows if n_rows is not None else train.count()
    prepared = PipelineModel(stages=stages).transform(train).select(FEATURES_COL, "label", WEIGHT_COL)
    prepared = prepared.repartition(training_partitions(n)).cache()
    try:
        model = learner.fit(prepared)
    finally:
        prepared.unpersist()
    return PipelineModel(stages=[*stages, model]), fitted


def score(model: PipelineModel, rows: DataFrame, out: str = "score") -> DataFrame:
    """Positive-class probability of each row."""
    scored = model.transform(rows)
    return scored.withColumn(out, vector_to_array(F.col("probability"))[1])


def evaluate(scored: DataFrame, n_train: int | None = None, cut: float = 0.5) -> dict[str, float]:
    """Test metrics from a ``(label, score)`` table (bounded results)."""
    auc = metrics.roc_auc(scored).collect()[0]["auc"]
    ap = metrics.average_precision(scored).collect()[0]["ap"]
    cm = metrics.confusion_counts(scored, cut).collect()[0]
    tp, fp, tn, fn = cm["tp"], cm["fp"], cm["tn"], cm["fn"]
    prec = tp / (tp + fp) if tp + fp else 0.0
    rec = tp / (tp + fn) if tp + fn else 0.0
    f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
    n = tp + fp + tn + fn
    out = {"roc_auc": auc, "average_precision": ap, "f1": f1, "precision": prec, "recall": rec,
           "accuracy": (tp + tn) / n if n else 0.0, "n_test": float(n)}
    if n_train is not None:
        out["n_train"] = float(n_train)
    return out


def metrics_frame(spark: SparkSession, values: Mapping[str, float | None]) -> DataFrame:
    return spark.createDataFrame([(k, None if v is None else float(v)) for k, v in values.items()],
                                 "metric string, value double")


# -------------------------------------------------------------- persistence

def save_model(model: PipelineModel, fitted: FittedPreprocessing, meta: Mapping, path: str) -> None:
    """Fitted pipeline under ``path/model``, metadata as JSON under ``path/meta``."""
    model.write().overwrite().save(f"{path}/model")
    spark = SparkSession.getActiveSession()
    record = dict(meta)
    record["preprocessing"] = fitted.to_json()
    spark.createDataFrame([(json.dumps(record, sort_keys=True),)], "meta string").coalesce(1) \
        .write.mode("overwrite").json(f"{path}/meta")


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, dict]:
    """Reload a saved pipeline and its metadata; fails when absent."""
    model = PipelineModel.load(f"{path}/model")
    meta = json.loads(spark.read.json(f"{path}/meta").collect()[0]["meta"])
    return model, meta


def tree_nodes(model_path: str, spark: SparkSession) -> DataFrame:
    """Internal nodes of a saved tree ensemble (the last pipeline stage).

    Reads the node table Spark ML writes (only the learner stage stores a
    ``data`` folder), so importances are computed by Spark from the stored
    trees rather than by walking objects on the driver.
    """
    data = spark.read.parquet(f"{model_path}/stages/*/data")
    node = F.col("nodeData")
    return data.where(node["leftChild"] >= 0).select(
        F.col("treeID"), node["split"]["featureIndex"].alias("feature_index"),
        node["gain"].alias("gain"), node["rawCount"].alias("rows"))
