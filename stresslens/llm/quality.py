"""Graded text quality by ordinal cumulative-link regression.

One set of weights scores a text from hashed features; ordered thresholds cut
that score into grades.  The chance of reaching a grade then selects documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.llm.sampling import labelled_texts
from stresslens.llm.words import word_hashes

_SHAPES = 1 << 16
_WORDS = 1 << 17
_WIDTH = _SHAPES + _WORDS + 2

#: 16 kinds of byte: letters, capitals, digits, white space, line ends, stops, other signs by value.
_KIND = np.array([6 + i % 10 for i in range(256)], dtype=np.uint16)
_KIND[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = 0
_KIND[[*range(ord("A"), ord("Z") + 1)]] = 1
_KIND[[*range(ord("0"), ord("9") + 1)]] = 2
_KIND[[0x20, 0x09]] = 3
_KIND[[0x0A, 0x0B, 0x0C, 0x0D]] = 4
_KIND[[ord(c) for c in ".,;:?!'"]] = 5
_STEP = 1 << 20


def feature_groups(text: bytes):
    """Yield arrays of feature numbers: runs of four byte kinds, then hashed words
    and whether each repeats the word before it.  Long texts come in steps."""
    data = np.frombuffer(text, dtype=np.uint8)
    for at in range(0, max(len(data) - 3, 0), _STEP):
        kind = _KIND[data[at : at + _STEP + 3]]
        yield 0, (kind[:-3] << 12 | kind[1:-2] << 8 | kind[2:-1] << 4 | kind[3:]).astype(np.int64)
    words, _, _ = word_hashes(text)
    if len(words):
        yield 1, _SHAPES + (words % np.uint64(_WORDS)).astype(np.int64)
        yield 2, _SHAPES + _WORDS + (words[1:] == words[:-1]).astype(np.int64)


@dataclass(frozen=True)
class GradeModel:
    """Shared feature weights and the ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def score(self, text: bytes) -> float:
        total, count = np.zeros(3), np.zeros(3)
        for group, features in feature_groups(text):
            total[group] += self.weights[features].sum()
            count[group] += len(features)
        return float((total / np.maximum(count, 1)).sum())

    def reach(self, score: float) -> np.ndarray:
        """Probability of grade 1 or more, 2 or more, and so on."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -500, 500)))


def fit_grade_model(texts: list[bytes], grades: list[int], steps: int = 250, rate: float = 0.5, ridge: float = 1e-6) -> GradeModel:
    """Maximise the ordinal likelihood by full-batch Adam.

    Grades are ranked by value; with one grade only, every text reaches it.
    """
    levels, y = np.unique(grades, return_inverse=True)
    if len(levels) < 2:
        return GradeModel(np.zeros(_WIDTH), np.full(max(1, int(levels.max(initial=1))), -20.0))
    rows, columns, values = [], [], []
    for row, text in enumerate(texts):
        groups: dict[int, list[np.ndarray]] = {}
        for group, features in feature_groups(text):
            groups.setdefault(group, []).append(features)
        for parts in groups.values():
            found, n = np.unique(np.concatenate(parts), return_counts=True)
            rows.append(np.full(len(found), row))
            columns.append(found)
            values.append(n / max(n.sum(), 1))
    rows, columns, values = np.concatenate(rows), np.concatenate(columns), np.concatenate(values)
    used, columns = np.unique(columns, return_inverse=True)
    n, size = len(y), len(used)
    share = np.array([(y >= k).mean() for k in range(1, len(levels))])
    cuts = -np.log(share / (1 - share))
    theta = np.concatenate([np.zeros(size), cuts[:1], np.log(np.maximum(np.diff(cuts), 1e-3))])
    first, second = np.zeros(len(theta)), np.zeros(len(theta))
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -500, 500)))
    for step in range(1, steps + 1):
        score = np.bincount(rows, values * theta[columns], n)
        gaps = np.exp(theta[size + 1 :])
        bounds = np.concatenate([[-np.inf], theta[size] + np.append(0, np.cumsum(gaps)), [np.inf]])
        upper, lower = sigmoid(bounds[y + 1] - score), sigmoid(bounds[y] - score)
        chance = np.maximum(upper - lower, 1e-12)
        up, down = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        cut = (np.bincount(y, down, len(levels))[1:] - np.bincount(y, up, len(levels))[:-1]) / n
        gradient = np.concatenate(
            [np.bincount(columns, values * ((up - down) / n)[rows], size) + ridge * theta[:size], [cut.sum()], np.cumsum(cut[::-1])[::-1][1:] * gaps]
        )
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        theta -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-7)
    weights = np.zeros(_WIDTH)
    weights[used] = theta[:size]
    return GradeModel(weights, theta[size] + np.append(0, np.cumsum(np.exp(theta[size + 1 :]))))


def learn_grade_model(docs: DataFrame, ratings: DataFrame, text: str = "text", grade: str = "grade", key: str = "doc_id", most_rows: int = 6000) -> GradeModel:
    """Fit on at most ``most_rows`` rated documents."""
    rows = labelled_texts(docs, ratings, key, text, grade, most_rows)
    return fit_grade_model([text.encode() for text, _ in rows], [grade for _, grade in rows])


def grade_column(text: str, model: GradeModel, spark: SparkSession):
    """Struct column ``(expected_grade, reach)`` for the text column ``text``.

    ``reach`` holds the probability of each grade above the lowest or better;
    ``expected_grade`` is their sum.  Null texts and texts without a word have
    the lowest grade for certain.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<expected_grade:double,reach:array<double>>")
    def grade(texts: pa.Array) -> pa.Array:
        model, out = shared.value, []
        for value in texts:
            data = (value.as_py() or "").encode()
            reach = model.reach(model.score(data)) if data.strip() else np.zeros(len(model.thresholds))
            out.append({"expected_grade": float(reach.sum()), "reach": reach.tolist()})
        return pa.array(out, pa.struct([("expected_grade", pa.float64()), ("reach", pa.list_(pa.float64()))]))

    return grade.asNondeterministic()(F.col(text))


def grade_documents(docs: DataFrame, model: GradeModel, text: str = "text", quality: str = "quality_grade") -> DataFrame:
    """``docs`` with the struct of :func:`grade_column`; a column already named so is replaced."""
    return docs.withColumn(quality, grade_column(text, model, docs.sparkSession))


def graded_labels(labels: DataFrame) -> DataFrame:
    """Ratings as three grades: 0 junk, 1 prose with abuse, 2 clean prose.

    Where toxicity wasn't rated, good prose counts as clean.
    """
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2)
    return labels.where(F.col("quality").isin(0, 1)).select("doc_id", grade.alias("grade"))


def corpus_grade_model(spark: SparkSession, data_dir: str) -> GradeModel:
    """The grade model of the labelled documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return learn_grade_model(docs, graded_labels(spark.read.parquet(f"{data_dir}/labels.parquet")))


#: A document stays when it is at least this likely to be prose rather than junk.
KEEP_FROM = 0.5


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, its chance of being prose, and whether it is kept."""
    model = corpus_grade_model(spark, data_dir)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    chance = F.col("quality_grade.reach")[0]
    return grade_documents(docs, model).select(
        "doc_id",
        F.col("quality_grade.expected_grade").alias("expected_grade"),
        chance.alias("prose_probability"),
        (chance >= KEEP_FROM).alias("kept"),
    )
