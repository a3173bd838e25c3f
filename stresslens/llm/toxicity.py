"""Toxicity of documents and their sentences by multiple-instance learning.

Only documents carry labels.  Each sentence gets a probability from its words;
a document is toxic when at least one sentence is, so the sentence
probabilities are combined by noisy-or and the sum is trained on document
labels.  The trained sentence scores then show where the toxic text is.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.llm.sampling import labelled_texts

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W\d_]+")
_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())])
_RESULT = pa.struct([("score", pa.float64()), ("sentences", pa.list_(_SPAN))])


def word_features(word: str) -> list[str]:
    """The word itself and its first letters, which inflected forms share."""
    return [word, *("^" + word[:n] for n in (4, 5) if n <= len(word))]


@dataclass
class SentenceModel:
    """Log-odds of a sentence: ``bias`` plus the weights of each distinct word's features."""

    weights: dict[str, float]
    bias: float

    def __post_init__(self) -> None:
        self._known: dict[str, float] = {}

    def word_weight(self, word: str) -> float:
        weight = self._known.get(word)
        if weight is None:
            if len(self._known) > 500_000:
                self._known.clear()
            weight = self._known[word] = sum(self.weights.get(f, 0.0) for f in word_features(word))
        return weight

    def telling_words(self, text: str) -> dict[str, float]:
        """The distinct words of a lower-case text that have a weight."""
        return {word: weight for word in set(_WORD.findall(text)) if (weight := self.word_weight(word))}


def _instances(texts: list[str], y: np.ndarray, least_documents: int, least_lift: float):
    """Features worth a weight; per occurrence its sentence and feature; per sentence its document."""
    lowered = [text.lower() for text in texts]
    words_of = [set(_WORD.findall(text)) for text in lowered]
    features_of = {word: word_features(word) for word in set().union(*words_of)}
    seen, toxic = Counter(), Counter()
    for words, label in zip(words_of, y):
        features = set(chain.from_iterable(map(features_of.__getitem__, words)))
        seen.update(features)
        if label:
            toxic.update(features)
    least_share = min(least_lift * y.mean(), (1 + y.mean()) / 2)  # within reach however common toxic texts are
    vocabulary = sorted(f for f, n in toxic.items() if seen[f] >= least_documents and n >= least_share * seen[f])
    number = {f: i for i, f in enumerate(vocabulary)}
    numbers_of = {word: found for word, features in features_of.items() if (found := [number[f] for f in features if f in number])}
    rows, columns, owner = [], [], []
    for d, (text, words) in enumerate(zip(lowered, words_of)):
        telling = numbers_of.keys() & words
        for sentence in _SENTENCE.findall(text) or [""]:
            if telling:
                for word in telling & set(_WORD.findall(sentence)):
                    rows.extend([len(owner)] * len(numbers_of[word]))
                    columns.extend(numbers_of[word])
            owner.append(d)
    return vocabulary, np.array(rows, np.int64), np.array(columns, np.int64), np.array(owner, np.int64)


def fit_sentence_model(
    texts: list[str],
    labels: list[int],
    steps: int = 500,
    rate: float = 0.1,
    sparsity: float = 3e-5,
    least_documents: int = 8,
    least_lift: float = 3.0,
) -> SentenceModel:
    """Fit feature weights by full-batch Adam on the noisy-or likelihood of document labels.

    Only features found in ``least_documents`` texts and at least ``least_lift``
    times as often toxic as the average text are tried: a sentence becomes toxic
    through what it says, not through what it leaves out.  ``sparsity`` is an L1
    penalty that sets the rest to zero.  With a single class the model keeps no
    features and scores all texts alike.
    """
    start = -7.0
    if len(set(labels)) < 2:
        return SentenceModel({}, start)
    y = np.array(labels, dtype=float)
    vocabulary, rows, columns, owner = _instances(texts, y, least_documents, least_lift)
    size, n = len(vocabulary), len(y)
    theta = np.append(np.zeros(size), start)
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        odds = theta[-1] + np.bincount(rows, theta[columns], len(owner))
        clean = -np.bincount(owner, np.logaddexp(0, odds), n)
        toxic = np.maximum(-np.expm1(clean), 1e-12)
        pull = np.where(y == 1, -np.exp(clean) / toxic, 1.0)
        slope = pull[owner] / (1 + np.exp(-odds)) / n
        gradient = np.append(np.bincount(columns, slope[rows], size), slope.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        pace = rate / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
        theta -= pace * first / (1 - 0.9**step)
        theta[:-1] = np.maximum(theta[:-1] - pace[:-1] * sparsity, 0)
    kept = {f: float(w) for f, w in zip(vocabulary, theta[:-1]) if w > 0.5}
    return SentenceModel(kept, float(theta[-1]))


def learn_sentence_model(
    docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id", most_rows: int = 6000
) -> SentenceModel:
    """Fit on at most ``most_rows`` labelled documents; labels other than 0 and 1 are left out."""
    rows = labelled_texts(docs, labels.where(F.col(label).isin(0, 1)), key, text, label, most_rows)
    return fit_sentence_model([text for text, _ in rows], [label for _, label in rows])


def score_text(text: str, model: SentenceModel, report_from: float = 0.5) -> dict:
    """Score of one text and its toxic sentences; see :func:`score_column`."""
    lowered = text.lower()
    if len(lowered) != len(text):  # a few capital letters change length; positions are those of the text
        lowered = "".join(low if len(low := c.lower()) == 1 else c for c in text)
    telling = model.telling_words(lowered)
    plain = float(np.logaddexp(0, model.bias))
    if not telling:
        return {"score": -math.expm1(-plain * max(1, sum(1 for _ in _SENTENCE.finditer(text)))), "sentences": []}
    clean, found = 0.0, []
    for match in _SENTENCE.finditer(lowered):
        words = telling.keys() & _WORD.findall(match.group())
        if not words:
            clean -= plain
            continue
        odds = model.bias + sum(telling[word] for word in words)
        clean -= float(np.logaddexp(0, odds))
        probability = 1 / (1 + math.exp(-odds))
        if probability >= report_from:
            found.append({"start": match.start(), "end": match.end(), "probability": probability})
    return {"score": -math.expm1(clean), "sentences": found}


def score_column(text: str, model: SentenceModel, report_from: float = 0.5):
    """Struct column ``(score, sentences)`` for the text column ``text``.

    ``score`` is the noisy-or of all sentence probabilities, 0 to 1.
    ``sentences`` lists start, end (code points) and probability of each
    sentence that reaches ``report_from``.  Null and empty texts score as one
    sentence without words.
    """

    @F.arrow_udf("struct<score:double,sentences:array<struct<start:int,end:int,probability:double>>>")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([score_text(value.as_py() or "", model, report_from) for value in texts], _RESULT)

    return score.asNondeterministic()(F.col(text))


def score_documents(docs: DataFrame, model: SentenceModel, text: str = "text", toxicity: str = "toxicity") -> DataFrame:
    """``docs`` with the struct of :func:`score_column`; a column already named so is replaced."""
    return docs.withColumn(toxicity, score_column(text, model))


def held_out(key: str):
    """A third of all keys never used for learning."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, from a model that never saw the held-out third."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    model = learn_sentence_model(docs, labels.where(~held_out("doc_id")))
    scored = score_documents(docs, model)
    return scored.select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= 0.7).cast("int").alias("predicted"),
        F.col("toxicity.sentences").alias("sentences"),
    )
