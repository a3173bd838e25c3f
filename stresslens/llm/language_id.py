"""Language of texts, by character models with interpolated Kneser-Ney smoothing.

Every language gets a model of how likely each letter is after the three before
it.  A text belongs to the language whose model needs the fewest bits per letter.
Four characters make one 64-bit code; codes lie in sorted arrays beside their
log-probabilities in all languages, so one search serves every language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.llm.storage import release, stored

ORDER = 4
UNKNOWN = "und"
_BITS, _BREAK = 16, 32
_WINDOW = 1 << 20
_SILENCE = sum(_BREAK << _BITS * i for i in range(ORDER))
_RESULT = pa.struct([("nearest", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())])


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """16-bit code of every character: lower-case letters keep theirs, all else is a break."""
    codes = np.full(0x110000, _BREAK, dtype=np.uint64)
    for i in range(0x110000):
        if (c := chr(i)).isalpha():
            code = ord(c.lower()[0]) & 0xFFFF
            codes[i] = 1 if code in (0, _BREAK) else code
    return codes


def letter_grams(text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted codes of all runs of four characters and how often each occurs.

    A stretch without letters is one break.  The last character of a run is the
    one to predict.  Long texts come in windows; a text without letters gives
    nothing.
    """
    tail = np.full(ORDER - 1, _BREAK, dtype=np.uint64)
    for start in range(0, len(text), _WINDOW):
        part = text[start : start + _WINDOW].encode("utf-32-le", "surrogatepass")
        codes = np.concatenate([tail, _letters()[np.frombuffer(part, np.uint32)]])
        keep = (codes != _BREAK) | np.concatenate([[True], codes[:-1] != _BREAK])
        keep[: ORDER - 1] = True
        codes = codes[keep]
        runs = codes[ORDER - 1 :].copy()
        for back in range(1, ORDER):
            runs |= codes[ORDER - 1 - back : len(codes) - back] << np.uint64(_BITS * back)
        tail = codes[-(ORDER - 1) :]
        if len(runs) and (runs != _SILENCE).any():
            yield np.unique(runs, return_counts=True)


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    if len(parts) == 1:
        return parts[0]
    keys, n = np.concatenate([k for k, _ in parts]), np.concatenate([n for _, n in parts])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(n[order], first)


def count_grams(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """How often each run of four characters occurs in each language, over whole texts.

    Tasks add up their own counts first.  Null texts and languages are left
    out.  Rows: ``lang, gram, n``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, list] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for name, parts in sums.items():
                grams, n = _merge(parts)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(grams)), "gram": grams.view(np.int64), "n": n})

        pending = 0
        for batch in batches:
            for name, value in zip(batch["lang"].to_pylist(), batch["text"]):
                for counted in letter_grams(value.as_py()):
                    sums.setdefault(name, []).append(counted)
                    pending += len(counted[0])
                if pending > 4 * _WINDOW:
                    sums = {known: [_merge(parts)] for known, parts in sums.items()}
                    pending = 0
                    if sum(len(parts[0][0]) for parts in sums.values()) > 4 * _WINDOW:
                        yield from rows()
                        sums = {}
        yield from rows()

    whole = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    return whole.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``keys``, and which of them are there."""
    place = np.searchsorted(keys, wanted)
    place[place == len(keys)] = 0
    return place, keys[place] == wanted


@dataclass
class LanguageModel:
    """Per order, from one character up: codes and contexts with log-probabilities per language.

    ``grams[k]`` are sorted codes of k + 1 characters and ``logs[k]`` their
    log-probabilities; ``contexts[k]`` and ``weights[k]`` give the log-weight
    that a context leaves to the next shorter one.  ``pace``, ``usual`` and
    ``spread`` come from :func:`calibrate`.
    """

    languages: list[str]
    grams: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]
    unseen: float
    pace: float = 1.0
    usual: np.ndarray | None = None
    spread: float = float("inf")

    def cost(self, text: str) -> tuple[np.ndarray, int]:
        """Nats per character that each language needs for the text, and the number of characters."""
        total, n = np.zeros(len(self.languages)), 0
        for wanted, times in letter_grams(text):
            n += int(times.sum())
            for k in range(ORDER - 1, -1, -1):
                place, known = _find(self.grams[k], wanted)
                total += times[known] @ self.logs[k][place[known]]
                wanted, times = wanted[~known], times[~known]
                if not len(wanted):
                    break
                place, known = _find(self.contexts[k], wanted >> np.uint64(_BITS))
                total += times[known] @ self.weights[k][place[known]]
                wanted = wanted & np.uint64((1 << _BITS * k) - 1)
            else:
                total += self.unseen * times.sum()
        return -total / max(n, 1), n

    def judge(self, text: str) -> dict:
        """See :func:`language_column`."""
        cost, n = self.cost(text)
        if not n or not self.languages:
            return {"nearest": UNKNOWN, "score": 0.0, "accepted": False}
        best = int(cost.argmin())
        score = 1 / np.exp(-self.pace * np.sqrt(n) * (cost - cost[best])).sum()
        usual = self.usual is None or (cost[best] - self.usual[best]) * np.sqrt(n) <= self.spread
        return {"nearest": self.languages[best], "score": float(score), "accepted": bool(usual)}


def smooth(languages: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray) -> LanguageModel:
    """Interpolated Kneser-Ney models from counts ``n`` of ``gram`` in language number ``lang``.

    Shorter runs are counted by how many different characters stand before
    them.  Each order gives up one discount per known run and passes that
    weight to the next shorter order; the shortest passes it to all characters
    alike.
    """
    width = len(languages)
    levels = []
    for k in range(ORDER - 1, -1, -1):
        levels.append((lang, gram, n))
        pairs = np.unique(np.stack([lang.astype(np.uint64), gram & np.uint64((1 << _BITS * k) - 1)]), axis=1, return_counts=True) if k else None
        if pairs is not None:
            (lang, gram), n = pairs
    alphabet = len(np.unique(levels[-1][1])) + 1
    model = LanguageModel(languages, [], [], [], [], float(-np.log(alphabet)))
    shorter = None
    for k, (lang, gram, n) in enumerate(reversed(levels)):
        lang = lang.astype(np.int64)
        once, twice = (np.bincount(lang[n == times], minlength=width) for times in (1, 2))
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        grams, place = np.unique(gram, return_inverse=True)
        contexts, owner = np.unique(grams >> np.uint64(_BITS), return_inverse=True)
        seen, kinds = np.zeros((len(contexts), width)), np.zeros((len(contexts), width))
        np.add.at(seen, (owner[place], lang), n)
        np.add.at(kinds, (owner[place], lang), 1)
        left = np.where(seen > 0, discount * kinds / np.maximum(seen, 1), 1.0)
        chance = np.zeros((len(grams), width))
        chance[place, lang] = (n - discount[lang]) / seen[owner[place], lang]
        below = 1 / alphabet if shorter is None else shorter[_find(model.grams[-1], grams & np.uint64((1 << _BITS * k) - 1))[0]]
        shorter = chance + left[owner] * below
        model.grams.append(grams)
        model.logs.append(np.log(shorter).astype(np.float32))
        model.contexts.append(contexts)
        model.weights.append(np.log(left).astype(np.float32))
    return model


def calibrate(model: LanguageModel, costs: list[tuple[np.ndarray, int, str]], accept: float = 0.999) -> None:
    """Turn differences in cost into probabilities, and find the costs that known languages usually have.

    ``costs`` holds :meth:`LanguageModel.cost` and the true language of texts
    that the model has not counted; ``accept`` is the share of them that later
    counts as accepted.  Without texts all are accepted.
    """
    number = {name: i for i, name in enumerate(model.languages)}
    found = [(cost, n, number[name]) for cost, n, name in costs if n and name in number]
    if not found:
        return
    cost, root, truth = np.array([c for c, _, _ in found]), np.sqrt([n for _, n, _ in found]), np.array([i for _, _, i in found])
    paces = np.geomspace(0.05, 50, 61)
    gaps = root[:, None] * (cost - cost[np.arange(len(truth)), truth][:, None])
    loss = [np.logaddexp.reduce(-pace * gaps, axis=1).sum() for pace in paces]
    model.pace = float(paces[int(np.argmin(loss))])
    own = cost[np.arange(len(truth)), truth]
    model.usual = np.array([np.median(own[truth == i]) if (truth == i).any() else np.median(own) for i in range(len(number))])
    model.spread = float(np.quantile((own - model.usual[truth]) * root, accept))


def learn_languages(
    docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", most_grams: int = 2_000_000, calibration_rows: int = 2000
) -> LanguageModel:
    """Models of all languages in ``docs``, from the counts of all their texts.

    About ``calibration_rows`` rows, a tenth at most, are kept out of the counts to
    calibrate the scores.  The model travels to every task, so it holds at most ``most_grams``
    counts: beyond that the rarest runs go, and shorter runs stand in for them.
    """
    known = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang IS NOT NULL AND text IS NOT NULL")
    share = min(0.1, calibration_rows / max(1, known.count()))
    aside = F.pmod(F.xxhash64("key"), F.lit(1 << 40)) < int(share * (1 << 40))
    counts = stored(count_grams(known.where(~aside)), "grams")
    sizes = {r["power"]: r["count"] for r in counts.groupBy(F.floor(F.log2("n")).alias("power")).count().collect()}
    least = min((p for p in sizes if sum(n for q, n in sizes.items() if q >= p) <= most_grams), default=64)
    table = counts.where(F.col("n") >= F.lit(2.0) ** least).toArrow()
    release(counts)
    names = table["lang"].combine_chunks().dictionary_encode() if len(table) else pa.array([], pa.string()).dictionary_encode()
    languages = sorted(names.dictionary.to_pylist())
    rank = np.array([languages.index(name) for name in names.dictionary.to_pylist()], dtype=np.int64)
    model = smooth(languages, rank[names.indices.to_numpy()], table["gram"].to_numpy().view(np.uint64), table["n"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<cost:array<double>,n:long>")
    def cost(texts: pa.Array) -> pa.Array:
        found = [shared.value.cost(value.as_py()) for value in texts]
        return pa.array([{"cost": c.tolist(), "n": n} for c, n in found], pa.struct([("cost", pa.list_(pa.float64())), ("n", pa.int64())]))

    costs = known.where(aside).select("lang", cost("text").alias("own")).collect()
    calibrate(model, [(np.array(r["own"]["cost"]), r["own"]["n"], r["lang"]) for r in costs])
    return model


def language_column(text: str, model: LanguageModel, spark: SparkSession):
    """Struct column ``(nearest, score, accepted)`` for the text column ``text``.

    ``nearest`` is the learned language with the lowest cost per letter, ties to
    the first by name; ``score`` is its probability among the learned ones.
    ``accepted`` is false where even the nearest costs more than its own texts
    do: the text is likely in a language never learned.  Null texts and texts
    without letters are ``und`` with score 0, and so is every text where no
    language was learned.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<nearest:string,score:double,accepted:boolean>")
    def judge(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.judge(value.as_py() or "") for value in texts], _RESULT)

    return judge.asNondeterministic()(F.col(text))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", language: str = "language") -> DataFrame:
    """``docs`` with the struct of :func:`language_column`; a column already named so is replaced.

    Every row stays, repeated rows included; an empty table gives an empty table.
    """
    return docs.withColumn(language, language_column(text, model, docs.sparkSession))


def held_out(key: str):
    """A third of all keys never used for learning."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, from models that never saw the held-out third."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = learn_languages(docs.where(~held_out("doc_id")).select("doc_id", "text", "lang"))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id", held_out("doc_id").alias("held_out"), F.col("language.nearest").alias("lang_pred"),
        F.col("language.score").alias("score"), F.col("language.accepted").alias("accepted"))
