"""Which tokens of two tokenizers cover the same text.

One tokenizer is byte-level (``tokenizers`` library), the other works on pieces
with bytes as a fallback (``sentencepiece``).  The spans that both report give
the ends of tokens; where several tokens share one character, their decoded
bytes tell how it is divided.  Most words occur again and again, so texts are
cut where no token of either can span the cut, and each different stretch of
a block of documents is encoded once.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import sha256
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from stresslens.llm.storage import stored

#: Latin, Greek and Cyrillic letters.
_LETTER = r"[A-Za-zÀ-ÖØ-öø-ÿΑ-ΡΣ-Ωα-ωЀ-ҁ]"
#: Before a space that follows other text, between a letter and punctuation, and
#: between a single line break and a letter.
_CUT = re.compile(rf"(?<=\S)(?= )|(?<={_LETTER})(?=[\n!-/:-@\[-`{{-~])|(?<=\S\n)(?={_LETTER})")
#: Stretches that may be encoded side by side, as each begins at such a cut.
_JOINED = re.compile(r" \S+")
_SIDE_BY_SIDE = 2000
_AT_ONCE = 32
_BLOCK = 20_000_000
_ROWS = 1000


def _byte_letters() -> dict[str, int]:
    """The character that a byte-level vocabulary writes for each byte: visible ones stand
    for themselves, the others for 256, 257 and so on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _token_ends(starts: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Byte at which each token ends, from its span in bytes.

    Tokens that share a character report the same or an empty span.  The last of
    them ends where the span does; the decoded lengths lead back from there.
    """
    after = np.append(starts[1:], ends[-1:])
    whole = np.flatnonzero((ends > starts) & (ends <= after))
    total = np.cumsum(lengths)
    last = whole[np.searchsorted(whole, np.arange(len(ends)))]
    return ends[last] - (total[last] - total)


class Stretches:
    """Tokens of different stretches of text; row i of every array belongs to stretch i.

    ``sound`` is false where the tokens' bytes are not those of the text; such a
    stretch has no tokens.  ``links[link_at[i]:link_at[i + 1]]`` are its pairs of
    overlapping tokens, as ``first id << 32 | second id``.
    """

    def __init__(self, texts: Sequence[str], sound: np.ndarray, first: np.ndarray, first_ends: np.ndarray, second: np.ndarray, second_ends: np.ndarray):
        limits = np.cumsum([len(t.encode()) for t in texts])
        # Between two neighbouring ends lies text of one token of each kind, and every overlapping pair meets once.
        ends = np.union1d(first_ends, second_ends)
        self.links = first[np.searchsorted(first_ends, ends)] << 32 | second[np.searchsorted(second_ends, ends)]
        self.cuts = np.intersect1d(first_ends, second_ends, assume_unique=True)
        self.sound, self.first, self.second = sound, first, second
        self.first_at, self.second_at, self.group_at, self.link_at = (
            np.concatenate([[0], np.searchsorted(x, limits, side="right")]) for x in (first_ends, second_ends, self.cuts, ends))
        self._group_ends = [np.concatenate([[0], np.searchsorted(x, self.cuts) + 1]).tolist() for x in (first_ends, second_ends)]

    def groups(self) -> list[str]:
        """Per stretch, its groups of tokens between common ends, as ``a1,a2|b1;a3|b2,b3``."""
        first, second = (list(map(str, ids.tolist())) for ids in (self.first, self.second))
        a, b = self._group_ends
        written = [",".join(first[i:j]) + "|" + ",".join(second[k:m]) for i, j, k, m in zip(a, a[1:], b, b[1:])]
        at = self.group_at.tolist()
        return [";".join(written[i:j]) for i, j in zip(at, at[1:])]


class Aligner:
    """A byte-level tokenizer and a piece model, given by the contents of their files."""

    def __init__(self, tokenizer: str, pieces: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks side by side
        self.first = Tokenizer.from_str(tokenizer)
        self.first.encode_special_tokens = True
        letters, vocabulary = _byte_letters(), self.first.get_vocab()
        self.first_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.first_bytes[i] = bytes(letters[c] for c in token) if letters.keys() >= set(token) else token.encode()
        # The texts bring their own leading space, so that later stretches get none.
        proto = sentencepiece_model_pb2.ModelProto.FromString(pieces)
        proto.normalizer_spec.add_dummy_prefix = False
        self.second = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [
            bytes([int(name[1:-1], 16)]) if self.second.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        special = {*self.first.get_added_tokens_decoder(), *(-1 - i for i in range(len(names)) if self.second.is_control(i) or self.second.is_unknown(i))}
        plain = [b for i, b in enumerate(self.first_bytes) if i not in special] + [b for i, b in enumerate(self.second_bytes) if -1 - i not in special]
        self.may_cut = not any(_CUT.search(name.decode("utf-8", "replace")) for name in plain)
        self._lengths = [np.array([len(b) for b in table]) for table in (self.first_bytes, self.second_bytes)]

    def stretches(self, text: str) -> list[str]:
        """The text behind one space, cut where no token can span the cut."""
        return _CUT.split(" " + text) if self.may_cut else [" " + text]

    def _encode(self, texts: list[str]) -> Iterator[list[np.ndarray] | None]:
        """Ids and byte ends from both tokenizers for each text; none where their bytes differ from the text."""
        spans = (
            span for start in range(0, len(texts), _AT_ONCE) for span in zip(
                self.first.encode_batch(texts[start : start + _AT_ONCE], add_special_tokens=False),
                self.second.encode(texts[start : start + _AT_ONCE], return_type="proto", num_threads=1)))
        for text, (a, b) in zip(texts, spans):
            data = text.encode()
            pieces = np.array([(p.id, p.begin, p.end) for p in b.pieces], dtype=np.int64).reshape(-1, 3)
            ids = np.array(a.ids, dtype=np.int64)
            if any(b"".join(map(table.__getitem__, i.tolist())) != data for table, i in ((self.first_bytes, ids), (self.second_bytes, pieces[:, 0]))):
                yield None
                continue
            offsets = np.array(a.offsets, dtype=np.int64)
            if len(data) != len(text):  # from characters to bytes
                code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
                offsets = np.concatenate([[0], np.cumsum(1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF))])[offsets]
            yield [
                ids, _token_ends(offsets[:, 0], offsets[:, 1], self._lengths[0][ids]),
                pieces[:, 0], _token_ends(pieces[:, 1], pieces[:, 2], self._lengths[1][pieces[:, 0]])]

    def align(self, texts: list[str]) -> tuple[list[str], Stretches]:
        """Tokens of different non-empty stretches, and the stretches in the order of that table."""
        joined = [t for t in texts if self.may_cut and _JOINED.fullmatch(t)]
        alone = set(texts).difference(joined)
        parts = [joined[i : i + _SIDE_BY_SIDE] for i in range(0, len(joined), _SIDE_BY_SIDE)] + [[t] for t in alone]
        order, sound, found, base = [], [], [[np.empty(0, np.int64)] for _ in range(4)], 0
        while parts:
            again = []
            for part, tokens in zip(parts, self._encode(["".join(part) for part in parts])):
                if tokens is None and len(part) > 1:
                    again += [[t] for t in part]
                    continue
                order += part
                sound += [tokens is not None] * len(part)
                for kept, new, shift in zip(found, tokens or [], (0, base, 0, base)):
                    kept.append(new + shift)
                base += sum(len(t.encode()) for t in part)
            parts = again
        return order, Stretches(order, np.array(sound, dtype=bool), *map(np.concatenate, found))


@lru_cache(maxsize=1)
def _aligner(tokenizer: str, pieces: bytes) -> Aligner:
    return Aligner(tokenizer, pieces)


def _block_rows(aligner: Aligner, block: int, keys: list, texts: list[np.ndarray], numbers: dict[str, int]) -> Iterator[pa.RecordBatch]:
    """Rows of one block: its documents, then the id pairs that they hold."""
    order, table = aligner.align(list(numbers))
    place = np.empty(len(numbers), dtype=np.int64)
    place[[numbers[t] for t in order]] = np.arange(len(order))
    pairs, links = np.unique(table.links, return_inverse=True)
    sizes = [np.diff(at) for at in (table.first_at, table.second_at, table.group_at, table.link_at)]
    groups, holders = table.groups(), np.zeros(len(pairs), dtype=np.int64)
    for start in range(0, len(keys), _ROWS):
        rows = []
        for key, text in zip(keys[start : start + _ROWS], texts[start : start + _ROWS]):
            rows.append({"block": block, "key": key, "sizes": [0, 0, 0, 0], "groups_sha256": "", "pairs": [], "times": []})
            here = place[text]
            if not len(here) or not table.sound[here].all():
                continue
            length = sizes[3][here]
            at = np.repeat(table.link_at[here] - np.cumsum(length) + length, length) + np.arange(length.sum())
            held, times = np.unique(links[at], return_counts=True)
            holders[held] += 1
            digest = sha256(";".join([groups[i] for i in here.tolist()]).encode()).hexdigest()
            rows[-1].update(sizes=[int(n[here].sum()) for n in sizes], groups_sha256=digest, pairs=held.astype(np.int32), times=times.astype(np.int32))
        yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
    yield pa.RecordBatch.from_pylist([{"block": block, "ids": pairs, "holders": holders}], _SCHEMA)


_SCHEMA = pa.schema([
    ("block", pa.int64()), ("key", pa.int64()), ("sizes", pa.list_(pa.int64())), ("groups_sha256", pa.string()),
    ("pairs", pa.list_(pa.int32())), ("times", pa.list_(pa.int32())), ("ids", pa.list_(pa.int64())), ("holders", pa.list_(pa.int64()))])
_TABLE = """block long, key long, sizes array<long>, groups_sha256 string, pairs array<int>, times array<int>,
    ids array<long>, holders array<long>"""
_RESULT = "key long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _weigh(documents: pa.Table, prices: pa.Table) -> pa.Table:
    """Add up what the corpus says about each document's links; both tables belong to one block."""
    place = prices["place"].to_numpy()
    price, best = np.zeros(len(place), dtype=np.int64), np.zeros(len(place), dtype=np.int64)
    price[place], best[place] = prices["documents"].to_numpy(), prices["best"].to_numpy()
    held, times = documents["pairs"].combine_chunks(), documents["times"].combine_chunks().flatten().to_numpy()
    ends = np.concatenate([[0], np.cumsum(held.value_lengths().to_numpy())])
    held = held.flatten().to_numpy()
    sums = [np.concatenate([[0], np.cumsum(times * values[held])]) for values in (best, price)]
    sizes = documents["sizes"].combine_chunks().flatten().to_numpy().reshape(-1, 4)
    return pa.table({
        "key": documents["key"], **{name: sizes[:, i] for i, name in enumerate(("n_a", "n_b", "n_groups", "n_links"))},
        **{name: total[ends[1:]] - total[ends[:-1]] for name, total in zip(("n_best", "count_sum"), sums)},
        "groups_sha256": documents["groups_sha256"]})


def _shared_files(spark: SparkSession, tokenizer_file: str, piece_file: str):
    """Both vocabularies (2 MB), read once by the calling process."""
    with open(tokenizer_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        return spark.sparkContext.broadcast((a.read(), b.read()))


def alignment_column(text: str, tokenizer_file: str, piece_file: str, spark: SparkSession):
    """Array column of groups ``(end, first, second)``: the ids of both tokenizers between two common ends.

    ``end`` counts bytes of the text behind one added space.  Null and empty
    texts give an empty array, and so do texts that a tokenizer changes.
    """
    files = _shared_files(spark, tokenizer_file, piece_file)
    group = pa.struct([("end", pa.int64()), ("first", pa.list_(pa.int32())), ("second", pa.list_(pa.int32()))])

    @F.arrow_udf("array<struct<end:long,first:array<int>,second:array<int>>>")
    def align(texts: pa.Array) -> pa.Array:
        aligner, rows = _aligner(*files.value), []
        for value in texts:
            _, table = aligner.align([" " + text] if (text := value.as_py()) else [])
            groups = [[list(map(int, ids.split(","))) for ids in g.split("|")] for g in ";".join(table.groups()).split(";") if g]
            rows.append([{"end": end, "first": a, "second": b} for end, (a, b) in zip(table.cuts.tolist(), groups)])
        return pa.array(rows, pa.list_(group))

    return align.asNondeterministic()(F.col(text))


def aligned_documents(docs: DataFrame, key: str, text: str, tokenizer_file: str, piece_file: str) -> DataFrame:
    """How the tokens of two tokenizers match in each document, and how usual its matches are.

    ``key`` is a long; repeated rows are documents of their own.  Null and empty
    texts, and texts that a tokenizer changes, have no tokens.  Rows: the key,
    ``n_a, n_b`` (tokens), ``n_groups`` (stretches between common ends),
    ``n_links`` (overlapping pairs of tokens), ``n_best`` (links to the second id
    that most documents link with the first), ``count_sum`` (documents that hold
    each link's id pair, summed), ``groups_sha256``.

    Tasks pack documents into blocks.  Only the id pairs of a block, not those
    of each document, are joined with the counts of the whole corpus.
    """
    files = _shared_files(docs.sparkSession, tokenizer_file, piece_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, blocks = _aligner(*files.value), count(TaskContext.get().partitionId() << 32)
        keys, texts, numbers, size = [], [], defaultdict(count().__next__), 0
        for batch in batches:
            for key, value in zip(batch["key"].to_pylist(), batch["text"]):
                value = value.as_py()
                keys.append(key)
                texts.append(np.array([numbers[t] for t in aligner.stretches(value)] if value else [], dtype=np.int32))
                size += len(value or "")
                if size > _BLOCK:
                    yield from _block_rows(aligner, next(blocks), keys, texts, numbers)
                    keys, texts, numbers, size = [], [], defaultdict(count().__next__), 0
        if keys:
            yield from _block_rows(aligner, next(blocks), keys, texts, numbers)

    rows = stored(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(encode, _TABLE), "aligned")
    held = rows.where("ids IS NOT NULL").select("block", F.posexplode(F.arrays_zip("ids", "holders")).alias("place", "pair")).select(
        "block", "place", "pair.ids", "pair.holders")
    totals = held.groupBy("ids").agg(F.sum("holders").alias("documents"))
    # A first id has at most as many partners as the second vocabulary has entries.
    most = F.max("documents").over(Window.partitionBy(F.shiftright("ids", 32)))
    totals = totals.select("ids", "documents", (F.col("documents") == most).cast("long").alias("best"))
    prices = held.join(totals, "ids").select("block", "place", "documents", "best")
    documents = rows.where("ids IS NULL").select(F.col("block").alias("home"), "key", "sizes", "groups_sha256", "pairs", "times")
    return documents.groupBy("home").cogroup(prices.groupBy("block")).applyInArrow(_weigh, _RESULT).withColumnRenamed("key", key)


def matched_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the tokens of an English byte-level vocabulary with those of a piece model in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return aligned_documents(docs, "doc_id", "text", os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
