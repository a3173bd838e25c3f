"""Byte-level byte-pair encoding of whole texts, and decoding back to bytes."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How texts are split before merging, as published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A run of letters always ends before one of these characters, so a text may be
#: cut there without changing any token.
_SAFE_CUT = re.compile(r"(?<=[A-Za-z])(?=[ \n\t0-9.,;:!?])")
_PIECE = 200_000

#: White space too long for the split pattern, whose search would exhaust the stack.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@lru_cache(maxsize=4)
def _encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=merges, special_tokens={})


def text_pieces(text: str, limit: int = _PIECE) -> list[str]:
    """Cut a long text at places where no token can span the cut."""
    pieces, start = [], 0
    while len(text) - start > limit:
        cut = _SAFE_CUT.search(text, start + limit)
        if cut is None:
            break
        pieces.append(text[start : cut.start()])
        start = cut.start()
    return [*pieces, text[start:]]


def encode_text(encoder: tiktoken.Encoding, text: str) -> Iterator[list[int]]:
    """Token ids of a whole text, part by part.

    The split pattern takes a run of white space as one match, but for its last
    character if text follows.  Very long runs are therefore encoded apart.
    """
    start = 0
    for space in _LONG_SPACE.finditer(text) if len(text) >= 10_000 else ():
        end = space.end() - (space.end() < len(text))
        yield from map(encoder.encode_ordinary, text_pieces(text[start : space.start()]))
        yield encoder._encode_single_piece(text[space.start() : end])
        start = end
    yield from map(encoder.encode_ordinary, text_pieces(text[start:]))


def encode_column(text: str, ranks_file: str, spark: SparkSession, pattern: str = SPLIT_PATTERN):
    """Column of token ids of the text column ``text``.

    The rank file is read once by the calling process and broadcast (under 1 MB).
    Null and empty texts give an empty list.  Special tokens are plain text.
    """
    with open(ranks_file, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoding(ranks.value, pattern)
        ids, ends = [], [0]
        for value in texts:
            n = 0
            for part in encode_text(encoder, value.as_py() or ""):
                ids.append(np.array(part, dtype=np.int32))
                n += len(ids[-1])
            ends.append(ends[-1] + n)
        flat = np.concatenate(ids) if ids else np.empty(0, dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))

    return encode.asNondeterministic()(F.col(text))


def decode_column(tokens: str, ranks_file: str, spark: SparkSession, pattern: str = SPLIT_PATTERN):
    """Column of raw bytes that the ids in ``tokens`` stand for; null gives no bytes."""
    with open(ranks_file, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        encoder = _encoding(ranks.value, pattern)
        return pa.array([encoder.decode_bytes(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in lists], pa.binary())

    return decode.asNondeterministic()(F.col(tokens))


def encode_documents(docs: DataFrame, ranks_file: str, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """``docs`` with a column of token ids; a column already named so is replaced.

    Every row stays, repeated rows included; an empty table gives an empty table.
    """
    return docs.withColumn(tokens, encode_column(text, ranks_file, docs.sparkSession))


def decode_documents(docs: DataFrame, ranks_file: str, tokens: str = "tokens", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that its token ids stand for."""
    return docs.withColumn(decoded, decode_column(tokens, ranks_file, docs.sparkSession))


def multilingual_ranks() -> str:
    """Rank file for many languages in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of ids and bytes let a reader
    compare tokenisations without moving the tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    ranks = multilingual_ranks()
    coded = decode_documents(encode_documents(docs, ranks), ranks)
    return coded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
