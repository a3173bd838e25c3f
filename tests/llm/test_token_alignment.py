"""Token alignment against a plain version that encodes each whole text."""

import os
import random
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from stresslens.llm.token_alignment import _byte_letters, aligned_documents, alignment_column

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def tokenizers():
    byte_level = Tokenizer.from_file(FILES[0])
    byte_level.encode_special_tokens = True
    return byte_level, sentencepiece.SentencePieceProcessor(model_file=FILES[1])


def plain_spans(text, tokenizers):
    """(id, first byte, end) of every token, or none where the bytes differ."""
    byte_level, pieces = tokenizers
    letters = _byte_letters()
    a = [(i, bytes(letters[c] for c in byte_level.id_to_token(i))) for i in byte_level.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in pieces.encode(text)]
    spans = []
    for tokens in (a, b):
        if not text or b"".join(t for _, t in tokens) != (" " + text).encode():
            return [], []
        spans.append([])
        at = 0
        for i, token in tokens:
            spans[-1].append((i, at, at + len(token)))
            at += len(token)
    return spans


def plain_alignment(texts, tokenizers):
    spans = [plain_spans(text or "", tokenizers) for text in texts]
    links = [[(i, j) for i, s, e in a for j, t, f in b if s < f and t < e] for a, b in spans]
    held = Counter(pair for found in links for pair in set(found))
    best = Counter()
    for (i, _), n in held.items():
        best[i] = max(best[i], n)
    rows = []
    for (a, b), found in zip(spans, links):
        groups, start = [], 0
        for end in sorted({e for _, _, e in a} & {e for _, _, e in b}):
            groups.append("|".join(",".join(str(i) for i, _, e in tokens if start < e <= end) for tokens in (a, b)))
            start = end
        digest = sha256(";".join(groups).encode()).hexdigest() if groups else ""
        rows.append((len(a), len(b), len(groups), len(found), sum(held[p] == best[p[0]] for p in found), sum(held[p] for p in found), digest))
    return rows


def odd_texts():
    """Made-up texts of odd pieces: scripts, white space, byte fallback, special tokens' names, contractions."""
    parts = ["word", "Next", " ", "  ", "\n", "\n\n", "\t", "é", "漢字", "の", "😀", "́", "\x00", "don't", "'s", "'tis", "12", "3.5", "²", "x²5", "_a_", "...", " | ",
             "<|endoftext|>", "</s>", "<0x0A>", "*** ", "Ωμέγα", "Привет", "سلام", " ", "\x1c", " ", "A.B", "e-mail", "ß", "\r\n", "\x85", "i̇", "ǆ"]
    draw = random.Random(5)
    return ["".join(draw.choices(parts, k=draw.randint(1, 25))) for _ in range(400)]


def test_documents_match_whole_encodings(spark, tokenizers):
    texts = [None, "", " ", "a", "one ▁ two", "plain words, then more plain words.\nNext line", "plain words, then more plain words.\nNext line", *odd_texts()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = sorted(tuple(r) for r in aligned_documents(docs, "doc_id", "text", *FILES).collect())
    assert [r[1:] for r in rows] == plain_alignment(texts, tokenizers)


def test_groups_name_the_tokens_between_common_ends(spark, tokenizers):
    texts = ["Hello 漢 world", "", None, "▁"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.select("doc_id", alignment_column("text", *FILES, spark).alias("groups")).orderBy("doc_id").collect()
    a, b = plain_spans(texts[0], tokenizers)
    assert [i for g in rows[0]["groups"] for i in g["first"]] == [i for i, _, _ in a]
    assert [i for g in rows[0]["groups"] for i in g["second"]] == [i for i, _, _ in b]
    assert [g["end"] for g in rows[0]["groups"]] == sorted({e for _, _, e in a} & {e for _, _, e in b})
    assert [r["groups"] for r in rows[1:]] == [[], [], []]


def test_very_long_stretches_have_all_their_tokens(spark):
    texts = ["x" * 300_000, "\n" * 300_000, "many words " * 60_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(r["n_a"] and r["n_links"] == r["n_a"] + r["n_b"] - r["n_groups"] for r in aligned_documents(docs, "doc_id", "text", *FILES).collect())
