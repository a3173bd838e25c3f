"""Operators on texts, against plain versions and exact round trips."""

import re

import numpy as np
import pyarrow as pa
import pytest

from stresslens.llm.byte_pairs import SPLIT_PATTERN, _encoding, decode_documents, encode_documents, multilingual_ranks, text_pieces
from stresslens.llm.licenses import NOTICES, find_notices, identify, scan_licenses
from stresslens.llm.mixing import fill_targets, shard_slots
from stresslens.llm.personal_data import base_spans, find_spans, fit_span_field
from stresslens.llm.quality import fit_grade_model
from stresslens.llm.shingle_join import jaccard_components
from stresslens.llm.toxicity import fit_sentence_model, score_text


def test_tokens_decode_to_the_same_bytes(spark):
    texts = ["", None, "Hello  world's é 漢字 12\n", "ab " * 90_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ranks = multilingual_ranks()
    rows = decode_documents(encode_documents(docs, ranks), ranks).collect()
    assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in rows} == {i: t or "" for i, t in enumerate(texts)}
    assert len(text_pieces(texts[3])) > 1


def test_very_long_white_space_is_encoded(spark):
    texts = ["a" + "\n" * 2_000_000, " " * 1_500_000 + "b", "\n" * 30_000 + " word " + "\t" * 12_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    ranks = multilingual_ranks()
    rows = decode_documents(encode_documents(docs, ranks), ranks).collect()
    assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in rows} == dict(enumerate(texts))
    with open(ranks, "rb") as f:
        encoder = _encoding(f.read(), SPLIT_PATTERN)
    assert rows and {r["doc_id"]: r["tokens"] for r in rows}[2] == encoder.encode_ordinary(texts[2])


def test_loosely_written_numbers_are_found_in_unspaced_lines():
    # Made-up contact data for the test.
    known = [f"call +1 (353) 555-08{i} or a{i}@mail.example.com, room {i}" for i in range(10, 99)]
    field = fit_span_field(known)
    line = '{"id":17,"tags":["first","second","third","fourth"],"phone":"(555) 555-0185","note":"none of the other values is a number to call"}'
    for text in ("Call (555) 555-0185 now", line, "Call\u00a0(555)\u00a0555-0185\u00a0now", "電話(555) 555-0185まで"):
        assert [text[s:e].replace("\u00a0", " ") for s, e, _ in find_spans(text, field)[1]] == ["(555) 555-0185"]


def test_base_spans_match_plain_patterns():
    # Made-up contact data for the test.
    text = "a.b@mail.example.com 4111 1111 1111 1111 call +1 (353) 555-0885 or 1.2.3.4 or 1.2.3.400 or 4111111111111112"
    assert [(text[s:e], k) for s, e, k in base_spans(text)] == [
        ("a.b@mail.example.com", "email"), ("4111 1111 1111 1111", "card"), ("+1 (353) 555-0885", "phone"), ("1.2.3.4", "ip")
    ]


def test_similar_documents_match_brute_force(spark):
    words = [f"w{i}" for i in range(120)]
    texts = [" ".join(words), " ".join(words[:119]), " ".join(["x", *words[1:]]).upper(), " ".join(words[60:]), "a b", "A  b", "", None, " \n"]
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w)} if 0 < len(w) < 3 else set(zip(w, w[1:], w[2:])))
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_components(docs, "doc_id", "text").collect()}
    assert rows == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_targets_fill_and_shards_split_quotas():
    assert fill_targets([10, 100, 100], [5, 2, 1]) == [30.0, 120.0, 60.0]
    slots = list(shard_slots(np.array([7, 30]), 5, 0, 5, 1))
    for source, quota in ((0, 7), (1, 30)):
        assert sorted(x for s, _, a, b in slots if s == source for x in range(a, b)) == list(range(quota))


def test_models_separate_plain_cases():
    texts = [f"good words here {i}. more text follows" for i in range(60)] + [f"good words {i}. more nastyword text follows" for i in range(60)]
    model = fit_sentence_model(texts, [0] * 60 + [1] * 60)
    assert score_text("fine day. a nastyword again", model)["score"] > 0.7 > 0.3 > score_text("fine day", model)["score"]
    grades = fit_grade_model([b"#$% %% $$ ## " * 9] * 20 + [b"Plain words in a line. " * 9] * 20, [0] * 20 + [1] * 20)
    assert grades.reach(grades.score(b"Other words in the line."))[0] > 0.5 > grades.reach(grades.score(b"## %% $ ##"))[0]
    assert identify("licensed under cc by-sa 4.0")["license"] == "CC-BY-SA-4.0"


def test_wrapped_license_texts_are_found(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights"""
    gpl = """x = 1
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    bsd = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following license conditions
 * are met:"""
    docs = spark.createDataFrame(list(enumerate([mit, gpl, bsd])), "doc_id long, text string")
    found = {r["doc_id"]: [n["license"] for n in r["licenses"]] for r in scan_licenses(docs).collect()}
    assert found == {0: ["MIT"], 1: ["GPL-3.0"], 2: ["BSD-3-Clause"]}


def test_every_notice_on_a_line_is_found(spark):
    line = "Licensed under the Apache License, Version 2.0. Released under the MIT License. Licensed under CC BY 4.0. Released under the BSD 3-Clause License."
    docs = spark.createDataFrame([(1, line)], "doc_id long, text string")
    assert [n["license"] for n in scan_licenses(docs).first()["licenses"]] == ["Apache-2.0", "MIT", "CC-BY-4.0", "BSD-3-Clause"]


LESSER_HEADER = """/* This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version. */"""


@pytest.mark.parametrize("text, license", [
    ("# SPDX-License-Identifier: MIT", "MIT"),
    ("SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"),
    ("License: MIT", "MIT"),
    ('{"name": "x", "license": "Apache-2.0"}', "Apache-2.0"),
    ("Released under the BSD 2-Clause License.", "BSD-2-Clause"),
    ("Released under the BSD 3-Clause License.", "BSD-3-Clause"),
    (LESSER_HEADER, "LGPL-2.1"),
    (LESSER_HEADER.replace("Lesser ", "").replace("2.1", "2"), "GPL-2.0"),
    ("Creative Commons Attribution 4.0 International License", "CC-BY-4.0"),
    ("licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "CC-BY-NC-4.0"),
    ("Without a license MIT students may not drive. The license fee: none.", None),
])
def test_customary_notices_get_their_license(text, license):
    found = find_notices(f"Some words before.\n{text}\nAnd some after.".lower())
    assert [n["license"] for n in found] == ([license] if license else [])


def test_whole_license_texts_get_their_own_name():
    for name, text in [(n, t) for n, t in NOTICES if len(t) > 600]:
        # Line ends and the comment signs of a source file do not matter.
        assert [n["license"] for n in find_notices(text.lower().replace("\n", "\n * "))] == [name]


def test_templates_are_ranked_by_bytes_saved():
    text = "this work is licensed under the gnu lesser general public license, version 3."
    first, = find_notices(text)
    # The template without the word "lesser" agrees as well, but saves less.
    other, = find_notices(text, tuple(n for n in NOTICES if n[0] == "GPL-3.0"))
    assert first["license"] == "LGPL-3.0" and first["saved_bytes"] > other["saved_bytes"] and other["added"] == ["lesser"]
