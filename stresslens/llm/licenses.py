"""License notices in documents, found by conditional compression.

A notice compresses far better when the right template is at hand.  The text
around each signal word is compressed with every template that may occur there
as a raw zstandard dictionary.  The templates are then compared word by word,
the one that saves most bytes first, because one word or number can make it
another license.  Line breaks and comment signs do not count.
"""

from __future__ import annotations

import pkgutil
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _whole_texts(name: str) -> list[str]:
    """A license's full text, also without the advice on its use that may follow the terms."""
    text = pkgutil.get_data("stresslens.llm", f"license_texts/{name}.txt").decode()
    terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
    return [text, terms + end] if end else [text]


_WHOLE = "Apache-2.0 BSD-2-Clause BSD-3-Clause BSD-4-Clause CC0-1.0 GPL-2.0 GPL-3.0 ISC LGPL-2.0 LGPL-2.1 LGPL-3.0 MIT MPL-2.0".split()
_GNU = (
    ("GPL-2.0", "General", "2", "June 1991"),
    ("GPL-3.0", "General", "3", "29 June 2007"),
    ("LGPL-2.0", "Library General", "2", "June 1991"),
    ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General", "3", "19 November 2007"),
)
_GNU_HEADER = "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation, "

#: Licenses that people name by identifier, alone or behind a tag.
_TAGGED = (*_WHOLE, "AGPL-3.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0", "CC-BY-ND-4.0", "CC-BY-NC-SA-4.0", "CC-BY-NC-ND-4.0", "EPL-2.0", "Unlicense", "Zlib")
_TAGS = ("SPDX-License-Identifier: {}", "License: {}")
_CREATIVE_COMMONS = (
    ("CC-BY-4.0", "Attribution"),
    ("CC-BY-SA-4.0", "Attribution-ShareAlike"),
    ("CC-BY-NC-4.0", "Attribution-NonCommercial"),
    ("CC-BY-ND-4.0", "Attribution-NoDerivatives"),
    ("CC-BY-NC-SA-4.0", "Attribution-NonCommercial-ShareAlike"),
    ("CC-BY-NC-ND-4.0", "Attribution-NonCommercial-NoDerivatives"),
)

#: Customary wording of common license notices: (SPDX identifier, text).
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This work is subject to the terms of the Mozilla Public License, version 2.0."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following license conditions are met"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    *((name, f"{lead}Creative Commons {kind} 4.0 International License.") for name, kind in _CREATIVE_COMMONS for lead in ("Licensed under a ", "")),
    ("CC0-1.0", "Dedicated to the public domain under the CC0 1.0 license."),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
        You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
        See the License for the specific language governing permissions and limitations under the License.""",
    ),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
        If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
    *(
        (name, _GNU_HEADER.format(thing, kind) + versions.format(number))
        for versions in ("either version {} of the License, or (at your option) any later version.", "version {}.")
        for thing in ("program", "library")
        for name, kind, number, _ in _GNU
    ),
    *((name, f"GNU {kind} Public License Version {number}, {date}") for name, kind, number, date in _GNU),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    *((name, text) for name in _WHOLE for text in _whole_texts(name)),
    *((name, tag.format(name)) for name in _TAGGED for tag in _TAGS),
    *((name, tag.format(name + end)) for name, *_ in _GNU for tag in _TAGS for end in ("-only", "-or-later")),
)

#: Words that every notice may lack or change without becoming another license.
FREE_WORDS = frozenset("a all and are at by-law file in is it its of or released licensed license licence subject terms the this to under version with work".split())

_SIGNAL = re.compile(r"licen[cs]|is hereby granted|redistribution and use")
_WORD = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")
_TAG_SIGN = re.compile(r"""[\s"'`*]*[:=][\s"'`*]*""")
_WHOLE_TEXT = 100


class _Template:
    """A notice's words, the telling ones among them, and how many of these may be missing.

    A short notice must hold every telling word.  Whole license texts differ in
    names and addresses, so a few words in a hundred may, 20 at most.  A tag must
    be followed by its identifier, with a colon or an equals sign between them.
    """

    def __init__(self, name: str, text: str) -> None:
        self.name, self.words = name, _WORD.findall(text.lower())
        self.tagged = len(self.words) == 2
        self.telling = Counter(w for w in self.words if w not in FREE_WORDS)
        self.spare = min(len(self.words) // 25, 20) if len(self.words) >= _WHOLE_TEXT else 0
        self.reach = len(self.words) + len(self.words) // 2 + 1
        raw = zstandard.ZstdCompressionDict(text.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=raw)

    def may_occur(self, counts: Counter) -> bool:
        """Whether a text with these words can hold the notice."""
        lacking = 0
        for word, n in self.telling.items():
            lacking += max(n - counts[word], 0)
            if lacking > self.spare:
                return False
        return True

    def match(self, words: list[str]) -> tuple[int, int, list[str], list[str]] | None:
        """Where the notice begins and ends in ``words``, and the words missing and added."""
        same = [m for m in SequenceMatcher(None, self.words, words, autojunk=len(self.words) >= _WHOLE_TEXT).get_matching_blocks() if m.size]
        # Common words far from the rest of the notice are not part of it.
        free = lambda m: all(w in FREE_WORDS for w in self.words[m.a : m.a + m.size])
        while len(same) > 1 and free(same[0]) and same[1].b - same[0].b > 2 * same[0].size:
            same.pop(0)
        while len(same) > 1 and free(same[-1]) and same[-1].b - same[-2].b - same[-2].size > same[-1].size:
            same.pop()
        hit = {k for m in same for k in range(m.a, m.a + m.size)}
        missing = [w for k, w in enumerate(self.words) if k not in hit]
        if len(hit) < 0.75 * len(self.words) or sum(w not in FREE_WORDS for w in missing) > self.spare:
            return None
        first, last = same[0].b, same[-1].b + same[-1].size
        taken = {k for m in same for k in range(m.b, m.b + m.size)}
        added = [w for k, w in enumerate(words[first:last], first) if k not in taken]
        return (first, last, missing, added) if len(added) <= len(self.words) // 2 else None


@lru_cache(maxsize=8)
def _templates(notices: tuple) -> list[_Template]:
    return [_Template(name, text) for name, text in notices]


def find_notices(lowered: str, notices: tuple = NOTICES) -> list[dict]:
    """All notices whose wording a lower-case text repeats, in order; none overlap.

    Around each signal word every template is tried that can occur there, the one
    that saves most bytes first.  The first whose wording agrees wins; the text
    before and after it is searched again.
    """
    signals = [m.start() for m in _SIGNAL.finditer(lowered)]
    if not signals:
        return []
    places = [(m.start(), m.end()) for m in _WORD.finditer(lowered)]
    words = [lowered[s:e] for s, e in places]
    ends = [e for _, e in places]
    marks = sorted({bisect_right(ends, at) for at in signals})
    counts = Counter(words)
    possible = [t for t in _templates(notices) if t.may_occur(counts)]
    plain = zstandard.ZstdCompressor(level=3)

    def stretch(first: int, last: int) -> bytes:
        return lowered[places[first][0] : places[last - 1][1]].encode()

    def best_at(mark: int, low: int, high: int) -> tuple | None:
        around = lambda reach: (max(low, mark - reach), min(high, mark + reach))
        near = [t for t in possible if t.may_occur(Counter(words[slice(*around(t.reach))]))]
        if not near:
            return None
        # One block for all templates: the smallest result is the largest reduction.
        block = stretch(*around(max(t.reach for t in near)))
        for template in sorted(near, key=lambda t: (len(t.compressor.compress(block)), -len(t.words))):
            start, end = around(template.reach)
            if not (match := template.match(words[start:end])):
                continue
            first, last, missing, added = match
            if template.tagged and (missing or added or not _TAG_SIGN.fullmatch(lowered[places[start + first][1] : places[start + last - 1][0]])):
                continue
            data = stretch(start + first, start + last)
            saved = len(plain.compress(data)) - len(template.compressor.compress(data))
            return start + first, start + last, {"license": template.name, "saved_bytes": saved, "missing": missing, "added": added}
        return None

    found, ahead = [], [(0, len(words))] if possible else []
    while ahead:
        low, high = ahead.pop()
        for mark in marks[bisect_left(marks, low) : bisect_left(marks, high)]:
            if best := best_at(mark, low, high):
                first, last, notice = best
                found.append({**notice, "start": places[first][0], "end": places[last - 1][1]})
                ahead += [(low, first), (last, high)]
                break
    return sorted(found, key=lambda n: n["start"])


def identify(block: str, notices: tuple = NOTICES) -> dict | None:
    """The first notice in a lower-case text, or None."""
    return next(iter(find_notices(block, notices)), None)


_FOUND = pa.list_(
    pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("saved_bytes", pa.int32()), ("missing", pa.list_(pa.string())), ("added", pa.list_(pa.string()))])
)


def license_column(text: str, notices: tuple = NOTICES):
    """Array column of the notices in the text column ``text``: license, start and end
    in code points of the lower-case text, bytes saved, words missing and added.
    Null and empty texts have none."""

    @F.arrow_udf("array<struct<license:string,start:int,end:int,saved_bytes:int,missing:array<string>,added:array<string>>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([find_notices((value.as_py() or "").lower(), notices) for value in texts], _FOUND)

    return scan.asNondeterministic()(F.col(text))


def scan_licenses(docs: DataFrame, text: str = "text", licenses: str = "licenses") -> DataFrame:
    """``docs`` with the array of :func:`license_column`; a column already named so is replaced.

    Every row is kept, repeated ones too; an empty table stays empty.
    """
    return docs.withColumn(licenses, license_column(text))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per license notice in any document; equal documents have equal rows, and no documents give none."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return scan_licenses(docs).select("doc_id", F.explode("licenses").alias("notice")).select("doc_id", "notice.*")
