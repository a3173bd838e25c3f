"""Language models: laws of the probabilities, and accuracy on texts that were not learned."""

import math
import random

import numpy as np
import pytest

from stresslens.llm.language_id import UNKNOWN, document_languages, letter_grams, smooth

# Made-up languages: syllables that words are drawn from.
SYLLABLES = {"aa": ["ta", "ro", "mi", "ke"], "bb": ["schu", "ren", "mil", "tak"], "cc": ["что", "ро", "ми", "та"]}


def made_up_text(lang, seed, words=40):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3))) for _ in range(words)) + "."


def code(run):
    return np.uint64(sum(ord(c) << 16 * i for i, c in enumerate(reversed(run))))


def test_runs_of_letters_skip_all_else():
    grams, times = map(np.concatenate, zip(*letter_grams("Ab--12 aB!")))
    assert dict(zip(grams.tolist(), times.tolist())) == {int(code(r)): n for r, n in (("   a", 1), ("  ab", 1), (" ab ", 2), ("ab a", 1), ("b ab", 1))}
    assert not list(letter_grams("12 $%\n")) and not list(letter_grams(""))


def test_probabilities_of_all_letters_sum_to_one():
    grams, n = next(letter_grams("banana bandana nab and a band"))
    model = smooth(["x"], np.zeros(len(grams), np.int64), grams, n)
    letters = [chr(int(g)) for g in model.grams[0]]

    def chance(run):
        total = 0.0
        for k in range(3, -1, -1):
            key = code(run[3 - k :])
            if key in model.grams[k]:
                return math.exp(total + model.logs[k][np.searchsorted(model.grams[k], key)][0])
            context = key >> np.uint64(16)
            if context in model.contexts[k]:
                total += model.weights[k][np.searchsorted(model.contexts[k], context)][0]
        return math.exp(total + model.unseen)

    for context in ("ban", " ba", "nan", "zzz", "zan"):
        assert sum(chance(context + c) for c in [*letters, "z"]) == pytest.approx(1, abs=1e-5)
    assert chance("bana") > chance("banb")


def test_held_out_texts_get_their_language(spark, tmp_path):
    langs = [list(SYLLABLES)[i % 3] for i in range(300)]
    rows = [(i, made_up_text(lang, i), lang) for i, lang in enumerate(langs)]
    odd = [None, "", "12 $ %\n", "w" * 2_000_000, "Ωμέγα άλφα βήτα γάμμα δέλτα έψιλον ζήτα " * 20, "ta"]
    rows += [(300 + i, text, None) for i, text in enumerate(odd)] + [(1000, None, "aa"), (1001, "1", "dd")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r for r in document_languages(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    held = [i for i in range(300) if found[i]["held_out"]]
    assert len(held) > 50 and all(found[i]["lang_pred"] == langs[i] and found[i]["score"] > 0.9 for i in held)
    assert [found[i]["lang_pred"] for i in (300, 301, 302, 1000, 1001)] == [UNKNOWN] * 5
    assert found[305]["lang_pred"] == "aa"
    assert not found[304]["accepted"] and sum(found[i]["accepted"] for i in held) > 0.9 * len(held)
