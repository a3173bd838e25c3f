"""The filter audit against a plain run of every order."""

import re
from itertools import permutations

from stresslens.llm.filter_audit import WORD, audit_orders, filter_interactions


def plain_audit(docs, labels):
    """Apply the filters one after another, for every order and source."""
    known = {i: (quality == 1, toxic == 1) for i, quality, toxic in labels}
    first = {}
    for i, text, _ in sorted(docs):
        first.setdefault(text or "", i)
    rows = []
    for i, text, source in docs:
        text = text or ""
        words = re.findall(WORD, text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": first[text] != i,
        }
        rows.append((source or "", {f for f, failed in fails.items() if failed}, *known.get(i, (False, False))))
    found = {}
    for part in {r[0] for r in rows}:
        mine, share = [r for r in rows if r[0] == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order, 1):
                gone, kept = [r for r in left if f in r[1]], [r for r in left if f not in r[1]]
                share[f] += len(gone)
                failing = sum(f in r[1] for r in mine)
                found[part, "".join(order), step] = [
                    len(kept), len(gone), failing - len(gone), sum(r[1] == {f} for r in mine), sum(r[2] for r in gone), sum(r[3] for r in gone)]
                left = kept
        for (p, order, step), values in found.items():
            if p == part:
                values.append(share[order[step - 1]])
    return found


def test_every_order_matches_a_plain_run(spark, tmp_path):
    varied = " ".join(f"w{i}" for i in range(210))
    texts = [varied, varied, None, "", "SHORT", "short $", "a " * 300, "A$ " * 300, varied + " #", "é" * 60 + " X", varied + " W", "a b\x0bc", "short $", varied]
    docs = [(i, text, (None, "web", "", "books")[i % 4]) for i, text in enumerate(texts)]
    labels = [(0, 1, 0), (1, 1, 1), (4, None, 1), (5, 1, None), (7, 0, 1), (12, 1, 1), (13, 1, 0), (99, 1, 1)]
    spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    rows = filter_interactions(spark, str(tmp_path)).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in rows} == plain_audit(docs, labels)
    assert len(rows) == 3 * 120 * 5


def test_counts_of_one_mask_add_up(spark):
    counts = spark.createDataFrame([("p", 1, 2, 1), ("p", 1, 3, 0), ("p", 3, 4, 2), ("p", 0, 7, 0)], "part string, mask int, documents long, lost long")
    rows = {(r["filter_order"], r["step"]): tuple(r[3:]) for r in audit_orders(counts, "part", "XY", ["lost"]).collect()}
    assert rows == {
        ("XY", 1): (7, 9, 0, 5, 3, 14), ("XY", 2): (7, 0, 4, 0, 0, 4),
        ("YX", 1): (12, 4, 0, 0, 2, 4), ("YX", 2): (7, 5, 4, 5, 1, 14),
    }
