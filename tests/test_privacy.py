"""Old answers lose their identity, in one run or in several."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

from stresslens.plans.privacy import anonymise_stored_answers
from stresslens.sources.tables import SCHEMAS

FIELDS = ["response_id", "employee_id", "signature", "received_at", "submitted_at", "age", "sex", "marital_status", "job_family", "rooms"]


def made_up_answers():
    """Made-up answers of two years; some are sent twice, lack an employee or share a profile with few."""
    pick = random.Random(11)
    rows = []
    for i in range(400):
        at = datetime(2024, 7, 1) + timedelta(hours=pick.randint(0, 2 * 365 * 24))
        who = pick.choice([None, " ", f"e{pick.randint(1, 60)} ", f"E{pick.randint(1, 60)}"])
        rows.append((i, who, f"Name {i}", at, at, pick.randint(20, 49), pick.choice(["male", "female", None]), "single", pick.choice(["managers"] * 9 + ["crafts"]), i % 7))
    return rows + rows[::10]


def plain(rows, limit):
    rows, who = set(rows), defaultdict(set)
    profile = lambda r: (None if r[5] is None else r[5] // 10 * 10, *r[6:9])
    for r in rows:
        if r[4] < limit and (r[1] or "").strip():
            who[profile(r)].add(r[1].strip().upper())
    out = []
    for r in rows:
        if r[4] >= limit:
            out.append((*r, False))
        else:
            out.append((None,) * 4 + (datetime(r[4].year, r[4].month, 1), *(profile(r) if len(who[profile(r)]) >= 5 else (None,) * 4), r[9], True))
    return sorted(out, key=str)


def test_expired_answers_keep_no_identity(spark, tmp_path):
    rows, path = made_up_answers(), str(tmp_path / "answers")
    schema = SCHEMAS["responses"]
    table = spark.createDataFrame([tuple(dict(zip(FIELDS, r)).get(f.name) for f in schema) for r in rows], schema)
    table.write.parquet(path)

    def run(date):
        return sorted((tuple(r) for r in anonymise_stored_answers(spark, path, date).select(*FIELDS, "expired").collect()), key=str)

    first = run("2025-10-01")
    assert first == plain(rows, datetime(2024, 10, 1))
    assert run("2025-10-01") == first
    later = run("2026-07-01")
    assert len(later) == 400 and {r for r in first if r[-1]} <= set(later)
    assert all(r[-1] == (r[4] < datetime(2025, 7, 1)) and r[-1] == (r[0] is None) for r in later)
    assert [p.name for p in tmp_path.iterdir()] == ["answers"]
