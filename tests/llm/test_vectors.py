"""Vector operators against plain versions that look at every pair."""

import numpy as np

from stresslens.llm.exact_search import top_k, usable, whole_numbers
from stresslens.llm.near_vectors import near_vector_links

ODD = [None, [], [0.0] * 8, [1.0] * 7 + [None], [1.0] * 7 + [float("nan")], [1.0] * 7 + [float("inf")]]


def sample_vectors():
    """Groups of near vectors, single ones, equal ones and odd ones, by id."""
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(40, 8))
    near = [c + pick.normal(scale=0.12, size=8) for c in centres for _ in range(6)]
    rows = [v.tolist() for v in [*near, *pick.normal(size=(60, 8)), centres[0], centres[0], 3 * centres[0]]]
    return dict(enumerate(rows + ODD, start=5))


def test_links_match_all_pairs(spark):
    vectors = sample_vectors()
    good = {i: np.array(v) / np.linalg.norm(v) for i, v in vectors.items() if not any(v is odd for odd in ODD)}
    links = {i: {j for j in good if i in good and j != i and good[i] @ good[j] >= 0.95} for i in vectors}
    group = {i: i for i in vectors}
    for i in vectors:  # ids ascend, so the first visit has the smallest id
        if group[i] == i:
            reach = [i]
            for j in reach:
                reach += [k for k in links[j] if k not in reach]
            group.update((j, min(group[j], i)) for j in reach)
    table = spark.createDataFrame(list(vectors.items()), "id long, vector array<double>")
    for leaf_rows in (1500, 60):  # one leaf; then many leaves, some compared in blocks
        found = {r["id"]: (r["n_links"], r["component_id"]) for r in near_vector_links(table, trees=12, leaf_rows=leaf_rows).collect()}
        assert found == {i: (len(links[i]), group[i]) for i in vectors}


def test_vectors_of_every_length_are_compared(spark):
    pick = np.random.default_rng(4)
    rows = []
    for size, n in ((6, 150), (9, 400), (2, 3)):
        centres = pick.normal(size=(n, size))
        rows += [v.tolist() for c in centres for v in (c, c * 1.5 + pick.normal(scale=0.01, size=size))]
    unit = [np.array(v) / np.linalg.norm(v) for v in rows]
    want = {i: sum(len(v) == len(w) and i != j and v @ w >= 0.95 for j, w in enumerate(unit)) for i, v in enumerate(unit)}
    table = spark.createDataFrame(list(enumerate(rows)), "id long, vector array<double>")
    assert {r["id"]: r["n_links"] for r in near_vector_links(table, trees=12, leaf_rows=100).collect()} == want


def test_very_large_ids_are_searched(spark):
    top = 2**62
    table = spark.createDataFrame([(top + i, [i, 1]) for i in range(40)], "id long, vector array<long>")
    rows = top_k(table.where(f"id = {top}"), table, 2, vector_rows=8).collect()
    assert sorted(tuple(r) for r in rows) == [(top, 1, top + 1, 1), (top, 2, top + 2, 1)]


def test_top_lists_match_all_scores(spark):
    vectors = sample_vectors()
    table = spark.createDataFrame(list(vectors.items()), "id long, vector array<double>")
    whole = table.where(usable("vector")).select("id", whole_numbers("vector").alias("vector"))
    good = {i: np.floor(64 * np.array(v)).astype(int) for i, v in vectors.items() if v and all(x is not None and np.isfinite(x) for x in v)}
    want = set()
    for q in (i for i in good if i % 20 == 0):
        best = sorted((-int(good[q] @ v), i) for i, v in good.items() if i != q)[:7]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, start=1)}
    for rows in (2048, 16):
        assert {tuple(r) for r in top_k(whole.where("id % 20 = 0"), whole, 7, query_rows=rows, vector_rows=rows).collect()} == want


def test_fewer_vectors_than_asked_for(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [1, 2]), (3, [0, 1]), (None, [9, 9]), (4, None)], "id long, vector array<long>")
    rows = top_k(table.where("id = 1"), table, 20).collect()
    assert sorted(tuple(r) for r in rows) == [(1, 1, 2, 5), (1, 2, 3, 2)]
