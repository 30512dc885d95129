import itertools
import os
import random

import pytest

from sparkmine.operators.similarity import similar_items
from sparkmine.operators.suggestions import mutual_friends, suggest_friends
from sparkmine.operators.visits import page_sequence_edges
from sparkmine.plans import baskets, ratings


def test_suggestions_with_a_hub_in_slices(spark):
    rnd = random.Random(4)
    edges = {(0, i) for i in range(1, 80)} | {tuple(sorted(rnd.sample(range(80), 2))) for _ in range(120)}
    knows = {p: {a + b - p for a, b in edges if p in (a, b)} for p in range(80)}
    pairs = {(a, b): len(knows[a] & knows[b]) for a, b in itertools.combinations(range(80), 2) if knows[a] & knows[b]}
    table = spark.createDataFrame(sorted(edges), "src long, dst long")
    assert {(r["a"], r["b"]): r["mutual"] for r in mutual_friends(table, slice_friends=7).collect()} == pairs
    want = []
    for p in range(80):
        others = [(-len(knows[p] & knows[o]), o) for o in range(80) if o != p and o not in knows[p] and knows[p] & knows[o]]
        want += [(p, rank, o, -m) for rank, (m, o) in enumerate(sorted(others)[:10], 1)]
    assert sorted(map(tuple, suggest_friends(table, slice_friends=7).collect())) == want


def test_similar_items_over_many_blocks(spark):
    rnd = random.Random(8)
    cells = {(u, i): rnd.choice([1.0, 2.5, 5.0]) for u in range(60) for i in range(40) if rnd.random() < 0.3 or u == 0}
    norm = {i: sum(v * v for (_, j), v in cells.items() if i == j) for i in range(40)}
    want = []
    for i in range(40):
        found = []
        for j in range(40):
            common = [u for u in range(60) if (u, i) in cells and (u, j) in cells]
            if j != i and len(common) >= 5:
                found.append((-sum(cells[u, i] * cells[u, j] for u in common) / (norm[i] * norm[j]) ** 0.5, j, len(common)))
        want += [(i, rank, j, n, pytest.approx(-s)) for rank, (s, j, n) in enumerate(sorted(found)[:10], 1)]
    table = spark.createDataFrame([(u, i, v) for (u, i), v in cells.items()], "user_id long, item long, value double")
    got = similar_items(table, item_block=7, cells_per_task=20)
    assert sorted(map(tuple, got.collect())) == want


def test_one_user_over_many_tasks(spark):
    visits = [("u", i, f"p{i * i % 50}") for i in range(400)] + [("v", 0, "only once"), ("w", 1, "a"), ("w", 0, "b")]
    table = spark.createDataFrame(visits, "user string, time int, page string").repartition(8)
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = {tuple(r) for r in page_sequence_edges(table, "user", "page", ["time"]).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert got == {(f"p{i * i % 50}", f"p{(i + 1) ** 2 % 50}") for i in range(399)} | {("b", "a")}
