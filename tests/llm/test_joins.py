"""Near duplicates, repeated lines, source mixing and vector search against brute force."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmine.llm.exact_search import exact_top_k
from sparkmine.llm.jaccard_join import near_duplicate_groups
from sparkmine.llm.line_dedup import remove_repeated_lines
from sparkmine.llm.mixing import draw_mixture, plan_mixture
from sparkmine.llm.multi_index import nearest_neighbours

SCHEMA = "doc_id bigint, text string, source string, shards string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies and near copies of a few originals, blank texts, repeated rows and keys."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    originals = [[word() for _ in range(rng.choice([3, 30, 60]))] for _ in range(12)]
    out = [(900, None), (901, ""), (902, " \n "), (None, "one two three four five six"), (903, "x y")]
    for i in range(160):
        words = list(rng.choice(originals))
        for _ in range(rng.choice([0, 0, 1, 2, 4])):
            words[rng.randrange(len(words))] = word()
        lines = [" ".join(words[j : j + 15]) for j in range(0, len(words), 15)]
        out.append((i, "\n".join(lines)))
    return [(k, t, rng.choice(["a", "b", "c", None]), "other") for k, t in out + out[20:24]]


def test_groups_equal_brute_force(spark, rows):
    sets = [shingles(t) for _, t, _, _ in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    low = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = Counter((r[0], len(s), low[g]) for r, s, g in zip(rows, sets, group))
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "n_shingles", "component_id")
    assert Counter(map(tuple, got.collect())) == want


def test_repeated_lines_equal_brute_force(spark, rows):
    one = sorted({r[:2]: r for r in rows if None not in r[:2]}.values(), key=lambda r: r[0])
    seen, want = [], defaultdict(int)
    for key, text, _, _ in one:
        for line in text.split("\n"):
            tokens = shingles(line)
            if tokens:
                want[key] += any(100 * len(tokens & s) >= 80 * len(tokens | s) for s in seen)
                seen.append(tokens)
    got = remove_repeated_lines(spark.createDataFrame(one, SCHEMA)).collect()
    assert {r["doc_id"]: r["removed_lines"] for r in got} == {r[0]: want[r[0]] for r in one}
    texts = {r[0]: r[1] for r in one}
    for r in got:
        assert len(r["text"].split("\n")) == max(1, len(texts[r["doc_id"]].split("\n")) - r["removed_lines"])


def test_short_lines_that_repeat_are_cut(spark):
    # Invented pages that end in the same short lines.
    texts = ["A first page.\n\nAll rights reserved.", "all  rights reserved.\n\nA second page.\nok", "ok", "All rights\nok then"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in remove_repeated_lines(docs).collect()}
    assert got == {0: (texts[0], 0), 1: ("\nA second page.\nok", 1), 2: ("", 1), 3: (texts[3], 0)}


def test_mixture_meets_targets_and_repeats(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    planned = plan_mixture(docs, shards=4, blocks_per_shard=8)
    got = planned.collect()
    assert len(got) == len(rows)
    assert sorted(map(str, got)) == sorted(map(str, plan_mixture(docs, shards=4, blocks_per_shard=8).collect()))
    total, taken, target, largest = sum(r["words"] for r in got), Counter(), {}, max(r["words"] for r in got)
    for r in got:
        assert len(r["shards"]) <= 3 and set(r["shards"]) <= set(range(4))
        taken[r["source"]] += r["words"] * len(r["shards"])
        target[r["source"]] = r["target_words"]
        assert r["target_words"] <= 3 * r["source_words"]
    assert sum(target.values()) == pytest.approx(total)
    assert all(abs(taken[s] - target[s]) <= largest for s in target)
    assert draw_mixture(planned).count() == sum(len(r["shards"]) for r in got)


def vectors(spark, n=600, dims=8):
    x = np.random.default_rng(2).normal(size=(n, dims)).round(2)
    x[50:90] = x[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    bad = [(n, None), (n + 1, [1.0, None] * (dims // 2)), (n + 2, [float("nan")] * dims), (None, x[0].tolist()), rows[3]]
    return x, spark.createDataFrame(rows + bad, "vec_id bigint, embedding array<double>")


def test_exact_search_equals_brute_force(spark):
    x, table = vectors(spark)
    whole = np.floor(x * 1024)
    got = exact_top_k(table, F.col("id") % 50 == 0, 7).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, len(x), 50):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(len(x)), -score)) if i != q][:7]
        want += [(q, r + 1, i, int(score[i])) for r, i in enumerate(best)]
    assert [tuple(r) for r in got] == want


def test_neighbour_recall(spark):
    x, table = vectors(spark)
    found = defaultdict(set)
    for r in nearest_neighbours(table, F.col("id") % 20 == 0, 10).collect():
        found[r["query_id"]].add(r["vec_id"])
        assert r["score"] == pytest.approx(float(x[r["query_id"]] @ x[r["vec_id"]]))
    hit = 0
    for q, ids in found.items():
        score = x @ x[q]
        least = np.sort(np.delete(score, q))[-10]
        hit += sum(score[i] >= least - 1e-9 for i in ids)
    assert len(found) == 30 and hit / 300 >= 0.9


def test_searches_of_empty_tables(spark):
    _, table = vectors(spark)
    none = table.where("vec_id < 0")
    assert exact_top_k(none, F.col("id") % 50 == 0, 7).count() == 0
    assert nearest_neighbours(none, F.col("id") % 50 == 0, 7).count() == 0
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_groups(empty).count() == plan_mixture(empty).count() == remove_repeated_lines(empty).count() == 0
