import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmine.llm.spelling import group_spellings, near_on_lists, near_words, text_words


def _one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def _brute(counts):
    near = {w: [v for v in counts if _one_apart(w, v)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) if v else None for w, v in near.items()}
    form = {w: b if b and counts[b] >= 10 * counts[w] else None for w, b in best.items()}
    out = []
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None))
    return sorted(out)


def _words(seed, n):
    """Invented words over few letters, so that many are near each other."""
    rnd = random.Random(seed)
    return sorted({"".join(rnd.choice("abé") for _ in range(rnd.randint(7, 10))) for _ in range(n)})


@pytest.mark.parametrize("longest_list,dictionary", [(24, 200_000), (3, 200_000), (2, 5), (1, 1)])
def test_near_words_match_brute_force(spark, longest_list, dictionary):
    rnd = random.Random(longest_list)
    counts = {w: rnd.choice([2, 2, 3, 40]) for w in _words(5, 900)}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = near_words(words, longest_list=longest_list, dictionary=dictionary).collect()
    want = {}
    for w in counts:
        near = [v for v in counts if _one_apart(w, v)]
        if near:
            best = min(near, key=lambda x: (-counts[x], x))
            want[w] = (len(near), best, counts[best])
    assert {r["word"]: (r["n_near"], r["form"], r["form_n"]) for r in got} == want


def test_groups_follow_forms_to_their_root(spark):
    counts = {"abcdefgh": 2, "abcdefg": 20, "abcdefx": 200, "abcdexx": 2000, "zzzzzzz": 5, "𝔘nicode": 2, "𝔘nicodé": 30, "a" * 3000: 2, "a" * 3001: 20}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [("once only",), ("short",), ("short",), (None,)]
    got = group_spellings(spark.createDataFrame(rows, "word string")).collect()
    assert sorted(map(tuple, got)) == _brute(counts)


def test_random_groups_match_brute_force(spark):
    rnd = random.Random(9)
    counts = {w: rnd.choice([2, 3, 25, 260]) for w in _words(1, 300)}
    rows = spark.createDataFrame(list(counts.items()), "word string, n int").select(F.explode(F.expr("array_repeat(word, n)")).alias("word"))
    assert sorted(map(tuple, group_spellings(rows).collect())) == _brute(counts)


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([(None,)], "word string")).collect() == []


def test_text_words(spark):
    docs = spark.createDataFrame([(1, "Lettered ÉCOLIERS, x2abcdefg short", "w"), (2, None, "w")], "doc_id long, text string, word string")
    assert [tuple(r) for r in text_words(docs).collect()] == [(1, "lettered"), (1, "Écoliers"), (1, "abcdefg")]


def test_lists_without_near_words():
    words = np.array(["abcdefg", "tuvwxyz"], object)
    none = near_on_lists(7, np.zeros(2, np.uint64), np.zeros(2, np.int64), np.full(2, 4), words, np.array([2, 2]), 24)
    assert [len(x) for x in none] == [0, 0, 0]
