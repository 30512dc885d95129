import itertools
import os
import random

import pytest

from sparkmine.operators.itemsets import PCY, apriori, count_candidates, count_itemsets, item_sets, son
from sparkmine.plans import baskets as B
from tests.helpers import assert_matches_sql, read_parts

CASES = [
    ("basket_item_support", B.BASKET_ITEM_SUPPORT_SQL),
    ("basket_item_occurrences", B.BASKET_ITEM_OCCURRENCES_SQL),
    ("frequent_items", B.FREQUENT_ITEMS_SQL),
    ("pcy_bucket_counts", B.PCY_BUCKET_COUNTS_SQL),
    ("pcy_bucket_bitmap", B.PCY_BUCKET_BITMAP_SQL),
    ("pcy_frequent_pairs", B.PCY_FREQUENT_PAIRS_SQL),
    ("pcy_pruned_pairs", B.PCY_PRUNED_PAIRS_SQL),
    ("pcy_bucket_rate", B.PCY_BUCKET_RATE_SQL),
    ("pcy_report", B.PCY_REPORT_SQL),
    ("pcy_false_positive_pairs", B.PCY_FALSE_POSITIVE_PAIRS_SQL),
    ("itemset_support", B.ITEMSET_SUPPORT_SQL),
    ("apriori_itemsets", B.APRIORI_ITEMSETS_SQL),
    ("son_candidates_report", B.SON_CANDIDATES_SQL),
    ("son_report", B.SON_REPORT_SQL),
    ("pcy_occurrence_report", B.PCY_OCCURRENCE_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_basket_reports_match_sql(spark, sf001, name, sql):
    assert_matches_sql(getattr(B, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", [("pcy_report", B.PCY_REPORT_SQL), ("itemset_support", B.ITEMSET_SUPPORT_SQL), ("son_report", B.SON_REPORT_SQL)])
def test_basket_reports_on_odd_rows(spark, odd, name, sql):
    assert_matches_sql(getattr(B, name)(spark, odd), odd, sql)


def test_chunk_counts_match_sql_small(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    assert_matches_sql(B.son_report_by_chunks(spark, d), d, B.SON_REPORT_BY_CHUNKS_SQL)


def test_pair_hash_matches_sql_small(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    assert_matches_sql(B.pcy_pair_hash(spark, d), d, B.PCY_PAIR_HASH_SQL)


def _small(spark):
    rows = [(1, [1, 2, 3]), (2, [1, 2]), (3, [1, 3]), (4, [2, 3, 4]), (5, [1, 2, 4])]
    return item_sets(spark.createDataFrame(rows, "basket_id bigint, items array<bigint>"), keep=("basket_id",))


def test_jobs_write_their_text_files(spark, scratch):
    path = os.path.join(scratch, "baskets.txt")
    with open(path, "w") as f:
        f.write("1,2,3\n1,2\n1,3\n2,3,4,4,4\n1,2,4")
    B.run_pcy(spark, path, 1, 1, 5, 3, f"{scratch}/pcy", occurrences=True)
    assert read_parts(f"{scratch}/pcy/frequent_itemsets") == ["1", "2", "3", "4", "(1,2)"]
    assert read_parts(f"{scratch}/pcy/pruned_pairs") == ["(1,3)", "(2,4)", "(3,4)"]
    B.run_son(spark, path, 0.6, f"{scratch}/son", chunks=3)
    assert read_parts(f"{scratch}/son") == ["1", "2", "3", "(1,2)"]
    with pytest.raises(ValueError, match="not 0"):
        B.run_son(spark, path, 0.6, f"{scratch}/none", chunks=0)


def test_pcy_hand_case(spark):
    pcy = PCY(_small(spark).select("items"), 1, 1, 5, 0.4)
    assert sorted(tuple(r) for r in pcy.bucket_counts().collect()) == [(0, 3), (1, 2), (2, 1), (3, 3), (4, 2)]
    assert sorted((r.i, r.j) for r in pcy.frequent_pairs().collect()) == [(1, 2), (1, 3), (2, 3), (2, 4)]
    assert sorted((r.i, r.j) for r in pcy.false_positive_pairs().collect()) == [(1, 4)]
    assert sorted((r.i, r.j) for r in pcy.pruned_pairs().collect()) == [(3, 4)]
    assert pcy.rate().first()["rate"] == pytest.approx(0.8)


def test_son_hand_case(spark):
    got = sorted(tuple(r["items"]) for r in son(_small(spark), 0.4).collect())
    assert got == [(1,), (1, 2), (1, 3), (2,), (2, 3), (2, 4), (3,), (4,)]


def _brute_frequent(baskets, t):
    sets = [set(x for x in b if x is not None) for b in baskets]
    items = sorted(set().union(*sets))
    out = {}
    for k in range(1, len(items) + 1):
        found = False
        for c in itertools.combinations(items, k):
            s = sum(1 for b in sets if set(c) <= b)
            if s >= t:
                out[c] = s
                found = True
        if not found:
            break
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_apriori_and_son_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    baskets = []
    for _ in range(60):
        b = [rnd.choice([1, 2, 3, 4, 5, 6, 7, 8]) for _ in range(rnd.randint(0, 6))]
        if rnd.random() < 0.1:
            b.append(None)
        baskets.append(b)
    baskets.append(None)
    want = _brute_frequent([b or [] for b in baskets], 6)
    df = spark.createDataFrame([(i, b) for i, b in enumerate(baskets)], "basket_id bigint, items array<bigint>")
    sets = item_sets(df, keep=("basket_id",))
    mins = spark.createDataFrame([(6,)], "min_count bigint")
    for tree_limit in (500_000, 20, 0):  # all levels in a tree, the small ones, none
        got = {tuple(r["items"]): r["support"] for r in apriori(sets.select("items"), mins, tree_limit=tree_limit).collect()}
        assert got == want
    ratio = 6 / len(baskets)
    got_son = {tuple(r["items"]): r["support"] for r in son(sets, ratio, chunks=3).collect()}
    t = max(1, int(len(baskets) * ratio))
    assert got_son == _brute_frequent([b or [] for b in baskets], t)


def test_count_candidates_counts_wide_baskets_exactly(spark):
    wide = list(range(1, 120))
    rows = [(0, wide), (1, [1, 2, 3]), (2, [2, 3]), (3, [1, 2, 3, 50])]
    sets = item_sets(spark.createDataFrame(rows, "basket_id bigint, items array<bigint>")).select("items")
    cands = spark.createDataFrame([([1, 2, 3],), ([2, 3, 50],), ([7, 8, 200],)], "items array<bigint>")
    got = {tuple(r["items"]): r["support"] for r in count_candidates(sets, cands, 3).collect()}
    assert got == {(1, 2, 3): 3, (2, 3, 50): 2, (7, 8, 200): 0}


@pytest.mark.parametrize("tree_limit", [500_000, 0])
def test_count_itemsets_of_all_sizes(spark, tree_limit):
    rnd = random.Random(3)
    baskets = [sorted(rnd.sample(range(-5, 30), rnd.randint(0, 12))) for _ in range(500)] + [list(range(-5, 200))]
    wanted = {tuple(sorted(rnd.sample(range(-5, 32), rnd.randint(1, 4)))) for _ in range(200)} | {(500,), (1, 500)}
    sets = spark.createDataFrame([(b,) for b in baskets], "items array<bigint>").repartition(3)
    candidates = spark.createDataFrame([(list(c),) for c in wanted], "items array<bigint>")
    got = {tuple(r["items"]): (r["size"], r["support"]) for r in count_itemsets(sets, candidates, tree_limit).collect()}
    assert got == {c: (len(c), sum(set(c) <= set(b) for b in baskets)) for c in wanted}


def test_itemsets_beyond_one_tree_are_counted_without_enumerating_subsets(spark, monkeypatch):
    baskets = [[i % 7, 7 + i % 5, 12 + i % 3] for i in range(200)]
    wanted = [[a, b] for a in range(7) for b in range(7, 12)] + [[0, 7, 12], [3]]
    sets = spark.createDataFrame([(b,) for b in baskets], "items array<bigint>")
    monkeypatch.setattr("sparkmine.operators.itemsets.count_candidates", None)
    got = count_itemsets(sets, spark.createDataFrame([(w,) for w in wanted], "items array<bigint>"), tree_limit=10)
    want = {tuple(w): sum(set(w) <= set(b) for b in baskets) for w in wanted}
    assert {tuple(r["items"]): r["support"] for r in got.collect()} == want


def test_store_itemsets_match_brute_force_with_repeated_rows(spark):
    from itertools import combinations

    wide = list(range(100, 160))
    rows = [(1, 1, [1, 2, 3]), (1, 2, [1, 2]), (1, 2, [1, 2]), (1, 3, wide), (1, 3, wide), (1, 4, [2, 3, 100])]
    rows += [(2, 5, [1, 2]), (2, 6, [3]), (2, 7, [3, 4]), (2, 7, [3, 4, 5])]
    got = B.store_itemsets(spark.createDataFrame(rows, "store_id int, basket_id bigint, items array<bigint>")).collect()
    want = {}
    for store in (1, 2):
        mine = [(b, set(i)) for s, b, i in rows if s == store]
        for size in (1, 2, 3):
            for c in combinations(sorted({x for _, i in mine for x in i}), size):
                ids = [b for b, i in mine if i.issuperset(c)]
                if len(set(ids)) >= 2:
                    want[store, c] = len(ids)
    assert {(r["store_id"], tuple(r["items"])): r["support"] for r in got} == want


def test_pcy_job_writes_itemsets_and_pruned_pairs(spark, scratch):
    from sparkmine.plans.baskets import run_pcy

    path = os.path.join(scratch, "baskets.txt")
    with open(path, "w") as f:
        f.write("1,2,3\n1,2\n1,3\n2,3,4\n1,2,4")
    run_pcy(spark, path, 1, 1, 5, 2, os.path.join(scratch, "out"))
    assert read_parts(os.path.join(scratch, "out", "frequent_itemsets")) == [
        "1", "2", "3", "4", "(1,2)", "(1,3)", "(2,3)", "(2,4)"
    ]
    assert read_parts(os.path.join(scratch, "out", "pruned_pairs")) == ["(3,4)"]
