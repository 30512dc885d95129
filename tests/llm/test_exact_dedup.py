import hashlib
import os

import pytest

from sparkmine.llm.exact_dedup import LOWER, UPPER, document_copies, exact_duplicates

SAID = ["Same words", "same WORDS", "same words ", "É", "é", None, "", "alone", "alone too", "x" * 100_000, "X" * 100_000]
DOWN = str.maketrans(UPPER, LOWER)


def _groups(rows):
    groups = {}
    for i, (key, said) in enumerate(rows):
        groups.setdefault((said or "").translate(DOWN), []).append((key, i))
    return sorted((key, max(g)[0], len(g), (key, i) == max(g)) for g in groups.values() for key, i in g)


@pytest.mark.parametrize("digest_bytes", [32, 1, 0])
def test_groups_equal_brute_force_even_when_digests_clash(spark, scratch, digest_bytes):
    rows = [(i, said) for i, said in enumerate(SAID * 2)]
    path = os.path.join(scratch, "docs.parquet")
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(path)
    got = exact_duplicates(spark, path, files_per_batch=2, digest_bytes=digest_bytes).drop("digest").collect()
    assert sorted(map(tuple, got)) == _groups(rows)


def test_later_run_reads_new_files_only_and_knows_the_old_texts(spark, scratch):
    path, state = os.path.join(scratch, "docs.parquet"), os.path.join(scratch, "state")
    spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string").write.parquet(path)
    assert all(r["kept"] for r in exact_duplicates(spark, path, state=state).collect())
    spark.createDataFrame([(3, "A"), (4, "c")], "doc_id long, text string").write.mode("append").parquet(path)
    got = exact_duplicates(spark, path, state=state).drop("digest").collect()
    assert sorted(map(tuple, got)) == [(1, 3, 2, False), (2, 2, 1, True), (3, 3, 2, True), (4, 4, 1, True)]


def test_repeated_and_null_keys_keep_one_row_per_text(spark, scratch):
    path = os.path.join(scratch, "docs.parquet")
    rows = [(7, "a"), (7, "a"), (None, "a"), (None, "b"), (None, "b")]
    spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.parquet(path)
    got = exact_duplicates(spark, path).collect()
    assert len(got) == 5 and sum(r["kept"] for r in got) == 2
    assert {(r["keep_id"], r["group_size"]) for r in got} == {(7, 3), (None, 2)}


def test_empty_table(spark, scratch):
    path = os.path.join(scratch, "docs.parquet")
    spark.createDataFrame([], "doc_id long, text string").write.parquet(path)
    assert exact_duplicates(spark, path).collect() == []


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_documents(spark, data_root, folder):
    docs = spark.read.parquet(os.path.join(data_root, folder, "documents.parquet")).select("doc_id", "text").collect()
    got = document_copies(spark, os.path.join(data_root, folder)).collect()
    best, size = {}, {}
    for key, said in docs:
        said = (said or "").translate(DOWN)
        best[said] = max(best.get(said, key), key)
        size[said] = size.get(said, 0) + 1
    want = sorted((k, best[s], size[s], hashlib.sha256(s.encode()).hexdigest()) for k, s in ((k, (t or "").translate(DOWN)) for k, t in docs))
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == want
    assert sum(r["kept"] for r in got) == len(best)
