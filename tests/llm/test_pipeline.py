"""Each stage of the corpus pipeline on small tables with null, empty and repeated rows."""

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t, lang, source in rows], COLUMNS)


def test_language_stage_drops_texts_without_letters(spark):
    # Two invented languages that differ in their letters.
    rows = [(i, f"lana mola sana {i}" if i % 2 else f"krit pritz rekk {i}", "ab"[i % 2], "web") for i in range(40)]
    docs = table(spark, rows + [(50, None, None, "web"), (51, "", "a", None), (52, "12 34", "b", "web"), (1, rows[1][1], "b", "web")])
    kept = pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted([*range(40), 1])


def test_line_stage_cuts_repeats_and_drops_what_is_left_empty(spark):
    line = "one line that comes again and again"
    docs = table(spark, [(1, line, "a", "x"), (2, f"first of its kind\n{line}", "a", "x"), (3, line, "a", "x"), (4, None, "a", "x"), (5, "", "a", "x")])
    kept = {r["doc_id"]: (r["text"], r["n_chars"]) for r in pipeline.cut_repeated_lines(spark, docs, "").collect()}
    assert kept == {1: (line, len(line)), 2: ("first of its kind", 17), 4: (None, 0), 5: ("", 0)}


def test_one_document_of_each_group_stays_whatever_the_ids(spark):
    words = [f"w{i}" for i in range(60)]
    near = [" ".join(words), " ".join(words + ["more"]), " ".join(["else"] + words)]
    rows = [(7, near[0]), (7, near[1]), (9, near[2]), (None, "alone among all the others"), (None, "alone among all the OTHERS"), (3, None), (4, "")]
    docs = table(spark, [(i, t, "a", "x") for i, t in rows])
    kept = pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(str(r["doc_id"]) for r in kept) == ["3", "4", "7", "None"]


@pytest.mark.parametrize("rows", [[], [(1, "some words here", "a", "x"), (2, None, "a", None), (3, "more words", "a", "y")]])
def test_mixture_and_tokens(spark, rows):
    mixed = pipeline.mix_sources(spark, table(spark, rows), "")
    assert {r["doc_id"] for r in mixed.collect()} <= {r[0] for r in rows}
    tokens = pipeline.encode_documents(spark, table(spark, rows), "")
    assert tokens.columns == ["doc_id", "source", "n_tokens", "token_ids"]
    assert {r["doc_id"]: r["n_tokens"] > 0 for r in tokens.collect()} == {i: bool(t) for i, t, _, _ in rows}
