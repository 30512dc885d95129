"""Operators on whole texts: tokens, languages, toxicity and personal data."""

import os
import random
import re
import struct

import numpy as np
import pytest

from sparkmine.llm import bpe, language, pii, token_counts, toxicity

ODD_TEXTS = [
    None, "", " ", "Plain words, twice.", "a  b\t c\r\nd", "ΑΣ ΣΑΣ", "İstanbul é", "<|endoftext|>hi <|startoftext|>", "don't we'LL 12a3",
    "\x1ca\x1db\x00", "日本語テキスト", "🙂🙂 ok", "x" * 500 + "!?" * 300, "ab" * 3000, "Plain words, twice.",
]


@pytest.fixture(scope="module")
def definition():
    return token_counts.tokenizer_file("word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(definition):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def texts(spark, some=ODD_TEXTS):
    rows = [(i, t, "kept") for i, t in enumerate(some)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string")


def test_counts_equal_the_library(spark, definition, library):
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(texts(spark), definition).collect()}
    assert got == {i: len(library.encode(t or "", add_special_tokens=False)) for i, t in enumerate(ODD_TEXTS)}


def test_long_texts_are_encoded_in_pieces(definition, library, monkeypatch):
    counter, sizes = token_counts.PartCounter(definition), []
    encode = counter._lengths
    monkeypatch.setattr(counter, "_lengths", lambda some: sizes.extend(map(len, some)) or encode(some))
    long = " ".join(f"w{i}" for i in range(60_000))
    assert counter.count([long, "a b", None]) == [len(library.encode(t, add_special_tokens=False)) for t in (long, "a b", "")]
    assert max(sizes) <= 1 << 16


def test_encoding_and_decoding_equal_the_library(spark, definition, library):
    both = bpe.decode_tokens(bpe.encode_texts(texts(spark), definition), definition)
    for r in both.collect():
        ids = library.encode(ODD_TEXTS[r["doc_id"]] or "", add_special_tokens=False).ids
        assert bytes(r["token_ids"]) == struct.pack(f"<{len(ids)}I", *ids)
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)
        assert r["n_tokens"] == "kept"


def test_empty_table_gives_no_rows(spark, definition):
    none = texts(spark).where("doc_id < 0")
    assert bpe.encode_texts(none, definition).count() == 0
    assert language.identify_language(none, None).count() == 0
    assert toxicity.score_toxicity(none, toxicity.train_toxicity([], [])).count() == 0


def test_language_of_unseen_texts(spark):
    # Two invented languages that differ in their letters.
    rows = [(i, " ".join(("lana mola sana" if i % 2 else "krit pritz rekk").split()[j % 3] for j in range(i, i + 30)), "ab"[i % 2])
            for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.train_language_model(docs, "text", "lang")
    new = spark.createDataFrame(
        [(1, "mola mola lana", "b"), (2, "pritz krit krit", "a"), (3, "123 !?", "und"), (6, "½ ² Ⅷ ④", "und"), (4, None, "und"), (5, "", "und")],
        "doc_id bigint, text string, lang string",
    )
    for r in language.identify_language(new, model).collect():
        assert r["lang_pred"] == r["lang"] and 0 <= r["lang_score"] <= 1


def test_network_gradients_equal_finite_differences():
    model = language.ByteGru(["a", "b"])
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    x, used, owner = language.text_windows(["some words", "other words, " * 9])
    label = np.array([0, 1])[owner]

    def loss():
        p = model.position_probabilities(x)[:, np.arange(x.shape[1]), label].astype(np.float64)
        inside = np.arange(len(x))[:, None] < used
        return -np.log(p[inside]).sum() / used.sum()

    found = model.gradients(x, used, label)
    for name, at in (("bias", (0,)), ("outf", (2, 1)), ("reb", (2, 1, 3)), ("ref", (0, 4, 2)), ("inf", (2, ord("o"), 5)), ("inb", (0, ord("r"), 1))):
        before, step = model.p[name][at], 1e-2
        sides = []
        for move in (step, -step):
            model.p[name][at] = before + move
            sides.append(loss())
        model.p[name][at] = before
        assert found[name][at] == pytest.approx((sides[0] - sides[1]) / (2 * step), rel=0.05, abs=2e-5), name


def test_languages_and_toxicity_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang")
    langs = language.document_languages(spark, folder).where("held_out AND lang_pred <> 'und'").join(docs, "doc_id").where("lang IS NOT NULL")
    assert langs.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.99
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).where("toxic IN (0, 1)")
    scored = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    share = {r["toxic"]: r["share"] for r in scored.groupBy("toxic").agg({"predicted": "avg"}).toDF("toxic", "share").collect()}
    assert share[1] >= 0.9 and share[0] <= 0.02


def test_copies_leave_room_for_a_rare_language(spark):
    # Two invented languages; most texts of the first are one text, and its other texts are many.
    common = ["lana mola sana"] * 300 + [f"lana mola sana {i}" for i in range(300)]
    rows = [(t, "a") for t in common] + [(f"krit pritz rekk {i}", "b") for i in range(3)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert language.train_language_model(docs, "text", "lang", sample=8).classes == ["a", "b"]


def test_toxicity_tolerates_inserted_characters():
    # Made-up sentences; "blorg" and "snarfit" play the insults.
    calm = [f"the {a} {b} near the house was {c} today" for a in ("old", "red", "tall", "odd") for b in ("tree", "door", "bird")
            for c in ("calm", "wet", "small", "late")]
    rude = [f"{a} {w} {b}" for w in ("blorg", "snarfit")
            for a in "such what you old silly that this big real true mere sad poor dull vain weak".split() for b in ("here", "now", "sir")]
    rng = random.Random(3)
    calm += [" ".join("".join(rng.choices("aeioumnrst", k=5)) for _ in range(8)) for _ in range(60)]
    model = toxicity.train_toxicity(calm + rude, [0] * len(calm) + [1] * len(rude))
    plain, inserted, signs, clean, nothing = model.scores(["a blorg", "one snaxrfit", "b-l-o-r-g", "the tall tree", None])
    assert min(plain, inserted, signs) >= 0.5 > max(clean, nothing)


def test_pattern_spans_equal_plain_expressions():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    quad = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    random.seed(1)
    for _ in range(3000):
        text = "".join(random.choices("ab@.-+_ 012459()", k=50))
        want = [(*m.span(), 0) for m in email.finditer(text)]
        want += [(*m.span(), 1) for m in quad.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]
        assert [s for s in pii.pattern_spans(text) if s[2] < 2] == sorted(want, key=lambda s: (s[0], s[2]))


def test_disguised_data_is_added_and_plain_data_stays(spark):
    # Invented addresses and numbers.
    text = "Mail joe@site.org or ann (at) site (dot) com, call (555) 123-4567 on 2024-10-12."
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in pii.find_personal_data(rows).collect()}
    assert found[1]["pattern_spans"] == "email:5:17"
    assert [text[int(a):int(b)] for _, a, b in (s.split(":") for s in found[1]["spans"].split(","))] == [
        "joe@site.org", "ann (at) site (dot) com", "(555) 123-4567",
    ]
    assert found[2]["spans"] == found[3]["spans"] == ""


def added(text):
    known = pii.pattern_spans(text)
    return [(text[a:b], pii.KINDS[k]) for a, b, k in pii.trained_field().added_spans(text, known)]


@pytest.mark.parametrize("said, kind", [
    # Invented addresses.
    ("john.doe (at) example (dot) com", "email"),
    ("j.q.doe [at] mail [dot] example [dot] co [dot] uk", "email"),
    ("ann (at) mail.example.com", "email"),
    ("10 . 0 . 0 . 1", "ip"),
    ("127 . 0 . 0 . 1", "ip"),
])
def test_long_and_short_disguised_forms_are_found_whole(said, kind):
    assert added(f"Write to {said} today") == [(said, kind)]


def test_numbered_steps_are_no_address():
    assert added("steps 1. 2. 3. 4 follow") == []


def test_numbers_beside_plain_data_are_found():
    # Invented numbers, some in a long table row.
    assert added("555-123-4567 192.168.0.1") == [("555-123-4567", "phone")]
    assert added("10.0.0.1 (555) 123-4567 10.0.0.2 555.123.4567") == [("(555) 123-4567", "phone"), ("555.123.4567", "phone")]
    assert added("555-123-4567 192.168.0.1, " * 500) == [("555-123-4567", "phone")] * 500
    assert added("call 555-123-4567, " * 700) == [("555-123-4567", "phone")] * 700
