"""Byte-pair encoding and decoding of whole texts with a word-level BPE vocabulary.

Each word is held as two short contiguous arrays: its parts, one per remaining
boundary, and the merge rank of every adjacent pair of parts. The smallest rank
is found by scanning, the boundary inside that pair is deleted and only the two
neighbouring ranks are looked up anew. Many words of like length take each step
together, as rows of one array. Words too long for repeated scans take their
pairs from a heap instead, which merges in the same order.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.token_counts import tokenizer_file
from sparkmine.llm.words import byte_slices

BATCH_BYTES = 4 << 20
KNOWN_BYTES = 32 << 20
ENTRY_BYTES = 200  # what a table entry takes beside its text and ids
SCAN_LIMIT = 128
ROWS = 4096
NO_MERGE = np.int32(2**31 - 1)


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for a tokenizer definition with lower-cased words and an end-of-word mark."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"] or ""
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        pairs = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int32)
        self.last = np.array([vocab[c + end] for c in letters], np.int32)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {i: t for t, i in (vocab | self.special).items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.known_words: dict[bytes, bytes] = {}
        self.known_parts: dict[str, bytes] = {"": b""}
        self.held = 0

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of adjacent parts."""
        key = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], NO_MERGE)

    def _merge_rows(self, words: list[bytes]) -> list[bytes]:
        """Packed token ids of words of like length."""
        size = np.array([len(w) for w in words])
        width = int(size.max())
        row, cols = np.arange(len(words)), np.arange(width)
        data = np.zeros((len(words), width), np.uint8)
        data[cols < size[:, None]] = np.frombuffer(b"".join(words), np.uint8)
        parts = np.pad(self.inner[data], ((0, 0), (0, 1)))
        parts[row, size - 1] = self.last[data[row, size - 1]]
        ranks = np.full((len(words), width + 1), NO_MERGE)
        live = cols[1:] < size[:, None]
        ranks[:, : width - 1][live] = self._rank(parts[:, : width - 1][live], parts[:, 1:width][live])
        out: list[bytes] = [b""] * len(words)
        while len(row):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(row)), at]
            done = best == NO_MERGE
            for r, ids, n in zip(row[done].tolist(), parts[done], size[done].tolist()):
                out[r] = ids[:n].tobytes()
            go = ~done
            row, parts, ranks, size, at, best = row[go], parts[go], ranks[go], size[go] - 1, at[go], best[go]
            if not len(row):
                break
            each = np.arange(len(row))
            moved = np.arange(width) > at[:, None]
            parts[:, :-1] = np.where(moved, parts[:, 1:], parts[:, :-1])
            ranks[:, :-1] = np.where(moved, ranks[:, 1:], ranks[:, :-1])
            parts[each, at] = self.merged[best]
            some = at > 0
            ranks[each[some], at[some] - 1] = self._rank(parts[each[some], at[some] - 1], parts[each[some], at[some]])
            some = at + 1 < size
            ranks[each, at] = NO_MERGE
            ranks[each[some], at[some]] = self._rank(parts[each[some], at[some]], parts[each[some], at[some] + 1])
        return out

    def _merge_long(self, word: bytes) -> bytes:
        """Packed token ids of one word of any length, pairs taken from a heap."""
        parts = self.inner[np.frombuffer(word, np.uint8)]
        parts[-1] = self.last[word[-1]]
        first = self._rank(parts[:-1], parts[1:])
        ids: list[int | None] = parts.tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        found = np.flatnonzero(first != NO_MERGE)
        heap = [(int(first[i]), int(i), ids[i], ids[i + 1]) for i in found]
        heapq.heapify(heap)
        while heap:
            rank, a, left, right = heapq.heappop(heap)
            b = after[a]
            if ids[a] != left or b == len(ids) or ids[b] != right:
                continue
            ids[a], ids[b] = int(self.merged[rank]), None
            after[a] = after[b]
            if after[a] < len(ids):
                before[after[a]] = a
            for x in (before[a], a):
                if x >= 0 and (y := after[x]) < len(ids):
                    r = int(self._rank(np.array([ids[x]]), np.array([ids[y]]))[0])
                    if r != NO_MERGE:
                        heapq.heappush(heap, (r, x, ids[x], ids[y]))
        return np.array([i for i in ids if i is not None], np.int32).tobytes()

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """Packed token ids of each word, given as UTF-8."""
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        out: list[bytes] = [b""] * len(words)
        short = [i for i in order if len(words[i]) <= SCAN_LIMIT]
        for at in range(0, len(short), ROWS):
            some = short[at : at + ROWS]
            for i, ids in zip(some, self._merge_rows([words[i] for i in some])):
                out[i] = ids
        for i in order[len(short) :]:
            out[i] = self._merge_long(words[i])
        return out

    def _split(self, part: str) -> list[bytes | int]:
        """Words (as UTF-8) and special ids of a part of a text."""
        if part.isascii() and part.isalpha():
            return [part.lower().encode()]
        out: list[bytes | int] = []
        for piece in self.specials.split(part):
            if piece in self.special:
                out.append(self.special[piece])
            elif any(unicodedata.category(c) == "Cn" for c in piece if c > "\x7f"):
                # Characters newer than Python's tables: the library knows their class.
                plain = self.library.normalizer.normalize_str(piece)
                cuts = self.library.pre_tokenizer.pre_tokenize_str(plain)
                out += [plain[a:b].encode() for _, (a, b) in cuts]
            else:
                plain = unicodedata.normalize("NFC", piece)
                plain = "".join([c.lower() for c in plain]) if "Σ" in plain else plain.lower()
                out += [w.encode() for w in self.words.findall(plain)]
        return out

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of whole texts as little-endian unsigned 32-bit integers."""
        cut = [(t or "").replace("\n", " ").split(" ") for t in texts]
        if self.held > KNOWN_BYTES:
            self.known_parts, self.known_words, self.held = {"": b""}, {}, 0
        fresh = {p: self._split(p) for p in set().union(*cut).difference(self.known_parts)}
        words = list({w for some in fresh.values() for w in some if isinstance(w, bytes)}.difference(self.known_words))
        self.known_words.update(zip(words, self.merge_words(words)))
        for part, some in fresh.items():
            self.known_parts[part] = b"".join(
                [self.known_words[w] if isinstance(w, bytes) else w.to_bytes(4, "little") for w in some]
            )
        self.held += sum(ENTRY_BYTES + 5 * len(x) for some in (fresh, words) for x in some)
        known = self.known_parts
        return [b"".join([known[p] for p in some]) for some in cut]

    def decode(self, packed: list[bytes | None]) -> list[str]:
        """Texts of packed ids: the tokens joined by spaces, special ones included."""
        names = self.names
        return [" ".join([names[i] for i in np.frombuffer(ids or b"", "<u4").tolist()]) for ids in packed]


_coders: dict[int, WordBpe] = {}


def _mapped(docs: DataFrame, definition: str, source: str, out: str, kind: str, keep_source: bool, work) -> DataFrame:
    docs = docs.drop(out)
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    kept = [c for c in docs.columns if keep_source or c != source]
    fields = docs.select(*[F.col(f"`{c}`") for c in kept], F.lit(None).cast(kind).alias(out)).schema
    made = pa.binary() if kind == "binary" else pa.string()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        if key not in _coders:
            _coders[key] = WordBpe(shared.value)
        for batch in batches:
            for part in byte_slices(batch, source, BATCH_BYTES):
                values = work(_coders[key], part.column(source).to_pylist())
                yield pa.RecordBatch.from_arrays([*map(part.column, kept), pa.array(values, made)], names=[*kept, out])

    return docs.mapInArrow(run, fields)


def encode_texts(docs: DataFrame, definition: str, text: str = "text", out: str = "token_ids", keep_text: bool = True) -> DataFrame:
    """``docs`` with the token ids of each whole text, packed as little-endian 32-bit integers.

    ``definition`` is the JSON of the tokenizer. Null and empty texts give no ids.
    A column already named ``out`` is replaced. Without ``keep_text`` the texts
    themselves don't travel back from the function that encodes them.
    """
    return _mapped(docs, definition, text, out, "binary", keep_text, WordBpe.encode)


def decode_tokens(docs: DataFrame, definition: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """``docs`` with the text that the packed token ids stand for; null ids give an empty text."""
    return _mapped(docs, definition, ids, out, "string", True, WordBpe.decode)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of the token ids and of the decoded text of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    definition = tokenizer_file("word_bpe_49k.json")
    encoded = encode_texts(docs, definition, keep_text=False)
    return decode_tokens(encoded, definition).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
