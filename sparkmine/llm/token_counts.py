"""Token counts of whole texts, as a public tokenizer file defines them.

The tokenizer runs in batches inside Arrow functions that return lengths only.
Texts are cut at white space, where a tokenizer that drops white space cannot
join anything, so the parts of a text count independently: frequent parts are
looked up, and the others of a text are encoded together in pieces of bounded size.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.words import byte_slices

BATCH_BYTES = 4 << 20
KNOWN_PARTS = 200_000
WORTH_KNOWING = 3
TOKEN_LIMIT = 2048
PIECE = 1 << 16


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer definition in ``folder`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def pieces(text: str) -> Iterator[str]:
    """``text`` cut at spaces into pieces of at most ``PIECE`` characters; a longer word stays whole."""
    start = 0
    while len(text) - start > PIECE:
        end = text.rfind(" ", start, start + PIECE + 1)
        end = end if end >= 0 else text.find(" ", start + PIECE)
        if end < 0:
            break
        yield text[start:end]
        start = end + 1
    yield text[start:]


class PartCounter:
    """Counts tokens part by part and remembers the count of frequent parts."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {"": 0}

    def _lengths(self, texts: list[str]) -> list[int]:
        return [len(x) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _total_lengths(self, texts: list[str]) -> list[int]:
        """Tokens of each text; what is encoded at once is bounded however long a text is."""
        total, held, size = [0] * len(texts), [], 0
        for i, t in enumerate(texts):
            for piece in pieces(t):
                held.append((i, piece))
                size += len(piece)
                if size >= BATCH_BYTES:
                    for (k, _), n in zip(held, self._lengths([p for _, p in held])):
                        total[k] += n
                    held, size = [], 0
        for (k, _), n in zip(held, self._lengths([p for _, p in held])):
            total[k] += n
        return total

    def count(self, texts: list[str | None]) -> list[int]:
        parts = [(t or "").replace("\n", " ").split(" ") for t in texts]
        known = self.known
        if len(known) < KNOWN_PARTS:
            seen = Counter(p for some in parts for p in some if p not in known)
            often = [p for p, n in seen.items() if n >= WORTH_KNOWING]
            known.update(zip(often, self._lengths(often)))
        rest = self._total_lengths([" ".join([p for p in some if p not in known]) for some in parts])
        return [n + sum([known[p] for p in some if p in known]) for n, some in zip(rest, parts)]


_counters: dict[int, PartCounter] = {}


def count_tokens(docs: DataFrame, definition: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """``docs`` with the token count of each whole text; a null text has none.

    ``definition`` is the JSON of a tokenizer that drops white space. Special
    strings inside a text count as the library's default has it. All columns of
    ``docs`` stay; one already named ``out`` is replaced.
    """
    docs = docs.drop(out)
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    fields = docs.select("*", F.lit(0).cast("long").alias(out)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        if key not in _counters:
            _counters[key] = PartCounter(shared.value)
        counter = _counters[key]
        for batch in batches:
            for part in byte_slices(batch, text, BATCH_BYTES):
                n = counter.count(part.column(text).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(n, pa.int64())], names=[*part.schema.names, out]
                )

    return docs.mapInArrow(run, fields)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens per document, and whether it exceeds the context length."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return count_tokens(sized, tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    )
