"""Words of a text as 64-bit hashes, and the word shingles made of them.

A word is a run of bytes other than space and the control characters 9 to 13;
A to Z count as lower case. Hashes are computed for all words of a text at once
from running sums, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_STEP = 0x9E3779B97F4A7C15 | 1
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(20_011).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    held = _powers.get(base)
    if held is None or len(held) < n:
        steps = np.full(max(n, 1 << 14), base, np.uint64)
        steps[0] = 1
        held = np.multiply.accumulate(steps)
        if n <= 2 * BLOCK_BYTES:
            _powers[base] = held
    return held[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash_block(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACE[data]
    edge = np.flatnonzero(np.diff(inside))
    start, end = edge[::2], edge[1::2]
    if not len(start):
        return np.empty(0, np.uint64), start
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _powers_of(_STEP, len(data)), out=total[1:])
    return mix((total[end] - total[start]) * _powers_of(_STEP_INVERSE, len(data))[start]), start


def _placed_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word and the byte where it starts."""
    if len(data) <= BLOCK_BYTES:
        return _hash_block(data)
    parts, at = [], 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        while end < len(data):  # move the cut to the next white space
            gap = np.flatnonzero(_SPACE[data[end : end + 4096]])
            if len(gap):
                end += int(gap[0])
                break
            end = min(end + 4096, len(data))
        hashes, start = _hash_block(data[at:end])
        parts.append((hashes, start + at))
        at = end
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def _utf8(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word of ``text``, in order; none for a null or blank text."""
    return _placed_words(_utf8(text))[0]


def words_by_line(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word of ``text``, in order, and the number of its line."""
    data = _utf8(text)
    words, start = _placed_words(data)
    return words, np.searchsorted(np.flatnonzero(data == 10), start)


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of ``width`` words; fewer words make one run."""
    runs = max(1, len(words) - width + 1)
    out = np.full(runs, min(width, len(words)), np.uint64)
    for i in range(min(width, len(words))):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += words[i : i + runs]
    return mix(out)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words; a shorter text is one run."""
    words = word_hashes(text)
    if not len(words):
        return words
    runs = np.sort(run_hashes(words, width))  # np.unique builds a hash table, at several times the cost
    new = np.ones(len(runs), bool)
    np.not_equal(runs[1:], runs[:-1], out=new[1:])
    return runs[new]


def byte_slices(batch: pa.RecordBatch, text_column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``limit`` bytes of text each."""
    if batch.num_rows == 0:
        return
    sizes = np.nan_to_num(
        pc.binary_length(batch.column(text_column)).to_numpy(zero_copy_only=False).astype(float)
    )
    ends = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop
