"""Array expressions that enumerate pairs and k-subsets inside one row.

Arrays are expected sorted ascending without repeats, so every subset comes out
sorted too. Enumeration stays in the row: no shuffle, no self-join.
"""

from __future__ import annotations

from math import comb

from pyspark.sql import Column
from pyspark.sql import functions as F


def pair_structs(items: Column) -> Column:
    """``array<struct<i, j>>`` of every pair i < j of a sorted array."""
    return F.flatten(
        F.transform(
            items,
            lambda x, p: F.transform(
                F.slice(items, p + 2, F.greatest(F.size(items), F.lit(1))),
                lambda y: F.struct(x.alias("i"), y.alias("j")),
            ),
        )
    )


def k_subsets(items: Column, k: int) -> Column:
    """``array<array>`` of all k-subsets of a sorted array, in lexicographic order.

    Nested ``transform`` over suffixes builds each subset once at the innermost
    level; ``flatten`` then removes the nesting.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    n = F.greatest(F.size(items), F.lit(1))

    def level(start: Column, chosen: list[Column]) -> Column:
        depth = len(chosen)
        return F.transform(
            F.slice(items, start, n),
            lambda y, j: F.array(*chosen, y) if depth + 1 == k else level(start + j + 1, [*chosen, y]),
        )

    out = level(F.lit(1), [])
    for _ in range(k - 1):
        out = F.flatten(out)
    return out


def largest_enumerable(k: int, limit: int) -> int:
    """Largest array size whose k-subsets number at most ``limit``."""
    n = k
    while comb(n + 1, k) <= limit:
        n += 1
    return n
