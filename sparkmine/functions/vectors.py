"""Small dense-vector algebra on ``array<double>`` columns.

Dimensions are known on the driver, so sums are unrolled into plain arithmetic
that stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def dot(a: Column | str, b: Column | str, dim: int) -> Column:
    a, b = _c(a), _c(b)
    terms = [F.get(a, k) * F.get(b, k) for k in range(dim)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def squared_distance(a: Column | str, b: Column | str, dim: int) -> Column:
    a, b = _c(a), _c(b)
    out = None
    for k in range(dim):
        d = F.get(a, k) - F.get(b, k)
        out = d * d if out is None else out + d * d
    return out
