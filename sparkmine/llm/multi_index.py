"""Approximate nearest neighbours by inner product with an inverted multi-index.

Vectors are cut into two halves, and each half has its own few centroids; a pair
of centroids is a cell. A query visits cells by the sum of its two half distances,
nearest first, drawing them from a heap, until the visited cells hold a given
share of all vectors. What they hold is ranked by the exact inner product. The
share is measured: it is the smallest that reaches the wanted recall for queries
of the training sample against brute force.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.exact_search import QUERY_BLOCK, VECTOR_BLOCK
from sparkmine.llm.tiles import LOWEST, best_columns, matrix, merge_lists, tile_lists, usable_vectors
from sparkmine.session import materialize

CENTROIDS = 64
SAMPLE_ROWS = 20_000
TEST_QUERIES = 400
WANTED_RECALL = 0.96


@dataclass
class MultiIndex:
    """Centroids of both vector halves, and the share of vectors that a query visits."""

    first: np.ndarray
    second: np.ndarray
    share: float

    def halves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = self.first.shape[1]
        return x[:, :cut], x[:, cut:]

    def cells(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a, b = self.halves(x)
        return nearest(a, self.first), nearest(b, self.second)

    def visit(self, query: np.ndarray, counts: np.ndarray, wanted: float) -> Iterator[tuple[int, int]]:
        """Cells in order of summed distance until they hold ``wanted`` vectors."""
        a, b = self.halves(query[None])
        far_a, far_b = -(self.first @ a[0]), -(self.second @ b[0])
        by_a, by_b = np.argsort(far_a), np.argsort(far_b)
        far_a, far_b, held = far_a[by_a].tolist(), far_b[by_b].tolist(), 0
        by_a, by_b = by_a.tolist(), by_b.tolist()
        heap = [(far_a[0] + far_b[0], 0, 0)]
        while heap and held < wanted:
            _, i, j = heapq.heappop(heap)
            yield by_a[i], by_b[j]
            held += counts[by_a[i]][by_b[j]]
            if j + 1 < len(far_b):
                heapq.heappush(heap, (far_a[i] + far_b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(far_a):
                heapq.heappush(heap, (far_a[i + 1] + far_b[0], i + 1, 0))


def nearest(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(1) - 2 * (x @ centroids.T)).argmin(1)


def _centroids(x: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    distinct = np.unique(x, axis=0)
    centres = distinct[rng.permutation(len(distinct))[:k]].copy()
    for _ in range(10):
        own = nearest(x, centres)
        size = np.bincount(own, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, own, x)
        centres[size > 0] = total[size > 0] / size[size > 0, None]
    return centres


def fit_index(sample: np.ndarray, k: int, centroids: int = CENTROIDS, recall: float = WANTED_RECALL) -> MultiIndex:
    """Train both codebooks on ``sample`` and measure the share to visit for ``recall``."""
    rng = np.random.default_rng(5)
    cut = max(1, sample.shape[1] // 2)
    index = MultiIndex(_centroids(sample[:, :cut], centroids, rng), _centroids(sample[:, cut:], centroids, rng), 1.0)
    a, b = index.cells(sample)
    counts = np.zeros((len(index.first), len(index.second)), np.int64)
    np.add.at(counts, (a, b), 1)
    needed = []
    for i in rng.permutation(len(sample))[:TEST_QUERIES]:
        scores = sample @ sample[i]
        scores[i] = LOWEST
        before, held = np.zeros(counts.shape), 0
        for cell in index.visit(sample[i], counts.tolist(), len(sample)):
            before[cell] = held
            held += counts[cell]
        top = np.argsort(-scores)[: min(k, len(sample) - 1)]
        needed.append(before[a[top], b[top]] / len(sample))
    wanted = np.concatenate(needed) if needed else np.empty(0)
    index.share = min(1.0, float(np.quantile(wanted, recall)) + 0.01) if len(wanted) else 1.0
    return index


def nearest_neighbours(
    table: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "embedding",
    sample_rows: int = SAMPLE_ROWS, recall: float = WANTED_RECALL,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found of each query, by largest inner product.

    Queries are the rows where ``is_query`` holds, candidates all other ids. All
    rows are indexed; the codebooks come from at most ``sample_rows`` of them.
    ``usable_vectors`` says which rows take part; all-zero vectors do not, nor do
    vectors of another length than most of the sample have. A query whose visited
    cells could hold fewer than ``k`` others visits on.
    """
    some = F.exists("vector", lambda x: x != 0)
    rows = materialize(usable_vectors(table, key, vector).where(some))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).toArrow()
    if not sample.num_rows:
        return merge_lists(rows.selectExpr("id AS query_id", "id AS vec_id", "0D AS score"), k)
    lengths = sample["dims"].to_numpy()
    dims = int(np.bincount(lengths).argmax())
    rows = rows.where(F.col("dims") == dims)
    index = fit_index(matrix(sample.filter(pa.array(lengths == dims))["vector"]), k, recall=recall)
    shared = rows.sparkSession.sparkContext.broadcast(index)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            t = pa.Table.from_batches([batch])
            if t.num_rows:
                a, b = shared.value.cells(matrix(t["vector"]))
                yield from t.append_column("a", pa.array(a, pa.int32())).append_column("b", pa.array(b, pa.int32())).to_batches()

    doubles = rows.select("id", F.col("vector").cast("array<double>").alias("vector"))
    placed = materialize(doubles.mapInArrow(place, "id long, vector array<double>, a int, b int"))
    counts = np.zeros((len(index.first), len(index.second)), np.int64)
    for a, b, n in placed.groupBy("a", "b").count().collect():  # at most one row per cell
        counts[a, b] = n
    wanted = max(index.share * counts.sum(), k + 1)
    slices = np.maximum(1, -(-counts.sum(1) // VECTOR_BLOCK)).tolist()
    table_of_counts = counts.tolist()
    n_queries = max(1, -(-placed.where(is_query).count() // QUERY_BLOCK))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each query to the parts of the first codebook that it visits, with a bit per visited cell."""
        for batch in batches:
            t = pa.Table.from_batches([batch])
            source, part, cells, piece = [], [], [], []
            for i, q in enumerate(matrix(t["vector"]) if t.num_rows else []):
                bits: dict[int, int] = {}
                for a, b in shared.value.visit(q, table_of_counts, wanted):
                    bits[a] = bits.get(a, 0) | 1 << b
                for a, seen in bits.items():
                    for s in range(slices[a]):
                        source.append(i), part.append(a), piece.append(s)
                        cells.append(seen - (1 << 64) if seen >> 63 else seen)
            out = t.take(pa.array(source, pa.int64())).select(["id", "vector", "q"])
            for name, values, kind in (("a", part, pa.int32()), ("s", piece, pa.int32()), ("cells", cells, pa.int64())):
                out = out.append_column(name, pa.array(values, kind))
            yield from out.to_batches(max_chunksize=10_000)

    spread = F.pmod(F.xxhash64("id"), F.lit(n_queries)).cast("int").alias("q")
    queries = placed.where(is_query).select("id", "vector", spread).mapInArrow(
        route, "id long, vector array<double>, q int, a int, s int, cells long"
    )
    pieces = F.element_at(F.array(*map(F.lit, slices)), F.col("a") + 1)
    vectors = placed.select(
        "id", "vector", "a", "b", F.pmod(F.xxhash64("id"), pieces).cast("int").alias("s"),
        F.explode(F.sequence(F.lit(0), F.lit(n_queries - 1))).alias("q"),
    )

    def score(some: pa.Table, others: pa.Table):
        others = others.sort_by("id")
        ids, query_ids = others["id"].to_numpy(), some["id"].to_numpy()
        x, y, cell = matrix(some["vector"]), matrix(others["vector"]), others["b"].to_numpy().astype(np.uint64)
        cells, found = some["cells"].to_numpy().view(np.uint64), []
        for at in range(0, len(x), 256):
            end = at + 256
            scores = x[at:end] @ y.T
            unseen = (cells[at:end, None] >> cell) & np.uint64(1) == 0
            scores[unseen | (query_ids[at:end, None] == ids)] = LOWEST
            r, c = best_columns(scores, k)
            exact = np.zeros(len(r))
            for d in range(x.shape[1]):  # one fixed order of adding, whatever the tile
                exact += x[at + r, d] * y[c, d]
            found.append((query_ids[at + r], ids[c], exact))
        return [np.concatenate(z) for z in zip(*found)]

    return merge_lists(tile_lists(queries, vectors, ["a", "s", "q"], score, "double"), k)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest other vectors found for every twentieth embedding."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_neighbours(table, F.col("id") % 20 == 0, 20)
