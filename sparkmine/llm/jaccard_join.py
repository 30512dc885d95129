"""Groups of near-duplicate texts by an exact Jaccard join over word shingles.

Two texts link when their sets of distinct word shingles reach a given Jaccard
similarity; linked texts form groups. The work is a grouped prefix join:

* Shingles have one global order, rare ones first. Sets that are similar enough
  must share a shingle in their prefixes, the first part of each set.
* Sets with the same prefix and size are one group. Only groups are compared, by
  size and by the places of a shared shingle, and then opened up for the exact
  test of their members.
* Each shingle first offers only pairs with one centre, the group where it comes
  earliest. What these pairs link needs no further test. Remaining pairs are
  compared only where their texts are not yet in one component, so a group of
  many copies never produces all its pairs, and no link between components is
  missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.words import byte_slices, run_hashes, shingle_set, word_hashes
from sparkmine.operators.components import connected_components
from sparkmine.session import materialize, stored

WIDTH = 5
PERCENT = 80
COUNTERS = 1 << 19
BATCH_BYTES = 8 << 20
BROADCAST_ROWS = 2_000_000


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit digest that stands for the whole set."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def shingle_counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(7)).astype(np.int64) & (COUNTERS - 1)


def shingle_frequencies(docs: DataFrame, text: str, width: int) -> np.ndarray:
    """How often shingles fall on each of a fixed number of counters, over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in byte_slices(batch, text, BATCH_BYTES):
                words = [word_hashes(value.as_py()) for value in part.column(0)]
                runs = np.concatenate([run_hashes(w, width) for w in words if len(w)] or [np.empty(0, np.uint64)])
                total += np.bincount(shingle_counter(runs), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], names=["counter", "n"])

    counted = docs.select(text).mapInArrow(run, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    table = counted.toArrow()  # at most COUNTERS rows, whatever the input
    out = np.zeros(COUNTERS, np.int64)
    out[table["counter"].to_numpy()] = table["n"].to_numpy()
    return out


def _prefixes(docs: DataFrame, key: str, text: str, width: int, percent: int) -> DataFrame:
    """(key, content, sid, n, gid, prefix) per text: its set, and the group of equal prefix and size."""
    frequency = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs, text, width))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("content"))
    kind = dict(rows.dtypes)["key"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text", BATCH_BYTES):
                sid, size, gid, prefix = [], [], [], []
                for value in part.column("text"):
                    shingles = shingle_set(value.as_py(), width)
                    n = len(shingles)
                    order = np.lexsort((shingles, frequency.value[shingle_counter(shingles)]))
                    first = shingles[order[: n - -(-percent * n // 100) + 1 if n else 0]]
                    sid.append(set_id(shingles)), size.append(n), prefix.append(first.view(np.int64))
                    gid.append(set_id(np.append(first, np.uint64(n))))
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), part.column("content"), pa.array(sid, pa.int64()), pa.array(size, pa.int64()),
                     pa.array(gid, pa.int64()), pa.array(prefix, pa.list_(pa.int64()))],
                    names=["key", "content", "sid", "n", "gid", "prefix"],
                )

    return rows.mapInArrow(run, f"key {kind}, content long, sid long, n long, gid long, prefix array<long>")


def _may_link(a: str, b: str, percent: int):
    """Size filter and positional filter for two groups that share a shingle at places ``pos``."""
    n, m, i, j = (F.col(f"{s}.{c}") for c in ("n", "pos") for s in (a, b))
    rest = F.least(n - i, m - j)
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * rest >= percent * (n + m))


def few_broadcast(ids: DataFrame) -> DataFrame:
    """``ids`` marked for broadcast if few enough; otherwise joins shuffle as usual."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, key: str, text: str, width: int, percent: int) -> DataFrame:
    """The (a, b) pairs of set ids whose sets are similar enough, by the exact sets."""
    pairs = materialize(pairs)
    needed = pairs.select(F.col("a").alias("sid")).union(pairs.select(F.col("b").alias("sid"))).distinct()
    one = sets.join(needed, "sid", "left_semi").groupBy("sid").agg(F.min(F.struct("content", "key")).alias("one"))
    one = few_broadcast(materialize(one.select("sid", "one.*")))
    # Texts travel, not their sets: they compress well, and a set is soon made.
    said = docs.select(F.col(text).alias("said"), F.xxhash64(text).alias("content"), F.col(key).alias("its_key"))
    said = said.join(one, "content").where(F.col("key").eqNullSafe(F.col("its_key"))).select("sid", "said")
    both = (
        pairs.join(said.select(F.col("sid").alias("b"), F.col("said").alias("of_b")), "b")
        .join(said.select(F.col("sid").alias("a"), F.col("said").alias("of_a")), "a")
        .select("a", "b", "of_a", "of_b")
    )

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, x = None, None
        for batch in batches:
            keep = []
            for a, of_a, of_b in zip(batch.column("a").to_pylist(), batch.column("of_a"), batch.column("of_b")):
                if a != last:  # pairs of one centre follow each other
                    last, x = a, shingle_set(of_a.as_py(), width)
                y = shingle_set(of_b.as_py(), width)
                at = np.searchsorted(x, y)
                common = int((x[np.minimum(at, len(x) - 1)] == y).sum())
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return materialize(both.mapInArrow(test, "a long, b long"))


def _components(links: DataFrame) -> DataFrame:
    nodes = links.select(F.col("a").alias("sid")).union(links.select(F.col("b").alias("sid")))
    return materialize(connected_components(nodes, links, "sid", "a", "b"))


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WIDTH, percent: int = PERCENT
) -> DataFrame:
    """(key, content, n_shingles, component_id, group_id), one row per row of ``docs``.

    ``component_id`` is the smallest key that links reach, the own one included;
    ``content`` is the xxhash64 of the text. A text with fewer than ``width``
    words is one shingle; a null or blank text has none and links with nothing.
    Equal texts always link. Null keys never stand for a group; ``group_id`` names
    each group whatever its keys, and is null for a text without words.
    """
    sets = stored(_prefixes(docs, key, text, width, percent), "shingle-sets")
    filled = sets.where("n > 0")
    members = materialize(filled.groupBy("sid").agg(F.min("gid").alias("gid"), F.min("key").alias("first_key")))
    groups = members.groupBy("gid").agg(F.min("sid").alias("head"), F.max("sid").alias("tail"))

    places = filled.select("gid", "n", F.posexplode("prefix").alias("pos", "shingle"))
    met = places.groupBy("shingle").agg(F.min("gid").alias("low"), F.max("gid").alias("high")).where("low < high")
    shared = stored(places.join(few_broadcast(materialize(met.select("shingle"))), "shingle").distinct(), "shared-shingles")
    centre = shared.groupBy("shingle").agg(F.min(F.struct("pos", "gid", "n")).alias("c")).select("shingle", "c.*")
    star = (
        centre.alias("x").join(shared.alias("y"), "shingle")
        .where((F.col("x.gid") != F.col("y.gid")) & _may_link("x", "y", percent))
        .select(F.col("x.gid").alias("x"), F.col("y.gid").alias("y"))
        .distinct()
    )
    heads = groups.select("gid", "head")
    between = (
        star.join(heads.select(F.col("gid").alias("x"), F.col("head").alias("a")), "x")
        .join(heads.select(F.col("gid").alias("y"), F.col("head").alias("b")), "y")
        .select("a", "b")
    )
    within = members.join(groups.where("head < tail"), "gid").where("sid <> head").select(F.col("head").alias("a"), F.col("sid").alias("b"))
    links = _verified(between.union(within), filled, docs, key, text, width, percent)
    part = _components(links)

    # Pairs of different components: only shingles and groups that hold more than one.
    placed = materialize(members.join(part, "sid", "left").select("sid", "gid", F.coalesce("component", "sid").alias("part")))
    spread = placed.groupBy("gid").agg(F.min("part").alias("low"), F.max("part").alias("high"))
    here = shared.join(spread, "gid")
    open_ones = here.groupBy("shingle").agg(F.min("low").alias("l"), F.max("high").alias("h")).where("l < h").select("shingle")
    here = stored(here.join(open_ones, "shingle"), "open-shingles")
    apart = (F.col("x.low") != F.col("y.low")) | (F.col("x.high") != F.col("y.high")) | (F.col("x.low") != F.col("x.high"))
    crossing = (
        here.alias("x").join(here.alias("y"), "shingle")
        .where((F.col("x.gid") < F.col("y.gid")) & apart & _may_link("x", "y", percent))
        .select(F.col("x.gid").alias("x"), F.col("y.gid").alias("y"))
        .union(spread.where("low < high").select(F.col("gid").alias("x"), F.col("gid").alias("y")))
        .distinct()
    )
    side = lambda g, s, p: placed.select(F.col("gid").alias(g), F.col("sid").alias(s), F.col("part").alias(p))
    rest = (
        crossing.join(side("x", "a", "pa"), "x").join(side("y", "b", "pb"), "y")
        .where("pa <> pb AND (x <> y OR a < b)").select("a", "b").distinct()
        .join(links.select("a", "b"), ["a", "b"], "left_anti")
    )
    more = _verified(rest, filled, docs, key, text, width, percent)
    if more.limit(1).count():
        part = _components(links.union(more))

    whole = members.join(part, "sid", "left").withColumn("part", F.coalesce("component", "sid"))
    first = whole.groupBy("part").agg(F.min("first_key").alias("component_id"))
    named = whole.join(first, "part").select("sid", "component_id", F.col("part").alias("group_id"))
    return sets.select("key", "content", "sid", "n").join(named, "sid", "left").select(
        F.col("key").alias(key), "content", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"), "group_id",
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicate_groups(docs).select("doc_id", "n_shingles", "component_id")
