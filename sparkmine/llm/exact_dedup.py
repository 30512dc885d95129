"""Exact deduplication of texts by a stateful stream.

Texts are equal when they are identical after lower-casing A to Z. The table is
read as a stream of files. Its keyed state lives on disk (RocksDB) and never
expires: for each digest of a text it holds how often the text came, the row that
stays, and where that row's text lies (file and row number). Afterwards every row
that hit a known digest is compared, byte for byte, with the text at that place.
Digests shared by different texts are then resolved by the texts themselves.

With a ``state`` folder of its own a later run reads only the files that are new,
and its groups still span everything read so far.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.session import materialize, scratch_path
from sparkmine.sources.tables import exact_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # no disk space reserved per partition of the state
}
# A digest held by more than one row in HOT_SHARE is hot; there can't be more than HOT_SHARE of them.
HOT_SHARE = 1000
BROADCAST_ROWS = 100_000


def _digests(rows: DataFrame, key: str, text: str, digest_bytes: int, with_text: bool = False) -> DataFrame:
    """(id, file, row, digest, said?) of rows read from files; a null text counts as empty."""
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]
    rows = rows.select(F.col(key).alias("id"), *place, F.coalesce(text, F.lit("")).alias("said"))
    names = ["id", "file", "row", "digest"] + ["said"] * with_text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            said = batch.column("said").cast(pa.large_binary())
            found = [hashlib.sha256(t.as_py().lower()).digest()[:digest_bytes] for t in said]  # bytes: only A to Z change
            yield batch.append_column("digest", pa.array(found, pa.binary())).select(names)

    kind = dict(rows.dtypes)["id"]
    return rows.mapInArrow(run, f"id {kind}, file string, row long, digest binary" + ", said string" * with_text)


def _groups(spark: SparkSession, path: str, state: str, schema, files_per_batch: int | None, **options) -> DataFrame:
    """(digest, keep, n): the stream's state once it has read every file under ``path``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = _digests(reader.parquet(exact_path(path)), **options)
    groups = rows.groupBy("digest").agg(F.max(F.struct("id", "file", "row")).alias("keep"), F.count(F.lit(1)).alias("n"))
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    try:
        for name, value in STATE_STORE.items():
            spark.conf.set(name, value)
        query = groups.writeStream.format("noop").outputMode("update").option("checkpointLocation", state)
        query.trigger(availableNow=True).start().awaitTermination()
        held = spark.read.format("statestore").load(state)
        return held.select("key.digest", F.col("value.max").alias("keep"), F.col("value.count").alias("n"))
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def exact_duplicates(
    spark: SparkSession, path: str, key: str = "doc_id", text: str = "text",
    state: str | None = None, files_per_batch: int | None = None, digest_bytes: int = 32,
) -> DataFrame:
    """(id, keep_id, group_size, kept, digest), one row per row of the parquet table at ``path``.

    Of equal texts the row with the largest ``key`` stays; among rows equal in key
    too, the last by file and row number. Null texts equal empty ones, a null key
    is the smallest. ``digest`` is the SHA-256 of the lower-cased text, cut to
    ``digest_bytes``. Other columns of the table play no part.
    """
    table = spark.read.parquet(path)
    schema = table.select(key, text).schema
    options = {"key": key, "text": text, "digest_bytes": digest_bytes}
    groups = _groups(spark, path, state or scratch_path(spark, "texts-seen"), schema, files_per_batch, **options)
    stored = scratch_path(spark, "repeated-texts")
    groups.where("n > 1").write.parquet(stored)
    repeated = spark.read.parquet(stored)
    few = repeated.count() <= BROADCAST_ROWS
    rows = spark.read.schema(schema).parquet(exact_path(path))

    total = repeated.agg(F.sum("n")).first()[0] or 1
    slices = F.ceil(F.col("n") * HOT_SHARE / F.lit(total)).cast("int").alias("slices")
    hot = F.broadcast(repeated.where(F.col("n") * HOT_SHARE > total).select("digest", slices))

    def dealt(df: DataFrame) -> DataFrame:
        """``df`` with the rows of a hot digest dealt over slices, so that no join meets them in one task."""
        spread = F.pmod(F.xxhash64("file", "row"), F.coalesce("slices", F.lit(1))).cast("int")
        return df.join(hot, "digest", "left").withColumn("slice", spread).drop("slices")

    def copied(df: DataFrame) -> DataFrame:
        """``df``, one row per digest, copied to every slice of its digest."""
        every = F.explode(F.sequence(F.lit(0), F.coalesce("slices", F.lit(1)) - 1))
        return df.join(hot, "digest", "left").withColumn("slice", every).drop("slices")

    known = F.broadcast(copied(repeated)) if few else copied(repeated)
    at, kept_at = F.struct("file", "row"), F.struct("keep.file", "keep.row")

    # Full texts of the rows that hit a known digest, beside the text at the place that the state names.
    hits = dealt(_digests(rows, **options, with_text=True)).join(known, ["digest", "slice"])
    kept_texts = copied(hits.where(at == kept_at).select("digest", F.col("said").alias("kept_said")))
    both = hits.where(at != kept_at).join(kept_texts, ["digest", "slice"])
    lowered = F.translate("said", UPPER, LOWER)
    same = (F.col("said") == F.col("kept_said")) | (lowered == F.translate("kept_said", UPPER, LOWER))
    clashing = materialize(both.where(~same).select("digest").distinct())

    answer = [
        "id", F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("keep.id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"), (F.col("n").isNull() | (at == kept_at)).alias("kept"), "digest",
    ]
    found = dealt(_digests(rows, **options)).join(known, ["digest", "slice"], "left")
    if clashing.isEmpty():
        return found.select(answer)
    texts = hits.join(clashing, "digest", "left_semi").select("id", "file", "row", "digest", lowered.alias("said"))
    by_text = texts.groupBy("digest", "said").agg(F.max(F.struct("id", "file", "row")).alias("keep"), F.count(F.lit(1)).alias("n"))
    apart = texts.join(by_text, ["digest", "said"])
    return found.join(clashing, "digest", "left_anti").select(answer).unionByName(apart.select(answer))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of equal texts, and whether it stays."""
    found = exact_duplicates(spark, f"{data_dir}/documents.parquet")
    return found.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
