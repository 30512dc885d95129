"""Merge each log file's per-key statistics into a stored report table.

The stored table has one partition per log file, holding that file's (key, n, total).
Merging a file replaces its own partition and touches no other, so the work for a file
doesn't depend on the files merged before, and merging it again changes nothing. The
report adds up the partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.text import normalize_key
from sparkmine.session import materialize, scratch_path
from sparkmine.sources.event_log import good_events
from sparkmine.sources.tables import table

STATS_SCHEMA = "key string, n bigint, total decimal(38,0), file_name string"


def per_file_key_stats(lines: DataFrame) -> DataFrame:
    """(key, n, total, file_name) over good, distinct lines with a non-empty key."""
    good = good_events(lines).select("file_name", normalize_key("event").alias("key"), "page_count")
    return (
        good.where(F.col("key") != "")
        .groupBy("file_name", "key")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("page_count").cast("decimal(38,0)")).alias("total"))
        .select("key", "n", "total", "file_name")
    )


def stored_stats(spark: SparkSession, root: str) -> DataFrame:
    """(key, n, total, file_name): the table stored under ``root``, created empty if there is none."""
    spark.createDataFrame([], STATS_SCHEMA).write.mode("append").partitionBy("file_name").parquet(root)
    return spark.read.schema(STATS_SCHEMA).parquet(root)


def merge_files(spark: SparkSession, lines: DataFrame, root: str, again: bool = False) -> None:
    """Merge the log files of ``lines`` into the table under ``root``.

    Files merged before are left out, so a stopped job goes on with the others; with
    ``again`` they are replaced by what ``lines`` holds of them. A file without a good
    line leaves no partition and is looked at each time.
    """
    merged = stored_stats(spark, root).select("file_name").distinct()
    new = lines if again else lines.join(merged, "file_name", "left_anti")
    stats = materialize(per_file_key_stats(new).repartition("file_name"))
    stats.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_name").parquet(root)


def stored_report(spark: SparkSession, root: str) -> DataFrame:
    """(key, n, total, files) over all merged files."""
    return (
        stored_stats(spark, root)
        .groupBy("key")
        .agg(F.sum("n").alias("n"), F.sum("total").cast("bigint").alias("total"), F.count(F.lit(1)).alias("files"))
    )


def event_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """(key, n, total, files): the stored table after merging every log file."""
    root = scratch_path(spark, "event-stats")
    merge_files(spark, table(spark, data_dir, "event_lines").select("file_name", "line_number", "line"), root)
    return stored_report(spark, root)
