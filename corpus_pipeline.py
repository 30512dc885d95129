"""Turn raw documents into training tokens.

Five stages, each over all that the one before kept: drop texts in no known
language, cut lines that repeat earlier ones, keep one document of each group of
near duplicates, mix the sources to target weights, and encode the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.bpe import encode_texts
from sparkmine.llm.jaccard_join import near_duplicate_groups
from sparkmine.llm.language import UNKNOWN, identify_language, train_language_model
from sparkmine.llm.line_dedup import remove_repeated_lines
from sparkmine.llm.mixing import draw_mixture, plan_mixture
from sparkmine.llm.token_counts import tokenizer_file
from sparkmine.session import scratch_path

LEAST_LANGUAGE_SCORE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are mainly in one of the corpus's languages; texts without letters go."""
    found = identify_language(docs, train_language_model(docs, "text", "lang"))
    known = (F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that repeat earlier ones; those left without a word go."""
    cut = remove_repeated_lines(docs).where((F.col("removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        length = F.when(F.col("removed_lines") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
        cut = cut.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; texts without words stay.

    Equal rows count once. Repeated and null ids don't matter: the row is chosen by id and text.
    """
    groups = near_duplicate_groups(docs)
    row = F.struct("doc_id", "content")
    one = groups.groupBy("group_id", F.when(F.col("group_id").isNull(), row)).agg(F.min(row).alias("one"))
    kept = one.select(F.col("one.doc_id").alias("_id"), F.col("one.content").alias("_content"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_content"))
    return docs.join(kept, same).dropDuplicates(["_id", "_content"]).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the weighted mix takes, repeats included, shuffled within output shards."""
    return draw_mixture(plan_mixture(docs)).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, source, n_tokens, token_ids): the packed training tokens of every drawn document."""
    encoded = encode_texts(docs.select("doc_id", "source", "text"), tokenizer_file("word_bpe_49k.json"), keep_text=False)
    return encoded.select("doc_id", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("mixture", mix_sources),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written and read back before the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"pipeline-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
