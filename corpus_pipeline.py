"""Clean a corpus for training: drop poor and repeated documents, remove benchmark passages and
credentials, and encode what is left.

Each stage is a function of (spark, docs, data_dir). Its result is written as Parquet and read
again as the next one's ``docs``. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm import byte_bpe, decontamination, near_duplicates, quality_rules, secrets
from tavola.session import fresh_path, work_dir

POLICY = "prose-1"
# A document that mostly consists of benchmark passages goes; others lose the passages.
MOST_HIT_PERCENT = 50


def _with_text(rows: DataFrame, columns: list[str], text: Column, changed: Column) -> DataFrame:
    """``columns`` of ``rows`` with a new text; n_chars, if there, follows where it changed."""
    n_chars = F.when(changed, F.length("_text")).otherwise(F.col("n_chars")) if "n_chars" in columns else None
    new = {"text": F.col("_text"), "n_chars": n_chars}
    return rows.withColumn("_text", text).select(
        *[new[c].cast(rows.schema[c].dataType).alias(c) if c in new else F.col(f"`{c}`") for c in columns])


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality policy; a null text fails."""
    judged = quality_rules.judge(docs.select(F.struct("*").alias("document"), "text"))
    return judged.where(quality_rules.passes(POLICY)).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep exactly one row of each group of near copies, by five-word shingles.

    It is the one with the least doc_id; rows without one come last.
    """
    work_dir(spark)
    # Written out, so that every row keeps its number.
    rows = docs.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    groups = near_duplicates.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), words=5, percent=80)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    kept = (groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
            .groupBy("component_id").agg(F.min(order)["_row"].alias("_row")))
    return rows.join(kept.select("_row"), "_row", "left_semi").select(*docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts; drop documents that mostly consist of them."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    marked = decontamination.mark_benchmark_text(docs, benchmark)
    clean = decontamination.without_hits(F.col("text"), F.col("hit_starts"), F.col("hit_ends"))
    kept = marked.where(F.col("n_hit") * 100 <= F.col("n_words") * MOST_HIT_PERCENT)
    return _with_text(kept, docs.columns, clean, F.col("n_hit") > 0)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a mark in place of every credential; all documents stay."""
    found = secrets.find_secrets(docs)
    return _with_text(found, docs.columns, secrets.redacted(F.col("text"), F.col("secrets")), F.size("secrets") > 0)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document and the text decoded from them.

    Returns doc_id, n_tokens, ids (little-endian unsigned 32-bit integers) and text.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = byte_bpe.encode_and_decode(docs.select("doc_id", "text"), ranks)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.col("decoded").alias("text"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("secret scan", redact_secrets),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; return the last one's result."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = fresh_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
