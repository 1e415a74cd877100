"""The corpus jobs over a folder of tables: functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm import (byte_bpe, decontamination, html_text, packing, quality_rules, secrets, text_likelihood, token_files,
                        url_filter)
from tavola.llm import near_duplicates as nd
from tavola.llm import repeated_passages as rp
from tavola.llm import token_alignment as ta
from tavola.session import fresh_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies by two-word shingles: doc_id, n_shingles, component_id, kept."""
    return nd.near_duplicates(_table(spark, data_dir, "documents"), words=2, percent=80)


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the prose policy for every document."""
    entries = quality_rules.ledger(_table(spark, data_dir, "documents"))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("base-1")).alias("base_failed"), quality_rules.passes("prose-1").alias("kept"), "failures")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by url rules and host reputation."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of credentials in every document."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))
    of = lambda kind: F.filter("secrets", lambda s: s["kind"] == secrets.KINDS.index(kind))
    known = F.filter("secrets", lambda s: s["kind"] < secrets.KINDS.index("random"))
    count = lambda kind: F.size(of(kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secrets.listed(known), 256).alias("base_sha256"), secrets.listed(F.col("secrets")).alias("spans"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document occurs in the benchmark, and in which items."""
    marked = decontamination.mark_benchmark_text(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), columns=["doc_id"])
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    coded = byte_bpe.encode_and_decode(_table(spark, data_dir, "documents").select("doc_id", "text"),
                                       _vocabulary("byte_bpe_multi_50k.tiktoken"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    texts = html_text.extract_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 or more words that each document shares with others."""
    return rp.repeated_passages(_table(spark, data_dir, "documents"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document by word frequency and by the attention model."""
    return text_likelihood.text_likelihood(_table(spark, data_dir, "documents"), _vocabulary("byte_bpe_multi_50k.tiktoken"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and list where each one starts in them."""
    path = fresh_path(spark, "tokens")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, _vocabulary("byte_bpe_50k.json"), end_id=2)
    return token_files.token_index(spark, path)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A place for every piece of every document in training sequences of 2048 token ids."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), _vocabulary("byte_bpe_50k.json"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document, rated by the whole corpus."""
    return ta.align_tokens(_table(spark, data_dir, "documents"), _vocabulary("byte_bpe_50k.json"), _vocabulary("piece_bpe_32k.model"),
                           fresh_path(spark, "token-alignment"))
