"""Operators on texts leave a table's other columns as they are."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tavola.llm.byte_bpe import encode_and_decode
from tavola.llm.decontamination import mark_benchmark_text
from tavola.llm.html_text import extract_text
from tavola.llm.near_duplicates import near_duplicates

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
LARGE = 2**60 + 1


def test_large_ids_and_other_types_stay_exact_beside_nulls(spark):
    docs = (spark.createDataFrame([(LARGE, "one text"), (None, None)], "doc_id long, text string").coalesce(1)
            .withColumns({"at": F.lit("2024-01-02 03:04:05").cast("timestamp"), "parts": F.array(F.lit(1), F.lit(2)),
                          "pair": F.struct(F.lit(LARGE).alias("a"), F.lit(None).cast("date").alias("b"))}))
    others = ["doc_id", "at", "parts", "pair"]
    expected = {str(r) for r in docs.select(*others).collect()}
    items = spark.createDataFrame([("i", "one text")], "item_id string, text string")
    for result in (encode_and_decode(docs, RANKS), mark_benchmark_text(docs, items), extract_text(docs.withColumnRenamed("text", "html"))):
        assert {str(r) for r in result.select(*others).collect()} == expected
    assert {r.doc_id for r in near_duplicates(docs).collect()} == {LARGE, None}
