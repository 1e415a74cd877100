"""The whole pipeline over a few made-up documents."""

from __future__ import annotations

import numpy as np
import tiktoken

import corpus_pipeline as C
from tavola.llm.byte_bpe import read_ranks
from tavola.llm.pieces import PATTERN


def prose(start, n=60):
    return " ".join(f"word{i}" for i in range(start, start + n))


def test_every_stage_takes_effect(spark, scratch):
    exam = prose(9000, 12)
    # The credential is made up for the test.
    texts = {1: prose(0), 2: prose(0), 3: prose(0)[:-7], 4: "too short", 5: None, 6: prose(500) + " " + exam + " tail",
             7: exam + " a b c d", 8: prose(700) + ' password = "correcthorse" end'}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, exam)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {r.doc_id: r for r in C.run(spark, scratch).collect()}
    assert {i: r.text for i, r in found.items()} == {
        1: prose(0), 6: prose(500) + "  tail", 8: prose(700) + ' [secret]" end'}
    with open(f"{C.os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken") as lines:
        library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(lines), special_tokens={})
    assert all(np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(r.text) for r in found.values())


def test_one_row_of_each_group_stays_whatever_its_id(spark, scratch):
    rows = [(None, prose(0)), (None, prose(0)[:-7]), (5, prose(100)), (5, prose(100)), (None, prose(200)), (9, prose(200)),
            (7, prose(200)), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(r) for r in C.drop_near_duplicates(spark, docs, scratch).collect()]
    assert len(found) == 5 and {(5, prose(100)), (7, prose(200)), (None, None), (None, "")} < set(found)


def test_stages_keep_the_columns_and_take_empty_tables(spark, scratch):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([], "doc_id long, text string, n_words string, n_chars long, secrets int")
    for _, stage in C.STAGES[:-1]:
        result = stage(spark, docs, scratch)
        assert result.columns == docs.columns and result.count() == 0
