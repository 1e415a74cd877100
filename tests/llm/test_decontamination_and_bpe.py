"""Benchmark windows against a plain search; token ids against the tiktoken library."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tavola.llm import byte_bpe as B
from tavola.llm import decontamination as D
from tavola.llm import pieces

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return (text or "").encode().lower().decode()


def plain_hits(text, items):
    words = WORD.findall(lowered(text))
    hit, found = set(), set()
    for item, passage in items:
        theirs = WORD.findall(lowered(passage))
        size = min(10, len(theirs))
        windows = {tuple(theirs[i:i + size]) for i in range(len(theirs) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("limit", [D.LIMIT, 7])
def test_hits_equal_a_plain_search(spark, monkeypatch, limit):
    monkeypatch.setattr(D, "LIMIT", limit)
    draw = random.Random(2)
    text = lambda n: "".join(draw.choice(["Ab", "é", "x1", "Q"]) + draw.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(10, text(14)), (9, text(10)), (2, "Two words"), (3, None), (4, " !? "), (10, text(12))]
    texts = [None, "", "two, WORDS", "two more words"]
    texts += [text(30) + (draw.choice(items)[1] or "") + text(20) for _ in range(20)] + [text(300)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = D.mark_benchmark_text(docs, benchmark).withColumn("clean", D.without_hits(F.col("text"), F.col("hit_starts"), F.col("hit_ends")))
    for r in rows.collect():
        assert (r.n_words, r.n_hit, r["items"]) == plain_hits(texts[r.doc_id], items), texts[r.doc_id]
        assert len(WORD.findall(lowered(r.clean))) == r.n_words - r.n_hit
        assert r.n_hit or r.clean == r.text


def test_no_benchmark_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in D.mark_benchmark_text(docs, none).collect()] == [0]
    assert D.mark_benchmark_text(docs.where("false"), none).count() == 0


@pytest.fixture(scope="module")
def coders():
    with open(RANKS) as lines:
        ranks = B.read_ranks(lines)
    return B.Transducer(ranks), tiktoken.Encoding("own", pat_str=pieces.PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    draw = random.Random(8)
    alphabets = ["etaoin shr", "ab \n\t ", "éèßñ 😀漢字ا", "0123 .,'s", "aaaa", "#$%-_=*", "thingtionedhe "]
    texts = ["", " ", "a", "  \n\n x", "we'll it's", "x" * 3000, " " * 500 + "y", "=" * 200, "<|endoftext|>"]
    return texts + ["".join(draw.choice(draw.choice(alphabets[:1 + i % 7])) for _ in range(draw.randint(1, 300))) for i in range(400)]


def test_ids_equal_those_of_the_library(coders, monkeypatch):
    transducer, library = coders
    ids = lambda text: b"".join(B.PieceIds(transducer.encode_piece).encode(text))
    for text in odd_texts():
        found = ids(text)
        assert np.frombuffer(found, "<u4").tolist() == library.encode_ordinary(text), text
        assert "".join(transducer.decode(found[i:i + 4] for i in range(0, len(found), 4))) == text
    monkeypatch.setattr(pieces, "BLOCK", 7)
    monkeypatch.setattr(B, "STEPS", 50)
    for text in odd_texts()[:120]:
        assert np.frombuffer(ids(text), "<u4").tolist() == library.encode_ordinary(text), text


def test_states_do_not_depend_on_tokens_already_read(coders):
    transducer, draw = coders[0], random.Random(4)
    transducer._forget()
    for _ in range(300):
        transducer.encode_piece("".join(draw.choice("ab") for _ in range(100)))
    assert len(transducer.states) < 100


def test_a_word_of_many_texts_is_encoded_once(coders, monkeypatch):
    monkeypatch.setattr(B.PieceIds, "limit", 1)
    encoded = []
    encoder = B.PieceIds(lambda piece: encoded.append(piece) or coders[0].encode_piece(piece))
    texts = [f"start{i} wordone wordtwo wordthree" for i in range(50)] + [None, ""]
    joined, starts = B._encode(encoder, pa.array(texts))
    assert [encoded.count(" " + w) for w in ("wordone", "wordtwo", "wordthree")] == [1, 1, 1]
    found = [np.frombuffer(joined[a:b], "<u4").tolist() for a, b in zip(starts, starts[1:])]
    assert found == [coders[1].encode_ordinary(t or "") for t in texts]


def test_documents_make_the_round_trip(spark, coders):
    texts = [None, *odd_texts()[:40]]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = B.encode_and_decode(docs, RANKS).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.decoded == text
        assert np.frombuffer(r.ids, "<u4").tolist() == coders[1].encode_ordinary(text)
    assert B.encode_and_decode(docs.where("false"), RANKS).count() == 0
