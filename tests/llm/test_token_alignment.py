"""Alignment of two tokenizers against a plain version over whole texts."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tavola.llm import token_alignment as ta

FIRST = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SECOND = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = [" ", " ", " ", "  ", "   ", "\n", "\t", "\r\n", "the", "cat", "Alignment", "don't", "éèç", "größe", "日本語", "12345", "!?", "\xa0", "😀",
         "▁", "xqzw", "aaaaaaa", "<s>", "<0x41>", "<|endoftext|>", "def f():", "\x1c"]


def plain(rows):
    """doc_id -> expected values, from the libraries' own encodings of whole texts."""
    a, b = Tokenizer.from_file(FIRST), sentencepiece.SentencePieceProcessor(model_file=SECOND)
    a.encode_special_tokens = True
    shown = [c for c in range(256) if chr(c).isprintable() and c != 32]
    letters = {chr(c): c for c in shown} | {chr(256 + i): c for i, c in enumerate(sorted(set(range(256)) - set(shown)))}
    a_bytes = {i: bytes(map(letters.__getitem__, t)) for t, i in a.get_vocab().items() if all(c in letters for c in t)}
    b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in range(b.get_piece_size())]
    found, counts = {}, Counter()
    for doc_id, text in rows:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        spelt = [b"".join(a_bytes[i] for i in ids_a), b"".join(b_bytes[i] for i in ids_b)]
        if not text or spelt != [(" " + text).encode()] * 2:
            found[doc_id] = None
            continue
        ends = []
        for ids, size in ((ids_a, a_bytes), (ids_b, b_bytes)):
            at, places = 0, []
            for i in ids:
                at += len(size[i])
                places.append(at)
            ends.append(places)
        borders = sorted(set(ends[0]) & set(ends[1]))
        groups, last = [], 0
        for border in borders:
            groups.append([[i for i, e in zip(ids, places) if last < e <= border] for ids, places in zip((ids_a, ids_b), ends)])
            last = border
        links = [(x, y) for one, two in groups for x in one for y in two]
        counts.update(set(links))
        found[doc_id] = ids_a, ids_b, groups, links
    highest = defaultdict(int)
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    out = {}
    for doc_id, value in found.items():
        if value is None:
            out[doc_id] = (0, 0, 0, 0, 0, 0, "")
            continue
        ids_a, ids_b, groups, links = value
        text = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        out[doc_id] = (len(ids_a), len(ids_b), len(groups), len(links), sum(counts[p] == highest[p[0]] for p in links),
                       sum(counts[p] for p in links), hashlib.sha256(text.encode()).hexdigest())
    return out


@pytest.mark.parametrize("share", [ta.SHARE, 0.02, 2.0])
def test_equals_whole_text_encodings(spark, monkeypatch, scratch, share):
    monkeypatch.setattr(ta, "SHARE", share)
    draw = random.Random(7)
    rows = [(i, "".join(draw.choices(PARTS, k=draw.randint(0, 12)))) for i in range(600)]
    rows += [(600, None), (601, ""), (602, " "), (603, "same text"), (604, "same text"), (605, "word " * 500), (606, "x" * 700)]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, n_links string").repartition(5)
    found = ta.align_tokens(docs, FIRST, SECOND, f"{scratch}/aligned").collect()
    assert len(found) == len(rows)
    expected = plain(rows)
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == expected


def test_empty_table_and_missing_ids(spark, scratch):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert ta.align_tokens(empty, FIRST, SECOND, f"{scratch}/empty").count() == 0
    docs = spark.createDataFrame([(None, "a text"), ((1 << 60) + 1, "a text"), ((1 << 60) + 1, None)], "doc_id long, text string").coalesce(1)
    found = ta.align_tokens(docs, FIRST, SECOND, f"{scratch}/ids").collect()
    assert sorted((r["doc_id"] or 0, r["n_a"]) for r in found) == [(0, 2), ((1 << 60) + 1, 0), ((1 << 60) + 1, 2)]
