"""The attention model's gradients and windows, and word scores against plain counts."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import tiktoken

from tavola.llm import attention_model as A
from tavola.llm import text_likelihood as L
from tavola.llm.byte_bpe import read_ranks
from tavola.llm.pieces import PATTERN

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_gradients_equal_differences():
    w = {k: v.astype(np.float64) for k, v in A.new_weights().items()}
    ids = np.random.default_rng(0).integers(0, A.VOCABULARY, (3, A.CONTEXT + 1))
    every = np.ones((3, A.CONTEXT), bool)
    loss = lambda: -A.log_probability(w, ids[:, :-1], ids[:, 1:], every).mean()
    found = A.gradients(w, ids[:, :-1], ids[:, 1:])
    for name in A.SHAPES:
        at = np.unravel_index(np.abs(found[name]).argmax(), found[name].shape)
        before, size = w[name][at], 1e-5
        w[name][at] = before + size
        up = loss()
        w[name][at] = before - size
        assert found[name][at] == pytest.approx((up - loss()) / (2 * size), rel=0.01, abs=1e-6), name
        w[name][at] = before


def test_each_id_is_scored_once_and_probabilities_add_up():
    w = A.new_weights()
    inputs = np.zeros((1, A.CONTEXT), np.int64)
    only = np.zeros((1, A.CONTEXT), bool)
    only[0, 3] = True
    all_ids = sum(math.exp(A.log_probability(w, inputs, np.full((1, A.CONTEXT), i), only)[0]) for i in range(A.VOCABULARY))
    assert all_ids == pytest.approx(1, abs=1e-3)
    for k in w:
        w[k] = np.zeros_like(w[k])
    texts = [np.zeros(n, "<u2") for n in (1, 15, 16, 17, 32, 33, 48, 49, 1000)]
    assert A.score(w, texts) == pytest.approx([-len(t) * math.log10(A.VOCABULARY) for t in texts], rel=1e-4)


def test_lessons_hold_every_id_and_end_of_every_text_once():
    lengths = [1, 2, 15, 31, 32, 33, 47, 48, 64, 65, 600, 5000]
    texts = [np.append(np.arange(n - 1) % 4000, A.END).astype("<u2") for n in lengths]
    rows = pd.DataFrame({"row": np.arange(len(texts)) * 7 - 20, "ids": [t.tobytes() for t in texts]})
    lessons = np.concatenate([w for turn in range(L.ROUNDS) for w in L._lessons(iter([rows]), turn)])
    learned = lessons[:, 1:][lessons[:, 1:] != A.NONE]
    assert Counter(learned.tolist()) == Counter(np.concatenate(texts).tolist())


def test_nothing_is_learned_after_the_end():
    ids = np.random.default_rng(1).integers(0, A.END, (2, A.CONTEXT + 1))
    ids[1, 9:] = A.NONE
    w = {k: v.astype(np.float64) for k, v in A.new_weights().items()}
    inputs, targets = np.minimum(ids[:, :-1], A.END), np.minimum(ids[:, 1:], A.END)
    loss = lambda: -A.log_probability(w, inputs, targets, ids[:, 1:] != A.NONE).mean()
    found = A.gradients(w, ids[:, :-1], ids[:, 1:])
    for name in ("shift", "first_bias", "second_bias", "place"):
        at = np.unravel_index(np.abs(found[name]).argmax(), found[name].shape)
        before = w[name][at]
        w[name][at] = before + 1e-5
        up = loss()
        w[name][at] = before - 1e-5
        assert found[name][at] == pytest.approx((up - loss()) / 2e-5, rel=0.01), name
        w[name][at] = before


def test_the_model_starts_from_the_frequency_of_ids():
    counts = np.random.default_rng(3).integers(0, 50, A.VOCABULARY)
    w = A.new_weights(counts)
    w["first"][:], w["second"][:] = 0, 0
    share = (counts + 0.5) / (counts + 0.5).sum()
    assert A.score(w, [np.array([5], "<u2"), np.array([7, 4000], "<u2")]) == pytest.approx(
        [math.log10(share[5]), math.log10(share[7] * share[4000])], rel=1e-4)


def test_the_model_learns_to_look_back():
    """Each sequence repeats three ids of its own, so only the ids before tell the next one."""
    draw = np.random.default_rng(2)
    repeated = lambda n: np.tile(draw.integers(0, 40, (n, 3)), (1, 12))[:, :A.CONTEXT + 1]
    held_out = [row.astype("<u2") for row in repeated(50)]
    before = A.score(A.new_weights(), held_out).mean()
    after = A.score(A.train(A.new_weights(), (repeated(64) for _ in range(400)), 0.01), held_out).mean()
    by_frequency = -(A.CONTEXT + 1) * math.log10(40)
    assert after > by_frequency > before


def test_word_scores_equal_plain_counts(spark):
    draw = random.Random(6)
    made_up = lambda: " ".join(draw.choice(["the cat", "sat on", "A mat", "dog" + str(draw.randrange(400))]) for _ in range(60))
    texts = {i: made_up() for i in range(200)} | {500: None, 501: "", 502: "never seen before"}
    rows = [(i, t, 0) for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, score int")
    words = {i: [*(t or "").lower().split(), None] for i, t in texts.items()}
    out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in texts}
    # Row 0 is given twice, so its words count twice in training.
    c = Counter(w for i in texts if not out[i] for w in words[i] * (2 if i == 0 else 1))
    n, v = sum(c.values()), len(c)
    found = {r.doc_id: r for r in L.text_likelihood(docs, RANKS).collect()}
    assert len(found) == len(texts)
    for i, r in found.items():
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (out[i], len(words[i]), sum(w in c for w in words[i]), n)
        assert r.base_score == pytest.approx(sum(math.log10((c[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words[i]))
    assert L.text_likelihood(docs.where("false"), RANKS).count() == 0


def test_large_ids_stay_exact_beside_a_missing_one(spark):
    large = 2**60 + 1
    docs = spark.createDataFrame([(large, "one text"), (None, "another text")], "doc_id long, text string").coalesce(1)
    assert {r.doc_id for r in L.text_likelihood(docs, RANKS).collect()} == {large, None}


def test_subwords_equal_the_library():
    with open(RANKS, encoding="ascii") as lines:
        ranks = {token: rank for token, rank in read_ranks(lines).items() if rank < A.END}
    library = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["The CAT sat  on\n\n a mat.", None, "", " ", "\u00c9T\u00c9 \u4f60\u597d  x", "don't " * 300, "tail  "]
    lowered = [(t or "").encode().lower().decode() for t in texts]
    found = [np.frombuffer(ids, "<u2").tolist() for ids in L._subword_ids(L.Subwords(ranks), pa.array(texts)).to_pylist()]
    assert found == [[*library.encode_ordinary(t), A.END] for t in lowered]
