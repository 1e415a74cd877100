"""Repeated passages against a plain search for equal stretches of 50 words."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pandas as pd

from tavola.llm.repeated_passages import GROUP, REACH, _neighbours, minimisers, repeated_passages
from tavola.llm.words import window_hashes, word_hashes


def plain_search(rows):
    texts = {i: (t or "").lower().split() for i, t in rows}
    where = defaultdict(set)
    for i, words in texts.items():
        for at in range(len(words) - 49):
            where[tuple(words[at:at + 50])].add(i)
    return {i: (len(w), len({k for at in range(len(w) - 49) if len(where[tuple(w[at:at + 50])]) > 1 for k in range(at, at + 50)}))
            for i, w in texts.items()}


def test_repeats_equal_a_plain_search(spark):
    draw = random.Random(4)
    words = lambda n: [draw.choice("abcdefghijkl") + str(draw.randrange(50)) for _ in range(n)]
    passages = [words(n) for n in (49, 50, 51, 60, 200)]
    texts = [None, "", " ".join(passages[1]), " ".join(passages[0]), "same " * 120, "same " * 70, "Same " * 49]
    for i in range(40):
        body = words(draw.randint(0, 90))
        for _ in range(draw.randint(0, 2)):
            body += draw.choice(passages) + words(draw.randint(0, 30))
        texts.append(" \n".join(body).upper() if i % 9 == 0 else " ".join(body))
    texts += [" ".join(words(80))] + [texts[10]] * 3
    rows = list(enumerate(texts))
    found = {r.doc_id: (r.n_words, r.n_repeated) for r in repeated_passages(
        spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, place int")).collect()}
    assert found == plain_search(rows)


def test_partners_behind_nearer_ones_are_found(spark):
    """Two documents share 50 words; many others share more with each, but on one side only."""
    draw, texts = random.Random(8), []
    words = lambda n: [f"w{draw.randrange(10 ** 9)}" for _ in range(n)]
    for _ in range(6):
        passage = words(50)
        place = 40 + int(minimisers(window_hashes(word_hashes(" ".join(passage)), GROUP))[0])
        for _ in range(2):
            text = words(40) + passage + words(40)
            texts.append(text)
            for _ in range(12):
                texts.append(words(40) + text[place:place + draw.randint(45, 49)] + words(40))
                texts.append(words(40) + text[place + GROUP - draw.randint(45, 49):place + GROUP] + words(40))
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    expected = plain_search(rows)
    assert sum(n > 0 for _, n in expected.values()) == 12
    assert {r.doc_id: (r.n_words, r.n_repeated) for r in repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()} == expected


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    text = " ".join(map(str, range(60)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, "x"), (2, "x")], "doc_id long, text string")
    assert sorted(map(tuple, repeated_passages(docs).select("doc_id", "n_repeated").collect())) == [(1, 0), (2, 0)]
    assert repeated_passages(docs.where("false")).count() == 0


def test_neighbours_do_not_depend_on_batches():
    """Few different words, so that runs of one document and equal contexts go on over several batches."""
    draw = np.random.default_rng(3)
    context = lambda: np.where(np.arange(REACH) < draw.integers(0, REACH + 1), 1, draw.integers(0, 3, REACH)).astype(">u4").tobytes()
    rows = pd.DataFrame([(int(draw.integers(4)), int(draw.integers(3)), place, context(), context()) for place in range(200)],
                        columns=["start", "doc_id", "place", "after", "before"]).sort_values(["start", "doc_id"], ignore_index=True)
    for order in ("after", "before"):
        whole = pd.concat(_neighbours(iter([rows]), order), ignore_index=True)
        assert whole["place"].tolist() == rows["place"].tolist() and whole["found"].any()
        for size in (1, 2, 7, 60):
            parts = [rows.iloc[at:at + size] for at in range(0, len(rows), size)]
            pd.testing.assert_frame_equal(pd.concat(_neighbours(iter(parts), order), ignore_index=True), whole)
