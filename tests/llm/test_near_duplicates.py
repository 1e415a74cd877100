"""Near duplicates against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from tavola.llm import near_duplicates as N
from tavola.llm.components import connected_components

SCHEMA = "doc_id long, text string, component_id string"


def brute_force(rows, words, percent):
    def shingles(text):
        parts = (text or "").encode().lower().split()
        size = min(words, len(parts))
        return {tuple(parts[i:i + size]) for i in range(len(parts) - size + 1)} if size else set()

    sets = {i: shingles(text) for i, text in rows}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def made_up_texts():
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(2, 6)))
    texts = [None, "", " \t\n", "One", "one", "one two", "ONE\ttwo", "one  two three", "x " * 5000, "x " * 5000]
    for _ in range(12):
        base = [word() for _ in range(draw.randint(20, 200))]
        for _ in range(draw.randint(1, 12)):
            copy = list(base)
            for _ in range(draw.randint(0, max(1, len(base) // 14))):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    return list(enumerate(texts, start=3))


@pytest.mark.parametrize("words", [2, 5])
def test_groups_equal_those_of_all_pairs(spark, words, monkeypatch):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in N.near_duplicates(docs, words, 80).collect()}
    assert found == brute_force(rows, words, 80)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = [(1, "a b c d e f", ""), (1, "a b c d e f", ""), (None, "a b c d e f", ""), (None, "g h i", ""), (2, None, "")]
    found = sorted(map(tuple, N.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert found == sorted([(1, 2, 1, True), (1, 2, 1, True), (None, 2, 1, False), (None, 1, None, True),
                            (2, 0, 2, True)], key=str)
    assert N.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_blocks_of_one_bucket_meet_each_other(spark, monkeypatch):
    monkeypatch.setattr(N, "BLOCK", 3)
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA)
    found = {r.doc_id: r.component_id for r in N.near_duplicates(docs, 2, 80).collect()}
    assert found == {i: c for i, (_, c, _) in brute_force(rows, 2, 80).items()}


def test_a_long_chain_is_one_component(spark):
    links = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    assert {r.component for r in connected_components(links).collect()} == {0}
