"""Spelling variants against plain versions. All words are made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tavola.llm import spelling_variants as sv


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(texts, least_letters=6, least_count=5, times=5):
    runs = [r.encode().lower().decode() for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    counts = {w: n for w, n in Counter(runs).items() if len(w) >= least_letters and n >= least_count}
    forms, out = {}, set()
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if one_edit(word, other))
        form = near[0][1] if near and -near[0][0] >= times * n else None
        forms[word] = form, len(near)
    for word, (form, n_near) in forms.items():
        root = word
        while forms[root][0]:
            root = forms[root][0]
        out.add((word, form, root, counts[word], n_near, counts.get(form)))
    return out


def made_up_texts(seed: int) -> list[str | None]:
    draw = random.Random(seed)
    base = ["".join(draw.choices("abcdeéÉ×", k=draw.randint(5, 9))) for _ in range(60)]
    words = []
    for i, word in enumerate(base):
        words += [word] * (1 + 700 // (i + 1))
        for _ in range(6):
            at = draw.randrange(len(word))
            slip = draw.choice([word[:at] + word[at + 1:], word[:at] + draw.choice("abé") + word[at:], word[:at] + draw.choice("ABé") + word[at + 1:]])
            words += [slip] * draw.choice([1, 5, 6, 30])
    draw.shuffle(words)
    return [" ".join(words[i:i + 50]) + draw.choice([".", "\n", " 12x", ""]) for i in range(0, len(words), 50)] + [None, "", "   "]


@pytest.mark.parametrize("cell", [sv.CELL, 15])
def test_equals_plain_search(spark, monkeypatch, cell):
    monkeypatch.setattr(sv, "CELL", cell)
    texts = made_up_texts(3)
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(4)
    found = sv.spelling_variants(docs).collect()
    assert len(found) == len({r["word"] for r in found})
    assert {tuple(r) for r in found} == plain(texts)


def test_tree_finds_all_near_words():
    draw = random.Random(5)
    words = sorted({"".join(draw.choices("abcd", k=6)) for _ in range(900)})
    longer = sorted({"".join(draw.choices("abcd", k=7)) for _ in range(900)})
    for members in (words, longer):
        q, m = sv.near_words(sv._letters(members), sv._letters(words))
        expected = {(i, j) for i, a in enumerate(words) for j, b in enumerate(members) if one_edit(a, b)}
        assert len(q) == len(expected) and set(zip(q.tolist(), m.tolist())) == expected
    assert len(sv.near_words(np.zeros((0, 6), np.uint32), sv._letters(words))[0]) == 0


def test_no_words(spark):
    assert sv.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert sv.spelling_variants(spark.createDataFrame([(None,), ("a b c",)], "text string")).count() == 0
