"""Parsers against brute-force Python versions of the same rules, on random
texts built from the characters that matter (digits, separators, blanks, units)."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tavola.functions import parsing as P

ALPHABET = st.sampled_from(list("0123456789 ,.\t\nxkKmMinutes~-") + [", ", "null", "km", "min", "minutes"])
TEXTS = st.one_of(st.none(), st.lists(ALPHABET, max_size=8).map("".join))
WHITE = " \t\n\x0b\f\r"


def slot_rule(text, n):
    if text is None:
        return None
    pieces = text.split(", ")
    piece = pieces[n - 1] if n <= len(pieces) else ""
    body = piece.rstrip(WHITE)
    if body and body.isascii() and body.isdigit() and piece[:1].isdigit():
        value = int(body)
        return value if value < 2 ** 31 else None
    return None


def number_rule(text, unit_pattern):
    if text is None:
        return None
    stripped = re.sub(unit_pattern, "", text, flags=re.IGNORECASE)
    body = stripped.rstrip(WHITE)
    if re.fullmatch(r"[0-9]+(\.[0-9]*)?", body):
        return float(body)
    return None


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=40))
def test_slots_match_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(P.modifier_slot(F.col("t"), 1), P.modifier_slot(F.col("t"), 2)).collect()
    want = [(slot_rule(t, 1), slot_rule(t, 2)) for t in texts]
    assert [tuple(r) for r in got] == want


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=40))
def test_distance_and_duration_match_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(P.distance_km(F.col("t")), P.duration_min(F.col("t"))).collect()
    want = [(number_rule(t, "km"), number_rule(t, "minutes|minute|mins|min")) for t in texts]
    assert [tuple(r) for r in got] == want
