"""Credentials in texts.

Two detectors mark spans. Known forms (assignments to names such as ``password``, access keys,
long hexadecimal strings) are found by pattern. Other candidates are long unbroken strings: a
window slides over each, with counts updated by the character that enters and the one that
leaves, and the string is a secret if some window's Shannon entropy is high for its character
class. Strings that match the allow-list are not reported by this second detector.

Spans count characters; the end is exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.llm.expressions import let

KINDS = ["assign", "access", "hex", "random"]
SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"

# The forms of known secrets; the last group of each is the value.
ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"(AKIA[A-Z0-9]{12,})"
HEXADECIMAL = r"([0-9a-f]{32,})"

WINDOW = 20
# Character class -> (pattern of a whole candidate, its characters, least entropy of a window in bits).
CLASSES = {
    "hexadecimal": (r"^[0-9A-Fa-f]+$", "0123456789ABCDEFabcdef", 3.0),
    "letters_digits": (r"^[0-9A-Za-z]+$", "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", 3.7),
    "base64": (r"^[0-9A-Za-z+/_=-]+$", "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-", 3.7),
}
CANDIDATE = r"(?=[A-Za-z+/_=-]*[0-9])([A-Za-z0-9+/_=-]{20,})"
# Random strings mix digits with letters; words, numbers and rules of dashes do not.
MIXED = r"^(?=.*[0-9].*[0-9])(?=.*[A-Za-z].*[A-Za-z])"
# Harmless strings that look random: UUIDs, dated paths and names, placeholder keys.
ALLOWED = [
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"(19|20)[0-9]{2}[-/_](0[1-9]|1[0-2])[-/_]([0-2][0-9]|3[01])",
    r"(?i)example|sample|placeholder|x{8}|0{8}|1234567",
]


def _spans(text: Column, pattern: str, kind: int, least: int = 1) -> Column:
    r"""Spans of all matches from left to right whose group, the value, has ``least`` characters.

    ``\G`` ties each match to the end of the one before, so the text between matches comes
    along and its length gives the position.
    """
    def step(state: Column, s: Column) -> Column:
        start = state["at"] + F.length(s["gap"])
        end = start + F.length(s["hit"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), s["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pieces = rf"\G((?s:.*?))({pattern})"
    parts = {name: F.regexp_extract_all(text, F.lit(pieces), F.lit(group)).alias(name)
             for group, name in enumerate(["gap", "hit", "value"], start=1)}
    none = F.array().cast(SPANS)
    found = F.aggregate(F.arrays_zip(*parts.values()), F.struct(F.lit(0).alias("at"), none.alias("spans")), step)["spans"]
    return F.when(text.rlike(pattern), F.filter(found, lambda s: F.length(s["value"]) >= least)).otherwise(none)


def highest_entropy(candidate: Column, characters: str) -> Column:
    """The highest Shannon entropy in bits of any window of a string.

    The entropy of a window of n characters is log2(n) minus the mean of log2 of each character's
    count, so only the sum of c*log2(c) is carried from window to window.
    """
    weights = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(WINDOW + 2)])
    weight = lambda count: F.get(weights, count)
    places = F.transform(F.split(candidate, ""), lambda c: F.instr(F.lit(characters), c))
    none = F.array_repeat(F.lit(0), len(characters) + 1)

    def slide(at: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            enters, leaves = F.get(at, i), F.when(i >= WINDOW, F.get(at, i - WINDOW)).otherwise(F.lit(-1))
            more = F.get(state["counts"], enters)
            counts = F.transform(state["counts"], lambda n, k: n + (k == enters).cast("int") - (k == leaves).cast("int"))
            left = F.when((leaves < 0) | (leaves == enters), F.lit(0.0)).otherwise(
                weight(F.get(state["counts"], leaves) - 1) - weight(F.get(state["counts"], leaves)))
            total = state["total"] + left + F.when(leaves == enters, F.lit(0.0)).otherwise(weight(more + 1) - weight(more))
            full = F.when(i >= WINDOW - 1, F.greatest(state["best"], F.lit(math.log2(WINDOW)) - total / WINDOW))
            return F.struct(counts.alias("counts"), total.alias("total"), F.coalesce(full, state["best"]).alias("best"))
        start = F.struct(none.alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
        return F.aggregate(F.sequence(F.lit(0), F.size(at) - 1), start, step)["best"]

    return let(places, slide)


def _is_random(candidate: Column) -> Column:
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | candidate.rlike(pattern)
    random = F.lit(False)
    for pattern, characters, least in reversed(CLASSES.values()):
        random = F.when(candidate.rlike(pattern), highest_entropy(candidate, characters) >= least).otherwise(random)
    return F.when(~candidate.rlike(MIXED) | allowed, F.lit(False)).otherwise(random)


def _without(span: Column, known: Column) -> Column:
    """What is left of a span outside the known ones: all parts that are as long as a window."""
    def parts(inside: Column) -> Column:
        def part(i: Column) -> Column:
            start = F.greatest(span["start"], F.array_max(F.transform(F.slice(inside, 1, i), lambda k: k["end"])))
            end = F.coalesce(F.get(inside, i)["start"], span["end"])
            value = F.substring(span["value"], start - span["start"] + 1, F.greatest(end - start, F.lit(0)))
            return F.struct(start.alias("start"), span["kind"].alias("kind"), end.alias("end"), value.alias("value"))
        return F.filter(F.transform(F.sequence(F.lit(0), F.size(inside)), part), lambda s: F.length(s["value"]) >= WINDOW)

    return let(F.array_sort(F.filter(known, lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))), parts)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets``: an array of (start, kind, end), ordered by start and then kind.

    ``kind`` is the place in KINDS. ``docs`` needs text; every row and column stays, except that
    a column named ``secrets`` is replaced. A null or empty text has an empty array.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    known = F.concat(_spans(text, ASSIGNMENT, 0, least=8), _spans(text, ACCESS_KEY, 1), _spans(text, HEXADECIMAL, 2))
    candidates = _spans(text, CANDIDATE, 3)

    def join(known: Column) -> Column:
        rest = F.flatten(F.transform(candidates, lambda s: _without(s, known)))
        return F.array_sort(F.concat(known, F.filter(rest, lambda s: _is_random(s["value"]))))

    return docs.withColumn("secrets", F.transform(
        let(known, join), lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; spans that overlap become one."""
    def piece(i: Column) -> Column:
        before = F.coalesce(F.array_max(F.transform(F.slice(spans, 1, i), lambda s: s["end"])), F.lit(0))
        start = F.coalesce(F.get(spans, i)["start"], F.length(text))
        return F.when(start < before, F.lit("")).otherwise(F.concat(
            F.substring(text, before + 1, start - before),
            F.when(i < F.size(spans), F.lit(mark)).otherwise(F.lit(""))))
    return F.when(F.size(spans) == 0, text).otherwise(
        F.array_join(F.transform(F.sequence(F.lit(0), F.size(spans)), piece), ""))
