"""Quality rules with a ledger of failures.

Each document is measured once and each rule is evaluated once. The ledger keeps the
measurements and one bit for every failed rule, so a policy (a named, versioned set of rules)
can be applied, changed or compared later without reading any text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.llm.expressions import SPACE, let, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5


# Rule name -> SQL condition over the measurements that fails a document.
# A rule's bit is its place in this list.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_phrases": "n_repeat_words * 100 > n_words * 20",
    "symbols": "n_symbols * 100 > n_words * 30",
    "repeated_lines": "n_dup_lines * 100 > n_lines * 30",
    "capital_letters": "n_capitals * 100 > word_chars * 50",
    "exclamation_marks": "n_exclamations * 100 > n_words * 50",
    "short_words": "word_chars < n_words * 2",
    "long_words": "word_chars > n_words * 20",
}

# Every published policy stays as it is; a change gets a new version.
POLICIES = {
    "base-1": ["too_few_words", "repeated_phrases"],
    "prose-1": list(RULES),
}


def bits(rules: list[str]) -> int:
    """The mask of some rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeated_words(parts: Column) -> Column:
    """Words inside windows that occur more than once in the same text.

    Texts whose windows all differ stop at the distinct count. In the others the windows are
    sorted, which puts equal ones side by side, and the stretches they cover are added up.
    """
    def window(i: Column) -> Column:
        return F.xxhash64(*[F.get(parts, i + k) for k in range(WINDOW)])

    def covered(places: Column) -> Column:
        ahead = F.transform(places, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - at, F.lit(WINDOW))))
        return F.aggregate(ahead, F.lit(0).cast("long"), lambda total, n: total + n)

    def places(ordered: Column) -> Column:
        repeated = F.filter(ordered, lambda w, i: (w["hash"] == F.get(ordered, i - 1)["hash"])
                            | (w["hash"] == F.get(ordered, i + 1)["hash"]))
        return F.sort_array(F.transform(repeated, lambda w: w["at"]))

    def count(hashes: Column) -> Column:
        marked = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            let(F.sort_array(marked), lambda ordered: let(places(ordered), covered)))

    starts = F.sequence(F.lit(0), F.size(parts) - WINDOW)
    return F.when(F.size(parts) <= WINDOW, F.lit(0).cast("long")).otherwise(let(F.transform(starts, window), count))


def measure(docs: DataFrame) -> DataFrame:
    """Add the measurements as columns. A null text measures as an empty one."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = let(words(F.col("text")), lambda parts: F.struct(
        F.size(parts).cast("long").alias("n_words"), _repeated_words(parts).alias("n_repeat_words")))
    lined = let(lines, lambda parts: F.struct(
        F.size(parts).cast("long").alias("n_lines"),
        (F.size(parts) - F.size(F.array_distinct(parts))).cast("long").alias("n_dup_lines")))
    return (docs.withColumns({"_words": counted, "_lines": lined})
            .withColumns({
                "n_words": F.col("_words.n_words"),
                "word_chars": F.length(F.regexp_replace(text, f"{SPACE}+", "")).cast("long"),
                "n_symbols": _count_of(text, SYMBOLS).cast("long"),
                "n_lines": F.col("_lines.n_lines"),
                "n_dup_lines": F.col("_lines.n_dup_lines"),
                "n_repeat_words": F.col("_words.n_repeat_words"),
                "n_capitals": F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("long"),
                "n_exclamations": _count_of(text, "!").cast("long"),
            }).drop("_words", "_lines"))


MEASUREMENTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
                "n_capitals", "n_exclamations"]


def judge(docs: DataFrame) -> DataFrame:
    """Add the measurements and ``failures``, the bits of all failed rules."""
    failures = F.lit(0).cast("long")
    for name, failed in RULES.items():
        failures = failures.bitwiseOR(F.when(F.expr(failed), F.lit(bits([name])).cast("long")).otherwise(F.lit(0).cast("long")))
    return measure(docs).withColumn("failures", failures)


def ledger(docs: DataFrame) -> DataFrame:
    """Return doc_id, the measurements and ``failures`` for every document.

    ``docs`` needs doc_id and text; other columns are ignored. Every row gives one row, also
    where doc_id is null or repeated. A text that is null or has no words fails too_few_words.
    """
    return judge(docs.select("doc_id", "text")).select("doc_id", *MEASUREMENTS, "failures")


def passes(policy: str) -> Column:
    """Whether a row of the ledger passes a policy."""
    return F.col("failures").bitwiseAND(F.lit(bits(POLICIES[policy])).cast("long")) == 0


def ablations(entries: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: (rule, failed, failed_alone).

    ``failed_alone`` counts the documents that would be kept without the rule. The ledger is
    first grouped by its bits, so the rules are compared on a few rows.
    """
    mask = F.lit(bits(POLICIES[policy])).cast("long")
    patterns = entries.groupBy(F.col("failures").bitwiseAND(mask).alias("failures")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(bits([rule])).cast("long").alias("bit"))
                                for rule in POLICIES[policy]]))
    n = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0)).cast("long")
    return (patterns.select("failures", "count", rules.alias("r")).groupBy(F.col("r.rule").alias("rule"))
            .agg(n(F.col("failures").bitwiseAND(F.col("r.bit")) != 0).alias("failed"),
                 n(F.col("failures") == F.col("r.bit")).alias("failed_alone")))
