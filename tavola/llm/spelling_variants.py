"""Words of a corpus that are probably other spellings of more frequent ones.

One inserted, deleted or replaced letter changes a word's letter counts by two at most, one up and
one down. So near words lie close together in the space of letter counts, where a k-d tree finds
them: a branch is left out as soon as its box asks for more than one edit. For each pair of lengths
the words left are then compared letter by letter.

The first levels of the tree spread the words over the cluster, and every word is searched for in
all cells that one edit can reach. A cell with too many words is dealt to several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.llm.subwords import slices
from tavola.session import work_dir

# Words in a cell of the tree, and in a leaf.
CELL, LEAF = 20_000, 24
# Letters with the same last five bits share a count.
LETTERS = 32
_MOST = 15
_COMPARED = 1 << 16
# Bytes of text whose words are counted together.
_SLICE = 4 << 20


def letter_counts(words: np.ndarray) -> np.ndarray:
    """Letter counts of words, given as rows of code points; 0 stands after a word's end."""
    row, at = np.nonzero(words)
    counts = np.bincount(row * LETTERS + words[row, at] % LETTERS, minlength=len(words) * LETTERS)
    return counts.reshape(-1, LETTERS).astype(np.int16)


def _letters(words: pd.Series | list[str]) -> np.ndarray:
    words = np.array(words, dtype=np.str_)
    return words.view(np.uint32).reshape(len(words), -1) if len(words) else np.zeros((0, 1), np.uint32)


def _one_edit(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether pairs of words of equal length, or of lengths that differ by one, are one edit apart."""
    n = shorter.shape[1]
    if n == longer.shape[1]:
        return (shorter != longer).sum(1) == 1
    ahead = np.cumprod(shorter == longer[:, :n], axis=1).sum(1)
    behind = np.cumprod((shorter == longer[:, 1:])[:, ::-1], axis=1).sum(1)
    return ahead + behind >= n


def near_words(members: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, member) that are one edit apart, as row numbers.

    Both are rows of code points; all members have one length, and all queries that length or one less.
    """
    same = members.shape[1] == queries.shape[1]
    points, wanted = letter_counts(members), letter_counts(queries)
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def search(inside: np.ndarray, asked: np.ndarray, up: np.ndarray, down: np.ndarray) -> None:
        """Search a box for some queries; ``up`` and ``down`` tell what edits they still have."""
        if not len(asked):
            return
        box = points[inside]
        if len(inside) > LEAF:
            # The letter and count that part the box most evenly.
            most = int(box.max())
            shares = np.array([(box > t).sum(0) for t in range(min(most, _MOST))])
            t, letter = np.unravel_index(np.minimum(shares, len(inside) - shares).argmax(), shares.shape)
            above = box[:, letter] > t
            if above.any() and not above.all():
                own = wanted[asked, letter]
                high, rise, fall = own > t, (own == t) & up, (own == t + 1) & down
                for side, stays, moves, left in ((above, high, rise, (True, False)), (~above, ~high, fall, (False, True))):
                    go = stays | moves
                    search(inside[side], asked[go], up[go] & ~(moves[go] & left[0]), down[go] & ~(moves[go] & left[1]))
                return
        step = max(1, _COMPARED // len(inside))
        for at in range(0, len(asked), step):
            part = asked[at:at + step]
            q, m = np.nonzero(np.abs(wanted[part][:, None] - box).sum(2) <= 2)
            q, m = part[q], inside[m]
            near = _one_edit(queries[q], members[m])
            found.append((q[near], m[near]))

    if len(members):
        search(np.arange(len(members)), np.arange(len(queries)), np.ones(len(queries), bool), np.full(len(queries), same))
    return tuple(np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in (0, 1))


def count_words(docs: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """Words (runs of Latin letters, A-Z lower-cased) with enough letters and occurrences: word, n."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, _SLICE):
                letters = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(part["text"], "")), "[^a-zÀ-ÿ]+", " ")
                counts = pc.split_pattern(letters, " ").flatten().value_counts()
                word = counts.field("values")
                yield pa.RecordBatch.from_arrays([word, counts.field("counts")], ["word", "n"]).filter(
                    pc.greater_equal(pc.utf8_length(word), least_letters))

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many words have each count of each letter."""
    for batch in batches:
        counts = np.minimum(letter_counts(_letters(batch["word"])), _MOST)
        letter, count = np.broadcast_to(np.arange(LETTERS), counts.shape), counts
        n = np.bincount((letter * (_MOST + 1) + count).ravel(), minlength=LETTERS * (_MOST + 1))
        yield pd.DataFrame({"key": np.arange(len(n)), "n": n})


def _first_levels(words: DataFrame) -> list[tuple[int, int]]:
    """The letters and counts that part the words in the first levels of the tree."""
    longest = words.groupBy(F.length("word")).count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    depth = max(0, int(np.ceil(np.log2(max(1, longest) / CELL))))
    rows = words.select("word").mapInPandas(_spread, "key int, n long").groupBy("key").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(LETTERS * (_MOST + 1))
    counts[rows["key"]] = rows["n"]
    above = counts.reshape(LETTERS, -1)[:, ::-1].cumsum(1)[:, ::-1][:, 1:]
    evenness = np.minimum(above, counts.sum() / LETTERS - above)
    best = evenness.argmax(1)
    order = np.argsort(-evenness.max(1), kind="stable")[:depth]
    return [(int(letter), int(best[letter])) for letter in order]


def _dealt(levels: list[tuple[int, int]]):
    """Each word once as a member of its cell, and as a query in all cells that one edit can reach."""
    letter, bound = np.array(levels, np.int64).reshape(-1, 2).T
    bits = 1 << np.arange(len(levels))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = letter_counts(_letters(batch["word"]))[:, letter]
            own, length = (counts > bound) @ bits, batch["word"].str.len()
            rise, fall = (counts == bound) * bits, (counts == bound + 1) * bits
            # Moves of a replaced letter: up, down, or both; an added letter only goes up.
            none = np.zeros((len(batch), 1), np.int64)
            up, down = np.hstack([none, rise]), np.hstack([none, fall])
            yield batch.assign(length=length, cell=own, member=True)
            for i in range(up.shape[1]):
                for j in range(down.shape[1]):
                    go = ((up[:, i] > 0) | (i == 0)) & ((down[:, j] > 0) | (j == 0))
                    to = own + up[:, i] - down[:, j]
                    yield batch[go].assign(length=length[go], cell=to[go], member=False)
                    if j == 0:
                        yield batch[go].assign(length=length[go] + 1, cell=to[go], member=False)
    return run


def _pairs(group: pd.DataFrame) -> pd.DataFrame:
    """Near words in one cell: both directions for different lengths, as only the shorter word is a query there."""
    words, n, length = group["word"].to_numpy(), group["n"].to_numpy(), group["word"].str.len().to_numpy()
    member, size = group["member"].to_numpy(), group["length"].iloc[0]
    members, out = np.flatnonzero(member), []
    for queries in (np.flatnonzero(~member & (length == size)), np.flatnonzero(~member & (length < size))):
        q, m = near_words(_letters(words[members]), _letters(words[queries]))
        q, m = queries[q], members[m]
        out.append((q, m))
        if len(q) and length[q[0]] < size:
            out.append((m, q))
    word, near = (np.concatenate([o[i] for o in out]) for i in (0, 1))
    return pd.DataFrame({"word": words[word], "near": words[near], "near_n": n[near]})


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow forms (word, form) to the last: word, root. Each pass doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()


def spelling_variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Find for each word of a corpus the more frequent word that it is probably a variant of.

    ``docs`` needs text; other columns are ignored. Words are runs of Latin letters with A-Z
    lower-cased; those with fewer than ``least_letters`` letters or ``least_count`` occurrences are
    left out. Two words are near if one letter inserted, deleted or replaced turns one into the
    other. A word's form is its most frequent near word (of equals the first in code-point order),
    if that occurs at least ``times`` as often. Returns word, form, root (the last form that forms
    lead to; the word itself without one), n, n_near (its near words) and form_n. Null and empty
    texts have no words; rows that repeat count again.
    """
    work_dir(docs.sparkSession)
    words = count_words(docs, least_letters, least_count).checkpoint()
    dealt = words.mapInPandas(_dealt(_first_levels(words)), "word string, n long, length int, cell long, member boolean")
    sizes = (dealt.where("member").groupBy("length", "cell").count()
             .select("length", "cell", F.ceil(F.col("count") / (2 * CELL)).cast("int").alias("parts")))
    part = F.when(F.col("member"), F.array(F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))).otherwise(F.sequence(F.lit(0), F.col("parts") - 1))
    pairs = (dealt.join(sizes, ["length", "cell"]).withColumn("part", F.explode(part))
             .groupBy("length", "cell", "part").applyInPandas(_pairs, "word string, near string, near_n long"))
    near = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    is_form = -F.col("best.col1") >= F.col("n") * times
    formed = words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.col1")).alias("form_n")).checkpoint()
    roots = _last_forms(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
