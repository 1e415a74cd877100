"""How the tokens of two tokenizers correspond over a corpus.

Both tokenizers cut the same bytes. Places where tokens of both end split a text into groups, and
tokens that share a group are linked. Most groups hold one token of each, with the same bytes. For
those a fixed table tells the second id from the first, so they are counted in vectors as long as
the first vocabulary. Only the pairs of other groups are counted by a shuffle.

Neither tokenizer joins a word to a space after it, so every distinct word of a batch is cut and
aligned once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.llm.subwords import RUN, Subwords, Words, distinct_words, gathered, ranks_of, slices
from tavola.session import work_dir

# Pairs with at least this share of all (document, pair) rows are looked up in every task: at most 1 / SHARE pairs.
SHARE = 1e-6
# Bytes of text that are aligned together; each takes some fifty bytes of memory.
SLICE = 4 << 20
_SPACES = rf"{RUN}|  | $"


class Aligned(NamedTuple):
    """The tokens of some distinct words; ``valid`` tells whether both tokenizers give a word's bytes."""

    valid: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    same: np.ndarray  # First ids of links to the second id with the same bytes, word by word.
    n_same: np.ndarray
    pairs: np.ndarray  # All other links as first id << 16 | second id, word by word.
    n_pairs: np.ndarray
    listed: list[bytes]  # Groups as text, each with ";" at its end.


def _ragged(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(parts), np.uint8), np.fromiter(map(len, parts), np.int64, len(parts))


class Aligner:
    """Aligns a byte-level BPE (a JSON file of the tokenizers library) with a sentencepiece model."""

    def __init__(self, first: str, second: bytes):
        ranks = ranks_of(first)
        self.a, self.b = Subwords(ranks), sentencepiece.SentencePieceProcessor(model_proto=second)
        model = self.b
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        tokens = [bytes([int(p[1:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.b_bytes, self.b_sizes = _ragged(tokens)
        self.same = np.full(len(self.a.sizes), -1, np.int64)
        for i in range(len(tokens)):
            if not (model.is_control(i) or model.is_unknown(i)) and (a := ranks.get(tokens[i])) is not None:
                # A piece goes before a single byte that stands for the same text.
                if self.same[a] < 0 or not model.is_byte(i):
                    self.same[a] = i
        numbers = range(max(len(self.same), len(tokens)))
        self.written = [_ragged([b"%d%c" % (i, mark) for i in numbers]) for mark in b",|;"]
        self.written = np.concatenate([w[0] for w in self.written]), np.concatenate([w[1] for w in self.written])
        self.n_numbers = len(numbers)

    def align(self, words: Words) -> Aligned:
        ids_a, n_a = self.a.encode_words(words)
        first = words.first.to_pylist()
        lists = self.b.encode(words.spaced.to_pylist(), num_threads=1) + [self.b.encode(w[1:], num_threads=1) if w else [] for w in first]
        n_b = np.fromiter(map(len, lists), np.int64, len(lists))
        ids_b = np.fromiter(chain.from_iterable(lists), np.int64, int(n_b.sum()))
        text = np.frombuffer(b"".join([(" " + pc.binary_join(pa.ListArray.from_arrays([0, len(words.spaced)], words.spaced), " ")[0].as_py()).encode()
                                       if len(words.spaced) else b"", *map(str.encode, first)]), np.uint8)
        sizes = np.concatenate([pc.binary_length(words.spaced).to_numpy() + 1, np.fromiter((len(w.encode()) for w in first), np.int64, len(first))])
        valid = self._valid(ids_b, n_b, text, sizes)
        ids_a, ids_b = ids_a[np.repeat(valid, n_a)].astype(np.int64), ids_b[np.repeat(valid, n_b)]
        n_a, n_b = n_a * valid, n_b * valid

        ends_a, ends_b = np.cumsum(self.a.sizes[ids_a]), np.cumsum(self.b_sizes[ids_b])
        borders = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(borders, ends_a), np.searchsorted(borders, ends_b)
        in_a, in_b = np.bincount(group_a, minlength=len(borders)), np.bincount(group_b, minlength=len(borders))
        owner = np.searchsorted(np.cumsum(sizes * valid), borders)
        count = lambda owners, weights=None: np.bincount(owners, weights, len(sizes)).astype(np.int64)

        # Every pair of tokens in a group: each first token with all second ones.
        first_b = np.cumsum(in_b) - in_b
        times = in_b[group_a]
        a = np.repeat(ids_a, times)
        b = ids_b[np.repeat(first_b[group_a] - np.cumsum(times) + times, times) + np.arange(len(a))]
        pair_owner = np.repeat(owner[group_a], times)
        same = self.same[a] == b
        return Aligned(valid, n_a, n_b, count(owner), count(owner, in_a * in_b), a[same], count(pair_owner[same]),
                       (a << 16 | b)[~same], count(pair_owner[~same]), self._listed(ids_a, group_a, in_a, ids_b, group_b, in_b, n_a + n_b))

    def _valid(self, ids_b: np.ndarray, n_b: np.ndarray, text: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether the second tokenizer's tokens join to each word's bytes."""
        ends = np.concatenate([[0], np.cumsum(self.b_sizes[ids_b])])[np.concatenate([[0], np.cumsum(n_b)])]
        valid = np.diff(ends) == sizes
        joined = gathered(self.b_bytes, self.b_sizes, ids_b)[np.repeat(valid, np.diff(ends))]
        wrong = np.flatnonzero(joined != text[np.repeat(valid, sizes)])
        places = np.flatnonzero(valid)
        valid[places[np.searchsorted(np.cumsum(sizes[places]), wrong, "right")]] = False
        return valid

    def _listed(self, ids_a, group_a, in_a, ids_b, group_b, in_b, n_tokens: np.ndarray) -> list[bytes]:
        """The groups of each word as text: first ids, a bar, second ids, a semicolon."""
        before_a, before_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
        atoms = np.empty(len(ids_a) + len(ids_b), np.int64)
        for ids, group, mark, own, other in ((ids_a, group_a, 1, before_a + in_a, before_b), (ids_b, group_b, 2, before_b + in_b, before_a + in_a)):
            place = np.arange(len(ids))
            last = place == own[group] - 1
            atoms[place + other[group]] = ids + np.where(last, mark, 0) * self.n_numbers
        values, sizes = self.written
        data = gathered(values, sizes, atoms).tobytes()
        ends = np.concatenate([[0], np.cumsum(sizes[atoms])])[np.concatenate([[0], np.cumsum(n_tokens)])].tolist()
        return [data[a:b] for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def _aligner(held) -> Aligner:
    return Aligner(*held.value)


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their ``times``."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(times[order], first) if len(first) else times[:0]


def _lists(keys: np.ndarray, times: np.ndarray, n: int) -> tuple[pa.Array, pa.Array]:
    """Keys (row << 32 | link) and their times as one list for each of ``n`` rows."""
    starts = pa.array(np.searchsorted(keys >> 32, np.arange(n + 1)), pa.int32())
    return pa.ListArray.from_arrays(starts, pa.array(keys & 0xFFFFFFFF)), pa.ListArray.from_arrays(starts, pa.array(times))


def _aligned_texts(aligner: Aligner, rows: pa.RecordBatch) -> pa.RecordBatch:
    text = pc.fill_null(rows["text"], "")
    text = pc.if_else(pc.equal(text, ""), text, pc.binary_join_element_wise("", text, " "))
    words = distinct_words(text, _SPACES)
    found, n, starts = aligner.align(words), len(rows), words.starts
    valid = np.minimum.reduceat(found.valid[words.numbers], starts[:-1])
    per_row = lambda values: pa.array(np.add.reduceat(values[words.numbers], starts[:-1]) * valid)
    numbers, digests = words.numbers.tolist(), []
    for a, b, whole in zip(starts.tolist(), starts[1:].tolist(), valid.tolist()):
        groups = b"".join(map(found.listed.__getitem__, numbers[a:b])) if whole else b""
        digests.append(hashlib.sha256(groups[:-1]).hexdigest() if groups else "")
    # Each word once in a text, with how often it stands there.
    owner = np.repeat(np.arange(n), np.diff(starts))
    keep = np.repeat(valid, np.diff(starts))
    keys, times = _summed((owner << 32 | words.numbers)[keep], np.ones(int(keep.sum()), np.int64))
    row, word = keys >> 32, keys & 0xFFFFFFFF
    links = []
    for values, sizes in ((found.same, found.n_same), (found.pairs, found.n_pairs)):
        many = sizes[word]
        links += _lists(*_summed(np.repeat(row, many) << 32 | gathered(values, sizes, word), np.repeat(times, many)), n)
    return pa.RecordBatch.from_arrays(
        [rows["row"], rows["doc_id"], *map(per_row, (found.n_a, found.n_b, found.n_groups, found.n_links)), pa.array(digests, pa.string()), *links],
        ["row", "doc_id", *_COUNTS, "groups_sha256", *_LINKS])


_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_LINKS = ["same", "n_same", "pairs", "n_pairs"]


def align_tokens(docs: DataFrame, first_path: str, second_path: str, path: str) -> DataFrame:
    """Link the tokens of two tokenizers in every document and rate the links by the whole corpus.

    ``docs`` needs doc_id and text; other columns are ignored. ``first_path`` is a byte-level BPE
    in the format of the tokenizers library, ``second_path`` a sentencepiece model that adds a
    space before the text, as is done for the first one. What is found in each document is
    written to the new folder ``path``.

    The count of a pair of ids is the number of rows in which it is linked. Returns for every row
    doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose count is the highest of
    their first id), count_sum (over all links) and groups_sha256 (of the groups as text). A null
    or empty text has no tokens, nor has one whose bytes a tokenizer changes: all its numbers are
    0 and the digest is empty. Rows that repeat a doc_id, or have none, count as rows of their own.
    """
    spark = docs.sparkSession
    work_dir(spark)
    with open(first_path, encoding="utf-8") as first, open(second_path, "rb") as second:
        held = spark.sparkContext.broadcast((first.read(), second.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, SLICE):
                yield _aligned_texts(_aligner(held), rows)

    counts = "".join(f"{c} long, " for c in _COUNTS)
    (docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
     .mapInArrow(align, f"row long, doc_id long, {counts}groups_sha256 string" + "".join(f", {c} array<long>" for c in _LINKS))
     .write.option("compression", "zstd").parquet(path))
    found = spark.read.parquet(path)

    pairs = found.select("pairs").mapInArrow(_pair_counts, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).checkpoint()
    # Vectors as long as the first vocabulary.
    same = _vector(found.select("same").mapInArrow(_same_counts, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")))
    other = _vector(pairs.groupBy(F.shiftright("pair", 16).alias("id")).agg(F.max("n").alias("n")))
    size = max(len(same), len(other))
    same, other = (np.pad(v, (0, size - len(v))) for v in (same, other))
    highest = np.maximum(same, other)
    total = pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = pairs.where(F.col("n") >= max(1.0, total * SHARE)).orderBy("pair").toPandas()
    known = spark.sparkContext.broadcast((same, highest, frequent["pair"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64)))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _rated(batch, *known.value)

    columns = ["row", "doc_id", *_COUNTS, "groups_sha256"]
    rated = found.select(*columns, *_LINKS).mapInArrow(
        rate, f"row long, doc_id long, {counts}groups_sha256 string, n_best long, count_sum long, rare array<long>, n_rare array<long>").checkpoint()
    # Pairs too rare to be looked up: none of them is frequent enough to crowd a task.
    rare = (rated.select("row", F.explode(F.arrays_zip("rare", "n_rare")).alias("link"))
            .select("row", F.col("link.rare").alias("pair"), F.col("link.n_rare").alias("times")).join(pairs, "pair"))
    tops = spark.createDataFrame([(i, n) for i, n in enumerate(highest.tolist()) if n], "id long, highest long")
    rare = (rare.join(tops, F.shiftright("pair", 16) == F.col("id")).groupBy("row")
            .agg(F.sum(F.when(F.col("n") == F.col("highest"), F.col("times")).otherwise(0)).alias("rare_best"), F.sum(F.col("n") * F.col("times")).alias("rare_sum")))
    plus = lambda column, more: (F.col(column) + F.coalesce(more, F.lit(0))).alias(column)
    return rated.join(rare, "row", "left").select(
        "doc_id", *_COUNTS, plus("n_best", "rare_best"), plus("count_sum", "rare_sum"), "groups_sha256")


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pair, n = np.unique(batch["pairs"].flatten().to_numpy(), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], ["pair", "n"])


def _same_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        n = np.bincount(batch["same"].flatten().to_numpy(), minlength=len(total))
        n[:len(total)] += total
        total = n
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])


def _vector(counts: DataFrame) -> np.ndarray:
    rows = counts.toPandas()
    out = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 0, np.int64)
    out[rows["id"]] = rows["n"]
    return out


def _rated(batch: pa.RecordBatch, same: np.ndarray, highest: np.ndarray, pairs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Add up the counts of each row's links; pairs that aren't among ``pairs`` are left in lists."""
    n = len(batch)
    best, total = np.zeros(n, np.int64), np.zeros(n, np.int64)
    flat = lambda column: (np.repeat(np.arange(n), pc.list_value_length(batch[column]).to_numpy()), batch[column].flatten().to_numpy(),
                           batch[f"n_{column}"].flatten().to_numpy())
    row, ids, times = flat("same")
    np.add.at(total, row, same[ids] * times)
    np.add.at(best, row, (same[ids] == highest[ids]) * times)
    row, ids, times = flat("pairs")
    at = np.minimum(np.searchsorted(pairs, ids), max(0, len(pairs) - 1))
    hit = pairs[at] == ids if len(pairs) else np.zeros(len(ids), bool)
    found = counts[at[hit]]
    np.add.at(total, row[hit], found * times[hit])
    np.add.at(best, row[hit], (found == highest[ids[hit] >> 16]) * times[hit])
    rare = _lists(row[~hit] << 32 | ids[~hit], times[~hit], n)
    return pa.RecordBatch.from_arrays([*batch.columns[:-4], pa.array(best), pa.array(total), *rare],
                                      ["row", "doc_id", *_COUNTS, "groups_sha256", "n_best", "count_sum", "rare", "n_rare"])
