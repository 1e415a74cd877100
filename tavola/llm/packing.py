"""Packing documents into training sequences of a fixed length.

All that matters for packing is how many pieces there are of each length, a table no longer than a
sequence. The packing is worked out on that table alone, by a linear grouping scheme:

1. Large lengths are split into groups of about equal numbers, and each is rounded up to the
   longest of its group. So few sizes remain that the best mix of configurations (how many pieces
   of each size share a sequence) follows from a linear program.
2. Real pieces take the places of the rounded ones, which leaves a little room more.
3. What the configurations leave over, and then all small lengths, go where they fit best.

Which lengths should count as large depends on how many small pieces there are to fill the gaps that
rounding leaves. So several bounds are tried on the table, and the one with the fewest sequences holds.

The result says for runs of equal pieces where they go. Each piece then finds its own place from
its length and its number among the pieces of that length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.llm.subwords import slices
from tavola.llm.token_files import encoder, shared_tokenizer, with_end
from tavola.session import work_dir

GROUPS = 48
# Pieces longer than a sequence divided by one of these are large.
LARGE = (2, 3, 4, 8)
_RANK_BITS = 48


def best_configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Configurations (one a column) and how often to use each, so that all sizes are met in the fewest sequences.

    A linear program by column generation: it starts from sequences of one size each and takes in
    the configuration that the current prices favour most, until none saves anything.
    """
    n = len(sizes)
    mix = np.diag((capacity // sizes).astype(float))
    source = np.arange(capacity + 1) - sizes[:, None]
    for _ in range(40 * n):
        use, prices = np.linalg.solve(mix, demand), np.linalg.solve(mix.T, np.ones(n))
        # The most valuable sequence of up to k pieces for every length, k by k.
        worth, chosen = np.zeros(capacity + 1), []
        for _ in range(capacity // sizes.min()):
            options = np.where(source >= 0, worth[source] + prices[:, None], -np.inf)
            best = options.argmax(0)
            gain = options[best, np.arange(capacity + 1)]
            chosen.append(np.where(gain > worth, best, -1))
            worth = np.maximum(worth, gain)
        if worth[capacity] <= 1 + 1e-7:
            break
        new, room = np.zeros(n), capacity
        for layer in reversed(chosen):
            if layer[room] >= 0:
                new[layer[room]] += 1
                room -= sizes[layer[room]]
        change = np.linalg.solve(mix, new)
        ratio = np.where(change > 1e-9, use / np.maximum(change, 1e-9), np.inf)
        mix[:, ratio.argmin()] = new
    return mix.astype(int), np.maximum(0, np.floor(np.linalg.solve(mix, demand) + 1e-6)).astype(int)


class Packing:
    """Places for ``counts[length]`` pieces of every length.

    ``runs`` has rows of: length, number of the run's first piece, pieces in each sequence, first
    sequence, offset in it. Lengths of a run's pieces are equal, and its sequences are consecutive.
    """

    def __init__(self, counts: np.ndarray, capacity: int, large: int):
        self.capacity, self.left, self.sequences = capacity, counts.copy(), 0
        self.next = np.zeros_like(counts)
        # Runs (first sequence, how many) by the room left in each.
        self.open: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
        placed: list[tuple[int, int, int, int, int]] = []
        self._place_large(placed, capacity // large)
        self._place_best_fit(placed)
        self.runs = np.array(sorted(placed), np.int64).reshape(-1, 5)

    def _take(self, placed: list, length: int, sequences: int, per: int, first: int, room: int) -> None:
        placed.append((length, int(self.next[length]), per, first, self.capacity - room))
        self.next[length] += sequences * per
        self.left[length] -= sequences * per

    def _place_large(self, placed: list, bound: int) -> None:
        lengths = np.flatnonzero(self.left)
        lengths = lengths[(lengths > bound) & (lengths < self.capacity)]
        if not len(lengths):
            return
        n = self.left[lengths]
        # Equal lengths stay together; all others are split by number alone.
        group = np.unique((np.cumsum(n) - n) * GROUPS // n.sum(), return_inverse=True)[1]
        last = np.flatnonzero(np.diff(group, append=group[-1] + 1))
        demand = np.bincount(group, n).astype(np.int64)
        members = [list(lengths[group == g]) for g in range(len(last))]
        mix, use = best_configurations(lengths[last], demand.astype(float), self.capacity)
        for configuration, wanted in zip(mix.T, use):
            held = np.flatnonzero(configuration)
            number = int(min(wanted, (demand[held] // configuration[held]).min()))
            if not number:
                continue
            demand -= number * configuration
            runs, self.sequences = [(self.sequences, number, self.capacity)], self.sequences + number
            for g in np.repeat(held, configuration[held]):
                filled = []
                for first, n_open, room in runs:
                    while n_open:
                        while not self.left[members[g][-1]]:
                            members[g].pop()
                        length = int(members[g][-1])
                        taken = int(min(n_open, self.left[length]))
                        self._take(placed, length, taken, 1, first, room)
                        filled.append((first, taken, room - length))
                        first, n_open = first + taken, n_open - taken
                runs = filled
            for first, number, room in runs:
                self.open[room].append((first, number))

    def _place_best_fit(self, placed: list) -> None:
        """From the longest on, put pieces where the least room is left; equal ones by whole runs."""
        for length in range(self.capacity, 0, -1):
            while self.left[length]:
                room = next((r for r in range(length, self.capacity + 1) if self.open[r]), None)
                if room is None:
                    number = -(-int(self.left[length]) // (self.capacity // length))
                    self.open[self.capacity].append((self.sequences, number))
                    self.sequences += number
                    continue
                first, number = self.open[room].pop()
                per = min(room // length, int(self.left[length]))
                filled = min(number, int(self.left[length]) // per)
                self._take(placed, length, filled, per, first, room)
                self.open[room - per * length].append((first, filled))
                if number > filled:
                    self.open[room].append((first + filled, number - filled))


def best_packing(counts: np.ndarray, capacity: int) -> Packing:
    """The packing with the fewest sequences over all bounds for large lengths."""
    return min((Packing(counts, capacity, large) for large in LARGE), key=lambda packing: packing.sequences)


def places(runs: np.ndarray, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of pieces, from their lengths and their numbers among pieces of that length."""
    at = np.searchsorted(runs[:, 0] << _RANK_BITS | runs[:, 1], lengths << _RANK_BITS | numbers, "right") - 1
    _, first_number, per, first, offset = runs[at].T
    within = numbers - first_number
    return first + within // per, offset + within % per * lengths


def _numbered(lengths: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Number each piece among those of its length, on from ``seen``, which is brought up to date."""
    order = np.argsort(lengths, kind="stable")
    ordered = lengths[order]
    numbers = np.empty(len(lengths), np.int64)
    numbers[order] = np.arange(len(lengths)) - np.searchsorted(ordered, ordered) + seen[ordered]
    seen += np.bincount(lengths, minlength=len(seen))
    return numbers


def _pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, keep_ids: bool) -> DataFrame:
    held = shared_tokenizer(docs.sparkSession, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for part in slices(batch):
                ids, starts = with_end(*encoder(held).encode(part["text"]), end_id)
                ids, sizes = ids.astype("<u4"), np.diff(starts)
                n = -(-sizes // capacity)
                owner = np.repeat(np.arange(len(sizes)), n)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
                # The first piece takes what whole pieces leave.
                end = sizes[owner] - (n[owner] - 1 - piece) * capacity
                start = np.maximum(0, end - capacity)
                first = starts[owner] + start
                data = [ids[a:b] for a, b in zip(first.tolist(), (starts[owner] + end).tolist())]
                columns = {"doc_id": part["doc_id"].take(pa.array(owner)), "piece": pa.array(piece, pa.int32()), "start": start,
                           "length": end - start, "ids_crc32": pa.array(map(zlib.crc32, data), pa.int64()),
                           "number": _numbered(end - start, seen)}
                if keep_ids:
                    columns["ids"] = pa.array([d.tobytes() for d in data], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, number long" + ", ids binary" * keep_ids
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Encode documents and give every piece a place in sequences of at most ``capacity`` token ids.

    ``docs`` needs doc_id and text; other columns are ignored. Every document ends with ``end_id``,
    so a null or empty text is that id alone. Only documents longer than ``capacity`` are cut, into
    pieces of that length of which the first may be shorter. Returns for every piece doc_id, piece
    (from 0), start (its document's ids before it), length, ids_crc32, sequence_id and offset (its
    place there), and with ``keep_ids`` its ids as little-endian unsigned 32-bit integers. Rows
    without a doc_id and rows that repeat one are packed like all others.
    """
    spark = docs.sparkSession
    work_dir(spark)
    # Written out, so that the pieces of each partition keep their numbers.
    pieces = _pieces(docs, tokenizer_path, capacity, end_id, keep_ids).withColumn("part", F.spark_partition_id()).checkpoint()
    counts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    # One row for each length: at most ``capacity``.
    totals = counts.groupBy("length").agg(F.sum("n").alias("n")).toPandas()
    by_length = np.zeros(capacity + 1, np.int64)
    by_length[totals["length"]] = totals["n"]
    runs = spark.sparkContext.broadcast(best_packing(by_length, capacity).runs)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = places(runs.value, batch["length"].to_numpy(), batch["number"].to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.drop_columns(["number"]).columns, *map(pa.array, found)], names)

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    kept = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
    names = [*kept, "sequence_id", "offset"]
    numbered = pieces.join(before, ["part", "length"]).select(*kept, (F.col("number") + F.col("before")).alias("number"))
    schema = "".join(f"{c} {numbered.schema[c].dataType.simpleString()}, " for c in kept)
    return numbered.mapInArrow(place, f"{schema}sequence_id long, offset long")


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """The sequences themselves, from ``pack_documents`` with ``keep_ids``: sequence_id, ids, and doc_ids with their offsets."""
    inside = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    joined = F.aggregate("inside", F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    documents = F.transform("inside", lambda piece: piece.dropFields("ids"))
    return pieces.groupBy("sequence_id").agg(inside.alias("inside")).select(
        "sequence_id", joined.alias("ids"), documents.alias("documents"))
