"""Removing benchmark passages from training documents.

Words are runs of letters, digits and other non-ASCII characters, with A-Z lower-cased. The
benchmark's word windows go to every task as a hashed set; documents are scanned window by
window and each hit is verified word by word. A set beyond ``LIMIT`` windows is cut into parts
that are scanned for one after the other, so no task ever holds more than one part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.llm.batches import schema_with, with_columns
from tavola.llm.words import PUNCTUATION, window_hashes, word_hashes, word_spans
from tavola.session import work_dir

WINDOW = 10
LIMIT = 200_000
_FILTER_BITS = 22

HITS = "n_words long, n_hit long, items array<string>, hit_starts array<int>, hit_ends array<int>"
_PLACES = pa.list_(pa.int32())
_TYPES = [pa.int64(), pa.int64(), pa.list_(pa.string()), _PLACES, _PLACES]
_RESULTS = ["n_words", "n_hit", "items", "hit_starts", "hit_ends"]


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every window of every benchmark item, with its words to verify hits."""
    for batch in batches:
        for item, text in zip(batch["item_id"], batch["text"]):
            data = (text or "").encode("utf-8", "replace").lower()
            starts, ends = word_spans(data, PUNCTUATION)
            hashes = window_hashes(word_hashes(text, PUNCTUATION), WINDOW)
            size = min(WINDOW, len(starts))
            words = [data[a:b] for a, b in zip(starts, ends)]
            yield pd.DataFrame({"hash": hashes.view(np.int64), "size": size, "item": item,
                                "words": [b" ".join(words[i:i + size]) for i in range(len(hashes))]})


class WindowSet:
    """Benchmark windows by hash, for fast tests of whole texts."""

    def __init__(self, rows: list):
        self.known: dict[int, list[tuple[bytes, str]]] = {}
        for row in rows:
            self.known.setdefault(row["hash"] & 0xFFFFFFFFFFFFFFFF, []).append((bytes(row["words"]), row["item"]))
        self.sizes = sorted({row["size"] for row in rows})
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[np.array(list(self.known), np.uint64) >> np.uint64(64 - _FILTER_BITS)] = True

    def scan(self, data: bytes, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, set[str]]:
        """Which words of a lower-cased text are hit, and by which items."""
        hit, items = np.zeros(len(hashes), bool), set()
        for size in self.sizes:
            if size > len(hashes):
                break
            windows = window_hashes(hashes, size)
            for at in np.flatnonzero(self.maybe[windows >> np.uint64(64 - _FILTER_BITS)]):
                for words, item in self.known.get(int(windows[at]), ()):
                    if words == b" ".join(data[starts[i]:ends[i]] for i in range(at, at + size)):
                        hit[at:at + size] = True
                        items.add(item)
        return hit, items - {None}


def _characters(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Byte offsets of UTF-8 text as character offsets."""
    leading = (np.frombuffer(data, np.uint8) & 0xC0) != 0x80
    return np.concatenate([[0], np.cumsum(leading)])[offsets]


def _mark(held, columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = held.value
        for batch in batches:
            rows = []
            for text, items, before, until in zip(*[batch[c].to_pylist() for c in ("text", "items", "hit_starts", "hit_ends")]):
                data = (text or "").encode("utf-8", "replace").lower()
                starts, ends = word_spans(data, PUNCTUATION)
                hit, found = windows.scan(data, word_hashes(text, PUNCTUATION), starts, ends)
                if hit.any() or len(before):
                    places = _characters(data, starts)
                    if len(before):
                        at = np.searchsorted(before, places, "right") - 1
                        hit |= (at >= 0) & (places < np.asarray(until)[at])
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]])))
                    before, until = places[edges[::2]], _characters(data, ends[edges[1::2] - 1])
                rows.append((len(starts), int(hit.sum()), sorted(found.union(items)), np.asarray(before, np.int32), np.asarray(until, np.int32)))
            results = zip(*rows) if rows else [[]] * len(_RESULTS)
            yield with_columns(batch, columns, {name: pa.array(values, kind) for name, values, kind in zip(_RESULTS, results, _TYPES)})
    return run


def mark_benchmark_text(docs: DataFrame, benchmark: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Find all passages of ``benchmark`` (item_id, text) in the texts of ``docs``.

    A window is ten consecutive words of an item, or the whole item if it has fewer. Returns one
    row per row of ``docs`` with its ``columns`` (all by default) and, replacing any of these names:

    - n_words, n_hit: words in the text, and those inside a window that occurs in the benchmark;
    - items: ids of the items with such windows, as sorted distinct strings;
    - hit_starts, hit_ends: the stretches of hit words in characters, ends exclusive.

    Null texts and items have no words. Items without an id mark words but are not listed.
    """
    spark = docs.sparkSession
    work_dir(spark)
    columns = [c for c in columns or docs.columns if c not in _RESULTS]
    carried = list(dict.fromkeys([*columns, "text"]))
    docs = docs.select(*carried, F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
                       F.array().cast("array<string>").alias("items"), F.array().cast("array<int>").alias("hit_starts"),
                       F.array().cast("array<int>").alias("hit_ends"))
    windows = (benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
               .mapInPandas(_windows, "hash long, size int, item string, words binary").checkpoint())
    parts = max(1, -(-windows.count() // LIMIT))
    for part in range(parts):
        rows = windows.where(F.pmod(F.col("hash"), F.lit(parts)) == part).collect()
        held = spark.sparkContext.broadcast(WindowSet(rows))
        keep = columns if part == parts - 1 else carried
        docs = docs.mapInArrow(_mark(held, keep), schema_with(docs, keep, HITS))
        if part < parts - 1:
            docs = docs.checkpoint()
            held.destroy()
    return docs


def without_hits(text: Column, starts: Column, ends: Column) -> Column:
    """The text without its hit stretches. What parts them from other words stays."""
    def piece(i: Column) -> Column:
        start = F.when(i == 0, F.lit(0)).otherwise(F.get(ends, i - 1))
        return F.substring(text, start + 1, F.coalesce(F.get(starts, i), F.length(text)) - start)
    return F.when(F.size(starts) == 0, text).otherwise(
        F.trim(F.array_join(F.transform(F.sequence(F.lit(0), F.size(starts)), piece), "")))
