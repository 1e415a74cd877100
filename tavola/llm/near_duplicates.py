"""Near-duplicate documents by circulant MinHash.

A document's set holds its distinct word shingles. Two fixed permutations of the 32-bit
numbers make the whole signature: the first scatters the shingles, the second ranks them, and
is shifted circularly by k places for coordinate k. Rows of coordinates form bands, and
documents that agree on a band are candidates. Every link is confirmed on the full sets.

Groups may be huge, so nothing ever lists the pairs of a group:

1. Documents with equal sets are one node from the start.
2. Each node is compared with the one document that leads most of its bands. This joins
   nearly all copies to their group in one comparison per node.
3. Where a band still holds nodes of several groups, those outside the leader's group are
   compared with the band's other nodes, in blocks of bounded size that are spread over the
   cluster. Only links that join two groups leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.llm.batches import with_columns
from tavola.llm.components import connected_components
from tavola.llm.words import window_hashes, word_hashes
from tavola.session import work_dir

BANDS, ROWS = 24, 4
BLOCK = 1000
_SLICE = 256


def _permuted(values: np.ndarray, first: int, second: int) -> np.ndarray:
    """Permute 32-bit numbers in place: each step can be undone, so no two values meet."""
    values ^= values >> np.uint32(16)
    values *= np.uint32(first)
    values ^= values >> np.uint32(13)
    values *= np.uint32(second)
    values ^= values >> np.uint32(16)
    return values


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct shingles. A text of fewer words has its whole sequence as the only one."""
    return np.unique(window_hashes(word_hashes(text), words))


def signature(shingles: np.ndarray, coordinates: int = BANDS * ROWS) -> np.ndarray:
    """Circulant MinHash signature of a set that is not empty."""
    scattered = _permuted((shingles >> np.uint64(32)).astype(np.uint32), 0x7FEB352D, 0x846CA68B)
    shifts = np.arange(coordinates, dtype=np.uint32)[:, None]
    least = np.full(coordinates, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(scattered), _SLICE):
        ranks = _permuted(scattered[None, at:at + _SLICE] + shifts, 0x85EBCA6B, 0xC2B2AE35)
        np.minimum(least, ranks.min(axis=1), out=least)
    return least


def _band_keys(least: np.ndarray) -> np.ndarray:
    rows = least.reshape(BANDS, ROWS).astype(np.uint64)
    return window_hashes(np.concatenate([np.arange(BANDS, dtype=np.uint64)[:, None], rows], axis=1).T, ROWS + 1)[0]


def _sketches(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                shingles = shingle_set(text, words)
                if len(shingles):
                    order = np.arange(len(shingles), dtype=np.uint64)
                    low = int((shingles * (order * np.uint64(2) + np.uint64(1))).sum())
                    key = f"{int(shingles.sum()):016x}{low & 0xFFFFFFFFFFFFFFFF:016x}"
                    rows.append((len(shingles), key, _band_keys(signature(shingles)).view(np.int64)))
                else:
                    rows.append((0, None, None))
            yield with_columns(batch, ["doc_id"], {
                "n_shingles": pa.array([r[0] for r in rows], pa.int64()), "set_key": pa.array([r[1] for r in rows], pa.string()),
                "bands": pa.array([r[2] for r in rows], pa.list_(pa.int64()))})
    return run


def _similar(common: np.ndarray, sizes: np.ndarray, size: int, percent: int) -> np.ndarray:
    return 100 * common >= percent * (sizes + size - common)


def _confirm(words: int, percent: int):
    """Keep the pairs of texts that are similar enough. Pairs with one leader mostly come together."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        leader, theirs = None, None
        for batch in batches:
            keep = []
            for text, other in zip(batch["text"], batch["leader_text"]):
                if other != leader or theirs is None:
                    leader, theirs = other, shingle_set(other, words)
                own = shingle_set(text, words)
                common = len(np.intersect1d(own, theirs, assume_unique=True))
                keep.append(bool(_similar(common, len(own), len(theirs), percent)))
            yield batch.loc[keep, ["a", "b"]]
    return run


def _join_groups(words: int, percent: int):
    """Links between groups in one block: its outsiders are compared with all its members."""
    def run(block: pd.DataFrame) -> pd.DataFrame:
        sets = [shingle_set(text, words) for text in block["text"]]
        sizes = np.array([len(s) for s in sets])
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        marked = np.zeros(numbers.max() + 1, np.int32)
        nodes, groups = block["node"].to_numpy(), block["component"].to_numpy().copy()
        links = []
        for i in np.flatnonzero(block["outsider"].to_numpy()):
            if (groups == groups[i]).all():
                break
            own = numbers[starts[i]:starts[i] + sizes[i]]
            marked[own] = 1
            common = np.add.reduceat(marked[numbers], starts)
            marked[own] = 0
            for j in np.flatnonzero(_similar(common, sizes, sizes[i], percent) & (groups != groups[i])):
                if groups[j] != groups[i]:
                    links.append((nodes[i], nodes[j]))
                    groups[groups == groups[j]] = groups[i]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")
    return run


def _labelled(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's component; a node without links is its own."""
    return (nodes.join(components, "node", "left")
            .withColumn("component", F.coalesce("component", "node")))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles overlap by ``percent`` or more.

    ``docs`` needs doc_id (long) and text; other columns are ignored. Returns for every row
    doc_id, n_shingles, component_id (the least doc_id that links lead to) and kept (whether
    this document is that least one).

    A null text, or one without words, has no shingles and stands alone. Rows that repeat a
    doc_id get the same component if their texts do. A row without a doc_id joins the group of
    its text and is kept only where no document with a doc_id has that text's set.
    """
    work_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = texts.mapInArrow(
        _sketches(words), "doc_id long, n_shingles long, set_key string, bands array<long>").checkpoint()
    sets = sketches.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("node"))
    # The leading document of a set carries its bands on.
    leaders = (sketches.where("set_key is not null and doc_id is not null")
               .join(sets.select("set_key", F.col("node").alias("doc_id")), ["set_key", "doc_id"])
               .dropDuplicates(["set_key"]))
    members = leaders.select(F.explode("bands").alias("band"), F.col("doc_id").alias("node"))
    shared = members.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last")
    members = members.join(shared.drop("last"), "band").checkpoint()

    suspects = members.select(F.col("node").alias("doc_id")).distinct()
    suspects = texts.join(suspects, "doc_id").select(F.col("doc_id").alias("node"), "text").checkpoint()
    best = (members.where("node != leader").groupBy("node", "leader").count()
            .groupBy("node").agg(F.max_by("leader", F.struct("count", -F.col("leader"))).alias("leader")))
    pairs = (best.join(suspects, "node")
             .join(suspects.select(F.col("node").alias("leader"), F.col("text").alias("leader_text")), "leader")
             .select(F.col("node").alias("a"), F.col("leader").alias("b"), "text", "leader_text"))
    first = connected_components(pairs.mapInPandas(_confirm(words, percent), "a long, b long"))

    rest = connected_components(_links_between_groups(members, suspects, first, words, percent))
    groups = (_labelled(sets, first).withColumnRenamed("node", "least").withColumnRenamed("component", "node"))
    groups = _labelled(groups, rest).select("set_key", F.col("component").alias("component_id"))
    return (sketches.select("doc_id", "n_shingles", "set_key").join(groups, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())))


def _links_between_groups(members: DataFrame, suspects: DataFrame, components: DataFrame,
                          words: int, percent: int) -> DataFrame:
    """Links (a, b) between components, from the bands that hold nodes of more than one."""
    leader = _labelled(members.select(F.col("leader").alias("node")).distinct(), components)
    marked = (_labelled(members, components)
              .join(leader.select(F.col("node").alias("leader"), F.col("component").alias("leading")), "leader")
              .select("band", "node", "component", (F.col("component") != F.col("leading")).alias("outsider")))
    sizes = (marked.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.count_if("outsider").alias("n_outside"))
             .where("n_outside > 0"))
    parts = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    spread = lambda n: F.pmod(F.xxhash64("node"), parts(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), parts(n) - 1))
    marked = marked.join(sizes, "band")
    # Each part of the outsiders meets each part of the members once.
    here = marked.select("band", "node", "component", F.lit(False).alias("outsider"),
                         spread("n").alias("part"), every("n_outside").alias("outside_part"))
    there = (marked.where("outsider")
             .select("band", "node", "component", "outsider", every("n").alias("part"), spread("n_outside").alias("outside_part")))
    return (here.union(there).groupBy("band", "part", "outside_part", "node")
            .agg(F.first("component").alias("component"), F.max("outsider").alias("outsider"))
            .join(suspects, "node")
            .groupBy("band", "part", "outside_part").applyInPandas(_join_groups(words, percent), "a long, b long")
            .join(components.withColumnRenamed("node", "a").withColumnRenamed("component", "ca"), "a", "left")
            .join(components.withColumnRenamed("node", "b").withColumnRenamed("component", "cb"), "b", "left")
            .select(F.coalesce("ca", "a").alias("a"), F.coalesce("cb", "b").alias("b")))
