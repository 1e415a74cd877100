"""Token ids as ORC files.

Documents are stored in ascending doc_id order over files and inside them. ORC packs the ids by
run-length encoding, keeps an index of every block of rows and, with a Bloom filter on doc_id,
lets readers skip the stripes and blocks that can't hold the documents they look for. Stripes
can be read in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.llm.subwords import Subwords, ranks_of, slices

OPTIONS = {
    "compression": "zstd",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(64 << 20),
}


@lru_cache(maxsize=1)
def encoder(held) -> Subwords:
    """The encoder of a broadcast tokenizer file, made once in each Python process."""
    return Subwords(ranks_of(held.value))


def shared_tokenizer(spark: SparkSession, tokenizer_path: str):
    """A tokenizer file, read on the driver and sent to the tasks: a vocabulary has a fixed size."""
    with open(tokenizer_path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def with_end(ids: np.ndarray, starts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Put ``end_id`` after the ids of each text."""
    return np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts))


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode the texts of ``docs`` (doc_id, text) and write them to the new folder ``path``.

    ``tokenizer_path`` is a file of the tokenizers library with a byte-level BPE. Every document
    ends with ``end_id``, so a null or empty text is stored as that id alone. Rows without a
    doc_id come first; rows that repeat one are all stored. Each row also holds its file's number
    and how many ids come before it in the file.
    """
    held = shared_tokenizer(docs.sparkSession, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            for part in slices(batch):
                ids, starts = with_end(*encoder(held).encode(part["text"]), end_id)
                lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists, pa.array(before + starts[:-1])], ["doc_id", "ids", "before"])
                before += len(ids)

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (ordered.mapInArrow(run, "doc_id long, ids array<int>, before long").withColumn("part", F.spark_partition_id())
     .write.options(**OPTIONS).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder written by ``write_token_files``: doc_id, ids, before, part."""
    return spark.read.schema("doc_id long, ids array<int>, before long, part int").orc(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each stored document starts in the whole sequence of ids, and its checksum.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids_crc32, all read
    from the files. Sums per file give each file's start, so files are numbered independently.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, ids = batch["ids"].offsets.to_numpy(), batch["ids"].values.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), starts[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["part"], batch["before"], pa.array(np.diff(starts), pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "part", "before", "n_tokens", "ids_crc32"])

    sizes = read_token_files(spark, path).mapInArrow(run, "doc_id long, part int, before long, n_tokens long, ids_crc32 long").checkpoint()
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    return sizes.join(parts, "part").select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
