"""An append-only log of keyed updates written from ``foreachBatch``.

Stateful streaming aggregates emit, per micro-batch, the new value of every
key that changed. Each batch is written to its own folder
``batch_id=<id>/attempt=a<uuid>``; nothing is overwritten. A batch replayed
after a restart writes the same rows again under a new attempt, so the
current table - the row of the highest batch per key - is unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(log_root: str):
    """A ``foreachBatch`` function that appends each micro-batch to the log."""
    root = log_root.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{root}/batch_id={batch_id}/attempt=a{uuid.uuid4().hex}")

    return write


def latest_per_key(spark: SparkSession, log_root: str, keys: list[str]) -> DataFrame:
    """The newest logged row of every key."""
    log = spark.read.parquet(log_root)
    values = [c for c in log.columns if c not in keys and c not in ("batch_id", "attempt")]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return newest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
