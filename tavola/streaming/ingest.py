"""Continuous cleaning of the raw pizza and courier feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.operators import cleaning as C
from tavola.sources.tables import RAW_SCHEMAS
from tavola.streaming.updates import batch_writer, latest_per_key


def raw_stream(spark: SparkSession, name: str, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw files of table ``name`` arriving under ``source`` (a folder or glob), read as a stream."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def keep_state_on_disk(spark: SparkSession) -> None:
    """Let the session's new streams keep their state in RocksDB instead of on the executors' heap."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def run(writer, available_now: bool = True, processing_time: str = "1 minute"):
    """Start a stream; with ``available_now`` process what has arrived and wait for it."""
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    query = writer.trigger(**trigger).start()
    if available_now:
        query.awaitTermination()
    return query


def ingest_customer_orders(spark: SparkSession, source: str, table: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True):
    """Clean raw pizza files from ``source`` and append them to the parquet table ``table``.

    The file sink records each committed micro-batch in a log under ``table``
    and readers see only committed files, so every input row lands exactly
    once across stops and restarts, whatever its order time.
    """
    clean = C.clean_customer_orders(raw_stream(spark, "customer_orders_raw", source, max_files_per_trigger))
    writer = (clean.writeStream.format("parquet").outputMode("append")
              .option("path", table).option("checkpointLocation", checkpoint))
    return run(writer, available_now)


def ingest_runner_orders(spark: SparkSession, source: str, log: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Merge raw courier files from ``source`` into a per-order table kept as an update log.

    A streaming aggregation by order_id keeps the lowest and highest raw row
    seen; they differ if any two rows do. Each micro-batch writes the orders
    that changed to ``log``, with the clean row and whether there is a conflict.
    """
    keep_state_on_disk(spark)
    raw = raw_stream(spark, "runner_orders_raw", source, max_files_per_trigger)
    raw_row = F.struct(*C.RUNNER_RAW_COLUMNS)
    keyed = raw.groupBy("order_id").agg(F.min(raw_row).alias("lo"), F.max(raw_row).alias("hi"))
    clean_columns = C.typed_runner_columns("lo.")[1:]
    status = keyed.select("order_id", (~F.col("lo").eqNullSafe(F.col("hi"))).alias("conflict"),
                          F.struct(*clean_columns).alias("clean"))
    writer = (status.writeStream.outputMode("update").foreachBatch(batch_writer(log))
              .option("checkpointLocation", checkpoint))
    return run(writer, available_now)


def current_runner_orders(spark: SparkSession, log: str) -> DataFrame:
    """The clean courier table as of the last committed micro-batch."""
    state = latest_per_key(spark, log, ["order_id"])
    return state.where(~F.col("conflict") & F.col("order_id").isNotNull()).select("order_id", "clean.*")


def runner_orders_quarantine(spark: SparkSession, log: str, source: str) -> DataFrame:
    """Every raw row, copies included, of orders in conflict as of the last committed micro-batch,
    and every raw row without an order_id, from the files that have arrived under ``source``."""
    conflicts = latest_per_key(spark, log, ["order_id"]).where("conflict").select("order_id", "conflict")
    raw = spark.read.schema(RAW_SCHEMAS["runner_orders_raw"]).parquet(source)
    return (raw.join(conflicts, "order_id", "left").where(F.col("conflict") | F.col("order_id").isNull())
            .select(*C.RUNNER_RAW_COLUMNS))
