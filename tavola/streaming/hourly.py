"""Pizzas and distinct orders per one-hour event-time window of order time.

Late rows must still count in their own hour, however late, so no
watermark drops them. The stream aggregates by (hour window, order_id) -
exact distinct counting needs that key anyway - and appends the changed
pairs of each micro-batch to an update log; the hourly table is a batch
aggregation over the newest value of each pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.streaming.ingest import keep_state_on_disk, raw_stream, run
from tavola.streaming.updates import batch_writer, latest_per_key

WINDOW = "1 hour"


def count_orders_by_hour(spark: SparkSession, source: str, log: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Count pizzas and distinct orders per hour of order time, appending changed pairs to ``log``.

    Every late row counts, however late, so the state keeps every (hour, order).
    """
    keep_state_on_disk(spark)
    raw = raw_stream(spark, "customer_orders_raw", source, max_files_per_trigger)
    pairs = (raw.groupBy(F.window("order_time", WINDOW).start.alias("window_start"), "order_id")
             .agg(F.count(F.lit(1)).alias("n_pizzas")))
    writer = (pairs.writeStream.outputMode("update").foreachBatch(batch_writer(log))
              .option("checkpointLocation", checkpoint))
    return run(writer, available_now)


def hourly_counts(spark: SparkSession, log: str) -> DataFrame:
    """The hourly table as of the last committed micro-batch."""
    pairs = latest_per_key(spark, log, ["window_start", "order_id"])
    return pairs.groupBy("window_start").agg(F.sum("n_pizzas").alias("n_pizzas"),
                                             F.count(F.lit(1)).alias("n_orders"))


# Reference SQL (DuckDB dialect): the hourly table over the whole raw table.
HOURLY_ORDERS_SQL = """
SELECT date_trunc('hour', order_time) AS window_start, count(*)::BIGINT AS n_pizzas,
       count(DISTINCT order_id)::BIGINT AS n_orders
FROM customer_orders_raw GROUP BY 1"""
