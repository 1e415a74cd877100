"""Alerts for orders that no courier has picked up in time, from both raw feeds as streams.

Each stream keeps a log of changed orders. The alert table follows from the latest state of both
logs, so it doesn't depend on what arrived first: late rows add, complete or withdraw alerts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.operators.cleaning import PIZZA_CTES_SQL
from tavola.sources.sinks import read_current, replace_table
from tavola.streaming.ingest import current_runner_orders, ingest_runner_orders, keep_state_on_disk, raw_stream, run
from tavola.streaming.updates import batch_writer, latest_per_key

LIMIT = dt.timedelta(minutes=45)


def track_orders(spark: SparkSession, source: str, log: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True):
    """Log the earliest and latest order time of every order as raw pizza files arrive under ``source``."""
    keep_state_on_disk(spark)
    orders = (raw_stream(spark, "customer_orders_raw", source, max_files_per_trigger).groupBy("order_id")
              .agg(F.min("order_time").alias("order_time"), F.max("order_time").alias("latest")))
    writer = orders.writeStream.outputMode("update").foreachBatch(batch_writer(log)).option("checkpointLocation", checkpoint)
    return run(writer, available_now)


def late_pickups(orders: DataFrame, ro: DataFrame, limit: dt.timedelta = LIMIT) -> DataFrame:
    """Orders not picked up within ``limit``, as of the latest order time.

    ``orders`` has order_id, order_time and latest; ``ro`` is the clean courier table.
    """
    now = orders.agg(F.max("latest").alias("now"))
    due = F.col("order_time") + F.lit(limit)
    courier = ro.select("order_id", "runner_id", "cancellation", F.col("pickup_time_fixed").alias("pickup_time"))
    late = F.col("cancellation").isNull() & (F.col("pickup_time").isNull() | (F.col("pickup_time") > F.col("due_time")))
    return (orders.withColumn("due_time", due).join(F.broadcast(now), F.col("due_time") <= F.col("now"))
            .join(courier, "order_id", "left").where(late).select("order_id", "order_time", "due_time", "runner_id", "pickup_time"))


def update_alerts(spark: SparkSession, orders_source: str, runners_source: str, root: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in what has arrived, store the new alert table under ``root`` and return it.

    Run again with the same ``root`` to go on. A run that was stopped leaves the earlier table in force.
    """
    track_orders(spark, orders_source, f"{root}/orders/log", f"{root}/orders/checkpoint", max_files_per_trigger)
    ingest_runner_orders(spark, runners_source, f"{root}/runners/log", f"{root}/runners/checkpoint", max_files_per_trigger)
    alerts = late_pickups(latest_per_key(spark, f"{root}/orders/log", ["order_id"]), current_runner_orders(spark, f"{root}/runners/log"))
    replace_table(alerts, f"{root}/alerts")
    return read_current(spark, f"{root}/alerts", alerts.schema)


def alert_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """What to tell the shift manager after an update: order_id and 'raised' or 'withdrawn'."""
    only = lambda a, b, change: a.join(b, "order_id", "left_anti").select("order_id", F.lit(change).alias("change"))
    return only(later, earlier, "raised").union(only(earlier, later, "withdrawn"))


# Reference SQL (DuckDB dialect) over the raw tables.
LATE_PICKUP_ALERTS_SQL = f"""
WITH {PIZZA_CTES_SQL},
o AS (SELECT order_id, min(order_time) AS order_time, min(order_time) + INTERVAL 45 MINUTE AS due_time FROM customer_orders_raw GROUP BY 1)
SELECT o.order_id, o.order_time, o.due_time, ro.runner_id, ro.pickup_time_fixed AS pickup_time
FROM o LEFT JOIN ro USING (order_id)
WHERE due_time <= (SELECT max(order_time) FROM customer_orders_raw) AND ro.cancellation IS NULL
  AND (ro.pickup_time_fixed IS NULL OR ro.pickup_time_fixed > due_time)"""
