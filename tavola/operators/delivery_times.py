"""Delivery times from order to door, summed up so that any period can be answered later.

For each courier and day a sketch of bounded size stands for all delivery times. Sketches can be
merged, so percentiles over any period need no delivery again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions.measures import seconds_of
from tavola.operators.on_the_road import whole_seconds

# Size of the sketches: their rank error is about 0.1%, a tenth of what reports allow.
SKETCH_SIZE = 4096
PERCENTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def delivery_times(orders_raw: DataFrame, ro: DataFrame) -> DataFrame:
    """Per delivered order with known times: order_id, runner_id, order_time, distance_km and seconds to the door."""
    orders = orders_raw.groupBy("order_id").agg(F.min("order_time").alias("order_time"))
    done = ro.where("cancellation IS NULL AND pickup_time_fixed IS NOT NULL AND duration_min IS NOT NULL")
    wait = seconds_of(F.col("pickup_time_fixed")) - seconds_of(F.col("order_time"))
    return orders.join(done, "order_id").select(
        "order_id", "runner_id", "order_time", "distance_km", (wait + whole_seconds(F.col("duration_min"))).alias("seconds"))


def daily_summaries(times: DataFrame) -> DataFrame:
    """One row per courier and day: number of deliveries, shortest and longest time, and the sketch."""
    return times.groupBy("runner_id", F.to_date("order_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.min("seconds").alias("shortest"), F.max("seconds").alias("longest"),
        F.kll_sketch_agg_bigint("seconds", SKETCH_SIZE).alias("sketch"))


def percentiles(summaries: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Percentiles of each courier's delivery times from ``first`` to ``last``, from stored summaries alone."""
    if first is not None:
        summaries = summaries.where(F.col("day") >= F.lit(first))
    if last is not None:
        summaries = summaries.where(F.col("day") <= F.lit(last))
    merged = summaries.groupBy("runner_id").agg(F.sum("n").alias("n_deliveries"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select("runner_id", "n_deliveries", *[
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(p)).cast("double").alias(name) for name, p in PERCENTILES.items()])
