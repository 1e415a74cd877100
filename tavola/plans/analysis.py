"""Costs, forecasts, couriers' hours and customers' habits: jobs over one folder of raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.operators import cleaning as C
from tavola.operators import costs, delivery_times, forecast, habits, loyalty_effect, on_the_road, registry_history
from tavola.plans.cleaning import table_root
from tavola.session import fresh_path
from tavola.sources.sinks import read_current, replace_table, write_new
from tavola.sources.tables import Tables
from tavola.streaming import alerts


def _clean(t: Tables) -> tuple[DataFrame, DataFrame]:
    return C.clean_customer_orders(t.customer_orders_raw), C.clean_runner_rows(t.runner_orders_raw)


def topping_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return costs.topping_cost_report(*_clean(t), t.pizza_names, t.pizza_recipes, t.pizza_topping_costs)


def order_margins(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the margin of every delivered order to a new folder."""
    t = Tables(spark, data_dir)
    return write_new(costs.order_margins(*_clean(t), t.pizza_names, t.pizza_recipes, t.pizza_topping_costs), out or fresh_path(spark, "order_margins"))


def topping_demand_forecast(spark: SparkSession, data_dir: str, cutoff: dt.date | None = None) -> DataFrame:
    """Forecast the four weeks after ``cutoff``, by default the last four with orders."""
    t = Tables(spark, data_dir)
    # Without orders there is no last day; today's date then starts the forecast.
    cutoff = cutoff or forecast.default_cutoff(t.customer_orders_raw) or dt.date.today()
    return forecast.topping_demand_forecast(*_clean(t), t.pizza_recipes, t.pizza_toppings, cutoff)


def delivery_time_estimates(spark: SparkSession, data_dir: str, cutoff: dt.date | None = None) -> DataFrame:
    """Learn from deliveries up to ``cutoff``, store the model, and estimate all later ones."""
    t = Tables(spark, data_dir)
    cutoff = cutoff or forecast.default_cutoff(t.customer_orders_raw) or dt.date.today()
    times = delivery_times.delivery_times(t.customer_orders_raw, C.clean_runner_rows(t.runner_orders_raw))
    sizes = t.customer_orders_raw.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_pizzas"))
    root = table_root(spark, data_dir, "delivery_time_model")
    replace_table(forecast.learn_delivery_times(times, sizes, cutoff), root)
    return forecast.estimate_delivery_times(times, sizes, read_current(spark, root), cutoff)


def delivery_time_percentiles(spark: SparkSession, data_dir: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Store a summary of delivery times per courier and day, and answer a period from the summaries."""
    t = Tables(spark, data_dir)
    times = delivery_times.delivery_times(t.customer_orders_raw, C.clean_runner_rows(t.runner_orders_raw))
    root = table_root(spark, data_dir, "delivery_time_summaries")
    replace_table(delivery_times.daily_summaries(times), root)
    return delivery_times.percentiles(read_current(spark, root), first, last)


def courier_demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return on_the_road.courier_demand_by_hour(_clean(Tables(spark, data_dir))[1])


def courier_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return on_the_road.courier_shifts(_clean(Tables(spark, data_dir))[1])


def courier_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the registry's history from all loads and return it."""
    root = table_root(spark, data_dir, "courier_record_history")
    history = registry_history.courier_record_history(Tables(spark, data_dir).runner_loads)
    replace_table(history, root)
    return read_current(spark, root, history.schema)


def delivery_customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return habits.delivery_customer_retention(Tables(spark, data_dir).customer_orders_raw)


def customer_return_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return habits.customer_return_by_outcome(t.customer_orders_raw, C.clean_runner_rows(t.runner_orders_raw))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return habits.items_bought_together(t.purchases, t.menu)


def daily_figures_as_reported(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write each day's figures as they were known on every later day to a new folder."""
    t = Tables(spark, data_dir)
    return write_new(habits.daily_figures_as_reported(t.customer_orders_raw, t.order_arrivals), out or fresh_path(spark, "daily_figures_as_reported"))


def loyalty_scheme_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty_effect.loyalty_scheme_effect(t.purchases, t.menu, t.members)


def late_pickup_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in both raw tables as streams and return the alerts after all of them."""
    source = lambda name: f"{data_dir.rstrip('/')}/{name}*.parquet"
    return alerts.update_alerts(spark, source("customer_orders_raw"), source("runner_orders_raw"), fresh_path(spark, "late_pickup_alerts"))
