"""Forecasts for the kitchen and for waiting customers.

Toppings: the days of the week differ in the same way for all toppings, so that pattern is learned
from all of them together over half a year. Each topping's own level is its mean over the last eight
weeks, with the pattern taken out.

Delivery times: the median time of earlier deliveries over the same distance with as many pizzas.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.operators.cleaning import delivered
from tavola.operators.costs import portions
from tavola.operators.ingredients import recipe_ids

DAYS = 28
PATTERN_DAYS, LEVEL_DAYS = 182, 56
# Fewer deliveries than this tell too little about a distance and number of pizzas.
LEAST_DELIVERIES = 30
MOST_PIZZAS = 6


def default_cutoff(orders_raw: DataFrame) -> dt.date | None:
    """The date ``DAYS`` before that of the latest order; None without orders."""
    latest = orders_raw.agg(F.to_date(F.max("order_time"))).first()[0]
    return latest and latest - dt.timedelta(days=DAYS)


def daily_demand(co: DataFrame, ro: DataFrame, recipes: DataFrame) -> DataFrame:
    """Portions of each topping on delivered pizzas by day: topping_id, day, n."""
    served = delivered(co, ro).join(recipe_ids(recipes), "pizza_id", "left")
    return (served.select(F.to_date("order_time").alias("day"), F.explode(portions()).alias("topping_id"))
            .groupBy("topping_id", "day").agg(F.count(F.lit(1)).alias("n")))


def topping_demand_forecast(co: DataFrame, ro: DataFrame, recipes: DataFrame, toppings: DataFrame, cutoff: dt.date) -> DataFrame:
    """Expected and real portions of each topping on the ``DAYS`` days after ``cutoff``.

    Forecasts rest on orders up to that date only. ``actual`` is NULL after the latest order's date.
    """
    demand = daily_demand(co, ro, recipes).join(toppings.select("topping_id"), "topping_id").checkpoint()
    first, last = co.agg(F.to_date(F.min("order_time")), F.to_date(F.max("order_time"))).first()
    learned = demand.where(F.col("day") <= F.lit(cutoff))
    recent = lambda days: [day for day in (cutoff - dt.timedelta(days=i) for i in range(days)) if first and day >= first]
    weekday = lambda day: F.weekday(day)
    # Seven sums at most.
    sums = dict(learned.where(F.col("day") > F.lit(cutoff - dt.timedelta(days=PATTERN_DAYS))).groupBy(weekday("day")).agg(F.sum("n")).collect())
    days = recent(PATTERN_DAYS)
    mean = sum(sums.values()) / len(days) if days else 0
    pattern = {w: sums.get(w, 0) / (n * mean) if mean and (n := sum(d.weekday() == w for d in days)) else 0.0 for w in range(7)}
    factor = F.array(*[F.lit(float(pattern[w])) for w in range(7)])
    level = (learned.where(F.col("day") > F.lit(cutoff - dt.timedelta(days=LEVEL_DAYS))).groupBy("topping_id")
             .agg((F.sum(F.col("n") / F.get(factor, weekday("day"))) / len(recent(LEVEL_DAYS) or [1])).alias("level")))
    ahead = F.sequence(F.lit(cutoff + dt.timedelta(days=1)), F.lit(cutoff + dt.timedelta(days=DAYS)))
    rows = toppings.join(level, "topping_id", "left").withColumn("forecast_date", F.explode(ahead))
    real = demand.select("topping_id", F.col("day").alias("forecast_date"), "n")
    actual = F.when(F.col("forecast_date") <= F.lit(last), F.coalesce("n", F.lit(0)))
    return rows.join(real, ["topping_id", "forecast_date"], "left").select(
        "topping_id", "forecast_date", "topping_name",
        (F.coalesce("level", F.lit(0.0)) * F.get(factor, weekday("forecast_date"))).alias("forecast"), actual.alias("actual"))


def _distance(km: Column) -> Column:
    """Whole kilometres, with -1 for an unknown distance."""
    return F.coalesce(F.floor(km), F.lit(-1)).alias("km")


def _pizzas(n: Column) -> Column:
    return F.least(n, F.lit(MOST_PIZZAS)).alias("pizzas")


def learn_delivery_times(times: DataFrame, sizes: DataFrame, cutoff: dt.date) -> DataFrame:
    """Median minutes of deliveries up to ``cutoff``: km, pizzas, n, minutes.

    ``times`` comes from :func:`tavola.operators.delivery_times.delivery_times`, ``sizes`` has order_id
    and n_pizzas. A row with NULL pizzas stands for all numbers of pizzas, one with NULL km for all deliveries.
    """
    known = (times.where(F.to_date("order_time") <= F.lit(cutoff)).join(sizes, "order_id")
             .select(_distance(F.col("distance_km")), _pizzas(F.col("n_pizzas")), "seconds"))
    return known.rollup("km", "pizzas").agg(F.count(F.lit(1)).alias("n"), (F.median("seconds") / 60.0).alias("minutes"))


def estimate_delivery_times(times: DataFrame, sizes: DataFrame, model: DataFrame, cutoff: dt.date) -> DataFrame:
    """Estimated and real minutes to the door of each delivery after ``cutoff``."""
    new = (times.where(F.to_date("order_time") > F.lit(cutoff)).join(sizes, "order_id")
           .select("*", _distance(F.col("distance_km")), _pizzas(F.col("n_pizzas"))))
    exact = model.where(F.col("pizzas").isNotNull() & (F.col("n") >= LEAST_DELIVERIES)).select("km", "pizzas", F.col("minutes").alias("exact"))
    by_km = model.where("pizzas IS NULL AND km IS NOT NULL").select("km", F.col("minutes").alias("by_km"))
    overall = model.where("km IS NULL").select("minutes").first()
    estimate = F.greatest(F.coalesce("exact", "by_km", F.lit(overall[0] if overall and overall[0] is not None else 0.0)), F.lit(0.0))
    return new.join(exact, ["km", "pizzas"], "left").join(by_km, "km", "left").select(
        "order_id", "order_time", "distance_km", estimate.alias("estimate_min"), (F.col("seconds") / 60.0).alias("actual_min"))
