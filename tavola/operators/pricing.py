"""Revenue, ratings and the delivery report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.functions import measures as M
from tavola.operators.cleaning import EXTRAS_SLOTS, PIZZA_CTES_SQL, delivered
from tavola.operators.delivery import (order_groups, runner_mean_speed, sql_mean_half_up, sql_micro, sql_speed_cents,
                                      sql_wait)
from tavola.operators.ratings import LOAD_CUSTOMER_RATINGS_SQL

# Fixed pizza prices: Meatlovers costs 12, any other pizza (unknown ones too) 10.
PIZZA_PRICES = {"Meatlovers": 12}
DEFAULT_PIZZA_PRICE = 10
# Charge per filled extras slot, whatever the topping.
EXTRA_FEE = 1
# Courier pay per kilometre of uncancelled deliveries, in cents (0.30).
COST_PER_KM_CENTS = 30


def pizza_price(name: Column, prices: dict | None = None, default_price: int = DEFAULT_PIZZA_PRICE) -> Column:
    price = F.lit(default_price)
    for pizza, amount in (PIZZA_PRICES if prices is None else prices).items():
        price = F.when(name == pizza, F.lit(amount)).otherwise(price)
    return price.cast("bigint")


def extras_count(*slots: str) -> Column:
    total = F.lit(0)
    for s in slots or EXTRAS_SLOTS:
        total = total + F.col(s).isNotNull().cast("int")
    return total


def gross_revenue(co: DataFrame, ro: DataFrame, names: DataFrame, prices: dict | None = None,
                  default_price: int = DEFAULT_PIZZA_PRICE) -> DataFrame:
    """Fixed-price revenue of delivered pizzas; NULL when nothing was delivered."""
    counts = delivered(co, ro).groupBy("pizza_id").agg(F.count(F.lit(1)).alias("n"))
    priced = counts.join(names, "pizza_id", "left")
    price = pizza_price(F.col("pizza_name"), prices, default_price)
    return priced.agg(F.sum(price * F.col("n")).alias("total_amount"))


def revenue_with_extras(co: DataFrame, ro: DataFrame, names: DataFrame, extra_fee: int = EXTRA_FEE,
                        prices: dict | None = None, default_price: int = DEFAULT_PIZZA_PRICE) -> DataFrame:
    """Fixed-price revenue plus the fee for every filled extras slot."""
    counts = (delivered(co, ro).groupBy("pizza_id", extras_count().alias("n_extras"))
              .agg(F.count(F.lit(1)).alias("n")))
    priced = counts.join(names, "pizza_id", "left")
    amount = (pizza_price(F.col("pizza_name"), prices, default_price) + F.col("n_extras") * extra_fee) * F.col("n")
    return priced.agg(F.sum(amount).alias("total_amount"))


def net_revenue(co: DataFrame, ro: DataFrame, names: DataFrame, cost_per_km_cents: int = COST_PER_KM_CENTS,
                prices: dict | None = None, default_price: int = DEFAULT_PIZZA_PRICE) -> DataFrame:
    """Gross revenue minus courier pay per km of uncancelled deliveries (each order once).

    The two one-row totals are stacked and summed instead of cross-joined.
    """
    revenue = gross_revenue(co, ro, names, prices, default_price).select(
        F.col("total_amount").alias("revenue"), F.lit(None).cast("decimal(38,0)").alias("micro"),
        F.lit(None).cast("double").alias("other"))
    micro, other = M.exact_sums(F.col("distance_km"))
    distance = (ro.where(F.col("cancellation").isNull()).agg(micro.cast("decimal(38,0)").alias("micro"), other.alias("other"))
                .select(F.lit(None).cast("bigint").alias("revenue"), "micro", "other"))
    both = revenue.unionByName(distance).agg(*[F.sum(c).alias(c) for c in ("revenue", "micro", "other")])
    # In exact units of 1e-8: revenue x 1e8 and millionths of a km x cents per km.
    units = (F.col("revenue").cast("decimal(38,0)") * (100 * M.MICRO)
             - F.coalesce(F.col("micro"), F.lit(0)).cast("decimal(38,0)") * cost_per_km_cents)
    pay_for_other = F.coalesce(F.col("other") * (cost_per_km_cents / 100), F.lit(0.0))
    known = F.coalesce("micro", "other").isNotNull()
    return both.select(F.when(known, units.cast("double") / float(100 * M.MICRO) - pay_for_other).alias("remaining_cash"))


def ratings_with_deliveries(stored_ratings: DataFrame, ro: DataFrame) -> DataFrame:
    """Stored ratings with their courier rows, cancelled ones included."""
    return stored_ratings.join(ro, "order_id", "inner").select(
        "order_id", "rating", "runner_id", "cancellation", "distance_km", "duration_min", "pickup_time_fixed")


def delivery_report(co: DataFrame, ro: DataFrame, stored_ratings: DataFrame) -> DataFrame:
    """One row per delivered order: customer, runner, rating, times, wait, duration,
    the runner's mean km/h over uncancelled deliveries and the pizza count."""
    orders = order_groups(co, "customer_id").withColumnRenamed("n", "n_pizza")
    courier = ro.select("order_id", "runner_id", F.col("pickup_time_fixed").alias("pickup_time"),
                        "duration_min", "cancellation")
    speeds = runner_mean_speed(ro, per_hour=True, name="avg_speed").where(F.col("runner_id").isNotNull())
    report = (orders.join(courier, "order_id", "left").where(F.col("cancellation").isNull())
              .join(stored_ratings, "order_id", "left")
              .join(speeds, "runner_id", "left"))
    return report.select(
        "customer_id", "order_id", "runner_id", "rating", "order_time", "pickup_time",
        M.minute_field_wait(F.col("pickup_time"), F.col("order_time")).alias("time_diff"),
        "duration_min", "avg_speed", "n_pizza")


# Reference SQL (DuckDB dialect) over the raw tables.

_SQL_PRICE = "CASE WHEN n.pizza_name = 'Meatlovers' THEN 12 ELSE 10 END"

GROSS_REVENUE_SQL = f"""
WITH {PIZZA_CTES_SQL}
SELECT sum({_SQL_PRICE})::BIGINT AS total_amount FROM dco LEFT JOIN pizza_names n USING (pizza_id)"""

REVENUE_WITH_EXTRAS_SQL = f"""
WITH {PIZZA_CTES_SQL}
SELECT sum({_SQL_PRICE} + (extras_1 IS NOT NULL)::INT + (extras_2 IS NOT NULL)::INT)::BIGINT AS total_amount
FROM dco LEFT JOIN pizza_names n USING (pizza_id)"""

NET_REVENUE_SQL = f"""
WITH {PIZZA_CTES_SQL},
g AS (SELECT sum({_SQL_PRICE}) AS revenue FROM dco LEFT JOIN pizza_names n USING (pizza_id)),
d AS (SELECT sum({sql_micro('distance_km')}) AS dm FROM ro WHERE cancellation IS NULL)
SELECT ((SELECT revenue FROM g) * 100000000 - (SELECT dm FROM d) * 30)::DOUBLE / 100000000.0::DOUBLE
       AS remaining_cash"""

RATINGS_WITH_DELIVERIES_SQL = f"""
WITH {PIZZA_CTES_SQL}
SELECT v.order_id, v.rating, ro.runner_id, ro.cancellation, ro.distance_km, ro.duration_min, ro.pickup_time_fixed
FROM ({LOAD_CUSTOMER_RATINGS_SQL}) v JOIN ro USING (order_id)"""

DELIVERY_REPORT_SQL = f"""
WITH {PIZZA_CTES_SQL},
g AS (SELECT order_id, customer_id, order_time, count(*)::BIGINT AS n_pizza FROM co GROUP BY ALL),
sp AS (SELECT runner_id, {sql_mean_half_up('sum(cents)', 'count(cents)', scale=0)} AS avg_speed
       FROM (SELECT runner_id, {sql_speed_cents(per_hour=True)} AS cents FROM ro WHERE cancellation IS NULL)
       GROUP BY runner_id)
SELECT g.customer_id, g.order_id, ro.runner_id, v.rating, g.order_time, ro.pickup_time_fixed AS pickup_time,
       {sql_wait('ro.pickup_time_fixed', 'g.order_time')}::INTEGER AS time_diff, ro.duration_min, sp.avg_speed,
       g.n_pizza
FROM g LEFT JOIN ro USING (order_id) LEFT JOIN ({LOAD_CUSTOMER_RATINGS_SQL}) v ON v.order_id = g.order_id
LEFT JOIN sp ON sp.runner_id = ro.runner_id
WHERE ro.cancellation IS NULL"""


def runner_rating_summary(stored_ratings: DataFrame, ro: DataFrame) -> DataFrame:
    """Per runner, ratings of its delivered (uncancelled) orders.

    n_rated_orders counts orders with a non-NULL stored rating; avg_rating is
    their mean rounded half up to 2 decimals; low_rating_share is the share
    rated 1 or 2. Runners without rated deliveries are absent.
    """
    rated = (stored_ratings.where(F.col("rating").isNotNull())
             .join(ro.where(F.col("cancellation").isNull() & F.col("runner_id").isNotNull())
                   .select("order_id", "runner_id"), "order_id", "inner"))
    per_runner = rated.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("n_rated_orders"), F.sum("rating").alias("s"),
        F.count_if(F.col("rating") <= 2).alias("n_low"))
    return per_runner.select(
        "runner_id", "n_rated_orders", M.mean_half_up(F.col("s"), F.col("n_rated_orders")).alias("avg_rating"),
        (F.col("n_low").cast("double") / F.col("n_rated_orders").cast("double")).alias("low_rating_share"))


RUNNER_RATING_SUMMARY_SQL = f"""
WITH {PIZZA_CTES_SQL},
r AS (SELECT ro.runner_id, v.rating FROM ({LOAD_CUSTOMER_RATINGS_SQL}) v JOIN ro USING (order_id)
      WHERE v.rating IS NOT NULL AND ro.cancellation IS NULL AND ro.runner_id IS NOT NULL)
SELECT runner_id, count(*)::BIGINT AS n_rated_orders, {sql_mean_half_up('sum(rating)', 'count(*)')} AS avg_rating,
       (count(*) FILTER (WHERE rating <= 2))::DOUBLE / count(*)::DOUBLE AS low_rating_share
FROM r GROUP BY runner_id"""
