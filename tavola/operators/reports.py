"""Dashboard reports that combine several measures per day, runner or customer.

Each report aggregates in stages (pizza rows -> orders -> report key), so
every shuffle moves already-combined rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions import measures as M
from tavola.operators.cleaning import PIZZA_CTES_SQL, SLOT_COLUMNS, with_delivery_status
from tavola.operators.delivery import (CUSTOMER_AVG_DISTANCE_BODY_SQL, RUNNER_SPEED_BODY_SQL, speed_hundredths,
                                      sql_micro)
from tavola.operators.pricing import EXTRA_FEE, extras_count, pizza_price

# log2 of the number of buckets of the HyperLogLog sketches: 2**16 buckets give a
# relative standard error of about 0.4%, so a 2% error is about five deviations.
HLL_LG_CONFIG_K = 16


def _priced_pizzas(co: DataFrame, names: DataFrame) -> DataFrame:
    return co.join(names, "pizza_id", "left").withColumn("price", pizza_price(F.col("pizza_name")))


def daily_delivery_kpis(co: DataFrame, ro: DataFrame, names: DataFrame) -> DataFrame:
    """Per calendar day of order time: orders, pizzas, delivered pizzas, cancelled orders, revenue."""
    per_order = (_priced_pizzas(co, names).withColumn("order_date", F.to_date("order_time"))
                 .groupBy("order_date", "order_id")
                 .agg(F.count(F.lit(1)).alias("n_pizzas"), F.sum("price").alias("amount")))
    flagged = with_delivery_status(per_order, ro)
    return flagged.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("n_pizzas").alias("n_pizzas"),
        F.coalesce(F.sum(F.when(F.col("is_delivered"), F.col("n_pizzas"))), F.lit(0)).cast("bigint")
        .alias("n_delivered_pizzas"),
        F.count_if(~F.col("is_delivered")).alias("n_cancelled_orders"),
        F.coalesce(F.sum(F.when(F.col("is_delivered"), F.col("amount"))), F.lit(0)).cast("bigint")
        .alias("revenue"))


def runner_scorecard(ro: DataFrame, runners: DataFrame, co: DataFrame) -> DataFrame:
    """One row per runner seen in the clean courier table."""
    pizzas = co.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_pizzas"))
    known = ro.where(F.col("runner_id").isNotNull())
    ok = F.col("cancellation").isNull()
    speed = F.when(ok, speed_hundredths(F.col("distance_km"), F.col("duration_min")))
    counts = (known.join(pizzas, "order_id", "left").groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("total_orders"), F.count_if(ok).alias("successful_orders"),
        F.sum(speed).alias("s"), F.count(speed).alias("k"), M.mean(F.when(ok, F.col("distance_km"))).alias("avg_distance_km"),
        F.coalesce(F.sum(F.when(ok, F.col("n_pizzas"))), F.lit(0)).cast("bigint").alias("pizzas_delivered")))
    return (counts.join(runners, "runner_id", "left").select(
        "runner_id", "registration_date", "total_orders", "successful_orders",
        (F.col("successful_orders").cast("double") / F.col("total_orders").cast("double") * 100.0)
        .alias("delivery_perc"),
        M.mean_of_hundredths(F.col("s"), F.col("k")).alias("avg_speed_mps"), "avg_distance_km", "pizzas_delivered"))


def customer_delivery_summary(co: DataFrame, ro: DataFrame, names: DataFrame) -> DataFrame:
    """Per delivery customer: orders, pizzas, delivered and changed pizzas, revenue, mean distance."""
    changed = F.coalesce(*[F.col(c) for c in SLOT_COLUMNS]).isNotNull()
    amount = F.col("price") + extras_count() * EXTRA_FEE
    per_order = (_priced_pizzas(co, names).groupBy("customer_id", "order_id")
                 .agg(F.count(F.lit(1)).alias("n_pizzas"), F.count_if(changed).alias("n_changed"),
                      F.sum(amount).alias("amount")))
    flagged = with_delivery_status(per_order, ro, "distance_km")
    d = F.col("is_delivered")
    per_customer = flagged.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("n_pizzas").alias("n_pizzas"),
        F.coalesce(F.sum(F.when(d, F.col("n_pizzas"))), F.lit(0)).cast("bigint").alias("n_delivered_pizzas"),
        F.coalesce(F.sum(F.when(d, F.col("n_changed"))), F.lit(0)).cast("bigint").alias("n_changed_pizzas"),
        F.coalesce(F.sum(F.when(d, F.col("amount"))), F.lit(0)).cast("bigint").alias("revenue"),
        M.mean(F.when(d, F.col("distance_km"))).alias("avg_distance_km"))
    return per_customer.select("customer_id", "n_orders", "n_pizzas", "n_delivered_pizzas", "n_changed_pizzas",
                               "revenue", "avg_distance_km")


def order_totals(co: DataFrame, ro: DataFrame) -> DataFrame:
    """Pizzas, distinct orders, distinct customers and delivered pizzas, in one row.

    One aggregate of (order, customer) pairs is read and shuffled once and
    feeds both sides: per order (orders, delivered pizzas) and per customer
    (customers, pizzas). The one-row results are stacked and summed instead of
    using a multi-distinct aggregate.
    """
    pairs = co.groupBy("order_id", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    per_order = with_delivery_status(pairs.groupBy("order_id").agg(F.sum("n").alias("n")), ro)
    order_side = per_order.agg(
        F.lit(None).cast("bigint").alias("n_pizzas"), F.count(F.lit(1)).alias("n_orders"),
        F.lit(None).cast("bigint").alias("n_customers"),
        F.coalesce(F.sum(F.when(F.col("is_delivered"), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("n_delivered_pizzas"))
    customer_side = pairs.groupBy("customer_id").agg(F.sum("n").alias("n")).agg(
        F.sum("n").alias("n_pizzas"), F.lit(None).cast("bigint").alias("n_orders"),
        F.count(F.lit(1)).alias("n_customers"), F.lit(None).cast("bigint").alias("n_delivered_pizzas"))
    both = order_side.unionByName(customer_side)
    return both.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("n_pizzas", "n_orders", "n_customers", "n_delivered_pizzas")])


def _hll_estimate(column: str, lg_config_k: int):
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_config_k)).cast("double")


def approx_distinct_counts(orders_raw: DataFrame, purchases: DataFrame,
                           lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """HyperLogLog estimates of distinct orders, delivery customers and restaurant customers.

    Each task builds a fixed-size sketch of its rows and only the sketches
    are merged, so memory and shuffle stay constant however large the input;
    duplicates and row order do not change a sketch.
    """
    delivery = orders_raw.agg(
        _hll_estimate("order_id", lg_config_k).alias("approx_orders"),
        _hll_estimate("customer_id", lg_config_k).alias("approx_customers"),
        F.lit(None).cast("double").alias("approx_diners"))
    diners = purchases.agg(
        F.lit(None).cast("double").alias("approx_orders"), F.lit(None).cast("double").alias("approx_customers"),
        _hll_estimate("customer_id", lg_config_k).alias("approx_diners"))
    return delivery.unionByName(diners).agg(*[F.max(c).alias(c) for c in
                                             ("approx_orders", "approx_customers", "approx_diners")])


# Reference SQL (DuckDB dialect) over the raw tables.

_SQL_PRICE = "CASE WHEN n.pizza_name = 'Meatlovers' THEN 12 ELSE 10 END"
_SQL_CANCELLED = "EXISTS (SELECT 1 FROM ro WHERE ro.order_id = co.order_id AND ro.cancellation IS NOT NULL)"

DAILY_DELIVERY_KPIS_SQL = f"""
WITH {PIZZA_CTES_SQL},
c AS (SELECT co.*, CAST(co.order_time AS DATE) AS order_date, {_SQL_PRICE} AS price, {_SQL_CANCELLED} AS cancelled
      FROM co LEFT JOIN pizza_names n USING (pizza_id))
SELECT order_date, count(DISTINCT order_id)::BIGINT AS n_orders, count(*)::BIGINT AS n_pizzas,
       count(*) FILTER (WHERE NOT cancelled)::BIGINT AS n_delivered_pizzas,
       count(DISTINCT order_id) FILTER (WHERE cancelled)::BIGINT AS n_cancelled_orders,
       coalesce(sum(price) FILTER (WHERE NOT cancelled), 0)::BIGINT AS revenue
FROM c GROUP BY order_date"""

RUNNER_SCORECARD_SQL = f"""
WITH {PIZZA_CTES_SQL},
pz AS (SELECT order_id, count(*) AS n FROM customer_orders_raw GROUP BY 1),
sp AS ({RUNNER_SPEED_BODY_SQL}),
x AS (SELECT ro.*, pz.n, ro.cancellation IS NULL AS ok FROM ro LEFT JOIN pz USING (order_id)
      WHERE ro.runner_id IS NOT NULL)
SELECT x.runner_id, r.registration_date, count(*)::BIGINT AS total_orders,
       count(*) FILTER (WHERE ok)::BIGINT AS successful_orders,
       (count(*) FILTER (WHERE ok))::DOUBLE / count(*)::DOUBLE * 100.0::DOUBLE AS delivery_perc,
       sp.avg_speed AS avg_speed_mps,
       CASE WHEN count(distance_km) FILTER (WHERE ok) > 0
            THEN (sum({sql_micro('distance_km')}) FILTER (WHERE ok))::DOUBLE
                 / ((count(distance_km) FILTER (WHERE ok))::DOUBLE * 1000000.0::DOUBLE) END AS avg_distance_km,
       coalesce(sum(n) FILTER (WHERE ok), 0)::BIGINT AS pizzas_delivered
FROM x LEFT JOIN runners r USING (runner_id) LEFT JOIN sp USING (runner_id)
GROUP BY x.runner_id, r.registration_date, sp.avg_speed"""

CUSTOMER_DELIVERY_SUMMARY_SQL = f"""
WITH {PIZZA_CTES_SQL},
c AS (SELECT co.*, {_SQL_PRICE} + (extras_1 IS NOT NULL)::INT + (extras_2 IS NOT NULL)::INT AS amount,
             coalesce(exclusion_1, exclusion_2, extras_1, extras_2) IS NOT NULL AS changed,
             NOT {_SQL_CANCELLED} AS dlv
      FROM co LEFT JOIN pizza_names n USING (pizza_id)),
a AS (SELECT customer_id, count(DISTINCT order_id)::BIGINT AS n_orders, count(*)::BIGINT AS n_pizzas,
             count(*) FILTER (WHERE dlv)::BIGINT AS n_delivered_pizzas,
             count(*) FILTER (WHERE dlv AND changed)::BIGINT AS n_changed_pizzas,
             coalesce(sum(amount) FILTER (WHERE dlv), 0)::BIGINT AS revenue
      FROM c GROUP BY customer_id)
SELECT a.*, d.avg_distance_km FROM a LEFT JOIN ({CUSTOMER_AVG_DISTANCE_BODY_SQL}) d USING (customer_id)"""

ORDER_TOTALS_SQL = f"""
WITH {PIZZA_CTES_SQL}
SELECT count(*)::BIGINT AS n_pizzas, count(DISTINCT order_id)::BIGINT AS n_orders,
       count(DISTINCT customer_id)::BIGINT AS n_customers, (SELECT count(*) FROM dco)::BIGINT AS n_delivered_pizzas
FROM co"""

APPROX_DISTINCT_COUNTS_EXACT_SQL = """
SELECT (SELECT count(DISTINCT order_id) FROM customer_orders_raw)::DOUBLE AS approx_orders,
       (SELECT count(DISTINCT customer_id) FROM customer_orders_raw)::DOUBLE AS approx_customers,
       (SELECT count(DISTINCT customer_id) FROM purchases)::DOUBLE AS approx_diners"""


def daily_runner_load(co: DataFrame, ro: DataFrame) -> DataFrame:
    """Per runner and calendar day of order time: uncancelled orders, pizzas carried and
    total known distance ( NULL when no distance is known).

    Each order counts on the day of its earliest order time; courier rows of
    orders unknown to the order table are left out.
    """
    per_order = co.groupBy("order_id").agg(F.min("order_time").alias("order_time"),
                                           F.count(F.lit(1)).alias("n_pizzas"))
    ok = (ro.where(F.col("cancellation").isNull() & F.col("runner_id").isNotNull())
          .select("order_id", "runner_id", "distance_km"))
    joined = per_order.join(ok, "order_id", "inner")
    per_day = joined.groupBy("runner_id", F.to_date("order_time").alias("order_date")).agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("n_pizzas").alias("n_pizzas"), M.total(F.col("distance_km")).alias("total_distance_km"))
    return per_day.select("runner_id", "order_date", "n_orders", "n_pizzas",
                          "total_distance_km")


DAILY_RUNNER_LOAD_SQL = f"""
WITH {PIZZA_CTES_SQL},
o AS (SELECT order_id, min(order_time) AS order_time, count(*) AS n_pizzas FROM customer_orders_raw GROUP BY 1),
j AS (SELECT ro.runner_id, CAST(o.order_time AS DATE) AS order_date, o.n_pizzas, ro.distance_km
      FROM o JOIN ro USING (order_id) WHERE ro.cancellation IS NULL AND ro.runner_id IS NOT NULL)
SELECT runner_id, order_date, count(*)::BIGINT AS n_orders, sum(n_pizzas)::BIGINT AS n_pizzas,
       sum({sql_micro('distance_km')})::DOUBLE / 1000000.0::DOUBLE AS total_distance_km
FROM j GROUP BY 1, 2"""
