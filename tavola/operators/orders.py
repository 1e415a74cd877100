"""Pizza order volumes and modifications.

``co`` is the clean pizza table (one row per pizza ordered) and ``ro`` the
clean courier table (one row per order). Counts by pizza type are taken by
pizza_id first and only then named, so the name lookup joins a handful of
pre-aggregated rows instead of every pizza.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.operators.cleaning import EXCLUSION_SLOTS, EXTRAS_SLOTS, PIZZA_CTES_SQL, SLOT_COLUMNS, delivered

# Labels of customer_change_counts and exclusion_and_extra_counts, spelled as reported.
CHANGED_LABEL = "Had atleast 1 change"
UNCHANGED_LABEL = "No Change"
BOTH_LABEL = "Had both"
NOT_BOTH_LABEL = "Does not have both"

# Weekday names are padded on the right to the length of the longest, 'Wednesday'.
WEEKDAY_WIDTH = 9


def _count(df: DataFrame, *keys, name: str = "freq") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def _any_not_null(cols) -> F.Column:
    return F.coalesce(*[F.col(c) for c in cols]).isNotNull()


def distinct_order_count(orders_raw: DataFrame) -> DataFrame:
    return orders_raw.agg(F.count_distinct("order_id").alias("n_orders"))


def distinct_customer_count(orders_raw: DataFrame) -> DataFrame:
    return orders_raw.agg(F.count_distinct("customer_id").alias("n_customers"))


def runner_successful_orders(ro: DataFrame) -> DataFrame:
    """Uncancelled orders per runner (NULL runner is one group)."""
    return _count(ro.where(F.col("cancellation").isNull()), "runner_id", name="successful_orders")


def _by_pizza_name(counts: DataFrame, names: DataFrame, *keys: str) -> DataFrame:
    return (counts.join(names, "pizza_id", "left")
            .groupBy(*keys, "pizza_name").agg(F.sum("n").alias("freq")))


def delivered_by_pizza_type(co: DataFrame, ro: DataFrame, names: DataFrame) -> DataFrame:
    counts = _count(delivered(co, ro), "pizza_id", name="n")
    return _by_pizza_name(counts, names)


def customer_pizza_mix(co: DataFrame, ro: DataFrame, names: DataFrame) -> DataFrame:
    counts = _count(delivered(co, ro), "customer_id", "pizza_id", name="n")
    return _by_pizza_name(counts, names, "customer_id")


def customer_pizza_mix_ordered(co: DataFrame, names: DataFrame) -> DataFrame:
    """Pizzas of each type per customer, cancelled orders included."""
    counts = _count(co, "customer_id", "pizza_id", name="n")
    return _by_pizza_name(counts, names, "customer_id")


def max_pizzas_per_order(co: DataFrame) -> DataFrame:
    return _count(co, "order_id", name="n").agg(F.max("n").alias("max_orders"))


def max_delivered_pizzas_per_order(co: DataFrame, ro: DataFrame) -> DataFrame:
    return _count(delivered(co, ro), "order_id", name="n").agg(F.max("n").alias("max_pizzas"))


def customer_change_counts(co: DataFrame, ro: DataFrame) -> DataFrame:
    label = F.when(_any_not_null(SLOT_COLUMNS), F.lit(CHANGED_LABEL)).otherwise(F.lit(UNCHANGED_LABEL))
    return _count(delivered(co, ro).withColumn("pizza_changes", label), "customer_id", "pizza_changes")


def exclusion_and_extra_counts(co: DataFrame, ro: DataFrame) -> DataFrame:
    both = _any_not_null(EXCLUSION_SLOTS) & _any_not_null(EXTRAS_SLOTS)
    label = F.when(both, F.lit(BOTH_LABEL)).otherwise(F.lit(NOT_BOTH_LABEL))
    return _count(delivered(co, ro).withColumn("pizza_changes", label), "pizza_changes")


def volume_by_hour(co: DataFrame) -> DataFrame:
    return _count(co.withColumn("order_hour", F.hour("order_time").cast("int")), "order_hour")


def _weekday() -> Column:
    return F.rpad(F.date_format("order_time", "EEEE"), WEEKDAY_WIDTH, " ")


def volume_by_weekday(co: DataFrame) -> DataFrame:
    return _count(co.withColumn("order_day", _weekday()), "order_day")


def orders_by_weekday(co: DataFrame) -> DataFrame:
    """Distinct orders per weekday; an order with rows on several weekdays counts once on each."""
    return (co.select(_weekday().alias("order_day"), "order_id").distinct()
            .groupBy("order_day").agg(F.count("order_id").alias("n_orders")))


# Reference SQL (DuckDB dialect) over the raw tables.

DISTINCT_ORDER_COUNT_SQL = "SELECT count(DISTINCT order_id)::BIGINT AS n_orders FROM customer_orders_raw"
DISTINCT_CUSTOMER_COUNT_SQL = "SELECT count(DISTINCT customer_id)::BIGINT AS n_customers FROM customer_orders_raw"

RUNNER_SUCCESSFUL_ORDERS_SQL = f"""
WITH {PIZZA_CTES_SQL}
SELECT runner_id, count(*)::BIGINT AS successful_orders FROM ro WHERE cancellation IS NULL GROUP BY runner_id"""

DELIVERED_BY_PIZZA_TYPE_SQL = f"""
WITH {PIZZA_CTES_SQL}
SELECT n.pizza_name, count(*)::BIGINT AS freq FROM dco LEFT JOIN pizza_names n USING (pizza_id)
GROUP BY n.pizza_name"""

CUSTOMER_PIZZA_MIX_SQL = f"""
WITH {PIZZA_CTES_SQL}
SELECT dco.customer_id, n.pizza_name, count(*)::BIGINT AS freq FROM dco LEFT JOIN pizza_names n USING (pizza_id)
GROUP BY ALL"""

CUSTOMER_PIZZA_MIX_ORDERED_SQL = """
SELECT c.customer_id, n.pizza_name, count(*)::BIGINT AS freq
FROM customer_orders_raw c LEFT JOIN pizza_names n USING (pizza_id) GROUP BY ALL"""

MAX_PIZZAS_PER_ORDER_SQL = """
SELECT max(n)::BIGINT AS max_orders FROM (SELECT order_id, count(*) AS n FROM customer_orders_raw GROUP BY 1)"""

MAX_DELIVERED_PIZZAS_PER_ORDER_SQL = f"""
WITH {PIZZA_CTES_SQL}
SELECT max(n)::BIGINT AS max_pizzas FROM (SELECT order_id, count(*) AS n FROM dco GROUP BY 1)"""

CUSTOMER_CHANGE_COUNTS_SQL = f"""
WITH {PIZZA_CTES_SQL}
SELECT customer_id,
       CASE WHEN coalesce(exclusion_1, exclusion_2, extras_1, extras_2) IS NOT NULL
            THEN 'Had atleast 1 change' ELSE 'No Change' END AS pizza_changes,
       count(*)::BIGINT AS freq
FROM dco GROUP BY ALL"""

EXCLUSION_AND_EXTRA_COUNTS_SQL = f"""
WITH {PIZZA_CTES_SQL}
SELECT CASE WHEN coalesce(exclusion_1, exclusion_2) IS NOT NULL AND coalesce(extras_1, extras_2) IS NOT NULL
            THEN 'Had both' ELSE 'Does not have both' END AS pizza_changes,
       count(*)::BIGINT AS freq
FROM dco GROUP BY ALL"""

VOLUME_BY_HOUR_SQL = """
SELECT hour(order_time)::INTEGER AS order_hour, count(*)::BIGINT AS freq FROM customer_orders_raw GROUP BY 1"""

VOLUME_BY_WEEKDAY_SQL = """
SELECT rpad(dayname(order_time), 9, ' ') AS order_day, count(*)::BIGINT AS freq FROM customer_orders_raw GROUP BY 1"""
