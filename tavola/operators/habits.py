"""How customers behave over time: retention, returns after cancellations, items bought together, and late orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.functions.measures import seconds_of
from tavola.operators.cleaning import PIZZA_CTES_SQL

RETURN_DAYS = 28


def delivery_customer_retention(orders_raw: DataFrame) -> DataFrame:
    """For customers by the month of their first order, how many are active in each later month."""
    month = F.trunc("order_time", "month")
    # A customer has at most as many rows after this as there are months.
    active = orders_raw.groupBy("customer_id", month.alias("month")).agg(F.lit(1).alias("one"))
    first = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = first.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers", (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


def customer_return_by_outcome(orders_raw: DataFrame, ro: DataFrame, days: int = RETURN_DAYS) -> DataFrame:
    """Per outcome of an order, how many customers order again later than it and within ``days``.

    A customer's next order is looked for among the different times in the same period of ``days``;
    after the last of them it can only be the first of the next period. So even a customer with a
    large part of all orders is spread over many tasks.
    """
    orders = orders_raw.groupBy("order_id", "customer_id").agg(F.min("order_time").alias("at")).where("order_id IS NOT NULL")
    orders = orders.withColumn("period", F.floor(seconds_of(F.col("at")) / (days * 86400)))
    times = orders.groupBy("customer_id", "period", "at").agg(F.lit(1).alias("one"))
    firsts = times.groupBy("customer_id", (F.col("period") - 1).alias("period")).agg(F.min("at").alias("in_next_period"))
    later = times.withColumn("later", F.lead("at").over(Window.partitionBy("customer_id", "period").orderBy("at")))
    later = (later.join(firsts, ["customer_id", "period"], "left")
             .select("customer_id", "at", F.coalesce("later", "in_next_period").alias("next")))
    text = F.lower("cancellation")
    outcome = (F.when(F.col("known").isNull(), "unknown").when(text.isNull(), "delivered").when(text.startswith("customer"), "customer")
               .when(text.startswith("restaurant"), "restaurant").otherwise("other"))
    span = F.make_dt_interval(F.lit(days))
    last = orders_raw.agg(F.max("order_time").alias("last"))
    judged = orders.join(F.broadcast(last), F.col("at") <= F.col("last") - span)
    followed = F.coalesce(F.col("next") <= F.col("at") + span, F.lit(False))
    per_customer = (judged.join(later, ["customer_id", "at"], "left").join(ro.select("order_id", "cancellation", F.lit(True).alias("known")), "order_id", "left")
                    .groupBy(outcome.alias("outcome"), "customer_id").agg(F.count(F.lit(1)).alias("n"), F.count_if(followed).alias("n_followed")))
    return per_customer.groupBy("outcome").agg(
        F.sum("n").alias("n_orders"), F.count(F.lit(1)).alias("n_customers"), F.sum("n_followed").alias("n_followed"),
        (F.sum("n_followed") / F.sum("n")).alias("return_rate"))


def items_bought_together(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Pairs of menu items on the same visits, with support, confidence both ways and lift.

    A visit holds each product once, so pairs are made from a set no longer than the menu.
    """
    visits = (purchases.join(menu.select("product_id"), "product_id").groupBy("customer_id", "order_date")
              .agg(F.sort_array(F.collect_set("product_id")).alias("items")))
    item = F.struct(F.col("a").alias("product_a"), F.lit(None).cast("bigint").alias("product_b"))
    pair = F.transform(F.filter("items", lambda b: b > F.col("a")), lambda b: F.struct(F.col("a").alias("product_a"), b.alias("product_b")))
    none = F.array(F.struct(F.lit(None).cast("bigint").alias("product_a"), F.lit(None).cast("bigint").alias("product_b")))
    # One pass counts visits (no product), items (one product) and pairs.
    counts = (visits.select("items", F.explode(F.concat(F.array(F.lit(None).cast("bigint")), "items")).alias("a"))
              .select(F.explode(F.when(F.col("a").isNull(), none).otherwise(F.concat(F.array(item), pair))).alias("p"))
              .groupBy("p.product_a", "p.product_b").agg(F.count(F.lit(1)).alias("n")))
    whole = counts.where("product_a IS NULL").select(F.col("n").alias("v"))
    single = counts.where("product_a IS NOT NULL AND product_b IS NULL").select(F.col("product_a").alias("product_id"), "n")
    single = single.join(menu, "product_id").select("product_id", F.col("product_name").alias("name"), "n")
    side = lambda s: single.select(F.col("product_id").alias(f"product_{s}"), F.col("name").alias(f"name_{s}"), F.col("n").alias(f"n_{s}"))
    n, v, a, b = (F.col(c).cast("double") for c in ("n", "v", "n_a", "n_b"))
    return (counts.where("product_b IS NOT NULL").join(side("a"), "product_a").join(side("b"), "product_b").join(F.broadcast(whole), F.lit(True))
            .select("product_a", "product_b", "name_a", "name_b", F.col("n").alias("n_visits"), (n / v).alias("support"),
                    (n / a).alias("confidence_ab"), (n / b).alias("confidence_ba"), (n * v / (a * b)).alias("lift")))


def daily_figures_as_reported(orders_raw: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Each day's orders and pizzas as they were known on every later day on which more of them came in."""
    per_order = (orders_raw.groupBy("order_id", F.to_date("order_time").alias("order_date")).agg(F.count(F.lit(1)).alias("n")))
    first = arrivals.groupBy("order_id").agg(F.to_date(F.min("arrived_at")).alias("arrived"))
    new = (per_order.join(first, "order_id", "left").groupBy("order_date", F.coalesce("arrived", "order_date").alias("report_date"))
           .agg(F.count(F.lit(1)).alias("new_orders"), F.sum("n").alias("new_pizzas")))
    day = Window.partitionBy("order_date")
    so_far = lambda c: F.sum(c).over(day.orderBy("report_date"))
    return new.select("order_date", "report_date", "new_orders", "new_pizzas", so_far("new_orders").alias("n_orders"), so_far("new_pizzas").alias("n_pizzas"),
                      (so_far("new_pizzas") / F.sum("new_pizzas").over(day)).alias("known_share"))


# Reference SQL (DuckDB dialect) over the raw tables.
DELIVERY_CUSTOMER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_time) AS DATE) AS m FROM customer_orders_raw),
f AS (SELECT customer_id, min(m) AS c FROM a GROUP BY 1),
s AS (SELECT c, count(*)::BIGINT AS size FROM f GROUP BY 1)
SELECT f.c AS cohort_month, datediff('month', f.c, a.m)::INTEGER AS months_since, any_value(s.size) AS cohort_size,
       count(*)::BIGINT AS active_customers, count(*)::DOUBLE / any_value(s.size)::DOUBLE AS retention
FROM a JOIN f USING (customer_id) JOIN s ON s.c = f.c GROUP BY 1, 2"""

CUSTOMER_RETURN_BY_OUTCOME_SQL = f"""
WITH {PIZZA_CTES_SQL},
o AS (SELECT order_id, customer_id, min(order_time) AS t FROM customer_orders_raw GROUP BY 1, 2),
n AS (SELECT DISTINCT customer_id, t, (SELECT min(p.t) FROM o p WHERE p.customer_id = q.customer_id AND p.t > q.t) AS next FROM o q)
SELECT CASE WHEN ro.order_id IS NULL THEN 'unknown' WHEN ro.cancellation IS NULL THEN 'delivered'
            WHEN lower(ro.cancellation) LIKE 'customer%' THEN 'customer' WHEN lower(ro.cancellation) LIKE 'restaurant%' THEN 'restaurant'
            ELSE 'other' END AS outcome,
       count(*)::BIGINT AS n_orders, count(DISTINCT o.customer_id)::BIGINT AS n_customers,
       count(*) FILTER (WHERE n.next <= o.t + INTERVAL 28 DAY)::BIGINT AS n_followed,
       (count(*) FILTER (WHERE n.next <= o.t + INTERVAL 28 DAY))::DOUBLE / count(*)::DOUBLE AS return_rate
FROM o JOIN n ON n.customer_id = o.customer_id AND n.t = o.t LEFT JOIN ro ON ro.order_id = o.order_id
WHERE o.t <= (SELECT max(order_time) FROM customer_orders_raw) - INTERVAL 28 DAY GROUP BY 1"""

ITEMS_BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT customer_id, order_date, p.product_id, product_name FROM purchases p JOIN menu m ON m.product_id = p.product_id),
v AS (SELECT count(*)::DOUBLE AS v FROM (SELECT DISTINCT customer_id, order_date FROM i)),
c AS (SELECT product_id, count(*)::DOUBLE AS n FROM i GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, a.product_name AS name_a, b.product_name AS name_b, count(*)::BIGINT AS n_visits,
       count(*) / any_value(v.v) AS support, count(*) / any_value(ca.n) AS confidence_ab, count(*) / any_value(cb.n) AS confidence_ba,
       count(*) * any_value(v.v) / (any_value(ca.n) * any_value(cb.n)) AS lift
FROM i a JOIN i b ON b.customer_id = a.customer_id AND b.order_date = a.order_date AND b.product_id > a.product_id
JOIN c ca ON ca.product_id = a.product_id JOIN c cb ON cb.product_id = b.product_id CROSS JOIN v GROUP BY 1, 2, 3, 4"""

DAILY_FIGURES_AS_REPORTED_SQL = """
WITH f AS (SELECT order_id, CAST(min(arrived_at) AS DATE) AS d FROM order_arrivals GROUP BY 1),
r AS (SELECT o.order_id, CAST(order_time AS DATE) AS order_date, coalesce(f.d, CAST(order_time AS DATE)) AS report_date
      FROM customer_orders_raw o LEFT JOIN f USING (order_id)),
k AS (SELECT DISTINCT order_date, report_date FROM r)
SELECT k.order_date, k.report_date, count(DISTINCT r.order_id) FILTER (WHERE r.report_date = k.report_date)::BIGINT AS new_orders,
       count(*) FILTER (WHERE r.report_date = k.report_date)::BIGINT AS new_pizzas,
       count(DISTINCT r.order_id) FILTER (WHERE r.report_date <= k.report_date)::BIGINT AS n_orders,
       count(*) FILTER (WHERE r.report_date <= k.report_date)::BIGINT AS n_pizzas,
       (count(*) FILTER (WHERE r.report_date <= k.report_date))::DOUBLE / count(*)::DOUBLE AS known_share
FROM k JOIN r USING (order_date) GROUP BY 1, 2"""
