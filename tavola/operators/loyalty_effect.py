"""Whether members spend more after joining than others do over the same days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW_DAYS = 28


def loyalty_scheme_effect(purchases: DataFrame, menu: DataFrame, members: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Per month of joining: mean spend before and after, the same for customers who never joined, and the difference.

    Members whose windows reach beyond the days with purchases are left out.
    """
    joined = members.groupBy("customer_id").agg(F.min("join_date").alias("join_date"))
    spend = (purchases.groupBy("customer_id", "order_date", "product_id").agg(F.count(F.lit(1)).alias("n"))
             .join(menu.select("product_id", "price"), "product_id", "left")
             .groupBy("customer_id", "order_date").agg(F.coalesce(F.sum(F.col("n") * F.col("price")), F.lit(0)).alias("spend")))
    spend = spend.join(joined, "customer_id", "left")
    first, last = purchases.agg(F.min("order_date"), F.max("order_date")).first()
    inside = (F.date_sub("join_date", days) >= F.lit(first)) & (F.date_add("join_date", days - 1) <= F.lit(last))
    gap = F.datediff("order_date", "join_date")
    total = lambda when: F.coalesce(F.sum(F.when(when, F.col("spend"))), F.lit(0))
    own = (spend.where(F.col("join_date").isNotNull() & gap.between(-days, days - 1)).groupBy("customer_id")
           .agg(total(gap < 0).alias("before"), total(gap >= 0).alias("after")))
    counted = (joined.where(inside).join(own, "customer_id", "left").groupBy("join_date")
               .agg(F.count(F.lit(1)).alias("n"), total_of("before"), total_of("after")))

    outsiders = spend.where("join_date IS NULL")
    n_outsiders = outsiders.agg(F.count_distinct("customer_id")).first()[0]
    # One row for each day on which someone joined, with outsiders' spend on the days around it.
    daily = outsiders.groupBy("order_date").agg(F.sum("spend").alias("spend"))
    around = counted.select("join_date", F.explode(F.sequence(F.lit(-days), F.lit(days - 1))).alias("gap")).withColumn(
        "order_date", F.date_add("join_date", F.col("gap")))
    others = (around.join(daily, "order_date", "left").groupBy("join_date")
              .agg(total(F.col("gap") < 0).alias("others_before"), total(F.col("gap") >= 0).alias("others_after")))
    mean = lambda c: F.sum(c).cast("double") / F.sum("n")
    outside = lambda c: F.when(F.lit(n_outsiders > 0), F.sum(F.col(c) * F.col("n")).cast("double") / F.sum("n") / max(1, n_outsiders))
    return (counted.join(others, "join_date").groupBy(F.trunc("join_date", "month").alias("join_month"))
            .agg(F.sum("n").alias("n_members"), mean("before").alias("member_before"), mean("after").alias("member_after"),
                 outside("others_before").alias("outsider_before"), outside("others_after").alias("outsider_after"))
            .withColumn("effect", F.col("member_after") - F.col("member_before") - (F.col("outsider_after") - F.col("outsider_before"))))


def total_of(column: str):
    return F.coalesce(F.sum(column), F.lit(0)).alias(column)


# Reference SQL (DuckDB dialect) over the raw tables.
LOYALTY_SCHEME_EFFECT_SQL = """
WITH j AS (SELECT customer_id, min(join_date) AS d FROM members GROUP BY 1),
r AS (SELECT min(order_date) AS a, max(order_date) AS b FROM purchases),
c AS (SELECT j.* FROM j, r WHERE d - 28 >= a AND d + 27 <= b),
s AS (SELECT customer_id, order_date, coalesce(price, 0) AS p FROM purchases LEFT JOIN menu USING (product_id)),
m AS (SELECT c.customer_id, c.d, coalesce(sum(p) FILTER (WHERE order_date < d), 0) AS b, coalesce(sum(p) FILTER (WHERE order_date >= d), 0) AS a
      FROM c LEFT JOIN s ON s.customer_id = c.customer_id AND order_date BETWEEN d - 28 AND d + 27 GROUP BY 1, 2),
o AS (SELECT order_date, p FROM s WHERE customer_id NOT IN (SELECT customer_id FROM j)),
k AS (SELECT count(DISTINCT customer_id) AS k FROM purchases WHERE customer_id NOT IN (SELECT customer_id FROM j)),
w AS (SELECT d, coalesce(sum(p) FILTER (WHERE order_date < d), 0) AS b, coalesce(sum(p) FILTER (WHERE order_date >= d), 0) AS a
      FROM (SELECT DISTINCT d FROM c) LEFT JOIN o ON order_date BETWEEN d - 28 AND d + 27 GROUP BY 1)
SELECT CAST(date_trunc('month', m.d) AS DATE) AS join_month, count(*)::BIGINT AS n_members, avg(m.b) AS member_before, avg(m.a) AS member_after,
       avg(w.b / nullif(k, 0)) AS outsider_before, avg(w.a / nullif(k, 0)) AS outsider_after,
       avg(m.a) - avg(m.b) - (avg(w.a / nullif(k, 0)) - avg(w.b / nullif(k, 0))) AS effect
FROM m JOIN w USING (d) CROSS JOIN k GROUP BY 1"""
