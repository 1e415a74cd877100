"""Restaurant spend, favourites, membership and loyalty points.

A purchases row is one item sold, and identical rows are separate items.
Totals per customer are combined map-side before their one shuffle. Operators
with a window first combine purchases into (customer, day, product) counts,
which bounds the rows of any one customer by days x products, so a customer
holding a large share of all sales does not turn into one oversized task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tavola.operators.copies import expand_copies

# Product that earns double loyalty points (exact, case-sensitive name).
BONUS_PRODUCT = "sushi"
POINTS_PER_PRICE_UNIT = 10
BONUS_MULTIPLIER = 2


def purchase_counts(purchases: DataFrame) -> DataFrame:
    """(customer_id, order_date, product_id, n): how many identical purchases rows exist."""
    return purchases.groupBy("customer_id", "order_date", "product_id").agg(F.count(F.lit(1)).alias("n"))


def first_join_dates(members: DataFrame) -> DataFrame:
    """Each member's earliest join date."""
    return members.groupBy("customer_id").agg(F.min("join_date").alias("join_date"))


def _expand(df: DataFrame) -> DataFrame:
    """One row per item again: repeat each combined row n times."""
    return expand_copies(df, "n")


def _amount(price: Column) -> Column:
    return price.cast("bigint") * F.col("n")


def customer_total_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Sum of menu prices of each customer's items; NULL when none has a known price."""
    priced = purchases.join(menu, "product_id", "left")
    return priced.groupBy("customer_id").agg(F.sum(F.col("price").cast("bigint")).alias("total_amount"))


def customer_visit_days(purchases: DataFrame) -> DataFrame:
    """Distinct order dates per customer, whatever was bought."""
    days = purchases.select("customer_id", "order_date").distinct()
    return days.groupBy("customer_id").agg(F.count(F.lit(1)).alias("visit_days"))


def first_purchase(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's earliest item; ties go to the lowest product_id, NULL ids last."""
    per_day = purchases.groupBy("customer_id", "order_date").agg(F.min("product_id").alias("product_id"))
    first = per_day.groupBy("customer_id").agg(F.min_by("product_id", "order_date").alias("product_id"))
    return (first.join(menu, "product_id", "left").select("customer_id", "product_name"))


def _name_counts(purchases: DataFrame, menu: DataFrame, *keys: str) -> DataFrame:
    per_product = purchases.groupBy(*keys, "product_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_product.join(menu, "product_id", "left")
            .groupBy(*keys, "product_name").agg(F.sum("n").alias("freq")))


def most_purchased_item(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """The most sold product name and its count; ties go to the first name in binary order."""
    counts = _name_counts(purchases, menu)
    return counts.orderBy(F.desc("freq"), F.asc_nulls_last("product_name")).limit(1)


def customer_favorite_items(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Every product name at each customer's highest count, ties kept.

    The window runs over (customer, name) counts, at most one row per menu
    name per customer, never over raw sales.
    """
    counts = _name_counts(purchases, menu, "customer_id")
    top = F.max("freq").over(Window.partitionBy("customer_id"))
    return (counts.withColumn("_top", top).where(F.col("freq") == F.col("_top"))
            .select("customer_id", "product_name", "freq"))


def _member_items(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Combined purchases of members, on the menu, with the member's first join date."""
    return (purchase_counts(purchases).join(first_join_dates(members), "customer_id", "inner")
            .join(menu, "product_id", "inner"))


def first_purchase_after_joining(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Each member's first item strictly after joining; ties go to the lowest product_id."""
    after = _member_items(purchases, members, menu).where(F.col("order_date") > F.col("join_date"))
    per_day = after.groupBy("customer_id", "join_date", "order_date").agg(F.min("product_id").alias("product_id"))
    first = per_day.groupBy("customer_id", "join_date").agg(
        F.min_by("product_id", "order_date").alias("product_id"), F.min("order_date").alias("order_date"))
    return first.join(menu, "product_id").select(
        F.col("customer_id").alias("cust_id"), "order_date", "join_date", "product_name")


def last_purchase_before_joining(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """All items of each member's last visit strictly before joining, one row per item."""
    before = _member_items(purchases, members, menu).where(F.col("order_date") < F.col("join_date"))
    # The window runs over combined (customer, day, product) rows: at most days x products per member.
    last_day = F.max("order_date").over(Window.partitionBy("customer_id"))
    on_last_day = before.withColumn("_last", last_day).where(F.col("order_date") == F.col("_last")).drop("_last")
    return _expand(on_last_day).select(F.col("customer_id").alias("cust_id"), "order_date", "join_date",
                                       "product_name")


def pre_membership_spend(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Items and spend of each member strictly before joining."""
    before = _member_items(purchases, members, menu).where(F.col("order_date") < F.col("join_date"))
    return before.groupBy("customer_id").agg(F.sum("n").alias("total_items"),
                                             F.sum(_amount(F.col("price"))).alias("total_amount"))


def _item_points(bonus: Column, rate: int = POINTS_PER_PRICE_UNIT, multiplier: int = BONUS_MULTIPLIER) -> Column:
    per_unit = F.when(bonus, rate * multiplier).otherwise(rate)
    return F.col("price").cast("bigint") * per_unit * F.col("n")


def loyalty_points(purchases: DataFrame, menu: DataFrame, rate: int = POINTS_PER_PRICE_UNIT,
                   bonus_product: str = BONUS_PRODUCT, multiplier: int = BONUS_MULTIPLIER) -> DataFrame:
    """``rate`` points per price unit, times ``multiplier`` for ``bonus_product``, for every customer."""
    priced = purchases.join(menu, "product_id", "left").withColumn("n", F.lit(1))
    bonus = F.coalesce(F.col("product_name") == bonus_product, F.lit(False))
    return priced.groupBy("customer_id").agg(F.sum(_item_points(bonus, rate, multiplier)).alias("points"))


def first_week_promo_points(purchases: DataFrame, members: DataFrame, menu: DataFrame,
                            promo_days: int = 7, month: int = 1) -> DataFrame:
    """Members' points on purchases in ``month`` of any year, on or after joining.

    Everything from the join date through join date + ``promo_days`` (both
    ends included) earns double; later purchases earn the base rate.
    """
    items = (_member_items(purchases, members, menu)
             .where((F.col("order_date") >= F.col("join_date")) & (F.month("order_date") == month)))
    promo = F.col("order_date") <= F.date_add("join_date", promo_days)
    return items.groupBy("customer_id").agg(F.sum(_item_points(promo)).alias("points"))


def first_week_promo_points_as_asked(purchases: DataFrame, members: DataFrame, menu: DataFrame,
                                     cutoff: dt.date = dt.date(2021, 1, 31),
                                     promo_days: int = 7) -> DataFrame:
    """Members' points up to ``cutoff``: double during the first ``promo_days`` days from
    joining (join day included) and always for the bonus product; base rate otherwise,
    also before joining."""
    items = _member_items(purchases, members, menu).where(F.col("order_date") <= F.lit(cutoff))
    in_week = F.col("order_date").between(F.col("join_date"), F.date_add("join_date", promo_days - 1))
    double = in_week | (F.col("product_name") == BONUS_PRODUCT)
    return items.groupBy("customer_id").agg(F.sum(_item_points(double)).alias("points"))


def _flag_members(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    joined = (purchases.join(first_join_dates(members), "customer_id", "left")
              .join(menu, "product_id", "inner"))
    is_member = F.coalesce(F.col("order_date") >= F.col("join_date"), F.lit(False))
    return joined.withColumn("member", F.when(is_member, F.lit("Y")).otherwise(F.lit("N")))


def sales_with_membership(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Each menu sale with name, price and 'Y' when made on or after the customer's first join date."""
    return _flag_members(purchases, members, menu).select("customer_id", "order_date", "product_name", "price", "member")


def member_purchase_ranking(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """sales_with_membership plus a rank by date among each customer's member rows.

    The rank is 1 plus the number of the customer's member items on earlier
    dates: a running sum with a range frame over the day number, evaluated on
    the combined (customer, day, product) rows, so a customer's window holds at
    most days x products rows however many items they bought.
    """
    flagged = _flag_members(purchase_counts(purchases), members, menu)
    earlier_days = (Window.partitionBy("customer_id", "member").orderBy(F.unix_date("order_date"))
                    .rangeBetween(Window.unboundedPreceding, -1))
    rank = F.coalesce(F.sum("n").over(earlier_days), F.lit(0)) + 1
    ranked = flagged.withColumn("ranking", F.when(F.col("member") == "Y", rank.cast("int")))
    return _expand(ranked).select("customer_id", "order_date", "product_name", "price", "member", "ranking")


def unknown_product_sales(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Sales whose product_id is NULL or not on the menu, per product id."""
    per_customer = (purchases.join(menu.select("product_id"), "product_id", "left_anti")
                    .groupBy("product_id", "customer_id").agg(F.count(F.lit(1)).alias("n")))
    return per_customer.groupBy("product_id").agg(F.sum("n").alias("n_rows"),
                                                  F.count(F.lit(1)).alias("n_customers"))


def customer_loyalty_statement(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Per restaurant customer: spend, visit days, points, membership flag and first join date."""
    priced = purchases.join(menu, "product_id", "left").withColumn("n", F.lit(1))
    bonus = F.coalesce(F.col("product_name") == BONUS_PRODUCT, F.lit(False))
    per_day = priced.groupBy("customer_id", "order_date").agg(
        F.sum(_amount(F.col("price"))).alias("amount"), F.sum(_item_points(bonus)).alias("points"))
    per_customer = per_day.groupBy("customer_id").agg(
        F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("visit_days"),
        F.sum("points").alias("points"))
    return (per_customer.join(first_join_dates(members), "customer_id", "left")
            .select("customer_id", "total_amount", "visit_days", "points",
                    F.when(F.col("join_date").isNotNull(), F.lit("Y")).otherwise(F.lit("N")).alias("member"),
                    "join_date"))


# Reference SQL (DuckDB dialect) over purchases, menu and members.

_FIRST_JOIN_SQL = "SELECT customer_id, min(join_date) AS join_date FROM members GROUP BY customer_id"
_MEMBER_ITEMS_SQL = f"""
SELECT p.customer_id, p.order_date, p.product_id, m.product_name, m.price, j.join_date
FROM purchases p JOIN ({_FIRST_JOIN_SQL}) j USING (customer_id) JOIN menu m USING (product_id)"""

CUSTOMER_TOTAL_SPEND_SQL = """
SELECT p.customer_id, sum(m.price)::BIGINT AS total_amount
FROM purchases p LEFT JOIN menu m USING (product_id) GROUP BY p.customer_id"""

CUSTOMER_VISIT_DAYS_SQL = """
SELECT customer_id, count(DISTINCT order_date)::BIGINT AS visit_days FROM purchases GROUP BY customer_id"""

FIRST_PURCHASE_SQL = """
SELECT f.customer_id, m.product_name
FROM (SELECT customer_id, product_id, row_number() OVER (
        PARTITION BY customer_id ORDER BY order_date, product_id NULLS LAST) AS rn FROM purchases) f
LEFT JOIN menu m USING (product_id) WHERE f.rn = 1"""

MOST_PURCHASED_ITEM_SQL = """
SELECT m.product_name, count(*)::BIGINT AS freq
FROM purchases p LEFT JOIN menu m USING (product_id)
GROUP BY m.product_name ORDER BY freq DESC, m.product_name ASC NULLS LAST LIMIT 1"""

CUSTOMER_FAVORITE_ITEMS_SQL = """
WITH c AS (SELECT p.customer_id, m.product_name, count(*)::BIGINT AS freq
           FROM purchases p LEFT JOIN menu m USING (product_id) GROUP BY ALL)
SELECT customer_id, product_name, freq FROM c
WHERE freq = (SELECT max(freq) FROM c c2 WHERE c2.customer_id = c.customer_id)"""

FIRST_PURCHASE_AFTER_JOINING_SQL = f"""
SELECT customer_id AS cust_id, order_date, join_date, product_name
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date, product_id) AS rn
      FROM ({_MEMBER_ITEMS_SQL}) WHERE order_date > join_date)
WHERE rn = 1"""

LAST_PURCHASE_BEFORE_JOINING_SQL = f"""
SELECT customer_id AS cust_id, order_date, join_date, product_name
FROM (SELECT *, rank() OVER (PARTITION BY customer_id ORDER BY order_date DESC) AS rk
      FROM ({_MEMBER_ITEMS_SQL}) WHERE order_date < join_date)
WHERE rk = 1"""

PRE_MEMBERSHIP_SPEND_SQL = f"""
SELECT customer_id, count(*)::BIGINT AS total_items, sum(price)::BIGINT AS total_amount
FROM ({_MEMBER_ITEMS_SQL}) WHERE order_date < join_date GROUP BY customer_id"""

LOYALTY_POINTS_SQL = """
SELECT p.customer_id,
       sum(CASE WHEN m.product_name = 'sushi' THEN m.price * 20 ELSE m.price * 10 END)::BIGINT AS points
FROM purchases p LEFT JOIN menu m USING (product_id) GROUP BY p.customer_id"""

FIRST_WEEK_PROMO_POINTS_SQL = f"""
SELECT customer_id,
       sum(CASE WHEN order_date BETWEEN join_date AND join_date + 7 THEN price * 20 ELSE price * 10 END)::BIGINT
         AS points
FROM ({_MEMBER_ITEMS_SQL}) WHERE order_date >= join_date AND month(order_date) = 1 GROUP BY customer_id"""

FIRST_WEEK_PROMO_POINTS_AS_ASKED_SQL = f"""
SELECT customer_id,
       sum(CASE WHEN order_date BETWEEN join_date AND join_date + 6 OR product_name = 'sushi'
                THEN price * 20 ELSE price * 10 END)::BIGINT AS points
FROM ({_MEMBER_ITEMS_SQL}) WHERE order_date <= DATE '2021-01-31' GROUP BY customer_id"""

UNKNOWN_PRODUCT_SALES_SQL = """
SELECT product_id, count(*)::BIGINT AS n_rows, count(DISTINCT customer_id)::BIGINT AS n_customers
FROM purchases
WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM menu)
GROUP BY product_id"""

SALES_WITH_MEMBERSHIP_SQL = f"""
SELECT p.customer_id, p.order_date, m.product_name, m.price,
       CASE WHEN p.order_date >= j.join_date THEN 'Y' ELSE 'N' END AS member
FROM purchases p JOIN menu m USING (product_id) LEFT JOIN ({_FIRST_JOIN_SQL}) j USING (customer_id)"""

MEMBER_PURCHASE_RANKING_SQL = f"""
SELECT *, CASE WHEN member = 'Y' THEN rank() OVER (PARTITION BY customer_id, member ORDER BY order_date)
          END::INTEGER AS ranking
FROM ({SALES_WITH_MEMBERSHIP_SQL})"""

CUSTOMER_LOYALTY_STATEMENT_SQL = f"""
SELECT s.customer_id, s.total_amount, v.visit_days, l.points,
       CASE WHEN j.join_date IS NULL THEN 'N' ELSE 'Y' END AS member, j.join_date
FROM ({CUSTOMER_TOTAL_SPEND_SQL}) s JOIN ({CUSTOMER_VISIT_DAYS_SQL}) v USING (customer_id)
JOIN ({LOYALTY_POINTS_SQL}) l USING (customer_id) LEFT JOIN ({_FIRST_JOIN_SQL}) j USING (customer_id)"""


def member_monthly_spend(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Per member and calendar month, menu items bought on or after the first join date and their
    spend (NULL when no item has a price)."""
    items = _member_items(purchases, members, menu).where(F.col("order_date") >= F.col("join_date"))
    month = F.trunc("order_date", "month").alias("month")
    return items.groupBy("customer_id", month).agg(F.sum("n").alias("items"),
                                                   F.sum(_amount(F.col("price"))).alias("amount"))


MEMBER_MONTHLY_SPEND_SQL = f"""
SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*)::BIGINT AS items,
       sum(price)::BIGINT AS amount
FROM ({_MEMBER_ITEMS_SQL}) WHERE order_date >= join_date GROUP BY 1, 2"""
