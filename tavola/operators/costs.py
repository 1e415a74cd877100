"""What the ingredients of delivered pizzas cost, per pizza type and per order.

Every pizza becomes one row for itself and one for each portion on it. Portions meet the small table
of costs, so both reports need one pass over the pizzas and one shuffle of partial sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tavola.functions.measures import exact_decimal
from tavola.operators.cleaning import EXCLUSION_SLOTS, EXTRAS_SLOTS, PIZZA_CTES_SQL, cancelled_order_ids
from tavola.operators.ingredients import _RECIPE_IDS_SQL, recipe_ids
from tavola.operators.pricing import COST_PER_KM_CENTS, pizza_price


def cost_periods(costs: DataFrame) -> DataFrame:
    """One row per topping and change of cost: topping_id, from, to (excluded, NULL for the latest), cents.

    Of several costs from the same day the highest holds.
    """
    dated = costs.groupBy("topping_id", F.col("valid_from").alias("from")).agg(F.max("cost_cents").alias("cents"))
    return dated.withColumn("to", F.lead("from").over(Window.partitionBy("topping_id").orderBy("from")))


def portions() -> Column:
    """Topping ids on a pizza: each id of its recipe that isn't excluded, and each extra."""
    excluded = F.array_compact(F.array(*[F.col(s).cast("bigint") for s in EXCLUSION_SLOTS]))
    extras = F.array_compact(F.array(*[F.col(s).cast("bigint") for s in EXTRAS_SLOTS]))
    return F.concat(F.array_except(F.coalesce("recipe", F.array().cast("array<bigint>")), excluded), extras)


def _priced(co: DataFrame, names: DataFrame, recipes: DataFrame, costs: DataFrame) -> DataFrame:
    """Pizza rows with one more row for each portion: is_pizza, price, is_portion and cents (NULL if unpriced)."""
    no_topping = F.array(F.lit(None).cast("bigint"))
    rows = (co.join(recipe_ids(recipes), "pizza_id", "left").join(names, "pizza_id", "left")
            .withColumn("topping", F.explode(F.concat(no_topping, portions()))))
    day = F.to_date("order_time")
    at = (F.col("topping") == F.col("topping_id")) & (day >= F.col("from")) & (F.col("to").isNull() | (day < F.col("to")))
    is_pizza = F.col("topping").isNull()
    return (rows.join(cost_periods(costs), at, "left")
            .withColumns({"is_pizza": is_pizza, "is_portion": ~is_pizza, "price": F.when(is_pizza, pizza_price(F.col("pizza_name")))}))


def _sums() -> list[Column]:
    return [F.count_if("is_pizza").alias("n_pizzas"), F.count_if("is_portion").alias("n_portions"),
            F.count_if(F.col("is_portion") & F.col("cents").isNull()).alias("unpriced_portions"), F.sum("price").alias("revenue"),
            F.coalesce(F.sum("cents"), F.lit(0)).alias("cost_cents")]


def topping_cost_report(co: DataFrame, ro: DataFrame, names: DataFrame, recipes: DataFrame, costs: DataFrame) -> DataFrame:
    """Per pizza type: delivered pizzas, portions, revenue, ingredient cost at the day's prices, and margin."""
    served = co.join(cancelled_order_ids(ro), "order_id", "left_anti")
    return _priced(served, names, recipes, costs).groupBy("pizza_name").agg(*_sums()).select(
        "pizza_name", "n_pizzas", "n_portions", "unpriced_portions", "revenue", (F.col("cost_cents") / 100.0).alias("ingredient_cost"),
        ((F.col("revenue") * 100 - F.col("cost_cents")) / 100.0).alias("margin"))


def order_margins(co: DataFrame, ro: DataFrame, names: DataFrame, recipes: DataFrame, costs: DataFrame,
                  cents_per_km: int = COST_PER_KM_CENTS) -> DataFrame:
    """Per delivered order: revenue, ingredient cost, courier pay and what is left.

    Pay and margin are rounded half up to cents, each from its exact value.
    """
    orders = (_priced(co, names, recipes, costs).groupBy("order_id")
              .agg(F.to_date(F.min("order_time")).alias("order_date"), *_sums()))
    courier = ro.select("order_id", "cancellation", "distance_km")
    pay = F.coalesce(exact_decimal(F.col("distance_km")) * cents_per_km, F.lit(0))
    left = (F.col("revenue") * 100 - F.col("cost_cents")).cast("decimal(20,0)") - pay
    units = lambda cents: F.round(cents, 0).cast("double") / 100.0
    return orders.join(courier, "order_id", "left").where(F.col("cancellation").isNull()).select(
        "order_id", "order_date", "n_pizzas", "revenue", (F.col("cost_cents") / 100.0).alias("ingredient_cost"), "unpriced_portions",
        units(pay).alias("courier_pay"), units(left).alias("margin"))


# Reference SQL (DuckDB dialect) over the raw tables.
_PORTIONS_SQL = f"""
WITH {PIZZA_CTES_SQL},
p AS (SELECT row_number() OVER () AS pizza, dco.*, n.pizza_name, CASE WHEN n.pizza_name = 'Meatlovers' THEN 12 ELSE 10 END AS price
      FROM dco LEFT JOIN pizza_names n USING (pizza_id)),
t AS (SELECT p.pizza, p.order_time, r.topping_id FROM p JOIN ({_RECIPE_IDS_SQL}) r USING (pizza_id)
      WHERE r.topping_id IS DISTINCT FROM p.exclusion_1 AND r.topping_id IS DISTINCT FROM p.exclusion_2
      UNION ALL SELECT pizza, order_time, extras_1 FROM p WHERE extras_1 IS NOT NULL
      UNION ALL SELECT pizza, order_time, extras_2 FROM p WHERE extras_2 IS NOT NULL),
day_cost AS (SELECT topping_id, d, (SELECT max(cost_cents) FROM pizza_topping_costs c WHERE c.topping_id = x.topping_id
               AND c.valid_from = (SELECT max(valid_from) FROM pizza_topping_costs c2 WHERE c2.topping_id = x.topping_id AND c2.valid_from <= x.d)) AS cents
             FROM (SELECT DISTINCT topping_id, CAST(order_time AS DATE) AS d FROM t) x),
s AS (SELECT pizza, count(*) AS n_portions, count(*) FILTER (WHERE cents IS NULL) AS unpriced, coalesce(sum(cents), 0) AS cents
      FROM t JOIN day_cost c ON c.topping_id = t.topping_id AND c.d = CAST(t.order_time AS DATE) GROUP BY pizza)"""

TOPPING_COST_REPORT_SQL = f"""{_PORTIONS_SQL}
SELECT pizza_name, count(*)::BIGINT AS n_pizzas, coalesce(sum(n_portions), 0)::BIGINT AS n_portions,
       coalesce(sum(unpriced), 0)::BIGINT AS unpriced_portions, sum(price)::BIGINT AS revenue,
       coalesce(sum(cents), 0)::BIGINT / 100.0::DOUBLE AS ingredient_cost,
       (sum(price) * 100 - coalesce(sum(cents), 0))::BIGINT / 100.0::DOUBLE AS margin
FROM p LEFT JOIN s USING (pizza) GROUP BY pizza_name"""

ORDER_MARGINS_SQL = f"""{_PORTIONS_SQL},
o AS (SELECT order_id, CAST(min(order_time) AS DATE) AS order_date, count(*)::BIGINT AS n_pizzas, sum(price)::BIGINT AS revenue,
             coalesce(sum(cents), 0)::BIGINT AS cents, coalesce(sum(unpriced), 0)::BIGINT AS unpriced_portions
      FROM p LEFT JOIN s USING (pizza) GROUP BY order_id),
w AS (SELECT o.*, coalesce(CAST(distance_km AS DECIMAL(18,6)) * 30, 0) AS pay FROM o LEFT JOIN ro USING (order_id))
SELECT order_id, order_date, n_pizzas, revenue, cents / 100.0::DOUBLE AS ingredient_cost, unpriced_portions,
       round(pay, 0)::DOUBLE / 100.0::DOUBLE AS courier_pay, round(revenue * 100 - cents - pay, 0)::DOUBLE / 100.0::DOUBLE AS margin
FROM w"""
