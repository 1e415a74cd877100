"""Data-quality reports over the raw feeds, so sources can be fixed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions import parsing as P
from tavola.operators.cleaning import (RUNNER_RAW_COLUMNS, SQL_DISTANCE_KM, SQL_DURATION_MIN,
                                       SQL_PICKUP_TIME)

# A clean modifier list: one or two base-10 ids without sign or leading zeros joined by ', '.
CLEAN_MODIFIER_LIST = r"^(0|[1-9][0-9]*)(, (0|[1-9][0-9]*))?\z"


def runner_order_key_violations(runner_raw: DataFrame) -> DataFrame:
    """Order ids with two or more raw rows (or NULL), split into re-sends and conflicts.

    Identical raw rows are combined first, so the second aggregation sees one
    row per distinct raw row.
    """
    distinct_rows = runner_raw.groupBy(*RUNNER_RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (distinct_rows.groupBy("order_id")
            .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
            .where((F.col("n_rows") >= 2) | F.col("order_id").isNull()))


def rating_key_violations(ratings_raw: DataFrame) -> DataFrame:
    """Order ids rated more than once, with the number of different ratings (NULL is one)."""
    per_value = ratings_raw.groupBy("order_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    return (per_value.groupBy("order_id")
            .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_ratings"))
            .where((F.col("n_rows") >= 2) | F.col("order_id").isNull()))


def member_key_violations(members: DataFrame) -> DataFrame:
    """Loyalty customers with more than one members row."""
    per_date = members.groupBy("customer_id", "join_date").agg(F.count(F.lit(1)).alias("n"))
    return (per_date.groupBy("customer_id")
            .agg(F.sum("n").alias("n_rows"), F.count("join_date").alias("n_join_dates"),
                 F.min("join_date").alias("first_join_date"))
            .where(F.col("n_rows") >= 2))


def runner_order_bad_values(runner_raw: DataFrame) -> DataFrame:
    """One row per raw courier value that is present but does not parse."""
    checks = F.array(
        F.struct(F.lit("distance").alias("field"), F.col("distance").alias("raw_value"),
                 P.distance_km(F.col("distance")).isNull().alias("bad")),
        F.struct(F.lit("duration").alias("field"), F.col("duration").alias("raw_value"),
                 P.duration_min(F.col("duration")).isNull().alias("bad")),
        F.struct(F.lit("pickup_time").alias("field"), F.col("pickup_time").alias("raw_value"),
                 P.pickup_timestamp(F.col("pickup_time")).isNull().alias("bad")),
    )
    return (runner_raw.select("order_id", F.inline(checks))
            .where(P.is_present(F.col("raw_value")) & F.col("bad"))
            .select("order_id", "field", "raw_value"))


def customer_order_bad_modifiers(orders_raw: DataFrame, toppings: DataFrame) -> DataFrame:
    """One row per present exclusions or extras text that is not a clean list of known ids."""
    texts = F.array(
        F.struct(F.lit("exclusions").alias("field"), F.col("exclusions").alias("raw_value")),
        F.struct(F.lit("extras").alias("field"), F.col("extras").alias("raw_value")),
    )
    present = (orders_raw.select("order_id", F.inline(texts))
               .where(P.is_present(F.col("raw_value"))))
    well_formed = F.col("raw_value").rlike(CLEAN_MODIFIER_LIST)
    parsed = present.select(
        "order_id", "field", "raw_value", well_formed.alias("well_formed"),
        F.when(well_formed, P.list_piece(F.col("raw_value"), 1).try_cast("bigint")).alias("id_1"),
        F.when(well_formed, F.nullif(P.list_piece(F.col("raw_value"), 2), F.lit(""))
               .try_cast("bigint")).alias("id_2"),
    )
    known_1 = toppings.select(F.col("topping_id").alias("id_1"), F.lit(True).alias("known_1"))
    known_2 = toppings.select(F.col("topping_id").alias("id_2"), F.lit(True).alias("known_2"))
    checked = parsed.join(known_1, "id_1", "left").join(known_2, "id_2", "left")
    clean = (F.col("well_formed") & F.col("known_1").isNotNull()
             & (~F.col("raw_value").contains(",") | F.col("known_2").isNotNull()))
    return checked.where(~clean).select("order_id", "field", "raw_value")


def order_reconciliation(orders_raw: DataFrame, runner_raw: DataFrame) -> DataFrame:
    """Orders known to only one of the order system and the courier system.

    Both id sets are tagged and combined in one aggregation by order_id, so
    repeated rows collapse before the shuffle and no outer join is needed.
    """
    tagged = (orders_raw.select("order_id", F.lit(True).alias("in_orders"), F.lit(False).alias("in_runners"))
              .unionByName(runner_raw.select("order_id", F.lit(False).alias("in_orders"),
                                             F.lit(True).alias("in_runners"))))
    seen = tagged.groupBy("order_id").agg(F.max("in_orders").alias("o"), F.max("in_runners").alias("r"))
    return (seen.where(F.col("o") != F.col("r"))
            .select("order_id", F.when(F.col("o"), F.lit("no_runner_row"))
                    .otherwise(F.lit("no_customer_order")).alias("issue")))


# Reference SQL (DuckDB dialect) over the raw tables.

RUNNER_ORDER_KEY_VIOLATIONS_SQL = """
SELECT order_id, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct
FROM (SELECT order_id, runner_id, pickup_time, distance, duration, cancellation, count(*) AS n
      FROM runner_orders_raw GROUP BY ALL)
GROUP BY order_id HAVING sum(n) >= 2 OR order_id IS NULL"""

RATING_KEY_VIOLATIONS_SQL = """
SELECT order_id, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_ratings
FROM (SELECT order_id, rating, count(*) AS n FROM customer_rating GROUP BY ALL)
GROUP BY order_id HAVING sum(n) >= 2 OR order_id IS NULL"""

MEMBER_KEY_VIOLATIONS_SQL = """
SELECT customer_id, count(*)::BIGINT AS n_rows, count(DISTINCT join_date)::BIGINT AS n_join_dates,
       min(join_date) AS first_join_date
FROM members GROUP BY customer_id HAVING count(*) >= 2"""

RUNNER_ORDER_BAD_VALUES_SQL = f"""
WITH r AS (SELECT *, {SQL_DISTANCE_KM} AS d, {SQL_DURATION_MIN} AS t, {SQL_PICKUP_TIME} AS p FROM runner_orders_raw)
SELECT order_id, 'distance' AS field, distance AS raw_value FROM r
 WHERE distance IS NOT NULL AND distance NOT IN ('', 'null') AND d IS NULL
UNION ALL
SELECT order_id, 'duration', duration FROM r
 WHERE duration IS NOT NULL AND duration NOT IN ('', 'null') AND t IS NULL
UNION ALL
SELECT order_id, 'pickup_time', pickup_time FROM r
 WHERE pickup_time IS NOT NULL AND pickup_time NOT IN ('', 'null') AND p IS NULL"""

CUSTOMER_ORDER_BAD_MODIFIERS_SQL = """
WITH t AS (
  SELECT order_id, 'exclusions' AS field, exclusions AS raw_value FROM customer_orders_raw
  UNION ALL SELECT order_id, 'extras', extras FROM customer_orders_raw),
p AS (SELECT * FROM t WHERE raw_value IS NOT NULL AND raw_value NOT IN ('', 'null'))
SELECT order_id, field, raw_value FROM p
WHERE NOT (
  regexp_matches(raw_value, '^(0|[1-9][0-9]*)(, (0|[1-9][0-9]*))?$')
  AND TRY_CAST(split_part(raw_value, ', ', 1) AS BIGINT) IN (SELECT topping_id FROM pizza_toppings)
  AND (split_part(raw_value, ', ', 2) = ''
       OR TRY_CAST(split_part(raw_value, ', ', 2) AS BIGINT) IN (SELECT topping_id FROM pizza_toppings)))"""

ORDER_RECONCILIATION_SQL = """
SELECT order_id, 'no_runner_row' AS issue FROM (SELECT DISTINCT order_id FROM customer_orders_raw)
 WHERE order_id NOT IN (SELECT order_id FROM runner_orders_raw WHERE order_id IS NOT NULL)
UNION ALL
SELECT order_id, 'no_customer_order' FROM (SELECT DISTINCT order_id FROM runner_orders_raw)
 WHERE order_id NOT IN (SELECT order_id FROM customer_orders_raw WHERE order_id IS NOT NULL)"""
