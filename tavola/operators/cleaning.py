"""Turning the raw order and courier feeds into typed tables.

customer_orders_raw keeps one row per pizza; the exclusions and extras lists
become two integer slots each. runner_orders_raw may repeat an order: exact
re-sends collapse to one row, and an order whose rows disagree is a key
conflict that is held back in a quarantine instead of guessed at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.functions import parsing as P
from tavola.operators.copies import expand_copies

SLOT_COLUMNS = ("exclusion_1", "exclusion_2", "extras_1", "extras_2")
EXCLUSION_SLOTS = ("exclusion_1", "exclusion_2")
EXTRAS_SLOTS = ("extras_1", "extras_2")

RUNNER_RAW_COLUMNS = ("order_id", "runner_id", "pickup_time", "distance", "duration", "cancellation")


def split_modifier_lists(orders_raw: DataFrame) -> DataFrame:
    """Add the first two ', '-separated pieces of exclusions and extras as text slots."""
    return orders_raw.withColumns({
        "exclusion_1": P.list_piece(F.col("exclusions"), 1),
        "exclusion_2": P.list_piece(F.col("exclusions"), 2),
        "extras_1": P.list_piece(F.col("extras"), 1),
        "extras_2": P.list_piece(F.col("extras"), 2),
    })


def clean_customer_orders(orders_raw: DataFrame) -> DataFrame:
    """One typed row per raw pizza row; slots hold integer topping ids or NULL."""
    return orders_raw.select(
        "order_id", "customer_id", "pizza_id", "order_time",
        P.modifier_slot(F.col("exclusions"), 1).alias("exclusion_1"),
        P.modifier_slot(F.col("exclusions"), 2).alias("exclusion_2"),
        P.modifier_slot(F.col("extras"), 1).alias("extras_1"),
        P.modifier_slot(F.col("extras"), 2).alias("extras_2"),
    )


def parse_distance_km(runner_raw: DataFrame) -> DataFrame:
    return runner_raw.select("order_id", P.distance_km(F.col("distance")).alias("distance_km"))


def parse_duration_min(runner_raw: DataFrame) -> DataFrame:
    return runner_raw.select("order_id", P.duration_min(F.col("duration")).alias("duration_min"))


def normalize_cancellation(runner_raw: DataFrame) -> DataFrame:
    return runner_raw.select("order_id", P.cancellation_reason(F.col("cancellation")).alias("cancellation"))


def parse_pickup_time(runner_raw: DataFrame) -> DataFrame:
    return runner_raw.select("order_id", P.pickup_timestamp(F.col("pickup_time")).alias("pickup_time_fixed"))


def typed_runner_columns(prefix: str = "") -> list:
    def c(name: str):
        return F.col(f"{prefix}{name}")

    return [
        c("order_id").alias("order_id"),
        c("runner_id").alias("runner_id"),
        P.cancellation_reason(c("cancellation")).alias("cancellation"),
        P.distance_km(c("distance")).alias("distance_km"),
        P.duration_min(c("duration")).alias("duration_min"),
        P.pickup_timestamp(c("pickup_time")).alias("pickup_time_fixed"),
    ]


def distinct_runner_rows(runner_raw: DataFrame) -> DataFrame:
    """Distinct raw courier rows with their copy count ``n`` and ``n_variants``, the
    number of different raw rows of the same order_id.

    Identical raw rows are combined by a hash aggregation that runs partially
    before its shuffle, so re-sent copies collapse where they are read, however
    many there are. Only the distinct rows are then shuffled by order_id for the
    per-order count; later joins on order_id reuse that partitioning.
    """
    copies = runner_raw.groupBy(*RUNNER_RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return copies.withColumn("n_variants", F.count(F.lit(1)).over(Window.partitionBy("order_id")))


def is_clean_order() -> F.Column:
    """Distinct raw rows that form the clean table: the only variant of a non-NULL order_id.

    Rows without an order_id cannot be keyed; they are quarantined with the
    conflicts. Stating the non-NULL key here also lets every job that joins
    the clean table on order_id share one plan of it.
    """
    return (F.col("n_variants") == 1) & F.col("order_id").isNotNull()


def clean_runner_rows(runner_raw: DataFrame) -> DataFrame:
    """The clean courier table: one typed row per order without conflicting raw rows."""
    rows = distinct_runner_rows(runner_raw)
    return rows.where(is_clean_order()).select(*typed_runner_columns())


def rejected_runner_rows(distinct_rows: DataFrame) -> DataFrame:
    """Raw rows of every order_id whose raw rows disagree, and rows without an order_id, each copy kept.

    Takes the result of :func:`distinct_runner_rows`.
    """
    return expand_copies(distinct_rows.where(~is_clean_order()).select(*RUNNER_RAW_COLUMNS, "n"))


def primary_key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that repeat or are NULL, with their row counts. Empty means the key holds."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
            .where((F.col("n_rows") > 1) | any_null))


def cancelled_order_ids(runner_clean: DataFrame) -> DataFrame:
    """Orders whose clean courier row carries a cancellation."""
    return runner_clean.where(F.col("cancellation").isNotNull()).select("order_id")


def delivered(rows: DataFrame, runner_clean: DataFrame) -> DataFrame:
    """Rows whose order is not cancelled; an order without a clean courier row counts as delivered."""
    return rows.join(cancelled_order_ids(runner_clean), "order_id", "left_anti")


def with_delivery_status(rows: DataFrame, runner_clean: DataFrame, *courier_columns: str) -> DataFrame:
    """Rows with a boolean ``is_delivered`` (same rule as :func:`delivered`) and any
    requested courier columns, from one left join on order_id."""
    courier = runner_clean.select("order_id", F.col("cancellation").alias("_cancellation"), *courier_columns)
    return (rows.join(courier, "order_id", "left")
            .withColumn("is_delivered", F.col("_cancellation").isNull()).drop("_cancellation"))


# Reference SQL (DuckDB dialect) over the raw tables registered as views under
# their own names. Tests run it next to the DataFrame operators and compare.

def _sql_int_slot(column: str, n: int) -> str:
    piece = f"split_part({column}, ', ', {n})"
    return (f"CASE WHEN regexp_matches({piece}, '^[0-9]+\\s*$') "
            f"THEN TRY_CAST(regexp_extract({piece}, '^([0-9]+)', 1) AS INTEGER) END")


def _sql_plain_decimal(text: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({text}, '^([0-9]+(\\.[0-9]*)?)\\s*$', 1), '') AS DOUBLE)"


SQL_DISTANCE_KM = _sql_plain_decimal("regexp_replace(distance, 'km', '', 'gi')")
SQL_DURATION_MIN = _sql_plain_decimal("regexp_replace(duration, '(minutes|minute|mins|min)', '', 'gi')")
SQL_CANCELLATION = "CASE WHEN cancellation IN ('', 'null') THEN NULL ELSE cancellation END"
SQL_PICKUP_TIME = ("CASE WHEN regexp_matches(pickup_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') "
                   "THEN TRY_CAST(pickup_time AS TIMESTAMP) END")

CLEAN_CUSTOMER_ORDERS_SQL = f"""
SELECT order_id, customer_id, pizza_id, order_time,
       {_sql_int_slot('exclusions', 1)} AS exclusion_1,
       {_sql_int_slot('exclusions', 2)} AS exclusion_2,
       {_sql_int_slot('extras', 1)} AS extras_1,
       {_sql_int_slot('extras', 2)} AS extras_2
FROM customer_orders_raw"""

SPLIT_MODIFIER_LISTS_SQL = """
SELECT *, split_part(exclusions, ', ', 1) AS exclusion_1, split_part(exclusions, ', ', 2) AS exclusion_2,
       split_part(extras, ', ', 1) AS extras_1, split_part(extras, ', ', 2) AS extras_2
FROM customer_orders_raw"""

PARSE_DISTANCE_KM_SQL = f"SELECT order_id, {SQL_DISTANCE_KM} AS distance_km FROM runner_orders_raw"
PARSE_DURATION_MIN_SQL = f"SELECT order_id, {SQL_DURATION_MIN} AS duration_min FROM runner_orders_raw"
NORMALIZE_CANCELLATION_SQL = f"SELECT order_id, {SQL_CANCELLATION} AS cancellation FROM runner_orders_raw"
PARSE_PICKUP_TIME_SQL = f"SELECT order_id, {SQL_PICKUP_TIME} AS pickup_time_fixed FROM runner_orders_raw"

CLEAN_RUNNER_ORDERS_SQL = f"""
SELECT order_id, runner_id, {SQL_CANCELLATION} AS cancellation, {SQL_DISTANCE_KM} AS distance_km,
       {SQL_DURATION_MIN} AS duration_min, {SQL_PICKUP_TIME} AS pickup_time_fixed
FROM (SELECT DISTINCT * FROM runner_orders_raw)
WHERE order_id IN (SELECT order_id FROM (SELECT DISTINCT * FROM runner_orders_raw)
                   GROUP BY order_id HAVING count(*) = 1)"""

# Common table expressions for queries over clean pizza rows (co), clean
# courier rows (ro) and delivered pizza rows (dco).
PIZZA_CTES_SQL = f"""
co AS ({CLEAN_CUSTOMER_ORDERS_SQL}),
ro AS ({CLEAN_RUNNER_ORDERS_SQL}),
dco AS (SELECT * FROM co WHERE NOT EXISTS (
          SELECT 1 FROM ro WHERE ro.order_id = co.order_id AND ro.cancellation IS NOT NULL))"""
