"""Validation of submitted customer ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.operators.copies import expand_copies

# Allowed rating range, both ends included; NULL (no rating given) is also valid.
RATING_MIN = 1
RATING_MAX = 5


def _in_range() -> F.Column:
    return F.col("rating").isNull() | F.col("rating").between(RATING_MIN, RATING_MAX)


def classified_ratings(ratings_raw: DataFrame) -> DataFrame:
    """Distinct raw rows with their copy count ``n`` and, in ``reason``, why they can't be stored.

    'no_order' without an order_id, 'out_of_range' outside the allowed range, 'conflict' for valid
    rows of an order that has two or more different ones (NULL counts as one), NULL if stored.
    Copies are combined before the shuffle, so the raw rows are read once and a hot order is small.
    """
    copies = ratings_raw.groupBy("order_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    n_valid = F.count_if(_in_range()).over(Window.partitionBy("order_id"))
    return copies.withColumn("reason", F.when(F.col("order_id").isNull(), "no_order").when(~_in_range(), "out_of_range")
                             .when(n_valid > 1, "conflict"))


def stored_ratings(classified: DataFrame) -> DataFrame:
    """One row per order with a single valid rating (NULL allowed)."""
    return classified.where(F.col("reason").isNull()).select("order_id", "rating")


def rejected_ratings(classified: DataFrame) -> DataFrame:
    """Every raw row that is not stored, each copy kept, with its reason."""
    return expand_copies(classified.where(F.col("reason").isNotNull()).select("order_id", "rating", "reason", "n"))


# Reference SQL (DuckDB dialect): the stored ratings table after validation.
LOAD_CUSTOMER_RATINGS_SQL = """
WITH v AS (SELECT DISTINCT order_id, rating FROM customer_rating WHERE rating IS NULL OR rating BETWEEN 1 AND 5)
SELECT order_id, rating FROM v
WHERE order_id IN (SELECT order_id FROM v GROUP BY order_id HAVING count(*) = 1)"""
