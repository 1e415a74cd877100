"""Jobs that clean the raw feeds, load ratings and report data quality."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tavola.operators import cleaning as C
from tavola.operators import quality as Q
from tavola.operators import ratings as R
from tavola.session import fresh_path, lasting_dir
from tavola.sources.sinks import replace_table, write_new
from tavola.sources.tables import Tables


class KeyViolation(RuntimeError):
    """A table that must have one row per key has repeated or NULL keys."""


def _assert_key(df: DataFrame, keys: list[str], what: str) -> None:
    bad = C.primary_key_violations(df, keys).limit(5).collect()
    if bad:
        raise KeyViolation(f"{what}: key {keys} violated, e.g. {bad}")


def clean_customer_orders(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the clean pizza table to a new folder and check no row was lost or added."""
    raw = Tables(spark, data_dir).customer_orders_raw
    path = out or fresh_path(spark, "customer_orders")
    written = write_new(C.clean_customer_orders(raw), path)
    n_in, n_out = raw.count(), written.count()
    if n_in != n_out:
        raise RuntimeError(f"clean pizza table has {n_out} rows for {n_in} raw rows")
    return written


def clean_runner_orders(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the clean courier table (one row per order) and quarantine conflicting orders.

    The distinct raw rows are written once to the shared folder. The key check,
    the quarantine and the clean table each read the columns they need from
    there, and a lost executor does not send the job back to the raw feed.
    """
    raw = Tables(spark, data_dir).runner_orders_raw
    path = out or fresh_path(spark, "runner_orders")
    rows = write_new(C.distinct_runner_rows(raw), fresh_path(spark, "runner_orders_rows"))
    clean = rows.where(C.is_clean_order()).select(*C.typed_runner_columns())
    _assert_key(clean, ["order_id"], "clean courier table")
    write_new(C.rejected_runner_rows(rows), f"{path}/quarantine")
    return write_new(clean, f"{path}/table")


def table_root(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a stored table made from one source folder keeps its versions, for all applications."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{lasting_dir(spark)}/tables/{name}-{source}"


def load_customer_ratings(spark: SparkSession, data_dir: str, root: str | None = None,
                          quarantine: str | None = None) -> DataFrame:
    """Validate submitted ratings, quarantine bad ones and replace the stored ratings table.

    The quarantine, a new folder, holds every raw row that is not stored and the ``reason``:
    'out_of_range', 'conflict' for all valid rows of an order rated differently, or 'no_order'.
    """
    raw = Tables(spark, data_dir).customer_rating
    rows = write_new(R.classified_ratings(raw), fresh_path(spark, "customer_rating_rows"))
    write_new(R.rejected_ratings(rows), quarantine or fresh_path(spark, "customer_rating_quarantine"))
    valid = R.stored_ratings(rows)
    _assert_key(valid, ["order_id"], "stored ratings")
    path = replace_table(valid, root or table_root(spark, data_dir, "customer_rating"))
    return spark.read.schema(raw.schema).parquet(path)


def split_modifier_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.split_modifier_lists(Tables(spark, data_dir).customer_orders_raw)


def parse_distance_km(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.parse_distance_km(Tables(spark, data_dir).runner_orders_raw)


def parse_duration_min(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.parse_duration_min(Tables(spark, data_dir).runner_orders_raw)


def normalize_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.normalize_cancellation(Tables(spark, data_dir).runner_orders_raw)


def parse_pickup_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.parse_pickup_time(Tables(spark, data_dir).runner_orders_raw)


def runner_order_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.runner_order_key_violations(Tables(spark, data_dir).runner_orders_raw)


def rating_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.rating_key_violations(Tables(spark, data_dir).customer_rating)


def member_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.member_key_violations(Tables(spark, data_dir).members)


def runner_order_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.runner_order_bad_values(Tables(spark, data_dir).runner_orders_raw)


def customer_order_bad_modifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return Q.customer_order_bad_modifiers(t.customer_orders_raw, t.pizza_toppings)


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return Q.order_reconciliation(t.customer_orders_raw, t.runner_orders_raw)
