"""Declared schemas of the raw tables and a reader that applies them.

Tables are read with their declared schema instead of an inferred one, so a
file whose column types drift fails loudly at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DateType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

_TYPES = {"BIGINT": LongType(), "INT": IntegerType(), "STRING": StringType(), "DATE": DateType(),
          "TIMESTAMP_NTZ": TimestampNTZType()}


def _schema(columns: str) -> StructType:
    """A nullable StructType from 'name TYPE, name TYPE, ...'."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


RAW_SCHEMAS: dict[str, StructType] = {
    "customer_orders_raw": _schema(
        "order_id BIGINT, customer_id BIGINT, pizza_id BIGINT, exclusions STRING, "
        "extras STRING, order_time TIMESTAMP_NTZ"),
    "runner_orders_raw": _schema(
        "order_id BIGINT, runner_id BIGINT, pickup_time STRING, distance STRING, "
        "duration STRING, cancellation STRING"),
    "customer_rating": _schema("order_id BIGINT, rating INT"),
    "runners": _schema("runner_id BIGINT, registration_date DATE"),
    "pizza_names": _schema("pizza_id BIGINT, pizza_name STRING"),
    "pizza_recipes": _schema("pizza_id BIGINT, toppings STRING"),
    "pizza_toppings": _schema("topping_id BIGINT, topping_name STRING"),
    "pizza_topping_costs": _schema("topping_id BIGINT, valid_from DATE, cost_cents INT"),
    "order_arrivals": _schema("order_id BIGINT, arrived_at TIMESTAMP_NTZ"),
    "runner_loads": _schema("runner_id BIGINT, load_date DATE, vehicle STRING, area STRING, pay_cents_per_km INT"),
    "purchases": _schema("customer_id STRING, order_date DATE, product_id BIGINT"),
    "menu": _schema("product_id BIGINT, product_name STRING, price INT"),
    "members": _schema("customer_id STRING, join_date DATE"),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir/<name>.parquet`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessors for the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
