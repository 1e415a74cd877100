"""Streaming jobs run over one data folder: the raw table file is the stream
source, and the jobs run until all arrived input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tavola.operators.cleaning import clean_customer_orders
from tavola.session import fresh_path
from tavola.sources.sinks import write_new
from tavola.sources.tables import RAW_SCHEMAS
from tavola.streaming import hourly, ingest


def _source(data_dir: str, name: str) -> str:
    # A file stream reads a folder or a glob; the glob names this table's files.
    return f"{data_dir.rstrip('/')}/{name}*.parquet"


def customer_orders_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_path(spark, "customer_orders_stream")
    ingest.ingest_customer_orders(spark, _source(data_dir, "customer_orders_raw"), f"{out}/table",
                                  f"{out}/checkpoint")
    schema = clean_customer_orders(spark.createDataFrame([], RAW_SCHEMAS["customer_orders_raw"])).schema
    return spark.read.schema(schema).parquet(f"{out}/table")


def runner_orders_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_path(spark, "runner_orders_stream")
    source = _source(data_dir, "runner_orders_raw")
    ingest.ingest_runner_orders(spark, source, f"{out}/log", f"{out}/checkpoint")
    write_new(ingest.runner_orders_quarantine(spark, f"{out}/log", source), f"{out}/quarantine")
    return ingest.current_runner_orders(spark, f"{out}/log")


def hourly_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_path(spark, "hourly_orders_stream")
    hourly.count_orders_by_hour(spark, _source(data_dir, "customer_orders_raw"), f"{out}/log",
                                f"{out}/checkpoint")
    return hourly.hourly_counts(spark, f"{out}/log")
