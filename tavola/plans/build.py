"""Rebuilding all clean delivery tables and the delivery report in one run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.operators import cleaning as C
from tavola.operators import pricing as P
from tavola.operators import ratings as R
from tavola.plans.cleaning import table_root
from tavola.session import fresh_path
from tavola.sources.sinks import read_current, replace_table, write_new
from tavola.sources.tables import Tables

NAME = "delivery_tables"


class UnaccountedRows(RuntimeError):
    """The rows of a clean table, its rejected and repeated rows don't add up to the raw rows."""


def _account(name: str, raw: DataFrame, written: DataFrame, distinct: DataFrame | None = None, stored: Column | None = None) -> tuple:
    """(table, rows read, written, rejected, repeated) from the raw and the written table.

    ``distinct`` holds the different raw rows with their number of copies ``n``, and ``stored`` says
    which of them are in the clean table. Without them every raw row must be there.
    """
    read, kept = raw.count(), written.count()
    rejected = repeated = 0
    if distinct is not None:
        rejected, repeated = distinct.agg(*[F.coalesce(F.sum(F.when(c, n)), F.lit(0)) for c, n in ((~stored, F.col("n")), (stored, F.col("n") - 1))]).first()
    if read != kept + rejected + repeated:
        raise UnaccountedRows(f"{name}: {read} rows read, but {kept} written, {rejected} rejected and {repeated} repeated")
    return name, read, kept, rejected, repeated


def delivery_tables_build(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the clean tables, the rejected rows and the report to new folders, then put them in force together.

    Returns the account of all raw rows. The last step stores one small table that names the new
    folders; until then :func:`current_table` goes on giving the tables of the run before.
    """
    t, folder = Tables(spark, data_dir), fresh_path(spark, NAME)
    orders = write_new(C.clean_customer_orders(t.customer_orders_raw), f"{folder}/customer_orders")

    runner_rows = write_new(C.distinct_runner_rows(t.runner_orders_raw), f"{folder}/work/runner_orders")
    runners = write_new(runner_rows.where(C.is_clean_order()).select(*C.typed_runner_columns()), f"{folder}/runner_orders")
    write_new(C.rejected_runner_rows(runner_rows), f"{folder}/quarantine/runner_orders")

    rating_rows = write_new(R.classified_ratings(t.customer_rating), f"{folder}/work/customer_rating")
    ratings = write_new(R.stored_ratings(rating_rows), f"{folder}/customer_rating")
    write_new(R.rejected_ratings(rating_rows), f"{folder}/quarantine/customer_rating")

    write_new(P.delivery_report(orders, runners, ratings), f"{folder}/delivery_report")
    account = [
        _account("customer_orders", t.customer_orders_raw, orders),
        _account("runner_orders", t.runner_orders_raw, runners, runner_rows, F.coalesce(C.is_clean_order(), F.lit(False))),
        _account("customer_rating", t.customer_rating, ratings, rating_rows, F.col("reason").isNull()),
    ]
    table = spark.createDataFrame(account, "table_name string, rows_read bigint, rows_written bigint, rows_rejected bigint, rows_repeated bigint")
    replace_table(table.withColumn("folder", F.lit(folder)), root or table_root(spark, data_dir, NAME))
    return table


def current_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the last complete run stored under ``root``, such as 'runner_orders' or 'delivery_report'."""
    return spark.read.parquet(f"{read_current(spark, root).first()['folder']}/{name}")
