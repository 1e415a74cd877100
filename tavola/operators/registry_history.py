"""The courier registry's history, from exports of its whole content.

Each record holds from the load that first shows it to the first load that doesn't.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECORD = ["runner_id", "vehicle", "area", "pay_cents_per_km"]


def courier_record_history(loads: DataFrame) -> DataFrame:
    """All loads at once: one row per unbroken run of successive loads that hold a record."""
    dates = loads.select("load_date").distinct()
    # One row per load date, so numbering them in one task is cheap.
    dates = dates.withColumns({"number": F.row_number().over(Window.orderBy("load_date")), "next": F.lead("load_date").over(Window.orderBy("load_date"))})
    held = loads.select(*RECORD, "load_date").distinct().join(dates, "load_date")
    run = F.col("number") - F.row_number().over(Window.partitionBy(*RECORD).orderBy("load_date"))
    return (held.withColumn("run", run).groupBy(*RECORD, "run")
            .agg(F.min("load_date").alias("valid_from"), F.max_by("next", "load_date").alias("valid_to")).drop("run"))


def extend_history(history: DataFrame, load: DataFrame, load_date: dt.date) -> DataFrame:
    """The history after one more load, later than all others; taking a load in again changes nothing.

    ``load`` holds the registry's records as of ``load_date``.
    """
    latest = history.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
    if latest is not None and load_date < latest:
        return history
    still_open = history.where("valid_to IS NULL").select(*RECORD, "valid_from", F.lit(False).alias("held"))
    held = load.select(*RECORD, F.lit(None).cast("date").alias("valid_from"), F.lit(True).alias("held"))
    merged = still_open.union(held).groupBy(*RECORD).agg(F.max("valid_from").alias("since"), F.max("held").alias("held"))
    return history.where("valid_to IS NOT NULL").unionByName(merged.select(
        *RECORD, F.coalesce("since", F.lit(load_date)).alias("valid_from"), F.when(~F.col("held"), F.lit(load_date)).alias("valid_to")))


def registry_on(history: DataFrame, day: dt.date) -> DataFrame:
    """The registry's records as of a day."""
    return history.where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))).select(*RECORD)


# Reference SQL (DuckDB dialect) over the raw table.
COURIER_RECORD_HISTORY_SQL = """
WITH d AS (SELECT load_date, row_number() OVER (ORDER BY load_date) AS i, lead(load_date) OVER (ORDER BY load_date) AS next
           FROM (SELECT DISTINCT load_date FROM runner_loads)),
r AS (SELECT DISTINCT * FROM runner_loads),
g AS (SELECT r.*, d.next, d.i - row_number() OVER (PARTITION BY runner_id, vehicle, area, pay_cents_per_km ORDER BY r.load_date) AS run
      FROM r JOIN d USING (load_date))
SELECT runner_id, vehicle, area, pay_cents_per_km, min(load_date) AS valid_from, arg_max(coalesce(next, DATE '9999-01-01'), load_date) AS valid_to
FROM g GROUP BY runner_id, vehicle, area, pay_cents_per_km, run"""
COURIER_RECORD_HISTORY_SQL = f"SELECT * REPLACE (nullif(valid_to, DATE '9999-01-01') AS valid_to) FROM ({COURIER_RECORD_HISTORY_SQL})"
