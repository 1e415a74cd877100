"""When couriers are on the road: deliveries at once by hour, and shifts.

A delivery lasts from its pickup until its duration later. Deliveries with equal times are combined
first, so a window never holds more rows than there are seconds in its hour or day, however many
deliveries one courier has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tavola.functions.measures import exact_decimal, seconds_of
from tavola.operators.cleaning import PIZZA_CTES_SQL

MOST_SECONDS = 24 * 3600
BREAK_SECONDS = 2 * 3600
_HOUR, _DAY = 3600, 24 * 3600


def whole_seconds(duration_min: Column) -> Column:
    """A duration in minutes as seconds, rounded half up from its exact value."""
    return F.round(exact_decimal(duration_min) * 60, 0).cast("long")


def _time(seconds: Column) -> Column:
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def road_times(ro: DataFrame) -> DataFrame:
    """Deliveries as (runner_id, start, end) in seconds; durations of 0 or above 24 hours are bad data."""
    seconds = F.when(F.col("duration_min") <= MOST_SECONDS / 60 + 1, whole_seconds(F.col("duration_min")))
    return (ro.where("cancellation IS NULL AND pickup_time_fixed IS NOT NULL")
            .select("runner_id", seconds_of(F.col("pickup_time_fixed")).alias("start"), seconds.alias("seconds"))
            .where(F.col("seconds").between(1, MOST_SECONDS)).select("runner_id", "start", (F.col("start") + F.col("seconds")).alias("end")))


def _cut(times: DataFrame, length: int) -> DataFrame:
    """Cut times where a new period of ``length`` seconds begins: period (its start), from and to inside it."""
    last = F.floor((F.col("end") - 1) / length) * length
    first = F.floor(F.col("start") / length) * length
    periods = times.withColumn("period", F.explode(F.sequence(first, last, F.lit(length).cast("long"))))
    return periods.withColumns({"from": F.greatest("start", "period"), "to": F.least("end", F.col("period") + length)})


def courier_demand_by_hour(ro: DataFrame) -> DataFrame:
    """Per hour with deliveries on the road: how many, the most at one moment, and their seconds in that hour.

    A running sum over starts (+1) and ends (-1) gives how many are on the road.
    """
    parts = _cut(road_times(ro), _HOUR)
    none = F.lit(0).cast("long")
    start = F.struct(F.col("from").alias("at"), F.lit(1).alias("step"), F.lit(1).alias("started"), (F.col("to") - F.col("from")).alias("seconds"))
    end = F.struct(F.col("to").alias("at"), F.lit(-1).alias("step"), F.lit(0).alias("started"), none.alias("seconds"))
    changes = (parts.select("period", F.explode(F.array(start, end)).alias("c"))
               .groupBy("period", "c.at").agg(F.sum("c.step").alias("step"), F.sum("c.started").alias("started"), F.sum("c.seconds").alias("seconds")))
    running = F.sum("step").over(Window.partitionBy("period").orderBy("at"))
    return changes.withColumn("running", running).groupBy("period").agg(
        F.sum("started").alias("n_deliveries"), F.max("running").alias("peak"), F.sum("seconds").alias("road_seconds")).select(
        _time(F.col("period")).alias("hour_start"), "n_deliveries", "peak", "road_seconds")


def _islands(times: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Join times (from, to) that follow each other within ``gap`` seconds; adds up n and seconds."""
    order = Window.partitionBy(*keys).orderBy("from", "to")
    latest = F.max("to").over(order.rowsBetween(Window.unboundedPreceding, -1))
    is_new = F.when(F.col("from") <= latest + gap, 0).otherwise(1)
    return (times.withColumn("_new", is_new).withColumn("_island", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "_island").agg(F.min("from").alias("from"), F.max("to").alias("to"), F.sum("n").alias("n"), F.sum("seconds").alias("seconds"))
            .drop("_island"))


def courier_shifts(ro: DataFrame, break_seconds: int = BREAK_SECONDS) -> DataFrame:
    """Each courier's shifts: a pickup more than ``break_seconds`` after all earlier ends starts a new one.

    Times on the road are first joined within each day. The few stretches that are left then make the shifts.
    """
    parts = _cut(road_times(ro).where("runner_id IS NOT NULL"), _DAY)
    combined = (parts.groupBy("runner_id", "period", "from").agg(F.max("to").alias("to"), F.count_if(F.col("from") == F.col("start")).alias("n"))
                .withColumn("seconds", F.lit(0).cast("long")))
    stretches = _islands(combined, ["runner_id", "period"], 0).withColumn("seconds", F.col("to") - F.col("from"))
    shifts = _islands(stretches, ["runner_id"], break_seconds)
    return shifts.select("runner_id", _time(F.col("from")).alias("shift_start"), _time(F.col("to")).alias("shift_end"), F.col("n").alias("n_deliveries"),
                         F.col("seconds").alias("road_seconds"), (F.col("to") - F.col("from") - F.col("seconds")).alias("waiting_seconds"))


# Reference SQL (DuckDB dialect) over the raw tables.
_ROAD_SQL = f"""
WITH {PIZZA_CTES_SQL},
d0 AS (SELECT runner_id, epoch(pickup_time_fixed)::BIGINT AS s, round(CAST(duration_min AS DECIMAL(18,6)) * 60, 0)::BIGINT AS n
       FROM ro WHERE cancellation IS NULL AND pickup_time_fixed IS NOT NULL AND duration_min < 1e9),
d AS (SELECT runner_id, s, s + n AS e FROM d0 WHERE n BETWEEN 1 AND 86400)"""

COURIER_DEMAND_BY_HOUR_SQL = f"""{_ROAD_SQL},
h AS (SELECT UNNEST(range(s // 3600, (e - 1) // 3600 + 1)) * 3600 AS h, s, e FROM d),
c AS (SELECT h, greatest(s, h) AS a, least(e, h + 3600) AS b FROM h),
k AS (SELECT x.h, max(x.k) AS peak FROM (SELECT p.h, p.a, (SELECT count(*) FROM c q WHERE q.h = p.h AND q.a <= p.a AND q.b > p.a) AS k
      FROM (SELECT DISTINCT h, a FROM c) p) x GROUP BY 1)
SELECT make_timestamp(c.h * 1000000) AS hour_start, count(*)::BIGINT AS n_deliveries, any_value(k.peak)::BIGINT AS peak, sum(b - a)::BIGINT AS road_seconds
FROM c JOIN k ON k.h = c.h GROUP BY c.h"""

COURIER_SHIFTS_SQL = f"""{_ROAD_SQL},
o AS (SELECT *, max(e) OVER (PARTITION BY runner_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM d WHERE runner_id IS NOT NULL),
g AS (SELECT *, sum(CASE WHEN s <= m + 7200 THEN 0 ELSE 1 END) OVER (PARTITION BY runner_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS shift FROM o),
t AS (SELECT runner_id, shift, min(s) AS a, max(e) AS b, count(*)::BIGINT AS n, sum(greatest(0, e - greatest(s, coalesce(m, s))))::BIGINT AS road
      FROM g GROUP BY 1, 2)
SELECT runner_id, make_timestamp(a * 1000000) AS shift_start, make_timestamp(b * 1000000) AS shift_end, n AS n_deliveries,
       road AS road_seconds, (b - a - road)::BIGINT AS waiting_seconds FROM t"""
