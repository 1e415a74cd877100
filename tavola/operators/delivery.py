"""Courier ("runner") timing, speed and success rate.

Waits are pre-aggregated to one row per (order, order time) with the number
of pizzas before they meet the courier table, because every pizza of that
group has the same wait.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.functions import measures as M
from tavola.operators.cleaning import PIZZA_CTES_SQL, with_delivery_status

# First day of week 1 for runner_signups_by_anchor_week.
SIGNUP_ANCHOR = dt.date(2021, 1, 1)


def _ok(ro: DataFrame) -> DataFrame:
    return ro.where(F.col("cancellation").isNull())


def runner_signups_by_week(runners: DataFrame) -> DataFrame:
    """Sign-ups per ISO week number, labelled 'Week-N' ('Week-' for a NULL date)."""
    label = F.concat(F.lit("Week-"), F.coalesce(F.weekofyear("registration_date").cast("string"), F.lit("")))
    return runners.groupBy(label.alias("week_label")).agg(F.count(F.lit(1)).alias("signups"))


def runner_signups_by_anchor_week(runners: DataFrame, anchor: dt.date = SIGNUP_ANCHOR) -> DataFrame:
    """Sign-ups per seven-day week counted from ``anchor`` (week 1 starts on it)."""
    days = F.datediff("registration_date", F.lit(anchor))
    week = (M.int_div_floor(days, F.lit(7)) + 1).cast("bigint")
    return (runners.where(F.col("registration_date").isNotNull())
            .groupBy(week.alias("week_number")).agg(F.count(F.lit(1)).alias("signups")))


def order_groups(co: DataFrame, *extra_keys: str) -> DataFrame:
    """Pizza rows combined per (order_id, order_time, extra keys) with their count ``n``."""
    return co.groupBy("order_id", "order_time", *extra_keys).agg(F.count(F.lit(1)).alias("n"))


def _courier(ro: DataFrame) -> DataFrame:
    return ro.select("order_id", "runner_id", "pickup_time_fixed", "cancellation", "distance_km",
                     "duration_min")


def runner_avg_arrival(co: DataFrame, ro: DataFrame) -> DataFrame:
    """Mean minutes field of pickup minus order time per runner, weighted by pizza."""
    groups = order_groups(co).join(_courier(ro), "order_id", "left").where(F.col("cancellation").isNull())
    wait = M.minute_field_wait(F.col("pickup_time_fixed"), F.col("order_time"))
    per_runner = groups.groupBy("runner_id").agg(
        F.sum(wait * F.col("n")).alias("s"), F.sum(F.when(wait.isNotNull(), F.col("n"))).alias("k"))
    return per_runner.select("runner_id", M.mean_half_up(F.col("s"), F.col("k")).alias("avg_arrival_time"))


def runner_avg_arrival_elapsed(co: DataFrame, ro: DataFrame) -> DataFrame:
    """Mean true elapsed minutes (floored) from order to pickup per runner, one point per order."""
    first = co.groupBy("order_id").agg(F.min("order_time").alias("order_time"))
    picked = _ok(ro).where(F.col("pickup_time_fixed").isNotNull() & F.col("runner_id").isNotNull())
    points = first.join(picked.select("order_id", "runner_id", "pickup_time_fixed"), "order_id", "inner")
    elapsed = M.elapsed_minutes_floor(F.col("order_time"), F.col("pickup_time_fixed"))
    per_runner = points.groupBy("runner_id").agg(F.sum(elapsed).alias("s"), F.count(F.lit(1)).alias("k"))
    return per_runner.select("runner_id", M.mean_half_up(F.col("s"), F.col("k")).alias("avg_elapsed_min"),
                             F.col("k").alias("n_orders"))


def prep_points(co: DataFrame, ro: DataFrame) -> DataFrame:
    """One row per (order_id, order_time) group with an uncancelled courier row:
    order_count (pizzas) and wait."""
    groups = order_groups(co).join(_ok(ro).select("order_id", "pickup_time_fixed"), "order_id", "inner")
    return groups.select(F.col("n").alias("order_count"),
                         M.minute_field_wait(F.col("pickup_time_fixed"), F.col("order_time")).alias("wait"))


def prep_time_by_order_size(co: DataFrame, ro: DataFrame) -> DataFrame:
    per_size = prep_points(co, ro).groupBy("order_count").agg(
        F.sum("wait").alias("s"), F.count("wait").alias("k"))
    return per_size.select("order_count", M.mean_half_up(F.col("s"), F.col("k")).alias("avg_prep_time"))


def prep_time_by_order_size_elapsed(co: DataFrame, ro: DataFrame) -> DataFrame:
    """Mean true elapsed minutes (floored) from order to pickup by pizzas per order."""
    picked = _ok(ro).where(F.col("pickup_time_fixed").isNotNull()).select("order_id", "pickup_time_fixed")
    elapsed = M.elapsed_minutes_floor(F.col("order_time"), F.col("pickup_time_fixed"))
    per_size = (order_groups(co).join(picked, "order_id").groupBy(F.col("n").alias("order_count"))
                .agg(F.sum(elapsed).alias("s"), F.count(F.lit(1)).alias("k")))
    return per_size.select("order_count", M.mean_half_up(F.col("s"), F.col("k")).alias("avg_elapsed_min"),
                           F.col("k").alias("n_orders"))


def delivery_time_spread_elapsed(co: DataFrame, ro: DataFrame) -> DataFrame:
    """Longest and shortest true time from order to arrival over uncancelled orders, and their difference."""
    pairs = co.select("order_id", "order_time").distinct()
    joined = pairs.join(_ok(ro).select("order_id", "pickup_time_fixed", "duration_min"), "order_id")
    time = M.elapsed_minutes_floor(F.col("order_time"), F.col("pickup_time_fixed")) + F.col("duration_min")
    return (joined.agg(F.max(time).alias("longest_min"), F.min(time).alias("shortest_min"))
            .withColumn("diff", F.col("longest_min") - F.col("shortest_min")))


def prep_time_vs_order_size_fit(co: DataFrame, ro: DataFrame) -> DataFrame:
    """Least-squares line of wait against pizzas per order, from exact integer moments."""
    pts = prep_points(co, ro).where(F.col("wait").isNotNull())
    x, y = F.col("order_count").cast("decimal(38,0)"), F.col("wait").cast("decimal(38,0)")
    m = pts.agg(F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
                F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy"), F.sum(y * y).alias("syy"))
    n = F.col("n").cast("decimal(38,0)")
    sxx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    syy = n * F.col("syy") - F.col("sy") * F.col("sy")
    sxy = n * F.col("sxy") - F.col("sx") * F.col("sy")
    slope = F.when(sxx != 0, sxy.cast("double") / sxx.cast("double"))
    intercept = (F.col("sy").cast("double") - slope * F.col("sx").cast("double")) / F.col("n").cast("double")
    r2 = F.when((sxx != 0) & (syy != 0),
                (sxy.cast("double") * sxy.cast("double")) / (sxx.cast("double") * syy.cast("double")))
    return m.select(F.col("n").alias("n_points"), slope.alias("slope"),
                    F.when(sxx != 0, intercept).alias("intercept"), r2.alias("r_squared"))


def customer_avg_distance(co: DataFrame, ro: DataFrame) -> DataFrame:
    """Mean distance of each customer's delivered orders, each order once, unrounded."""
    pairs = with_delivery_status(co.select("order_id", "customer_id").distinct(), ro, "distance_km")
    distance = F.when(F.col("is_delivered"), F.col("distance_km"))
    return (pairs.groupBy("customer_id").agg(F.count_if("is_delivered").alias("n"), M.mean(distance).alias("avg_distance_km"))
            .where("n > 0").drop("n"))


def delivery_time_spread(co: DataFrame, ro: DataFrame) -> DataFrame:
    """Longest minus shortest (wait + duration) over uncancelled orders."""
    pairs = co.select("order_id", "order_time").distinct()
    joined = pairs.join(_ok(ro).select("order_id", "pickup_time_fixed", "duration_min"), "order_id", "inner")
    t = M.minute_field_wait(F.col("pickup_time_fixed"), F.col("order_time")) + F.col("duration_min")
    return joined.agg((F.max(t) - F.min(t)).cast("double").alias("diff"))


def speed_hundredths(distance_km: Column, duration_min: Column, per_hour: bool = False) -> Column:
    """Speed in whole hundredths of a metre per second or, with ``per_hour``, of a kilometre per hour.

    NULL when either input is NULL or the duration is 0.
    """
    return M.hundredths(distance_km, duration_min, 60 if per_hour else 1000, 1 if per_hour else 60)


def delivery_speeds(ro: DataFrame) -> DataFrame:
    return _ok(ro).select("order_id", "runner_id", "distance_km", "duration_min",
                          (speed_hundredths(F.col("distance_km"), F.col("duration_min")) / 100.0).alias("speed_mps"))


def runner_mean_speed(ro: DataFrame, per_hour: bool = False, name: str = "avg_speed") -> DataFrame:
    """Per runner, the rounded mean of rounded per-delivery speeds over uncancelled rows."""
    speed = speed_hundredths(F.col("distance_km"), F.col("duration_min"), per_hour)
    per_runner = _ok(ro).groupBy("runner_id").agg(F.sum(speed).alias("s"), F.count(speed).alias("k"))
    return per_runner.select("runner_id", M.mean_of_hundredths(F.col("s"), F.col("k")).alias(name))


def runner_avg_speed(ro: DataFrame) -> DataFrame:
    return runner_mean_speed(ro)


def _success_counts(ro: DataFrame) -> DataFrame:
    return ro.groupBy("runner_id").agg(F.count_if(F.col("cancellation").isNull()).alias("delivered"),
                                       F.count(F.lit(1)).alias("total_orders"))


def _percent(part: str, whole: str) -> Column:
    return F.col(part).cast("double") / F.col(whole).cast("double") * 100.0


def runner_success_rate(ro: DataFrame) -> DataFrame:
    """Delivered / all orders x 100 per runner; runners with nothing delivered are absent."""
    return (_success_counts(ro).where(F.col("delivered") > 0)
            .select("runner_id", _percent("delivered", "total_orders").alias("delivery_perc")))


def runner_success_rate_with_zero(ro: DataFrame) -> DataFrame:
    return _success_counts(ro).select("runner_id", "delivered", "total_orders",
                                      _percent("delivered", "total_orders").alias("delivery_perc"))


# Reference SQL (DuckDB dialect) over the raw tables.

def sql_wait(pickup: str, order_time: str) -> str:
    """Signed minutes field of pickup minus order time."""
    return f"(CAST(trunc((epoch({pickup}) - epoch({order_time})) / 60) AS BIGINT) % 60)"


def sql_mean_half_up(total: str, count: str, scale: int = 2) -> str:
    """Exact mean of integers rounded half away from zero to ``scale`` decimals, as hundredths / 100.

    ``scale=2`` rounds a mean of plain integers to 2 decimals; ``scale=0`` rounds a
    mean of whole hundredths to a whole hundredth.
    """
    return (f"(CASE WHEN {count} > 0 THEN sign({total}) * ((abs({total}) * {2 * 10 ** scale} + {count})"
            f" // (2 * {count})) / 100.0::DOUBLE END)")


def sql_micro(x: str) -> str:
    return f"CAST(round(CAST({x} AS DECIMAL(24,6)) * 1000000) AS BIGINT)"


def sql_speed_cents(per_hour: bool = False) -> str:
    d, t = sql_micro("distance_km"), sql_micro("duration_min")
    num, den = (f"{d} * 60", t) if per_hour else (f"{d} * 1000", f"{t} * 60")
    return f"(CASE WHEN {t} > 0 THEN ({num} * 200 + {den}) // (2 * {den}) END)"


RUNNER_SIGNUPS_BY_WEEK_SQL = """
SELECT 'Week-' || coalesce(CAST(week(registration_date) AS VARCHAR), '') AS week_label, count(*)::BIGINT AS signups
FROM runners GROUP BY 1"""

RUNNER_SIGNUPS_BY_ANCHOR_WEEK_SQL = """
SELECT (floor(datediff('day', DATE '2021-01-01', registration_date) / 7) + 1)::BIGINT AS week_number,
       count(*)::BIGINT AS signups
FROM runners WHERE registration_date IS NOT NULL GROUP BY 1"""

RUNNER_AVG_ARRIVAL_SQL = f"""
WITH {PIZZA_CTES_SQL},
w AS (SELECT ro.runner_id, {sql_wait('ro.pickup_time_fixed', 'co.order_time')} AS wait
      FROM co LEFT JOIN ro USING (order_id) WHERE ro.cancellation IS NULL)
SELECT runner_id, {sql_mean_half_up('sum(wait)', 'count(wait)')} AS avg_arrival_time FROM w GROUP BY runner_id"""

RUNNER_AVG_ARRIVAL_ELAPSED_SQL = f"""
WITH {PIZZA_CTES_SQL},
f AS (SELECT order_id, min(order_time) AS ot FROM customer_orders_raw GROUP BY 1),
e AS (SELECT ro.runner_id, floor((epoch(ro.pickup_time_fixed) - epoch(f.ot)) / 60)::BIGINT AS el
      FROM f JOIN ro USING (order_id)
      WHERE ro.cancellation IS NULL AND ro.pickup_time_fixed IS NOT NULL AND ro.runner_id IS NOT NULL)
SELECT runner_id, {sql_mean_half_up('sum(el)', 'count(*)')} AS avg_elapsed_min, count(*)::BIGINT AS n_orders
FROM e GROUP BY runner_id"""

_PREP_POINTS_SQL = f"""
WITH {PIZZA_CTES_SQL},
g AS (SELECT order_id, order_time, count(*) AS order_count FROM customer_orders_raw GROUP BY 1, 2),
x AS (SELECT g.order_count, {sql_wait('ro.pickup_time_fixed', 'g.order_time')} AS wait
      FROM g JOIN ro USING (order_id) WHERE ro.cancellation IS NULL)"""

PREP_TIME_BY_ORDER_SIZE_SQL = f"""{_PREP_POINTS_SQL}
SELECT order_count::BIGINT AS order_count, {sql_mean_half_up('sum(wait)', 'count(wait)')} AS avg_prep_time
FROM x GROUP BY order_count"""

PREP_TIME_VS_ORDER_SIZE_FIT_SQL = f"""{_PREP_POINTS_SQL}
SELECT count(*)::BIGINT AS n_points,
       CASE WHEN var_pop(order_count) > 0 THEN regr_slope(wait, order_count) END AS slope,
       CASE WHEN var_pop(order_count) > 0 THEN regr_intercept(wait, order_count) END AS intercept,
       CASE WHEN var_pop(order_count) > 0 AND var_pop(wait) > 0 THEN regr_r2(wait, order_count) END AS r_squared
FROM x WHERE wait IS NOT NULL"""

CUSTOMER_AVG_DISTANCE_BODY_SQL = f"""
SELECT p.customer_id,
       CASE WHEN count(ro.distance_km) > 0 THEN sum({sql_micro('ro.distance_km')})::DOUBLE
            / (count(ro.distance_km)::DOUBLE * 1000000.0::DOUBLE) END AS avg_distance_km
FROM (SELECT DISTINCT order_id, customer_id FROM co) p LEFT JOIN ro USING (order_id)
WHERE ro.cancellation IS NULL GROUP BY p.customer_id"""

CUSTOMER_AVG_DISTANCE_SQL = f"WITH {PIZZA_CTES_SQL} {CUSTOMER_AVG_DISTANCE_BODY_SQL}"

DELIVERY_TIME_SPREAD_SQL = f"""
WITH {PIZZA_CTES_SQL},
t AS (SELECT {sql_wait('ro.pickup_time_fixed', 'p.order_time')} + ro.duration_min AS t
      FROM (SELECT DISTINCT order_id, order_time FROM co) p JOIN ro USING (order_id) WHERE ro.cancellation IS NULL)
SELECT (max(t) - min(t))::DOUBLE AS diff FROM t"""

RUNNER_SPEED_BODY_SQL = f"""
SELECT runner_id, {sql_mean_half_up('sum(cents)', 'count(cents)', scale=0)} AS avg_speed
FROM (SELECT runner_id, {sql_speed_cents()} AS cents FROM ro WHERE cancellation IS NULL) GROUP BY runner_id"""

RUNNER_AVG_SPEED_SQL = f"WITH {PIZZA_CTES_SQL} {RUNNER_SPEED_BODY_SQL}"

DELIVERY_SPEEDS_SQL = f"""
WITH {PIZZA_CTES_SQL}
SELECT order_id, runner_id, distance_km, duration_min, {sql_speed_cents()} / 100.0::DOUBLE AS speed_mps
FROM ro WHERE cancellation IS NULL"""

_SUCCESS_SQL = f"""
WITH {PIZZA_CTES_SQL},
s AS (SELECT runner_id, count(*) FILTER (WHERE cancellation IS NULL)::BIGINT AS delivered,
             count(*)::BIGINT AS total_orders FROM ro GROUP BY runner_id)"""

RUNNER_SUCCESS_RATE_SQL = f"""{_SUCCESS_SQL}
SELECT runner_id, delivered::DOUBLE / total_orders::DOUBLE * 100.0::DOUBLE AS delivery_perc FROM s WHERE delivered > 0"""

RUNNER_SUCCESS_RATE_WITH_ZERO_SQL = f"""{_SUCCESS_SQL}
SELECT runner_id, delivered, total_orders, delivered::DOUBLE / total_orders::DOUBLE * 100.0::DOUBLE AS delivery_perc
FROM s"""
