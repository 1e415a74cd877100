"""Costs, couriers' hours, forecasts and histories worked out by hand or by a plain count.

All rows are made up for the tests.
"""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tavola.functions.measures import hundredths
from tavola.operators import costs, delivery_times, forecast, habits, on_the_road, registry_history
from tavola.plans import analysis, build
from tavola.plans import cleaning as clean_jobs
from tavola.sources.sinks import read_current
from tavola.sources.tables import Tables
from tavola.streaming import alerts
from tests.conftest import data_dir

AT = dt.datetime(2021, 5, 1, 12)
CO = ("order_id long, customer_id long, pizza_id long, order_time timestamp_ntz, exclusion_1 int, exclusion_2 int, extras_1 int, extras_2 int")
RO = "order_id long, runner_id long, cancellation string, distance_km double, duration_min double, pickup_time_fixed timestamp_ntz"


def road(*rows):
    """Courier rows from (runner, pickup, minutes)."""
    return [(i, runner, None, 1.0, minutes, pickup) for i, (runner, pickup, minutes) in enumerate(rows)]


@pytest.mark.parametrize("km, minutes, speed", [
    (18.0096003, 30.001, 10.01),  # exactly 10.005
    (18.0096, 30.001, 10.0), (0.0003, 1.0, 0.01), (0.00029, 1.0, 0.0), (3e12, 1.0, 5e13), (1e30, 1.0, 1e33 / 60), (5.0, 0.0, None), (None, 3.0, None)])
def test_speeds_round_half_up(spark, km, minutes, speed):
    found = spark.createDataFrame([(km, minutes)], "d double, t double").select(hundredths(F.col("d"), F.col("t"), 1000, 60)).first()[0]
    assert (None if found is None else found / 100) == (speed if speed is None else pytest.approx(speed, rel=1e-15, abs=1e-9))


def test_costs_of_a_day(spark):
    co = spark.createDataFrame([
        (1, 1, 1, AT, 10, None, 12, 12),  # recipe 10, 11 without 10, and 12 twice
        (1, 1, 2, AT + dt.timedelta(days=5), None, None, None, None),
        (2, 1, 9, AT, None, None, 13, None),  # no recipe and no name; 13 has no cost
        (3, 1, 1, AT, None, None, None, None)], CO)
    ro = spark.createDataFrame([(1, 7, None, 10.25, 5.0, None), (3, 7, "Customer Cancellation", 3.0, 5.0, None)], RO)
    names = spark.createDataFrame([(1, "Meatlovers"), (2, "Greens")], "pizza_id long, pizza_name string")
    recipes = spark.createDataFrame([(1, "10, 11, 11"), (2, "10")], "pizza_id long, toppings string")
    day = AT.date()
    price = spark.createDataFrame([
        (10, day, 30), (10, day + dt.timedelta(days=3), 40), (10, day + dt.timedelta(days=3), 50), (11, day - dt.timedelta(days=90), 20),
        (11, day, 21), (11, day, 21), (12, day + dt.timedelta(days=1), 99), (12, day - dt.timedelta(days=9), 5)],
        "topping_id long, valid_from date, cost_cents int")
    report = {tuple(r) for r in costs.topping_cost_report(co, ro, names, recipes, price).collect()}
    assert report == {("Meatlovers", 1, 3, 0, 12, 0.31, 11.69), ("Greens", 1, 1, 0, 10, 0.5, 9.5), (None, 1, 1, 1, 10, 0.0, 10.0)}
    # Order 1: 22 for two pizzas, 0.81 of ingredients, 3.075 for the courier, so 18.115 is left.
    orders = {tuple(r) for r in costs.order_margins(co, ro, names, recipes, price).collect()}
    assert orders == {(1, day, 2, 22, 0.81, 0, 3.08, 18.12), (2, day, 1, 10, 0.0, 1, 0.0, 10.0)}


def test_order_revenue_adds_up(spark):
    d = data_dir("odd")
    total = analysis.order_margins(spark, d).agg(F.sum("revenue")).first()[0]
    from tavola.plans.delivery import gross_revenue
    assert total == gross_revenue(spark, d).first()[0]


def test_demand_equals_a_count_of_seconds(spark):
    draw = random.Random(4)
    start = dt.datetime(2021, 5, 1, 22, 30)
    rows = [(draw.choice([1, 2, None]), start + dt.timedelta(seconds=draw.randint(0, 9000)), draw.choice([0.02, 1.0, 5.5, 40.0, 130.0])) for _ in range(80)]
    rows += [(1, start, 0.0), (1, start, 1441.0), (1, None, 5.0)]
    on = Counter()
    for _, pickup, minutes in rows[:80]:
        for s in range(int(minutes * 60 + 0.5)):
            on[pickup + dt.timedelta(seconds=s)] += 1
    hours = defaultdict(list)
    for moment, n in on.items():
        hours[moment.replace(minute=0, second=0)].append(n)
    found = on_the_road.courier_demand_by_hour(spark.createDataFrame(road(*rows), RO)).collect()
    assert {r["hour_start"]: (r["peak"], r["road_seconds"]) for r in found} == {h: (max(n), sum(n)) for h, n in hours.items()}


def test_shifts_over_midnight(spark):
    t = dt.datetime(2021, 5, 1, 23)
    m = lambda minutes: t + dt.timedelta(minutes=minutes)
    rows = road((1, t, 90.0), (1, m(10), 10.0), (1, m(80), 20.0), (1, m(220), 5.0), (1, m(345), 5.0), (1, m(471), 5.0), (None, t, 5.0))
    found = sorted(map(tuple, on_the_road.courier_shifts(spark.createDataFrame(rows, RO)).collect()))
    # 220 is two hours after 100, so it belongs to the first shift; so does 345, two hours after 225; 471 is a minute too late.
    assert found == [(1, t, m(350), 5, 110 * 60, 240 * 60), (1, m(471), m(476), 1, 300, 0)]


def test_history_load_by_load(spark):
    loads = Tables(spark, data_dir("odd")).runner_loads
    days = [r[0] for r in loads.select("load_date").distinct().orderBy("load_date").limit(6).collect()]
    loads = loads.where(F.col("load_date").isin(days)).checkpoint()
    whole = registry_history.courier_record_history(loads)
    step = spark.createDataFrame([], whole.schema)
    for day in days:
        load = loads.where(F.col("load_date") == F.lit(day))
        for _ in range(2):  # A load taken in twice changes nothing.
            step = registry_history.extend_history(step, load, day).checkpoint()
    expected = Counter(map(tuple, whole.collect()))
    assert Counter(map(tuple, step.collect())) == expected
    assert Counter(map(tuple, registry_history.extend_history(step, loads.where(F.col("load_date") == F.lit(days[0])), days[0]).collect())) == expected
    records = loads.where(F.col("load_date") == F.lit(days[3])).select(*registry_history.RECORD).distinct().collect()
    assert Counter(map(tuple, registry_history.registry_on(whole, days[3]).collect())) == Counter(map(tuple, records))


def test_percentiles_keep_their_rank(spark):
    draw = random.Random(2)
    seconds = {1: [draw.randint(600, 9000) for _ in range(30000)], 2: [700], None: [5, 5, 9]}
    rows = [(runner, AT + dt.timedelta(days=i % 40), s) for runner, times in seconds.items() for i, s in enumerate(times)]
    times = spark.createDataFrame(rows, "runner_id long, order_time timestamp_ntz, seconds long").repartition(6)
    summaries = delivery_times.daily_summaries(times).checkpoint()
    for first, last in ((None, None), (AT.date(), AT.date() + dt.timedelta(days=9))):
        for row in delivery_times.percentiles(summaries, first, last).collect():
            own = [s for r, t, s in rows if r == row["runner_id"] and (first is None or first <= t.date() <= last)]
            assert row["n_deliveries"] == len(own)
            for name, p in delivery_times.PERCENTILES.items():
                below, up_to = sum(s < row[name] for s in own), sum(s <= row[name] for s in own)
                assert below <= (p + 0.01) * len(own) and up_to >= (p - 0.01) * len(own)


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_forecast_beats_weekday_means(spark, folder):
    d = data_dir(folder)
    t = Tables(spark, d)
    rows = analysis.topping_demand_forecast(spark, d).toPandas()
    assert len(rows) == 28 * t.pizza_toppings.count() and (rows.forecast >= 0).all() and rows.actual.notna().all()
    cutoff = forecast.default_cutoff(t.customer_orders_raw)
    co, ro = analysis._clean(t)
    demand = {(r["topping_id"], r["day"]): r["n"] for r in forecast.daily_demand(co, ro, t.pizza_recipes).collect()}
    plain = 0.0
    for topping, day, actual in zip(rows.topping_id, rows.forecast_date, rows.actual):
        before = [day - dt.timedelta(days=7 * k) for k in range(1, 20)]
        same = [x for x in before if cutoff - dt.timedelta(days=56) < x <= cutoff]
        plain += abs(sum(demand.get((topping, x), 0) for x in same) / len(same) - actual)
    assert (rows.forecast - rows.actual).abs().sum() <= 1.05 * plain
    # Later orders don't matter.
    early = forecast.topping_demand_forecast(co.where(F.to_date("order_time") <= F.lit(cutoff)), ro, t.pizza_recipes, t.pizza_toppings, cutoff).toPandas()
    key = ["topping_id", "forecast_date"]
    both = rows.merge(early, on=key, suffixes=("", "_early"))
    assert len(both) == len(rows) and (both.forecast - both.forecast_early).abs().max() < 1e-9 and early.actual.isna().all()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_estimates_beat_medians_by_distance(spark, folder):
    d = data_dir(folder)
    t = Tables(spark, d)
    rows = analysis.delivery_time_estimates(spark, d).toPandas()
    cutoff = forecast.default_cutoff(t.customer_orders_raw)
    times = delivery_times.delivery_times(t.customer_orders_raw, clean_jobs.C.clean_runner_rows(t.runner_orders_raw)).toPandas()
    old = times[times.order_time.dt.date <= cutoff]
    km = lambda frame: (frame.distance_km // 1).fillna(-1)
    medians = (old.seconds / 60).groupby(km(old)).median()
    plain = km(rows).map(medians).fillna((old.seconds / 60).median())
    assert len(rows) == len(times) - len(old) and (rows.estimate_min >= 0).all()
    assert (rows.estimate_min - rows.actual_min).abs().mean() <= 1.05 * (plain - rows.actual_min).abs().mean()


def test_pairs_of_items(spark):
    day = AT.date()
    bought = spark.createDataFrame([("A", day, 1), ("A", day, 2), ("A", day, 2), ("a", day, 1), ("B", day, 2), ("B", day, 1), ("B", day, 99), ("C", day, None), ("D", day, 3)],
                                   "customer_id string, order_date date, product_id long")
    menu = spark.createDataFrame([(1, "soup"), (2, "rice"), (3, "tea")], "product_id long, product_name string")
    # Four visits; soup on three, rice on two, both on two.
    assert [tuple(r) for r in habits.items_bought_together(bought, menu).collect()] == [(1, 2, "soup", "rice", 2, 0.5, 2 / 3, 1.0, 2 * 4 / 6)]


def test_first_month_keeps_everyone(spark):
    rows = analysis.delivery_customer_retention(spark, data_dir("odd")).toPandas()
    first = rows[rows.months_since == 0]
    assert (first.retention == 1).all()
    assert first.cohort_size.sum() == Tables(spark, data_dir("odd")).customer_orders_raw.select("customer_id").distinct().count()


def test_alerts_follow_late_rows(spark, scratch):
    order = lambda i, at: (i, 1, 1, None, None, at)
    m = lambda minutes: AT + dt.timedelta(minutes=minutes)
    orders = "order_id long, customer_id long, pizza_id long, exclusions string, extras string, order_time timestamp_ntz"
    runners = "order_id long, runner_id long, pickup_time string, distance string, duration string, cancellation string"
    put = lambda rows, schema, name: spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
    update = lambda: alerts.update_alerts(spark, f"{scratch}/orders", f"{scratch}/runners", f"{scratch}/state")
    put([order(1, m(0)), order(2, m(10)), order(3, m(30)), order(4, m(60))], orders, "orders")
    put([(2, 5, str(m(55)), None, None, None)], runners, "runners")
    first = update()
    assert {r["order_id"] for r in first.collect()} == {1}
    # Order 1 was picked up in time after all, order 3 is now due, order 2's row was wrong, and order 5 was cancelled.
    put([order(5, m(1)), order(6, m(80))], orders, "orders")
    put([(1, 6, str(m(45)), None, None, ""), (2, 5, str(m(55)), None, None, "other"), (5, 6, None, None, None, "Customer Cancellation")], runners, "runners")
    second = update()
    assert {tuple(r) for r in second.collect()} == {(2, m(10), m(55), None, None), (3, m(30), m(75), None, None)}
    assert {tuple(r) for r in alerts.alert_changes(first, second).collect()} == {(1, "withdrawn"), (2, "raised"), (3, "raised")}
    assert Counter(map(tuple, update().collect())) == Counter(map(tuple, second.collect()))


def test_build_accounts_for_every_row(spark, scratch, monkeypatch):
    d, root = data_dir("odd"), f"{scratch}/build"
    account = {r["table_name"]: r for r in build.delivery_tables_build(spark, d, root=root).collect()}
    t = Tables(spark, d)
    for name, raw, job in (("customer_orders", t.customer_orders_raw, clean_jobs.clean_customer_orders),
                           ("runner_orders", t.runner_orders_raw, clean_jobs.clean_runner_orders),
                           ("customer_rating", t.customer_rating, clean_jobs.load_customer_ratings)):
        row = account[name]
        assert row["rows_read"] == raw.count() == row["rows_written"] + row["rows_rejected"] + row["rows_repeated"]
        assert Counter(map(tuple, build.current_table(spark, root, name).collect())) == Counter(map(tuple, job(spark, d).collect()))
        if name != "customer_orders":
            assert build.current_table(spark, root, f"quarantine/{name}").count() == row["rows_rejected"] > 0
    before = read_current(spark, root).first()["folder"]

    def fail(*_):
        raise RuntimeError("made to fail")

    monkeypatch.setattr(build.P, "delivery_report", fail)
    with pytest.raises(RuntimeError, match="made to fail"):
        build.delivery_tables_build(spark, d, root=root)
    assert read_current(spark, root).first()["folder"] == before
