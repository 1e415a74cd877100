"""Cleaning rules on hand-built rows that cover every dirty token."""

import datetime as dt

import pytest

from tavola.operators import cleaning as C
from tavola.operators import quality as Q
from tavola.operators import ratings as R
from tavola.plans import cleaning as jobs
from tavola.sources.tables import RAW_SCHEMAS


def _orders(spark, texts):
    # Made-up pizza rows for the test; the texts are deliberately dirty.
    t = dt.datetime(2021, 1, 1, 18, 0, 0)
    rows = [(i, 100, 1, exc, ext, t) for i, (exc, ext) in enumerate(texts)]
    return spark.createDataFrame(rows, RAW_SCHEMAS["customer_orders_raw"])


def _runners(spark, rows):
    # Made-up courier rows for the test, with deliberately corrupted values.
    return spark.createDataFrame(rows, RAW_SCHEMAS["runner_orders_raw"])


def test_modifier_slots(spark):
    texts = [("", ""), ("null", None), ("4", "1, 5"), ("2,6", "1, 2, 3"), (" 3", "99"), ("none", "NaN"),
             ("7 ", "05, 1")]
    got = {r.order_id: tuple(r)[4:] for r in C.clean_customer_orders(_orders(spark, texts)).collect()}
    assert got == {
        0: (None, None, None, None),
        1: (None, None, None, None),
        2: (4, None, 1, 5),
        3: (None, None, 1, 2),
        4: (None, None, 99, None),
        5: (None, None, None, None),
        6: (7, None, 5, 1),
    }


def test_split_keeps_text(spark):
    texts = [("", ""), (None, "2,6"), ("1, 2, 3", " 3")]
    got = {r.order_id: (r.exclusion_1, r.exclusion_2, r.extras_1, r.extras_2)
           for r in C.split_modifier_lists(_orders(spark, texts)).collect()}
    assert got == {0: ("", "", "", ""), 1: (None, None, "2,6", ""), 2: ("1", "2", " 3", "")}


def test_distance_duration_pickup_cancellation(spark):
    rows = [
        (1, 1, "2021-01-01 18:10:30", "12.4km", "30 minutes", ""),
        (2, 1, "null", "12.4 km", "30mins", "null"),
        (3, 1, "", "12.4KM", "30 minute", "NULL"),
        (4, 1, None, "12.4", "30 Min", None),
        (5, 1, "2021-02-30 10:00:00", "12.4km ", "30MINS", " null"),
        (6, 1, "2021-01-01T18:10:30", "12,4km", "n/a", "Customer Cancellation"),
        (7, 1, "2021-01-01 18:10", "~12km", "0", "Restaurant Cancellation: a long reason"),
        (8, 1, "2021-01-01 18:10:30 ", "0", "30 minutes ", ""),
        (9, 1, "2021-01-01 18:10:30", "3 Km", "30", ""),
        (10, 1, "2021-01-01 18:10:30", "", "", ""),
    ]
    got = {r.order_id: r for r in C.clean_runner_rows(_runners(spark, rows)).collect()}
    assert [got[i].distance_km for i in range(1, 11)] == [12.4, 12.4, 12.4, 12.4, 12.4, None, None, 0.0, 3.0, None]
    assert [got[i].duration_min for i in range(1, 11)] == [30.0, 30.0, 30.0, 30.0, 30.0, None, 0.0, 30.0, 30.0, None]
    assert got[1].pickup_time_fixed == dt.datetime(2021, 1, 1, 18, 10, 30)
    assert all(got[i].pickup_time_fixed is None for i in range(2, 9))
    assert [got[i].cancellation for i in (1, 2, 3, 4, 5)] == [None, None, "NULL", None, " null"]
    assert got[7].cancellation.startswith("Restaurant Cancellation")


def test_conflicting_orders_are_quarantined(spark):
    base = (1, 1, "2021-01-01 18:10:30", "12km", "30", None)
    rows = [base, base, (2, 2, "null", "null", "null", "Customer Cancellation"),
            (2, 2, "null", "5km", "null", "Customer Cancellation"), (3, None, None, None, None, None),
            (3, None, None, None, None, None)]
    raw = _runners(spark, rows)
    assert sorted(r.order_id for r in C.clean_runner_rows(raw).collect()) == [1, 3]
    assert sorted(r.order_id for r in C.rejected_runner_rows(C.distinct_runner_rows(raw)).collect()) == [2, 2]
    violations = {r.order_id: (r.n_rows, r.n_distinct) for r in Q.runner_order_key_violations(raw).collect()}
    assert violations == {1: (2, 1), 2: (2, 2), 3: (2, 1)}


def test_bad_values_and_modifiers(spark):
    runners = _runners(spark, [(1, 1, "2021-13-01 00:00:00", "12,4km", "n/a", None),
                               (2, 1, "null", "0", "", None)])
    bad = sorted((r.order_id, r.field, r.raw_value) for r in Q.runner_order_bad_values(runners).collect())
    assert bad == [(1, "distance", "12,4km"), (1, "duration", "n/a"), (1, "pickup_time", "2021-13-01 00:00:00")]
    toppings = spark.createDataFrame([(i, f"T{i}") for i in range(1, 13)], RAW_SCHEMAS["pizza_toppings"])
    orders = _orders(spark, [("1, 2", "none"), ("99", "1,2"), (" 3", "1, 2, 3"), ("", "null"), ("01", "12")])
    bad = sorted((r.order_id, r.field, r.raw_value)
                 for r in Q.customer_order_bad_modifiers(orders, toppings).collect())
    assert bad == [(0, "extras", "none"), (1, "exclusions", "99"), (1, "extras", "1,2"),
                   (2, "exclusions", " 3"), (2, "extras", "1, 2, 3"), (4, "exclusions", "01")]


def test_ratings_validation(spark):
    raw = spark.createDataFrame([(1, 5), (1, 5), (2, None), (3, 6), (3, 4), (4, 2), (4, 3), (5, None), (5, 1),
                                 (6, 0), (None, 3)], RAW_SCHEMAS["customer_rating"])
    rows = R.classified_ratings(raw)
    assert {tuple(r) for r in R.stored_ratings(rows).collect()} == {(1, 5), (2, None), (3, 4)}
    assert R.stored_ratings(rows).count() == 3


def test_loaded_ratings_and_their_written_quarantine(spark, scratch):
    # Made-up ratings for the test: out of range (twice), contradictory, and without an order.
    raw = [(1, 5), (1, 5), (3, 6), (3, 6), (3, 4), (4, 2), (4, 3), (4, 3), (None, 3)]
    spark.createDataFrame(raw, RAW_SCHEMAS["customer_rating"]).write.parquet(f"{scratch}/customer_rating.parquet")
    stored = jobs.load_customer_ratings(spark, scratch, root=f"{scratch}/stored", quarantine=f"{scratch}/rejected")
    assert sorted(tuple(r) for r in stored.collect()) == [(1, 5), (3, 4)]
    rejected = [tuple(r) for r in spark.read.parquet(f"{scratch}/rejected").collect()]
    assert sorted(rejected, key=str) == sorted([
        (3, 6, "out_of_range"), (3, 6, "out_of_range"), (4, 2, "conflict"), (4, 3, "conflict"), (4, 3, "conflict"),
        (None, 3, "no_order")], key=str)


def test_written_courier_quarantine_keeps_every_copy(spark, scratch):
    # Made-up courier rows for the test: order 2 is reported with two distances.
    rows = [(1, 1, None, "5km", "20", None), (2, 1, None, "5km", "20", None), (2, 1, None, "5km", "20", None),
            (2, 1, None, "6km", "20", None)]
    _runners(spark, rows).write.parquet(f"{scratch}/runner_orders_raw.parquet")
    assert [r.order_id for r in jobs.clean_runner_orders(spark, scratch, out=f"{scratch}/out").collect()] == [1]
    assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()) == sorted(rows[1:])


@pytest.mark.parametrize("keys", [[1, 1, 2], [1, None]])
def test_a_repeated_or_missing_key_stops_the_job(spark, keys):
    with pytest.raises(jobs.KeyViolation):
        jobs._assert_key(spark.createDataFrame([(k,) for k in keys], "id long"), ["id"], "made-up table")


def test_absurd_distances_do_not_fail_jobs(spark):
    from tavola.operators import delivery as D
    # Made-up courier rows for the test: one distance far beyond any real trip.
    raw = _runners(spark, [(1, 1, "2021-01-01 18:10:30", "99999999999999999999km", "30", None),
                           (2, 1, "2021-01-01 19:10:30", "6km", "30", None)])
    ro = C.clean_runner_rows(raw)
    assert sorted(r.distance_km for r in ro.collect()) == [6.0, 1e20]
    # The mean of 6 km and of the absurd distance, each in 30 minutes.
    assert {r.runner_id: r.avg_speed for r in D.runner_avg_speed(ro).collect()} == {1: pytest.approx(1e23 / 1800 / 2)}


def test_small_and_long_decimals_count_in_full(spark):
    from tavola.operators import delivery as D
    # Made-up courier rows for the test: many decimals, and a duration near zero.
    ro = C.clean_runner_rows(_runners(spark, [(1, 1, "2021-01-01 18:10:30", "12.3456789km", "30", None),
                                              (2, 2, "2021-01-01 19:10:30", "6km", "0.0000001", None),
                                              (3, 3, "2021-01-01 19:10:30", "6km", "0", None)]))
    orders = spark.createDataFrame([(1, 7), (2, 8)], "order_id long, customer_id long")
    assert {r.customer_id: r.avg_distance_km for r in D.customer_avg_distance(orders, ro).collect()} == {7: 12.3456789, 8: 6.0}
    assert {r.order_id: r.speed_mps for r in D.delivery_speeds(ro).collect()} == {1: 6.86, 2: pytest.approx(1e9), 3: None}


def test_a_final_line_break_makes_a_text_bad(spark):
    from tavola.operators import quality as Q
    ro = C.clean_runner_rows(_runners(spark, [(1, 1, "2021-01-01 10:00:00\n", "6km", "30", None)]))
    assert ro.first().pickup_time_fixed is None
    texts = ["3", "3, 4", "3\n", "3, 4\n", "3, 99999999999999999999"]
    orders = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "order_id long, exclusions string, extras string")
    toppings = spark.createDataFrame([(3, "a"), (4, "b")], "topping_id long, topping_name string")
    assert sorted(r.order_id for r in Q.customer_order_bad_modifiers(orders, toppings).collect()) == [2, 3, 4]


def test_true_waits_and_orders_by_weekday(spark):
    from tavola.operators import delivery as D
    from tavola.operators import orders as O
    ro = C.clean_runner_rows(_runners(spark, [(1, 1, "2021-01-01 19:15:30", "6km", "30", None),
                                              (2, 1, "2021-01-02 17:55:30", "6km", "10", None),
                                              (3, 1, "2021-01-02 19:00:00", "6km", "10", "Customer Cancellation")]))
    rows = [(1, "2021-01-01 18:00:00"), (1, "2021-01-01 18:00:00"), (2, "2021-01-02 18:00:00"), (3, "2021-01-02 18:00:00")]
    orders = spark.createDataFrame(rows, "order_id long, t string").selectExpr("order_id", "CAST(t AS TIMESTAMP_NTZ) AS order_time")
    assert sorted(map(tuple, D.prep_time_by_order_size_elapsed(orders, ro).collect())) == [(1, -5.0, 1), (2, 75.0, 1)]
    assert tuple(D.delivery_time_spread_elapsed(orders, ro).first()) == (105.0, 5.0, 100.0)
    assert sorted(map(tuple, O.orders_by_weekday(orders).collect())) == [("Friday   ", 1), ("Saturday ", 2)]
