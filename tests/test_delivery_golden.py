"""Delivery operators on a hand-built fixture: an order crossing midnight, a
75-minute wait, an order with no courier row, a runner with only
cancellations, repeated pizza rows and every dirty modifier token."""

import datetime as dt
import re

import pytest

from tavola.operators import cleaning as C
from tavola.operators import delivery as D
from tavola.operators import ingredients as I
from tavola.operators import orders as O
from tavola.operators import pricing as P
from tavola.operators import ratings as R
from tavola.operators import reports as RP
from tavola.sources.tables import RAW_SCHEMAS

T = dt.datetime


@pytest.fixture(scope="module")
def fx(spark):
    # Made-up orders, courier rows and ratings for the test, with deliberately dirty texts.
    orders_raw = spark.createDataFrame([
        (1, 101, 1, "", "", T(2021, 1, 1, 18, 0)),
        (2, 101, 1, "4", "1, 5", T(2021, 1, 2, 23, 50)),
        (2, 101, 2, "null", None, T(2021, 1, 2, 23, 50)),
        (3, 102, 1, "2, 6", "null", T(2021, 1, 4, 13, 0)),
        (3, 102, 1, "2, 6", "null", T(2021, 1, 4, 13, 0)),
        (4, 103, 2, "4", "5", T(2021, 1, 8, 18, 30)),
        (5, 102, 2, "6", "1", T(2021, 1, 9, 11, 0)),
        (6, 103, 1, "", "3, 5", T(2021, 1, 11, 13, 10)),
    ], RAW_SCHEMAS["customer_orders_raw"])
    runner_raw = spark.createDataFrame([
        (1, 1, "2021-01-01 18:10:30", "12km", "30 minutes", ""),
        (2, 1, "2021-01-03 00:10:00", "13.5 km", "20mins", None),
        (3, 2, "2021-01-04 14:15:00", "9", "15 minute", "null"),
        (4, 3, "null", "null", "null", "Customer Cancellation"),
        (6, 2, "null", "null", "null", "Restaurant Cancellation"),
    ], RAW_SCHEMAS["runner_orders_raw"])
    runners = spark.createDataFrame([(1, dt.date(2021, 1, 1)), (2, dt.date(2021, 1, 3)), (3, dt.date(2021, 1, 4)),
                                     (4, dt.date(2021, 1, 11))], RAW_SCHEMAS["runners"])
    names = spark.createDataFrame([(1, "Meatlovers"), (2, "Vegetarian")], RAW_SCHEMAS["pizza_names"])
    recipes = spark.createDataFrame([(1, "1, 2, 3, 4, 5, 6, 8, 10"), (2, "4, 6, 7, 9, 11, 12")],
                                    RAW_SCHEMAS["pizza_recipes"])
    toppings = spark.createDataFrame([(i, f"T{i:02d}") for i in range(1, 13)], RAW_SCHEMAS["pizza_toppings"])
    ratings = spark.createDataFrame([(1, 5), (2, 2), (3, 4), (4, None)], RAW_SCHEMAS["customer_rating"])
    return dict(raw=orders_raw, co=C.clean_customer_orders(orders_raw), ro=C.clean_runner_rows(runner_raw),
                runners=runners, names=names, recipes=recipes, toppings=toppings,
                ratings=R.stored_ratings(R.classified_ratings(ratings)))


def _map(df):
    return {tuple(r)[:-1] if len(r) > 2 else r[0]: r[-1] for r in df.collect()}


def test_order_metrics(fx):
    co, ro, names = fx["co"], fx["ro"], fx["names"]
    assert O.distinct_order_count(fx["raw"]).first()[0] == 6
    assert O.distinct_customer_count(fx["raw"]).first()[0] == 3
    assert _map(O.runner_successful_orders(ro)) == {1: 2, 2: 1}
    assert _map(O.delivered_by_pizza_type(co, ro, names)) == {"Meatlovers": 4, "Vegetarian": 2}
    assert O.max_pizzas_per_order(co).first()[0] == 2
    assert _map(O.customer_change_counts(co, ro)) == {
        (101, "Had atleast 1 change"): 1, (101, "No Change"): 2, (102, "Had atleast 1 change"): 3}
    assert _map(O.exclusion_and_extra_counts(co, ro)) == {"Had both": 2, "Does not have both": 4}
    assert _map(O.volume_by_hour(co)) == {11: 1, 13: 3, 18: 2, 23: 2}
    assert _map(O.volume_by_weekday(co)) == {"Friday   ": 2, "Monday   ": 3, "Saturday ": 3}


def test_runner_metrics(fx):
    co, ro = fx["co"], fx["ro"]
    assert _map(D.runner_signups_by_week(fx["runners"])) == {"Week-1": 1, "Week-2": 1, "Week-53": 2}
    assert _map(D.runner_signups_by_anchor_week(fx["runners"])) == {1: 3, 2: 1}
    assert _map(D.runner_avg_arrival(co, ro)) == {1: 16.67, 2: 15.0, None: None}
    assert _map(D.prep_time_by_order_size(co, ro)) == {1: 10.0, 2: 17.5}
    assert _map(D.customer_avg_distance(co, ro)) == {101: 12.75, 102: 9.0}
    assert D.delivery_time_spread(co, ro).first()[0] == 10.0
    assert _map(D.runner_avg_speed(ro)) == {1: 8.96, 2: 10.0}
    assert _map(D.runner_success_rate(ro)) == {1: 100.0, 2: 50.0}
    assert {r.runner_id: (r.delivered, r.delivery_perc) for r in D.runner_success_rate_with_zero(ro).collect()} == {
        1: (2, 100.0), 2: (1, 50.0), 3: (0, 0.0)}
    elapsed = {r.runner_id: (r.avg_elapsed_min, r.n_orders) for r in D.runner_avg_arrival_elapsed(co, ro).collect()}
    assert elapsed == {1: (15.0, 2), 2: (75.0, 1)}


def test_revenue_and_report(fx):
    co, ro, names = fx["co"], fx["ro"], fx["names"]
    assert P.gross_revenue(co, ro, names).first()[0] == 68
    assert P.revenue_with_extras(co, ro, names).first()[0] == 71
    assert P.net_revenue(co, ro, names).first()[0] == pytest.approx(57.65, abs=1e-12)
    report = {r.order_id: (r.time_diff, r.avg_speed, r.n_pizza, r.rating)
              for r in P.delivery_report(co, ro, fx["ratings"]).collect()}
    assert report == {1: (10, 32.25, 1, 5), 2: (20, 32.25, 2, 2), 3: (15, 36.0, 2, 4), 5: (None, None, 1, None)}


def test_ingredients(fx):
    co, ro, names, recipes, toppings = fx["co"], fx["ro"], fx["names"], fx["recipes"], fx["toppings"]
    assert I.standard_ingredients(recipes, names, toppings).count() == 14
    assert [r.topping_name for r in I.most_common_extra(co, toppings).collect()] == ["T01"]
    assert [r.topping_name for r in I.most_common_exclusion(co, toppings).collect()] == ["T02"]
    labels = sorted((r.summary for r in I.order_item_labels(co, names, toppings).collect()), key=str)
    assert labels == sorted(["Meatlovers", "Meatlovers - Exclude T04 - Extra T01, T05", "Vegetarian"]
                            + [None] * 5, key=str)
    printed = {r.pizza_id: r.ing_summary for r in I.recipe_ingredient_lists(recipes, names, toppings).collect()}
    assert printed == {1: "Meat Lovers: 2xT01, T02, T03, T04, T05, T06, T08, T10",
                       2: "Vegetarian: T04, T06, T07, T09, 2xT11, T12"}
    usage = _map(I.ingredient_usage(co, ro, recipes, toppings).select("topping_name", "quantity"))
    assert usage == {"T01": 6, "T04": 5, "T05": 5, "T03": 4, "T08": 4, "T10": 4, "T06": 3, "T02": 2, "T07": 2,
                     "T09": 2, "T11": 2, "T12": 2}
    lists = sorted(r.ing_list for r in I.ordered_pizza_ingredient_lists(co, recipes, names, toppings).collect()
                   if r.order_id == 2)
    assert lists == ["Meat Lovers: 2xT01, T02, T03, 2xT05, T06, T08, T10", "Vegetarian: T04, T06, T07, T09, T11, T12"]
    all_shapes = {r.summary for r in I.order_item_labels_all_shapes(co, names, toppings).collect()}
    assert "Meat Lovers - Exclude T02, T06" in all_shapes and "Meat Lovers - Extra T03, T05" in all_shapes


def test_ingredient_lists_do_not_sort_pizza_rows(fx):
    lists = I.ordered_pizza_ingredient_lists(fx["co"], fx["recipes"], fx["names"], fx["toppings"])
    plan = lists._jdf.queryExecution().executedPlan().toString()
    # The outermost join is the one that reads the pizza rows.
    assert re.search(r"\w+Join", plan).group() == "ShuffledHashJoin"


def test_ingredient_lists_count_repeated_recipes_and_extras(spark, fx):
    slots = "order_id long, pizza_id long, exclusion_1 int, exclusion_2 int, extras_1 int, extras_2 int"
    co = spark.createDataFrame([(1, 2, None, None, 1, 1), (2, 2, 4, None, 4, 99), (3, 77, None, None, 1, None), (4, None, None, None, 1, None)], slots)
    lists = lambda recipes: {r.order_id: r.ing_list for r in
                             I.ordered_pizza_ingredient_lists(co, recipes, fx["names"], fx["toppings"]).collect()}
    assert lists(fx["recipes"]) == {1: "Vegetarian: 2xT01, T04, T06, T07, T09, T11, T12", 2: "Vegetarian: T04, T06, T07, T09, T11, T12",
                                    3: None, 4: None}
    # Each copy of a recipe adds its toppings and the extras again.
    assert lists(fx["recipes"].union(fx["recipes"]))[2] == "Vegetarian: 2xT04, 2xT06, 2xT07, 2xT09, 2xT11, 2xT12"
    assert lists(fx["recipes"].where("false"))[1] == "Vegetarian: 2xT01"


def test_prices_and_fees_are_parameters(fx):
    co, ro, names = fx["co"], fx["ro"], fx["names"]
    assert P.gross_revenue(co, ro, names, prices={"Vegetarian": 9}, default_price=11).first()[0] == 4 * 11 + 2 * 9
    assert P.revenue_with_extras(co, ro, names, extra_fee=2).first()[0] == 68 + 3 * 2
    assert P.net_revenue(co, ro, names, cost_per_km_cents=0).first()[0] == 68.0


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_reports(fx):
    co, ro, names, day = fx["co"], fx["ro"], fx["names"], lambda d: dt.date(2021, 1, d)
    assert _rows(RP.daily_runner_load(fx["raw"], ro)) == {
        (1, day(1), 1, 1, 12.0), (1, day(2), 1, 2, 13.5), (2, day(4), 1, 2, 9.0)}
    assert _rows(RP.runner_scorecard(ro, fx["runners"], fx["raw"])) == {
        (1, day(1), 2, 2, 100.0, 8.96, 12.75, 3), (2, day(3), 2, 1, 50.0, 10.0, 9.0, 2),
        (3, day(4), 1, 0, 0.0, None, None, 0)}
    assert _rows(RP.daily_delivery_kpis(co, ro, names)) == {
        (day(1), 1, 1, 1, 0, 12), (day(2), 1, 2, 2, 0, 22), (day(4), 1, 2, 2, 0, 24), (day(8), 1, 1, 0, 1, 0),
        (day(9), 1, 1, 1, 0, 10), (day(11), 1, 1, 0, 1, 0)}
    assert _rows(RP.customer_delivery_summary(co, ro, names)) == {
        (101, 2, 3, 3, 1, 36, 12.75), (102, 2, 3, 3, 3, 35, 9.0), (103, 2, 2, 0, 0, 0, None)}
    assert _rows(RP.order_totals(co, ro)) == {(8, 6, 3, 6)}


def test_ratings_with_deliveries(fx):
    assert _rows(P.ratings_with_deliveries(fx["ratings"], fx["ro"])) == {
        (1, 5, 1, None, 12.0, 30.0, T(2021, 1, 1, 18, 10, 30)), (2, 2, 1, None, 13.5, 20.0, T(2021, 1, 3, 0, 10)),
        (3, 4, 2, None, 9.0, 15.0, T(2021, 1, 4, 14, 15)), (4, None, 3, "Customer Cancellation", None, None, None)}


def test_modifier_topping_counts(fx):
    assert _rows(I.modifier_topping_counts(fx["co"], fx["toppings"])) == {
        (1, "T01", 0, 2), (2, "T02", 2, 0), (3, "T03", 0, 1), (4, "T04", 2, 0), (5, "T05", 0, 3), (6, "T06", 3, 0)}
