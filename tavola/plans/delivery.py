"""Pizza delivery jobs: order metrics, courier performance, ingredients,
revenue, ratings and reports.

Every job starts from the raw feeds: pizza rows are cleaned with
``clean_customer_orders`` and courier rows with ``clean_runner_rows`` (one
row per order, conflicting orders left out), so all answers agree on what
"delivered" means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tavola.operators import cleaning as C
from tavola.operators import delivery as D
from tavola.operators import ingredients as I
from tavola.operators import orders as O
from tavola.operators import pricing as P
from tavola.operators import reports as RP
from tavola.plans.cleaning import load_customer_ratings
from tavola.session import fresh_path
from tavola.sources.sinks import write_new
from tavola.sources.tables import Tables


class _Inputs:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.t = Tables(spark, data_dir)

    @property
    def raw(self) -> DataFrame:
        return self.t.customer_orders_raw

    @property
    def co(self) -> DataFrame:
        return C.clean_customer_orders(self.t.customer_orders_raw)

    @property
    def ro(self) -> DataFrame:
        return C.clean_runner_rows(self.t.runner_orders_raw)

    def __getattr__(self, name: str) -> DataFrame:
        return getattr(self.t, name)


def distinct_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.distinct_order_count(_Inputs(spark, data_dir).raw)


def distinct_customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.distinct_customer_count(_Inputs(spark, data_dir).raw)


def runner_successful_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.runner_successful_orders(_Inputs(spark, data_dir).ro)


def delivered_by_pizza_type(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _Inputs(spark, data_dir)
    return O.delivered_by_pizza_type(i.co, i.ro, i.pizza_names)


def customer_pizza_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _Inputs(spark, data_dir)
    return O.customer_pizza_mix(i.co, i.ro, i.pizza_names)


def customer_pizza_mix_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _Inputs(spark, data_dir)
    return O.customer_pizza_mix_ordered(i.raw, i.pizza_names)


def max_pizzas_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.max_pizzas_per_order(_Inputs(spark, data_dir).raw)


def max_delivered_pizzas_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _Inputs(spark, data_dir)
    return O.max_delivered_pizzas_per_order(i.co, i.ro)


def customer_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _Inputs(spark, data_dir)
    return O.customer_change_counts(i.co, i.ro)


def exclusion_and_extra_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _Inputs(spark, data_dir)
    return O.exclusion_and_extra_counts(i.co, i.ro)


def volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.volume_by_hour(_Inputs(spark, data_dir).raw)


def volume_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.volume_by_weekday(_Inputs(spark, data_dir).raw)


def runner_signups_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.runner_signups_by_week(_Inputs(spark, data_dir).runners)


def runner_signups_by_anchor_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.runner_signups_by_anchor_week(_Inputs(spark, data_dir).runners)


def runner_avg_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _Inputs(spark, data_dir)
    return D.runner_avg_arrival(i.co, i.ro)


def runner_avg_arrival_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _Inputs(spark, data_dir)
    return D.runner_avg_arrival_elapsed(i.raw, i.ro)


def prep_time_by_order_size(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _Inputs(spark, data_dir)
    return D.prep_time_by_order_size(i.raw, i.ro)


def prep_time_vs_order_size_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _Inputs(spark, data_dir)
    return D.prep_time_vs_order_size_fit(i.raw, i.ro)


def customer_avg_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _Inputs(spark, data_dir)
    return D.customer_avg_distance(i.raw, i.ro)


def delivery_time_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _Inputs(spark, data_dir)
    return D.delivery_time_spread(i.raw, i.ro)


def runner_avg_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.runner_avg_speed(_Inputs(spark, data_dir).ro)


def delivery_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.delivery_speeds(_Inputs(spark, data_dir).ro)


def runner_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.runner_success_rate(_Inputs(spark, data_dir).ro)


def runner_success_rate_with_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.runner_success_rate_with_zero(_Inputs(spark, data_dir).ro)


def standard_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _Inputs(spark, data_dir)
    return I.standard_ingredients(i.pizza_recipes, i.pizza_names, i.pizza_toppings)


def most_common_extra(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _Inputs(spark, data_dir)
    return I.most_common_extra(i.co, i.pizza_toppings)


def most_common_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _Inputs(spark, data_dir)
    return I.most_common_exclusion(i.co, i.pizza_toppings)


def modifier_topping_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _Inputs(spark, data_dir)
    return I.modifier_topping_counts(i.co, i.pizza_toppings)


def order_item_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _Inputs(spark, data_dir)
    return I.order_item_labels(i.co, i.pizza_names, i.pizza_toppings)


def order_item_labels_all_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _Inputs(spark, data_dir)
    return I.order_item_labels_all_shapes(i.co, i.pizza_names, i.pizza_toppings)


def recipe_ingredient_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _Inputs(spark, data_dir)
    return I.recipe_ingredient_lists(i.pizza_recipes, i.pizza_names, i.pizza_toppings)


def ordered_pizza_ingredient_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _Inputs(spark, data_dir)
    return I.ordered_pizza_ingredient_lists(i.co, i.pizza_recipes, i.pizza_names, i.pizza_toppings)


def ingredient_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _Inputs(spark, data_dir)
    return I.ingredient_usage(i.co, i.ro, i.pizza_recipes, i.pizza_toppings)


def gross_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _Inputs(spark, data_dir)
    return P.gross_revenue(i.co, i.ro, i.pizza_names)


def revenue_with_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _Inputs(spark, data_dir)
    return P.revenue_with_extras(i.co, i.ro, i.pizza_names)


def net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _Inputs(spark, data_dir)
    return P.net_revenue(i.co, i.ro, i.pizza_names)


def ratings_with_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ratings (validate and replace the stored table), then join courier rows."""
    stored = load_customer_ratings(spark, data_dir)
    return P.ratings_with_deliveries(stored, _Inputs(spark, data_dir).ro)


def delivery_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load the ratings first, then write the per-order delivery report to a new folder."""
    stored = load_customer_ratings(spark, data_dir)
    i = _Inputs(spark, data_dir)
    return write_new(P.delivery_report(i.co, i.ro, stored), out or fresh_path(spark, "delivery_report"))


def daily_delivery_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _Inputs(spark, data_dir)
    return RP.daily_delivery_kpis(i.co, i.ro, i.pizza_names)


def runner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _Inputs(spark, data_dir)
    return RP.runner_scorecard(i.ro, i.runners, i.raw)


def customer_delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _Inputs(spark, data_dir)
    return RP.customer_delivery_summary(i.co, i.ro, i.pizza_names)


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _Inputs(spark, data_dir)
    return RP.order_totals(i.co, i.ro)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _Inputs(spark, data_dir)
    return RP.approx_distinct_counts(i.raw, i.purchases)


def runner_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ratings (validate and replace the stored table), then summarise them per runner."""
    stored = load_customer_ratings(spark, data_dir)
    return P.runner_rating_summary(stored, _Inputs(spark, data_dir).ro)


def daily_runner_load(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _Inputs(spark, data_dir)
    return RP.daily_runner_load(i.raw, i.ro)


def prep_time_by_order_size_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _Inputs(spark, data_dir)
    return D.prep_time_by_order_size_elapsed(i.co, i.ro)


def delivery_time_spread_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _Inputs(spark, data_dir)
    return D.delivery_time_spread_elapsed(i.co, i.ro)


def orders_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.orders_by_weekday(_Inputs(spark, data_dir).raw)
