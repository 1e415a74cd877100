"""Pairs of (job, reference SQL) for the queries whose result SQL can state."""

from tavola.operators import (cleaning, costs, delivery, habits, ingredients, loyalty, loyalty_effect, on_the_road, orders, pricing,
                              quality, ratings, registry_history, reports)
from tavola.plans import analysis as analysis_jobs
from tavola.plans import cleaning as clean_jobs
from tavola.plans import delivery as delivery_jobs
from tavola.plans import restaurant as restaurant_jobs
from tavola.plans import streams as stream_jobs
from tavola.streaming import alerts, hourly

CASES = {
    "clean_customer_orders": (clean_jobs.clean_customer_orders, cleaning.CLEAN_CUSTOMER_ORDERS_SQL),
    "clean_runner_orders": (clean_jobs.clean_runner_orders, cleaning.CLEAN_RUNNER_ORDERS_SQL),
    "load_customer_ratings": (clean_jobs.load_customer_ratings, ratings.LOAD_CUSTOMER_RATINGS_SQL),
    "split_modifier_lists": (clean_jobs.split_modifier_lists, cleaning.SPLIT_MODIFIER_LISTS_SQL),
    "parse_distance_km": (clean_jobs.parse_distance_km, cleaning.PARSE_DISTANCE_KM_SQL),
    "parse_duration_min": (clean_jobs.parse_duration_min, cleaning.PARSE_DURATION_MIN_SQL),
    "normalize_cancellation": (clean_jobs.normalize_cancellation, cleaning.NORMALIZE_CANCELLATION_SQL),
    "parse_pickup_time": (clean_jobs.parse_pickup_time, cleaning.PARSE_PICKUP_TIME_SQL),
    "runner_order_key_violations": (clean_jobs.runner_order_key_violations, quality.RUNNER_ORDER_KEY_VIOLATIONS_SQL),
    "rating_key_violations": (clean_jobs.rating_key_violations, quality.RATING_KEY_VIOLATIONS_SQL),
    "member_key_violations": (clean_jobs.member_key_violations, quality.MEMBER_KEY_VIOLATIONS_SQL),
    "runner_order_bad_values": (clean_jobs.runner_order_bad_values, quality.RUNNER_ORDER_BAD_VALUES_SQL),
    "customer_order_bad_modifiers": (clean_jobs.customer_order_bad_modifiers, quality.CUSTOMER_ORDER_BAD_MODIFIERS_SQL),
    "order_reconciliation": (clean_jobs.order_reconciliation, quality.ORDER_RECONCILIATION_SQL),
    "customer_total_spend": (restaurant_jobs.customer_total_spend, loyalty.CUSTOMER_TOTAL_SPEND_SQL),
    "customer_visit_days": (restaurant_jobs.customer_visit_days, loyalty.CUSTOMER_VISIT_DAYS_SQL),
    "first_purchase": (restaurant_jobs.first_purchase, loyalty.FIRST_PURCHASE_SQL),
    "most_purchased_item": (restaurant_jobs.most_purchased_item, loyalty.MOST_PURCHASED_ITEM_SQL),
    "customer_favorite_items": (restaurant_jobs.customer_favorite_items, loyalty.CUSTOMER_FAVORITE_ITEMS_SQL),
    "first_purchase_after_joining": (restaurant_jobs.first_purchase_after_joining,
                                     loyalty.FIRST_PURCHASE_AFTER_JOINING_SQL),
    "last_purchase_before_joining": (restaurant_jobs.last_purchase_before_joining,
                                     loyalty.LAST_PURCHASE_BEFORE_JOINING_SQL),
    "pre_membership_spend": (restaurant_jobs.pre_membership_spend, loyalty.PRE_MEMBERSHIP_SPEND_SQL),
    "loyalty_points": (restaurant_jobs.loyalty_points, loyalty.LOYALTY_POINTS_SQL),
    "first_week_promo_points": (restaurant_jobs.first_week_promo_points, loyalty.FIRST_WEEK_PROMO_POINTS_SQL),
    "first_week_promo_points_as_asked": (restaurant_jobs.first_week_promo_points_as_asked,
                                         loyalty.FIRST_WEEK_PROMO_POINTS_AS_ASKED_SQL),
    "unknown_product_sales": (restaurant_jobs.unknown_product_sales, loyalty.UNKNOWN_PRODUCT_SALES_SQL),
    "sales_with_membership": (restaurant_jobs.sales_with_membership, loyalty.SALES_WITH_MEMBERSHIP_SQL),
    "member_purchase_ranking": (restaurant_jobs.member_purchase_ranking, loyalty.MEMBER_PURCHASE_RANKING_SQL),
    "customer_loyalty_statement": (restaurant_jobs.customer_loyalty_statement, loyalty.CUSTOMER_LOYALTY_STATEMENT_SQL),
    "distinct_order_count": (delivery_jobs.distinct_order_count, orders.DISTINCT_ORDER_COUNT_SQL),
    "distinct_customer_count": (delivery_jobs.distinct_customer_count, orders.DISTINCT_CUSTOMER_COUNT_SQL),
    "runner_successful_orders": (delivery_jobs.runner_successful_orders, orders.RUNNER_SUCCESSFUL_ORDERS_SQL),
    "delivered_by_pizza_type": (delivery_jobs.delivered_by_pizza_type, orders.DELIVERED_BY_PIZZA_TYPE_SQL),
    "customer_pizza_mix": (delivery_jobs.customer_pizza_mix, orders.CUSTOMER_PIZZA_MIX_SQL),
    "customer_pizza_mix_ordered": (delivery_jobs.customer_pizza_mix_ordered, orders.CUSTOMER_PIZZA_MIX_ORDERED_SQL),
    "max_pizzas_per_order": (delivery_jobs.max_pizzas_per_order, orders.MAX_PIZZAS_PER_ORDER_SQL),
    "max_delivered_pizzas_per_order": (delivery_jobs.max_delivered_pizzas_per_order,
                                       orders.MAX_DELIVERED_PIZZAS_PER_ORDER_SQL),
    "customer_change_counts": (delivery_jobs.customer_change_counts, orders.CUSTOMER_CHANGE_COUNTS_SQL),
    "exclusion_and_extra_counts": (delivery_jobs.exclusion_and_extra_counts, orders.EXCLUSION_AND_EXTRA_COUNTS_SQL),
    "volume_by_hour": (delivery_jobs.volume_by_hour, orders.VOLUME_BY_HOUR_SQL),
    "volume_by_weekday": (delivery_jobs.volume_by_weekday, orders.VOLUME_BY_WEEKDAY_SQL),
    "runner_signups_by_week": (delivery_jobs.runner_signups_by_week, delivery.RUNNER_SIGNUPS_BY_WEEK_SQL),
    "runner_signups_by_anchor_week": (delivery_jobs.runner_signups_by_anchor_week,
                                      delivery.RUNNER_SIGNUPS_BY_ANCHOR_WEEK_SQL),
    "runner_avg_arrival": (delivery_jobs.runner_avg_arrival, delivery.RUNNER_AVG_ARRIVAL_SQL),
    "runner_avg_arrival_elapsed": (delivery_jobs.runner_avg_arrival_elapsed, delivery.RUNNER_AVG_ARRIVAL_ELAPSED_SQL),
    "prep_time_by_order_size": (delivery_jobs.prep_time_by_order_size, delivery.PREP_TIME_BY_ORDER_SIZE_SQL),
    "customer_avg_distance": (delivery_jobs.customer_avg_distance, delivery.CUSTOMER_AVG_DISTANCE_SQL),
    "delivery_time_spread": (delivery_jobs.delivery_time_spread, delivery.DELIVERY_TIME_SPREAD_SQL),
    "runner_avg_speed": (delivery_jobs.runner_avg_speed, delivery.RUNNER_AVG_SPEED_SQL),
    "delivery_speeds": (delivery_jobs.delivery_speeds, delivery.DELIVERY_SPEEDS_SQL),
    "runner_success_rate": (delivery_jobs.runner_success_rate, delivery.RUNNER_SUCCESS_RATE_SQL),
    "runner_success_rate_with_zero": (delivery_jobs.runner_success_rate_with_zero,
                                      delivery.RUNNER_SUCCESS_RATE_WITH_ZERO_SQL),
    "standard_ingredients": (delivery_jobs.standard_ingredients, ingredients.STANDARD_INGREDIENTS_SQL),
    "most_common_extra": (delivery_jobs.most_common_extra, ingredients.MOST_COMMON_EXTRA_SQL),
    "most_common_exclusion": (delivery_jobs.most_common_exclusion, ingredients.MOST_COMMON_EXCLUSION_SQL),
    "modifier_topping_counts": (delivery_jobs.modifier_topping_counts, ingredients.MODIFIER_TOPPING_COUNTS_SQL),
    "order_item_labels": (delivery_jobs.order_item_labels, ingredients.ORDER_ITEM_LABELS_SQL),
    "order_item_labels_all_shapes": (delivery_jobs.order_item_labels_all_shapes,
                                     ingredients.ORDER_ITEM_LABELS_ALL_SHAPES_SQL),
    "recipe_ingredient_lists": (delivery_jobs.recipe_ingredient_lists, ingredients.RECIPE_INGREDIENT_LISTS_SQL),
    "ordered_pizza_ingredient_lists": (delivery_jobs.ordered_pizza_ingredient_lists,
                                       ingredients.ORDERED_PIZZA_INGREDIENT_LISTS_SQL),
    "ingredient_usage": (delivery_jobs.ingredient_usage, ingredients.INGREDIENT_USAGE_SQL),
    "gross_revenue": (delivery_jobs.gross_revenue, pricing.GROSS_REVENUE_SQL),
    "revenue_with_extras": (delivery_jobs.revenue_with_extras, pricing.REVENUE_WITH_EXTRAS_SQL),
    "net_revenue": (delivery_jobs.net_revenue, pricing.NET_REVENUE_SQL),
    "ratings_with_deliveries": (delivery_jobs.ratings_with_deliveries, pricing.RATINGS_WITH_DELIVERIES_SQL),
    "delivery_report": (delivery_jobs.delivery_report, pricing.DELIVERY_REPORT_SQL),
    "daily_delivery_kpis": (delivery_jobs.daily_delivery_kpis, reports.DAILY_DELIVERY_KPIS_SQL),
    "runner_scorecard": (delivery_jobs.runner_scorecard, reports.RUNNER_SCORECARD_SQL),
    "customer_delivery_summary": (delivery_jobs.customer_delivery_summary, reports.CUSTOMER_DELIVERY_SUMMARY_SQL),
    "order_totals": (delivery_jobs.order_totals, reports.ORDER_TOTALS_SQL),
    "customer_orders_stream_ingest": (stream_jobs.customer_orders_stream_ingest, cleaning.CLEAN_CUSTOMER_ORDERS_SQL),
    "runner_orders_stream_ingest": (stream_jobs.runner_orders_stream_ingest, cleaning.CLEAN_RUNNER_ORDERS_SQL),
    "hourly_orders_stream": (stream_jobs.hourly_orders_stream, hourly.HOURLY_ORDERS_SQL),
    "runner_rating_summary": (delivery_jobs.runner_rating_summary, pricing.RUNNER_RATING_SUMMARY_SQL),
    "member_monthly_spend": (restaurant_jobs.member_monthly_spend, loyalty.MEMBER_MONTHLY_SPEND_SQL),
    "daily_runner_load": (delivery_jobs.daily_runner_load, reports.DAILY_RUNNER_LOAD_SQL),
    "topping_cost_report": (analysis_jobs.topping_cost_report, costs.TOPPING_COST_REPORT_SQL),
    "order_margins": (analysis_jobs.order_margins, costs.ORDER_MARGINS_SQL),
    "courier_demand_by_hour": (analysis_jobs.courier_demand_by_hour, on_the_road.COURIER_DEMAND_BY_HOUR_SQL),
    "courier_shifts": (analysis_jobs.courier_shifts, on_the_road.COURIER_SHIFTS_SQL),
    "courier_record_history": (analysis_jobs.courier_record_history, registry_history.COURIER_RECORD_HISTORY_SQL),
    "delivery_customer_retention": (analysis_jobs.delivery_customer_retention, habits.DELIVERY_CUSTOMER_RETENTION_SQL),
    "customer_return_by_outcome": (analysis_jobs.customer_return_by_outcome, habits.CUSTOMER_RETURN_BY_OUTCOME_SQL),
    "daily_figures_as_reported": (analysis_jobs.daily_figures_as_reported, habits.DAILY_FIGURES_AS_REPORTED_SQL),
    "late_pickup_alerts": (analysis_jobs.late_pickup_alerts, alerts.LATE_PICKUP_ALERTS_SQL),
}

# Floating results compared with a tolerance instead of exactly.
APPROXIMATE = {
    "prep_time_vs_order_size_fit": (delivery_jobs.prep_time_vs_order_size_fit,
                                    delivery.PREP_TIME_VS_ORDER_SIZE_FIT_SQL),
    "items_bought_together": (analysis_jobs.items_bought_together, habits.ITEMS_BOUGHT_TOGETHER_SQL),
    "loyalty_scheme_effect": (analysis_jobs.loyalty_scheme_effect, loyalty_effect.LOYALTY_SCHEME_EFFECT_SQL),
}

RAW_TABLES = ("customer_orders_raw", "runner_orders_raw", "customer_rating", "runners", "pizza_names",
              "pizza_recipes", "pizza_toppings", "pizza_topping_costs", "order_arrivals", "runner_loads", "purchases", "menu", "members")
