"""Restaurant and loyalty jobs over purchases, menu and members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tavola.operators import loyalty as L
from tavola.session import fresh_path
from tavola.sources.sinks import write_new
from tavola.sources.tables import Tables


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def customer_total_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return L.customer_total_spend(t.purchases, t.menu)


def customer_visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.customer_visit_days(_t(spark, data_dir).purchases)


def first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return L.first_purchase(t.purchases, t.menu)


def most_purchased_item(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return L.most_purchased_item(t.purchases, t.menu)


def customer_favorite_items(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return L.customer_favorite_items(t.purchases, t.menu)


def first_purchase_after_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return L.first_purchase_after_joining(t.purchases, t.members, t.menu)


def last_purchase_before_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return L.last_purchase_before_joining(t.purchases, t.members, t.menu)


def pre_membership_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return L.pre_membership_spend(t.purchases, t.members, t.menu)


def loyalty_points(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return L.loyalty_points(t.purchases, t.menu)


def first_week_promo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return L.first_week_promo_points(t.purchases, t.members, t.menu)


def first_week_promo_points_as_asked(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return L.first_week_promo_points_as_asked(t.purchases, t.members, t.menu)


def unknown_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return L.unknown_product_sales(t.purchases, t.menu)


def sales_with_membership(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the membership-flagged sales table to a new folder and return it."""
    t = _t(spark, data_dir)
    return write_new(L.sales_with_membership(t.purchases, t.members, t.menu),
                     out or fresh_path(spark, "sales_with_membership"))


def member_purchase_ranking(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the ranked sales table to a new folder and return it."""
    t = _t(spark, data_dir)
    return write_new(L.member_purchase_ranking(t.purchases, t.members, t.menu),
                     out or fresh_path(spark, "member_purchase_ranking"))


def customer_loyalty_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return L.customer_loyalty_statement(t.purchases, t.members, t.menu)


def member_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return L.member_monthly_spend(t.purchases, t.members, t.menu)
