"""Restaurant operators on a hand-built fixture with ties, boundary days,
repeated rows, an unknown product and a customer who joined twice."""

import datetime as dt

import pytest

from tavola.operators import loyalty as L
from tavola.sources.tables import RAW_SCHEMAS

D = dt.date


@pytest.fixture()
def tables(spark):
    # Made-up sales, menu and members for the test, including a lower-case duplicate id.
    menu = spark.createDataFrame([(1, "sushi", 8), (2, "udon", 11), (3, "tempura", 14), (4, "Sushi", None)],
                                 RAW_SCHEMAS["menu"])
    members = spark.createDataFrame([("A", D(2021, 1, 10)), ("B", D(2021, 1, 28)), ("B", D(2021, 3, 1)),
                                     ("A", D(2021, 1, 10))], RAW_SCHEMAS["members"])
    purchases = spark.createDataFrame([
        ("A", D(2021, 1, 5), 2), ("A", D(2021, 1, 5), 1),
        ("A", D(2021, 1, 10), 3),
        ("A", D(2021, 1, 17), 2), ("A", D(2021, 1, 18), 1),
        ("A", D(2022, 1, 3), 2),
        ("B", D(2021, 1, 20), 3),
        ("B", D(2021, 1, 29), 1), ("B", D(2021, 1, 29), 1),
        ("B", D(2021, 2, 1), 3),
        ("C", D(2021, 1, 2), 2), ("C", D(2021, 1, 3), 99), ("C", D(2021, 1, 3), None),
        ("c", D(2021, 1, 4), 4),
    ], RAW_SCHEMAS["purchases"])
    return purchases, members, menu


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_spend_and_points(tables):
    p, m, menu = tables
    assert dict(_rows(L.customer_total_spend(p, menu))) == {"A": 63, "B": 44, "C": 11, "c": None}
    assert dict(_rows(L.loyalty_points(p, menu))) == {"A": 790, "B": 600, "C": 110, "c": None}
    assert dict(_rows(L.customer_visit_days(p))) == {"A": 5, "B": 3, "C": 2, "c": 1}


def test_first_purchase_ties_and_nulls(tables):
    p, m, menu = tables
    assert dict(_rows(L.first_purchase(p, menu))) == {"A": "sushi", "B": "tempura", "C": "udon", "c": "Sushi"}


def test_most_purchased_and_favourites(tables):
    p, m, menu = tables
    assert _rows(L.most_purchased_item(p, menu)) == [("sushi", 4)]
    fav = _rows(L.customer_favorite_items(p, menu))
    assert ("A", "udon", 3) in fav and ("B", "sushi", 2) in fav and ("B", "tempura", 2) in fav
    assert ("C", None, 2) in fav and ("C", "udon", 1) not in fav


def test_membership_lookups(tables):
    p, m, menu = tables
    assert _rows(L.first_purchase_after_joining(p, m, menu)) == [
        ("A", D(2021, 1, 17), D(2021, 1, 10), "udon"), ("B", D(2021, 1, 29), D(2021, 1, 28), "sushi")]
    assert _rows(L.last_purchase_before_joining(p, m, menu)) == sorted([
        ("A", D(2021, 1, 5), D(2021, 1, 10), "udon"), ("A", D(2021, 1, 5), D(2021, 1, 10), "sushi"),
        ("B", D(2021, 1, 20), D(2021, 1, 28), "tempura")], key=str)
    assert _rows(L.pre_membership_spend(p, m, menu)) == [("A", 2, 19), ("B", 1, 14)]


def test_promo_points(tables):
    p, m, menu = tables
    assert dict(_rows(L.first_week_promo_points(p, m, menu))) == {"A": 690, "B": 320}
    # As asked: up to 2021-01-31, double for days 0-6 from joining and always for sushi.
    # A: udon before joining 110, sushi 160, tempura on day 0 280, udon on day 7 110, sushi 160.
    # B: tempura before joining 140, two sushi 160 each.
    assert dict(_rows(L.first_week_promo_points_as_asked(p, m, menu))) == {"A": 820, "B": 460}


def test_membership_flags_and_ranking(tables):
    p, m, menu = tables
    ranked = L.member_purchase_ranking(p, m, menu).collect()
    assert len(ranked) == 12
    a = sorted((r.order_date, r.ranking) for r in ranked if r.customer_id == "A")
    assert [x[1] for x in a] == [None, None, 1, 2, 3, 4]
    b = sorted((r.order_date, r.ranking) for r in ranked if r.customer_id == "B")
    assert [x[1] for x in b] == [None, 1, 1, 3]
    assert sum(r.member == "Y" for r in ranked) == 7


def test_unknown_products_and_statement(tables):
    p, m, menu = tables
    assert _rows(L.unknown_product_sales(p, menu)) == sorted([(99, 1, 1), (None, 1, 1)], key=str)
    stmt = {r.customer_id: r for r in L.customer_loyalty_statement(p, m, menu).collect()}
    assert (stmt["B"].member, stmt["B"].join_date) == ("Y", D(2021, 1, 28))
    assert (stmt["c"].member, stmt["c"].total_amount, stmt["c"].points) == ("N", None, None)


def test_points_parameters(tables):
    p, m, menu = tables
    points = dict(_rows(L.loyalty_points(p, menu, rate=1, bonus_product="udon", multiplier=3)))
    # A: udon 11 x 3 three times, sushi 8 twice, tempura 14.
    assert points["A"] == 3 * 33 + 16 + 14
