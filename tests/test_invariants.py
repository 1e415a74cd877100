"""Properties that hold between queries, and plan shapes the jobs must keep."""

import pytest

from tavola.plans import cleaning as clean_jobs
from tavola.plans import delivery as J
from tavola.plans import restaurant as RJ
from tavola.sources.tables import Tables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


def _one(df):
    return df.collect()[0][0]


def test_volume_counts_sum_to_rows(spark, odd):
    n = Tables(spark, odd).customer_orders_raw.count()
    assert sum(r.freq for r in J.volume_by_hour(spark, odd).collect()) == n
    assert sum(r.freq for r in J.volume_by_weekday(spark, odd).collect()) == n


def test_delivered_totals_agree(spark, odd):
    by_type = sum(r.freq for r in J.delivered_by_pizza_type(spark, odd).collect())
    by_customer = sum(r.freq for r in J.customer_pizza_mix(spark, odd).collect())
    changes = sum(r.freq for r in J.customer_change_counts(spark, odd).collect())
    both = sum(r.freq for r in J.exclusion_and_extra_counts(spark, odd).collect())
    totals = J.order_totals(spark, odd).collect()[0]
    assert by_type == by_customer == changes == both == totals.n_delivered_pizzas


def test_extras_revenue_difference(spark, odd):
    from pyspark.sql import functions as F

    from tavola.operators import cleaning as C
    t = Tables(spark, odd)
    dco = C.delivered(C.clean_customer_orders(t.customer_orders_raw), C.clean_runner_rows(t.runner_orders_raw))
    filled = dco.select((F.col("extras_1").isNotNull().cast("int") + F.col("extras_2").isNotNull().cast("int"))
                        .alias("k")).agg(F.sum("k")).first()[0]
    extras = _one(J.revenue_with_extras(spark, odd)) - _one(J.gross_revenue(spark, odd))
    assert extras == filled > 0
    summary = J.customer_delivery_summary(spark, odd)
    assert sum(r.revenue for r in summary.collect()) == _one(J.revenue_with_extras(spark, odd))


def test_results_do_not_depend_on_partitioning(spark, odd):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = sorted(map(tuple, J.runner_avg_arrival(spark, odd).collect()), key=str)
        b = sorted(map(tuple, J.customer_avg_distance(spark, odd).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == sorted(map(tuple, J.runner_avg_arrival(spark, odd).collect()), key=str)
    assert b == sorted(map(tuple, J.customer_avg_distance(spark, odd).collect()), key=str)


def test_approximate_counts_within_two_percent(spark):
    for folder in ("sf0.001", "odd", "sf0.01"):
        d = data_dir(folder)
        approx = J.approx_distinct_counts(spark, d).collect()[0]
        exact = (_one(J.distinct_order_count(spark, d)), _one(J.distinct_customer_count(spark, d)),
                 Tables(spark, d).purchases.select("customer_id").distinct().count())
        for est, true in zip(approx, exact):
            assert abs(est - true) <= 0.02 * true


def test_stored_ratings_are_replaced_not_appended(spark, odd, scratch):
    first = clean_jobs.load_customer_ratings(spark, odd, root=f"{scratch}/ratings").count()
    second = clean_jobs.load_customer_ratings(spark, odd, root=f"{scratch}/ratings").count()
    assert first == second


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [J.ordered_pizza_ingredient_lists, J.runner_scorecard, J.customer_delivery_summary,
                                 J.net_revenue, J.order_totals, J.ingredient_usage, J.daily_delivery_kpis,
                                 RJ.customer_favorite_items, RJ.customer_loyalty_statement])
def test_plans_stay_in_the_jvm_without_pair_joins(spark, odd, job):
    plan = _plan(job(spark, odd))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan


def test_scans_read_only_needed_columns(spark, odd):
    assert "ReadSchema: struct<order_time:timestamp_ntz>" in _plan(J.volume_by_hour(spark, odd))
    assert "ReadSchema: struct<customer_id:bigint>" in _plan(J.distinct_customer_count(spark, odd))
    assert "ReadSchema: struct<registration_date:date>" in _plan(J.runner_signups_by_week(spark, odd))


def _scans_per_table(df):
    import collections
    import re
    df.collect()
    final = _plan(df).split("Initial Plan")[0]
    return collections.Counter(re.findall(r"Location: InMemoryFileIndex\(1 paths\)\[[^\]]*/([a-z_]+)\.parquet", final))


@pytest.mark.parametrize("job", [J.runner_scorecard, J.customer_delivery_summary, J.order_totals, J.net_revenue,
                                 J.order_item_labels, J.daily_delivery_kpis, J.runner_avg_arrival,
                                 RJ.last_purchase_before_joining, RJ.customer_loyalty_statement])
def test_each_input_is_read_once(spark, odd, job):
    counts = _scans_per_table(job(spark, odd))
    assert counts and max(counts.values()) == 1, counts


def test_delivery_report_reads_each_input_once(spark, odd):
    from tavola.operators import cleaning as C
    from tavola.operators import pricing as P
    from tavola.operators import ratings as R
    t = Tables(spark, odd)
    report = P.delivery_report(C.clean_customer_orders(t.customer_orders_raw), C.clean_runner_rows(t.runner_orders_raw),
                               R.stored_ratings(R.classified_ratings(t.customer_rating)))
    counts = _scans_per_table(report)
    assert counts == {"customer_orders_raw": 1, "runner_orders_raw": 1, "customer_rating": 1}, counts
