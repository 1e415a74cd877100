"""Each job against its DuckDB reference SQL, on small tables and on the odd
copy (NULLs, repeated rows, repeated keys)."""

import pytest

from tests.compare import diff, duckdb_rows
from tests.conftest import data_dir
from tests.oracle_cases import APPROXIMATE, CASES

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    d = data_dir(folder)
    df = job(spark, d)
    cols, expected = duckdb_rows(d, sql)
    assert df.columns == cols
    assert diff([tuple(r) for r in df.collect()], expected) == ""


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(APPROXIMATE))
def test_matches_reference_sql_approximately(spark, name, folder):
    job, sql = APPROXIMATE[name]
    d = data_dir(folder)
    df = job(spark, d)
    cols, expected = duckdb_rows(d, sql)
    assert df.columns == cols
    assert diff([tuple(r) for r in df.collect()], expected, digits=9) == ""


def test_larger_scale_sample_of_queries(spark):
    d = data_dir("sf0.01")
    for name in ("clean_runner_orders", "delivery_report", "member_purchase_ranking", "ingredient_usage",
                 "customer_delivery_summary", "runner_scorecard"):
        job, sql = CASES[name]
        _, expected = duckdb_rows(d, sql)
        assert diff([tuple(r) for r in job(spark, d).collect()], expected) == "", name
