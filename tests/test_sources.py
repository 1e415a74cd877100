"""Table writers: new folders only, versioned replacement, declared schemas."""

import os

import pytest
from pyspark.sql.utils import AnalysisException

from tavola.plans.cleaning import load_customer_ratings, table_root
from tavola.session import fresh_path, work_dir
from tavola.sources.sinks import read_current, replace_table, write_new
from tavola.sources.tables import RAW_SCHEMAS, read_table
from tests.conftest import data_dir


def test_write_new_refuses_an_existing_folder(spark, scratch):
    df = spark.createDataFrame([(1, 5)], RAW_SCHEMAS["customer_rating"])
    path = os.path.join(scratch, "t")
    assert write_new(df, path).count() == 1
    with pytest.raises(AnalysisException):
        write_new(df, path)


def test_replace_table_keeps_versions_and_reads_the_newest(spark, scratch):
    root = os.path.join(scratch, "ratings")
    schema = RAW_SCHEMAS["customer_rating"]
    replace_table(spark.createDataFrame([(1, 5), (2, 3)], schema), root)
    replace_table(spark.createDataFrame([(3, 1)], schema), root)
    assert [tuple(r) for r in read_current(spark, root, schema).collect()] == [(3, 1)]
    assert len([d for d in os.listdir(root) if d.startswith("version=")]) == 2


def test_replace_with_an_empty_table(spark, scratch):
    root = os.path.join(scratch, "empty")
    schema = RAW_SCHEMAS["customer_rating"]
    replace_table(spark.createDataFrame([(1, 5)], schema), root)
    replace_table(spark.createDataFrame([], schema), root)
    assert read_current(spark, root, schema).count() == 0


def test_fresh_paths_are_new_and_under_the_work_folder(spark):
    a, b = fresh_path(spark, "job"), fresh_path(spark, "job")
    assert a != b and a.startswith(work_dir(spark)) and not os.path.exists(a.replace("file:", ""))


def test_tables_are_read_with_declared_schemas(spark):
    for name, schema in RAW_SCHEMAS.items():
        assert read_table(spark, data_dir("odd"), name).schema == schema


def test_a_half_written_version_is_not_read(spark, scratch):
    root = f"{scratch}/table"
    replace_table(spark.range(3), root)
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/version=9-broken")
    assert read_current(spark, root).count() == 3


def test_a_later_application_replaces_the_stored_ratings(spark, scratch):
    sc, folder = spark.sparkContext, spark.sparkContext.getCheckpointDir().rsplit("/", 1)[0]
    try:
        own = []
        for name in ("odd", "odd", "sf0.001"):
            sc.setCheckpointDir(scratch)  # As at the start of an application: a new folder inside the shared one.
            own.append(sc.getCheckpointDir())
            stored = load_customer_ratings(spark, data_dir(name))
            current = read_current(spark, table_root(spark, data_dir(name), "customer_rating"))
            assert sorted(map(str, current.collect())) == sorted(map(str, stored.collect()))
        assert len(set(own)) == 3
        assert len(os.listdir(f"{scratch}/tables")) == 2
    finally:
        sc.setCheckpointDir(folder)
