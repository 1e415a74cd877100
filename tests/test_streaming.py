"""Streaming jobs fed file by file, stopped and restarted, with late rows,
must end with the same table as the batch job over all input."""

import datetime as dt

from tavola.operators import cleaning as C
from tavola.sources.tables import RAW_SCHEMAS
from tavola.streaming import hourly, ingest
from tests.compare import bag
from tests.conftest import data_dir


def _drop_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` separate parquet files into ``folder`` (arrival order = part order)."""
    for i, piece in enumerate(df.randomSplit([1.0] * parts, seed=7)):
        piece.coalesce(1).write.parquet(f"{folder}/part-{i:03d}")


def test_customer_orders_ingest_survives_restarts(spark, scratch):
    raw = spark.read.schema(RAW_SCHEMAS["customer_orders_raw"]).parquet(
        f"{data_dir('odd')}/customer_orders_raw.parquet")
    first, second = raw.randomSplit([0.5, 0.5], seed=3)
    src, table, ckpt = f"{scratch}/src", f"{scratch}/table", f"{scratch}/ckpt"
    _drop_files(spark, first, f"{src}/a", 3)
    ingest.ingest_customer_orders(spark, f"{src}/*/*", table, ckpt, max_files_per_trigger=1)
    # Restart with the same checkpoint after more files, one of them re-delivering nothing new.
    _drop_files(spark, second, f"{src}/b", 2)
    ingest.ingest_customer_orders(spark, f"{src}/*/*", table, ckpt, max_files_per_trigger=1)
    ingest.ingest_customer_orders(spark, f"{src}/*/*", table, ckpt)
    got = spark.read.parquet(table)
    assert bag(tuple(r) for r in got.collect()) == bag(tuple(r) for r in C.clean_customer_orders(raw).collect())


def test_runner_orders_ingest_merges_and_quarantines(spark, scratch):
    raw = spark.read.schema(RAW_SCHEMAS["runner_orders_raw"]).parquet(f"{data_dir('odd')}/runner_orders_raw.parquet")
    first, second = raw.randomSplit([0.6, 0.4], seed=5)
    src, log, ckpt = f"{scratch}/src", f"{scratch}/log", f"{scratch}/ckpt"
    _drop_files(spark, first, f"{src}/a", 2)
    ingest.ingest_runner_orders(spark, f"{src}/*/*", log, ckpt, max_files_per_trigger=1)
    _drop_files(spark, second, f"{src}/b", 3)
    ingest.ingest_runner_orders(spark, f"{src}/*/*", log, ckpt, max_files_per_trigger=2)
    got = ingest.current_runner_orders(spark, log)
    want = C.clean_runner_rows(raw)
    assert bag(tuple(r) for r in got.collect()) == bag(tuple(r) for r in want.collect())
    held = ingest.runner_orders_quarantine(spark, log, f"{src}/*/*")
    want = C.rejected_runner_rows(C.distinct_runner_rows(raw))
    assert bag(tuple(r) for r in held.collect()) == bag(tuple(r) for r in want.collect())


def test_hourly_counts_include_very_late_rows(spark, scratch):
    schema = RAW_SCHEMAS["customer_orders_raw"]
    t = dt.datetime
    # Made-up order rows for the test: one arrives months late, one re-sent late.
    on_time = [(1, 10, 1, None, None, t(2021, 3, 1, 10, 5)), (1, 10, 1, None, None, t(2021, 3, 1, 10, 5)),
               (2, 11, 1, None, None, t(2021, 3, 1, 10, 59, 59)), (3, 12, 2, None, None, t(2021, 3, 1, 11, 0))]
    late = [(4, 13, 1, None, None, t(2021, 1, 1, 0, 30)), (2, 11, 1, None, None, t(2021, 3, 1, 10, 30))]
    src, log, ckpt = f"{scratch}/src", f"{scratch}/log", f"{scratch}/ckpt"
    spark.createDataFrame(on_time, schema).coalesce(1).write.parquet(f"{src}/a")
    hourly.count_orders_by_hour(spark, f"{src}/*/*", log, ckpt)
    spark.createDataFrame(late, schema).coalesce(1).write.parquet(f"{src}/b")
    hourly.count_orders_by_hour(spark, f"{src}/*/*", log, ckpt)
    got = {tuple(r) for r in hourly.hourly_counts(spark, log).collect()}
    assert got == {(t(2021, 3, 1, 10), 4, 2), (t(2021, 3, 1, 11), 1, 1), (t(2021, 1, 1, 0), 1, 1)}


def test_rows_without_order_id_are_held_back_in_batch_and_stream(spark, scratch):
    schema = RAW_SCHEMAS["runner_orders_raw"]
    # Made-up courier rows for the test: one has no order_id.
    rows = [(1, 1, "2021-01-01 18:10:30", "5km", "20", None), (None, 2, "2021-01-01 19:00:00", "3km", "10", None)]
    raw = spark.createDataFrame(rows, schema)
    assert [r.order_id for r in C.clean_runner_rows(raw).collect()] == [1]
    assert [r.runner_id for r in C.rejected_runner_rows(C.distinct_runner_rows(raw)).collect()] == [2]
    src, log, ckpt = f"{scratch}/src", f"{scratch}/log", f"{scratch}/ckpt"
    raw.coalesce(1).write.parquet(f"{src}/a")
    ingest.ingest_runner_orders(spark, f"{src}/*/*", log, ckpt)
    assert [r.order_id for r in ingest.current_runner_orders(spark, log).collect()] == [1]
    assert [r.runner_id for r in ingest.runner_orders_quarantine(spark, log, f"{src}/*/*").collect()] == [2]
