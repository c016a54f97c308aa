"""Rules that are easy to break without any test table showing it."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from ordersmith.plans.storage import committed, read_current
from ordersmith.schemas import RAW_ORDER_SCHEMA
from ordersmith.session import fresh_work_dir
from ordersmith.sources.files import read_csv, write_csv
from ordersmith.streaming.orders import (read_landing_stream, read_order_dedup, start_category_revenue,
                                         start_clean_orders, start_order_dedup)


def test_csv_keeps_backslash_texts_apart_from_nulls(spark):
    schema = StructType([StructField("a", StringType()), StructField("b", StringType())])
    rows = [("\\N", None), ("\\\\x", "y"), ("", "\\")]
    path = fresh_work_dir(spark, "csv-test")
    write_csv(spark.createDataFrame(rows, schema), path)
    assert sorted(map(tuple, read_csv(spark, path, schema).collect()), key=str) == sorted(rows, key=str)


def test_unreadable_commits_are_an_error(spark):
    assert committed(spark, fresh_work_dir(spark, "no-table")).count() == 0
    with pytest.raises(Exception):
        committed(spark, "nosuchstore://table")


def test_stream_keeps_late_records_and_no_repeats(spark):
    def order(number, day):
        return (f"o{number}", "c", "p", "1", "2024-01-01", "done", "f", dt.datetime(2024, 1, 1)
                + dt.timedelta(days=day))

    base = fresh_work_dir(spark, "stream-test")
    # A new record comes 51 days behind the newest row, and a repeat 65 days after its first.
    for k, rows in enumerate([[order(1, 0), order(2, 60)], [order(3, 9), order(1, 65)],
                              [order(2, 58)]]):
        spark.createDataFrame(rows, RAW_ORDER_SCHEMA).coalesce(1).write.parquet(f"{base}/in/{k}")
        raw = spark.readStream.schema(RAW_ORDER_SCHEMA).parquet(f"{base}/in/*")
        start_order_dedup(raw, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    got = {r["order_id"]: r["received_at"] for r in read_order_dedup(spark, f"{base}/out").collect()}
    assert got == {"o1": dt.datetime(2024, 1, 1), "o2": dt.datetime(2024, 2, 28),
                   "o3": dt.datetime(2024, 1, 10)}


def test_waiting_files_share_a_stream_batch(spark):
    base = fresh_work_dir(spark, "stream-test")
    for k in range(4):
        row = (f"o{k}", "c", "p", "1", "2024-01-01", "done", "f", dt.datetime(2024, 1, 1))
        spark.createDataFrame([row], RAW_ORDER_SCHEMA).coalesce(1).write.parquet(f"{base}/in/{k}")
    start_clean_orders(read_landing_stream(spark, f"{base}/in/*"), f"{base}/out",
                       f"{base}/checkpoint").awaitTermination()
    assert {r["order_id"] for r in spark.read.parquet(f"{base}/out").collect()} == {"o0", "o1", "o2", "o3"}
    assert spark.read.text(f"{base}/checkpoint/commits").select("_metadata.file_name").distinct().count() == 1


def test_records_read_again_are_not_stored_again(spark):
    base = fresh_work_dir(spark, "stream-test")
    rows = [(f"o{k % 3}", None, "p", "1", "2024-01-01", "done", "f", dt.datetime(2024, 1, 1 + k)) for k in range(6)]
    spark.createDataFrame(rows, RAW_ORDER_SCHEMA).write.parquet(f"{base}/in")
    for checkpoint in ("first", "second"):
        start_order_dedup(read_landing_stream(spark, f"{base}/in"), f"{base}/out",
                          f"{base}/{checkpoint}").awaitTermination()
    stored = spark.read.parquet(f"{base}/out").collect()
    assert sorted((r.order_id, r.received_at.day) for r in stored) == [("o0", 1), ("o1", 2), ("o2", 3)]


def test_stream_does_not_send_the_catalog_to_every_task(spark, capsys):
    base = fresh_work_dir(spark, "stream-test")
    rows = [(f"o{k}", "c", "lamp" if k else "other", "2", "2024-01-01", "done", "f", dt.datetime(2024, 1, 1))
            for k in range(40)]
    spark.createDataFrame(rows, RAW_ORDER_SCHEMA).write.parquet(f"{base}/in")
    products = [("lamp", "Home"), ("lamp", "Home"), ("lamp", "Light"), ("lamp", None), ("desk", "Home")]
    spark.createDataFrame(products, "product_name string, category string").write.parquet(f"{base}/products")
    query = start_category_revenue(read_landing_stream(spark, f"{base}/in"), spark.read.parquet(f"{base}/products"),
                                   f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert sorted(map(tuple, read_current(spark, f"{base}/table").collect())) == [
        ("Home", 156.0, 78), ("Light", 78.0, 39)]
