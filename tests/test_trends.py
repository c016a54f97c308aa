"""Trends, reconciliations and upserts against plain versions on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from ordersmith.operators import quality, trends
from ordersmith.plans import upserts
from ordersmith.schemas import (CLEAN_ORDER_SCHEMA, LANDING_FILES_SCHEMA, RAW_ORDER_SCHEMA,
                                RAW_PRODUCT_SCHEMA, SENDER_COUNTS_SCHEMA)
from ordersmith.session import fresh_work_dir

MEDIANS = "product string, median decimal(18,3)"


def order(number, customer, day, amount, status="completed", received=None, product="pen"):
    day = dt.date.fromisoformat(day)
    received = dt.datetime.fromisoformat(received) if received else dt.datetime(day.year, day.month, day.day)
    return (number, customer, product, None if amount is None else Decimal(amount), day, status,
            "f", received, f"{day:%Y-%m}")


def test_churn_trend_matches_plain_count(spark):
    random.seed(5)
    rows = [order(f"o{i}", random.choice(["a", "b", "c", "d", None]),
                  str(dt.date(2023, 1, 20) + dt.timedelta(days=random.randrange(900))), "1")
            for i in range(24)] + [order("x", "e", "2025-07-10", "1", "pending")]
    got = trends.churn_trend(spark.createDataFrame(rows, CLEAN_ORDER_SCHEMA)).collect()
    before = set()
    for row in sorted(got):
        latest = {}
        for r in rows:
            if r[1] and r[5] == "completed" and r[4] <= row["as_of"]:
                latest[r[1]] = max(r[4], latest.get(r[1], r[4]))
        churned = {c for c, day in latest.items() if (row["as_of"] - day).days > 90}
        assert row[2:6] == (len(latest), len(churned), len(churned - before), len(before - churned))
        before = churned
    assert max(got)["as_of"] == dt.date(2025, 7, 10) and before


def test_customer_retention(spark):
    rows = [order("1", "a", "2023-11-02", "5"), order("2", "b", "2023-11-30", None),
            order("3", "a", "2024-01-01", "2"), order("3", "a", "2024-01-01", "2"),
            order("4", "c", "2024-01-05", None, product=None), order("5", None, "2024-01-05", "9")]
    got = trends.customer_retention(spark.createDataFrame(rows, CLEAN_ORDER_SCHEMA),
                                    spark.createDataFrame([("pen", Decimal(2))], MEDIANS))
    assert sorted(map(tuple, got.collect())) == [
        ("2023-11", "2023-11", 0, 2, 2, 1.0, 7.0), ("2023-11", "2024-01", 2, 2, 1, 0.5, 4.0),
        ("2024-01", "2024-01", 0, 1, 1, 1.0, 0.0)]


def test_revenue_is_split_by_what_repeats_and_what_came_late(spark):
    rows = [order("1", "a", "2024-01-05", "10"), order("1", "a", "2024-01-05", "10"),
            order("2", "a", "2024-01-06", "7"),
            order("2", "a", "2024-01-06", "7", "refunded", "2024-02-01T00:00"),
            order("3", "a", "2024-01-07", "4", received="2024-02-09T00:00"),
            order(None, "a", "2024-01-08", "1"), order(None, "a", "2024-01-08", "1")]
    orders = spark.createDataFrame(rows, CLEAN_ORDER_SCHEMA)
    assert [tuple(r) for r in trends.revenue_restatement(orders).collect()] == [
        ("2024-01", 19.0, 16.0, 4.0, -7.0)]
    products = spark.createDataFrame([("p1", "pen", "x", 1.0, "f"), ("p2", "pen", "x", 1.0, "f")],
                                     RAW_PRODUCT_SCHEMA)
    medians = spark.createDataFrame([("pen", Decimal(4))], MEDIANS)
    assert [tuple(r) for r in trends.revenue_reconciliation(orders, products, medians).collect()] == [
        ("2024-01", 66.0, 33.0, 17.0, 16.0)]


def test_outliers_are_above_ten_medians(spark):
    rows = [order("1", "a", "2024-01-05", "20"), order("2", "a", "2024-01-05", "20.001"),
            order("3", "a", "2024-01-05", None), order("4", "a", "2024-01-05", "99", product=None)]
    got = quality.amount_outliers(spark.createDataFrame(rows, CLEAN_ORDER_SCHEMA),
                                  spark.createDataFrame([("pen", Decimal(2))], MEDIANS)).collect()
    assert [(r["order_id"], r["times_median"]) for r in got] == [("2", pytest.approx(10.0005))]


def test_deliveries_are_held_against_the_latest_count(spark):
    day = dt.datetime(2024, 1, 1)
    declared = [("full", 9, day), ("full", 2, day + dt.timedelta(1)), ("full", None, day + dt.timedelta(2)),
                ("lost", 1, day), ("none", 0, day), ("more", 0, day)]
    arrived = [(*[None] * 6, name, day) for name in ("full", "full", "more", "new")]
    got = quality.delivery_reconciliation(
        spark.createDataFrame(declared, SENDER_COUNTS_SCHEMA),
        spark.createDataFrame([("full", "orders", day, 1), ("seen", "orders", day, 1)], LANDING_FILES_SCHEMA),
        spark.createDataFrame(arrived, RAW_ORDER_SCHEMA))
    assert {tuple(r) for r in got.collect()} == {
        ("full", 2, 2, "complete"), ("lost", 1, 0, "short"), ("none", 0, 0, "complete"),
        ("more", 0, 1, "over"), ("new", None, 1, "undeclared"), ("seen", None, 0, "undeclared")}


def test_upserts_stopped_repeated_and_late_give_the_same_table(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [("1", "a", "pen", "1", "2024-01-01", status, name, day + dt.timedelta(days=age))
            for status, name, age in [("pending", "f1", 0), ("completed", "f2", 5), ("pending", "f3", 3)]]
    rows += [("2", "a", "pen", "1", "2024-01-01", "pending", "f3", day)]
    raw = spark.createDataFrame(rows, RAW_ORDER_SCHEMA)
    files = spark.createDataFrame([(f"f{i}", "orders", day + dt.timedelta(i), 1) for i in (1, 2, 3)],
                                  LANDING_FILES_SCHEMA)
    table = fresh_work_dir(spark, "upsert-test")
    names = upserts.landed_files(files, raw)
    assert names == ["f1", "f2", "f3"]
    upserts.order_status_upsert_run(raw, names, table, stop_after=1)
    for _ in range(2):
        got = upserts.order_status_upsert_run(raw, names, table)
        assert {(r["order_id"], r["status"]) for r in got.collect()} == {("1", "completed"), ("2", "pending")}


def test_waiting_files_are_merged_together(spark, monkeypatch):
    """Jobs must not grow with the number of small files."""
    day = dt.datetime(2024, 1, 1)
    rows = [(str(i % 3), "a", "pen", str(i), "2024-01-01", "pending", f"f{i}", day + dt.timedelta(days=i % 5))
            for i in range(7)]
    merges, merge = [], upserts.merge_rows
    monkeypatch.setattr(upserts, "merge_rows", lambda *args: merges.append(args) or merge(*args))
    table = fresh_work_dir(spark, "upsert-test")
    got = upserts.order_status_upsert_run(
        spark.createDataFrame(rows, RAW_ORDER_SCHEMA), [f"f{i}" for i in range(7)], table)
    assert {(r.order_id, r.source_file) for r in got.collect()} == {("0", "f3"), ("1", "f4"), ("2", "f2")}
    assert len(merges) == 2  # the empty table, then all files
    assert {r[0] for r in spark.read.parquet(table).select("source_file").distinct().collect()} == {
        f"f{i}" for i in range(7)}
