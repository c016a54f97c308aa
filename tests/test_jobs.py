"""Jobs and dashboard figures over a small landing folder; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from ordersmith.plans import jobs, queries
from ordersmith.sources.landing import LANDING_SCHEMAS

DAY = dt.datetime(2024, 7, 1)
ROWS = {
    "order_rows": [("1", "a", "pen", "5", "2024-01-05", "done", "NA", DAY),
                   ("2", "a", "pen", "n/a", "05/02/2024", "Completed", "NA", DAY),
                   ("3", "b", "ink", "7.5", "2024-06-01", "complete", "o2", DAY),
                   ("4", "b", "pen", "9", "2024-06-02", "pending", "o2", DAY),
                   ("5", None, "cap", "2", "someday", "completed", "o2", DAY),
                   (None, "NA", "pen", "5", "2024-01-01", "completed", "o2", DAY)],
    "customer_rows": [("a", " Ann ", "A@b.cc", "north", "2024-01-01", "c1", DAY),
                      ("a", "Ann", None, "south", "2023-01-01", "c1", DAY),
                      ("b", None, "no mail", None, "2024-01-01", "c1", DAY)],
    "product_rows": [("p1", "pen", "office", 5.0, "p"), ("p2", "ink", "office", 7.5, "p")],
    "landing_files": [("NA", "orders", DAY, 10), ("o2", "orders", DAY, 10), ("null", "orders", DAY, 10)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("landing"))
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, LANDING_SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")
    return path


def test_cleaning_job_returns_its_report_and_stores_both_tables(spark, folder, tmp_path):
    report = jobs.run_cleaning_job(spark, folder, str(tmp_path)).collect()
    got = {tuple(r)[:3]: r["value"] for r in report if r["value"]}
    assert got == {
        ("customers", "rows_before", None): 3, ("customers", "rows_after", None): 2,
        ("customers", "duplicates_removed", None): 1, ("orders", "rows_before", None): 6,
        ("orders", "rows_after", None): 5, ("orders", "unrecoverable_dropped", None): 1,
        ("customers", "nulls_before", "name"): 1, ("customers", "nulls_before", "email"): 1,
        ("customers", "nulls_before", "region"): 1, ("customers", "nulls_after", "name"): 1,
        ("orders", "nulls_before", "order_id"): 1, ("orders", "nulls_before", "customer_id"): 2,
        # Null tokens count in every text column, so also in names of files.
        ("orders", "nulls_before", "source_file"): 2, ("orders", "nulls_after", "source_file"): 2,
        ("orders", "nulls_before", "amount"): 1, ("orders", "nulls_after", "customer_id"): 1,
        ("orders", "nulls_after", "order_date"): 1, ("orders", "nulls_after", "order_year_month"): 1}
    customers, orders = jobs.read_cleaned(spark, str(tmp_path))
    assert {r.customer_id: (r.email, r.region, r.signup_date) for r in customers.collect()} == {
        "a": ("a@b.cc", "north", dt.date(2024, 1, 1)), "b": ("no mail", "Unknown", dt.date(2024, 1, 1))}
    assert {r.order_id: (r.amount, r.order_date, r.status) for r in orders.collect()} == {
        "1": (Decimal(5), dt.date(2024, 1, 5), "completed"), "2": (Decimal(7), dt.date(2024, 2, 5), "completed"),
        "3": (Decimal("7.5"), dt.date(2024, 6, 1), "completed"), "4": (Decimal(9), dt.date(2024, 6, 2), "pending"),
        "5": (Decimal(2), None, "completed")}


def test_reports_as_json_records(spark, folder):
    got = {}
    for r in queries.report_json_records(spark, folder).collect():
        got.setdefault(r["report"], []).append(json.loads(r["record"]))
    assert sorted(got["monthly_revenue"], key=str) == sorted([
        {"order_year_month": "2024-01", "total_revenue": 5.0}, {"order_year_month": "2024-02", "total_revenue": 7.0},
        {"order_year_month": "2024-06", "total_revenue": 7.5}, {"order_year_month": None, "total_revenue": 2.0}], key=str)
    assert got["category_performance"] == [
        {"category": "office", "total_revenue": 19.5, "avg_order_value": 6.5, "order_count": 3}]
    top = {r["customer_id"]: r for r in got["top_customers"]}
    assert top["a"]["churned"] is True and top["a"]["last_order_date"] == "2024-02-05"
    assert top["b"]["name"] is None and top["b"]["total_spend"] == 7.5
    assert {r["region"]: r["customer_count"] for r in got["regional_analysis"]} == {"north": 1, "Unknown": 1}


def test_headline_figures_read_orders_only_for_the_latest_date(spark, folder):
    figures = queries.dashboard_kpis(spark, folder)
    row = figures.first()
    assert (row.total_revenue, row.revenue_months, row.top_spend, row.churned_count) == (21.5, 4, 12.0, 1)
    plan = figures._jdf.queryExecution().executedPlan().toString()
    read = [line.split("ReadSchema")[1] for line in plan.splitlines() if "ReadSchema" in line]
    assert any("order_date" in columns for columns in read) and not any("amount" in columns for columns in read)


def test_files_named_like_null_tokens_are_checked(spark, folder):
    got = {r.file_name: (r.outcome, r.row_count) for r in queries.landing_file_guard(spark, folder).collect()}
    assert got == {"NA": ("ok", 2), "o2": ("ok", 4), "null": ("no_rows", 0)}
