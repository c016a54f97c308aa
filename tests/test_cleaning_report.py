"""The cleaning report counts nulls after the median fill; rows made up for the test."""

from __future__ import annotations

import datetime as dt

from ordersmith.operators.cleaning import clean_customers, clean_orders, parse_orders
from ordersmith.operators.quality import cleaning_report
from ordersmith.schemas import RAW_CUSTOMER_SCHEMA, RAW_ORDER_SCHEMA
from ordersmith.sources.landing import typed_customers, typed_orders


def test_report_counts_rows_and_nulls(spark):
    day = dt.datetime(2024, 1, 1)
    orders = typed_orders(spark.createDataFrame([
        ("1", "a", "pen", "5", "2024-01-01", "done", "f", day),
        ("2", "a", "pen", "NA", "someday", "done", "f", day),
        ("3", "a", "ink", None, "2024-01-01", "done", "f", day),
        ("4", "a", None, "", "2024-01-01", "done", "f", day),
        (None, "NA", "pen", "5", "2024-01-01", "done", "f", day)], RAW_ORDER_SCHEMA))
    customers = typed_customers(spark.createDataFrame([
        ("a", "Ann", "a@b.c", None, "2024-01-01", "f", day),
        ("a", "Ann", None, "north", "2023-01-01", "f", day)], RAW_CUSTOMER_SCHEMA))
    for cleaned in (parse_orders(orders), clean_orders(orders)):
        report = cleaning_report(customers, clean_customers(customers), orders, cleaned)
        got = {tuple(r)[:3]: r["value"] for r in report.collect()}
        nulls = {key: n for key, n in got.items() if n and key[2]}
        assert {key[:2]: n for key, n in got.items() if not key[2]} == {
            ("customers", "rows_before"): 2, ("customers", "rows_after"): 1,
            ("customers", "duplicates_removed"): 1, ("orders", "rows_before"): 5,
            ("orders", "rows_after"): 4, ("orders", "unrecoverable_dropped"): 1}
        assert nulls == {
            ("customers", "nulls_before", "email"): 1, ("customers", "nulls_before", "region"): 1,
            ("orders", "nulls_before", "order_id"): 1, ("orders", "nulls_before", "customer_id"): 1,
            ("orders", "nulls_before", "amount"): 3, ("orders", "nulls_before", "product"): 1,
            ("orders", "nulls_after", "amount"): 2, ("orders", "nulls_after", "product"): 1,
            ("orders", "nulls_after", "order_date"): 1, ("orders", "nulls_after", "order_year_month"): 1}
