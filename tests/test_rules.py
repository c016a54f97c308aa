"""Rule-level checks on small rows built here, including odd values."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordersmith.functions import (is_valid_email, normalize_email, normalize_status,
                                  parse_iso_date, parse_order_date, strip_space)
from ordersmith.operators import explore, reports
from ordersmith.operators.cleaning import clean_customers, clean_orders
from ordersmith.operators.medians import exact_group_median
from ordersmith.schemas import RAW_CUSTOMER_SCHEMA, RAW_ORDER_SCHEMA
from ordersmith.sources.landing import typed_customers, typed_orders

TS = dt.datetime(2024, 1, 1, 12, 0)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_email_rule(spark):
    got = one_column(spark, ["mia.k@shop.test", "MIA.K@SHOP.TEST", "mia.shop.test",
                             "mia@shop", "", None, "@.", "a@b@c.d", "a@b.c@d"],
                     lambda c: is_valid_email(normalize_email(c)))
    assert got == [True, True, False, False, False, False, True, True, False]


def test_email_normalisation(spark):
    # Made-up addresses padded with a tab, a no-break and an ideographic space.
    got = one_column(spark, ["\tALICE@EXAMPLE.COM ", "　nan ", "  ", "ÉVA@X.ORG"],
                     normalize_email)
    assert got == ["alice@example.com", None, None, "éva@x.org"]


def test_order_date_formats(spark):
    got = one_column(spark, ["2022-11-28", "28/11/2022", "11-28-2022", "next week", None,
                             "1/6/2023", "01-06-2023", "15-05-2024", "31/02/2024",
                             " 2024-03-05", "2024-03-05 10:15:00", "2023/07/14"],
                     parse_order_date)
    d = dt.date
    assert got == [d(2022, 11, 28)] * 3 + [None, None, d(2023, 6, 1), d(2023, 1, 6)] + [None] * 5


def test_signup_date_is_iso_only(spark):
    got = one_column(spark, ["2021-8-31", "02/07/2023", "2023-06-17 00:00:00", "2023-02-30",
                             "unknown"], parse_iso_date)
    assert got == [dt.date(2021, 8, 31), None, None, None, None]


def test_status_rules(spark):
    got = one_column(spark, ["Completed", "done", "refund", "cancel", None, "COMPLETED",
                             "Done", " done ", "   ", "pending\t", "on hold", "Refunded"],
                     normalize_status)
    assert got == ["completed", "completed", "refunded", "cancelled", "pending", "completed",
                   "Done", "completed", "", "pending", "on hold", "refunded"]


def test_strip_unicode_space(spark):
    got = one_column(spark, ["\t Alice 　", None, "In ner"], strip_space)
    assert got == ["Alice", None, "In ner"]


def customers_df(spark, rows):
    full = [r + ("f1.csv", TS) if len(r) == 5 else r for r in rows]
    return typed_customers(spark.createDataFrame(full, RAW_CUSTOMER_SCHEMA))


def orders_df(spark, rows):
    full = [r + ("o1.csv", TS) if len(r) == 6 else r for r in rows]
    return typed_orders(spark.createDataFrame(full, RAW_ORDER_SCHEMA))


def test_clean_customers_keeps_latest(spark):
    raw = customers_df(spark, [
        ("K-7", "Ines old", "ines@mail.test", "West", "2024-02-28"),
        ("K-7", "\tInes ", "ines@mail.test", "Central", "2024-02-29"),
        ("K-8", "Otto", "otto at mail", "East", "2023-11-30"),
        ("K-9", "Pia", "", None, "2024-07-01"),
        (None, "Nobody", "x@y.z", "NA", "2023-01-01"),
        (None, "Nobody2", "x@y.z", "West", None),
    ])
    got = {r["customer_id"]: r for r in clean_customers(raw).collect()}
    assert set(got) == {"K-7", "K-8", "K-9", None}
    assert got["K-7"]["name"] == "Ines" and got["K-7"]["region"] == "Central"
    assert got["K-7"]["signup_date"] == dt.date(2024, 2, 29)
    assert got["K-8"]["is_valid_email"] is False
    assert got["K-9"]["region"] == "Unknown" and got["K-9"]["email"] is None
    assert got[None]["name"] == "Nobody"


def test_clean_customers_is_idempotent(spark):
    raw = customers_df(spark, [("C1", " A ", " X@Y.Z", " nan ", "2023-1-2"),
                               ("C1", "B", "b@c.d", "East", None)])
    once = clean_customers(raw)
    again = clean_customers(once.select(
        "customer_id", "name", "email", "region", F.col("signup_date").cast("string"),
        "source_file", "received_at"))
    assert sorted(once.collect()) == sorted(again.collect())


def test_clean_orders_rules(spark):
    raw = orders_df(spark, [
        ("R-1", "K-7", "Teapot", "18.40", "30/09/2024", "finished"),
        ("R-2", "K-8", "Teapot", "22.40", "2024-10-02", "refund"),
        ("R-3", "K-8", "Teapot", "12\n", "soon", "Done"),
        ("R-4", None, "Lamp", None, "11-05-2024", "in progress"),
        (None, None, "Lamp", "35", "2024-11-06", "cancel"),
    ])
    got = {r["order_id"]: r for r in clean_orders(raw).collect()}
    assert set(got) == {"R-1", "R-2", "R-3", "R-4"}
    assert got["R-1"]["status"] == "completed" and got["R-1"]["order_year_month"] == "2024-09"
    assert got["R-4"]["amount"] is None and got["R-4"]["order_year_month"] == "2024-11"
    assert got["R-3"]["amount"] == Decimal("20.400")  # the median, as a line break is no number
    assert got["R-3"]["order_year_month"] is None and got["R-3"]["status"] == "Done"


def test_median_fill_edges(spark):
    raw = orders_df(spark, [
        ("A1", "C", "p", "1", "2024-01-01", "completed"),
        ("A2", "C", "p", "2", "2024-01-01", "pending"),
        ("A3", "C", "p", None, "2024-01-01", "completed"),
        ("B1", "C", None, "5", "2024-01-01", "completed"),
        ("B2", "C", None, None, "2024-01-01", "completed"),
        ("D1", "C", "q", None, "2024-01-01", "completed"),
    ])
    got = {r["order_id"]: r["amount"] for r in clean_orders(raw).collect()}
    assert got == {"A1": Decimal("1.000"), "A2": Decimal("2.000"), "A3": Decimal("1.500"),
                   "B1": Decimal("5.000"), "B2": None, "D1": None}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_median_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = []
    for key in ["hot", "k1", "k2", "k3", "neg"]:
        n = 2000 if key == "hot" else rng.randint(1, 40)
        for _ in range(n):
            cents = rng.randint(-500_000 if key == "neg" else 0, 10**9)
            rows.append((key, Decimal(cents) / 100 if rng.random() > 0.1 else Decimal("7.77")))
    df = spark.createDataFrame(rows, "k string, v decimal(18,3)")
    got = {r["k"]: r["median"] for r in exact_group_median(df, "k", "v").collect()}
    for key in {k for k, _ in rows}:
        values = sorted(v for k, v in rows if k == key)
        want = statistics.median(values).quantize(Decimal("0.001"))
        assert got[key] == want, key


def test_round_half_even_on_exact_totals(spark):
    df = spark.createDataFrame([(Decimal("330816.415"),), (Decimal("330816.425"),),
                                (Decimal("1369101.855"),)], "x decimal(18,3)")
    got = [r[0] for r in df.select(F.bround("x", 2).cast("double")).collect()]
    assert got == [330816.42, 330816.42, 1369101.86]


def test_churn_boundary(spark):
    ref = dt.date(2024, 6, 19)
    df = spark.createDataFrame([("a", ref - dt.timedelta(days=90)),
                                ("b", ref - dt.timedelta(days=91)), ("c", None)],
                               "id string, last date")
    got = {r[0]: r[1] for r in df.select(
        "id", reports.churn_flag("last", F.lit(ref))).collect()}
    assert got == {"a": False, "b": True, "c": False}


def test_search_is_literal_and_case_blind(spark):
    top = spark.createDataFrame([("1", "Ana 100%", "North"), ("2", "Bo_b", None),
                                 ("3", None, "SOUTH")], "customer_id string, name string, region string")
    ids = lambda term: sorted(r[0] for r in explore.customer_search(top, term).collect())
    assert ids("%") == ["1"]
    assert ids("_") == ["2"]
    assert ids("south") == ["3"]
    assert ids("") == ["1", "2", "3"]


def test_sort_uses_language_order(spark):
    names = ["b", "A", "a", "B", "é", "z", None]
    top = spark.createDataFrame([(str(i), n, None, float(i)) for i, n in enumerate(names)],
                                "customer_id string, name string, region string, total_spend double")
    out = explore.sort_top_customers(top, "name", descending=False).orderBy("position").collect()
    assert [r["name"] for r in out] == ["a", "A", "b", "B", "é", "z", None]
    out = explore.sort_top_customers(top, "name", descending=True).orderBy("position").collect()
    assert [r["name"] for r in out] == ["z", "é", "B", "b", "A", "a", None]


def test_month_range_bounds(spark):
    monthly = spark.createDataFrame([("2023-05", 1.0), ("2023-06", 2.0), ("2024-03", 3.0),
                                     ("2024-04", 4.0), (None, 5.0)],
                                    "order_year_month string, total_revenue double")
    months = lambda lo, hi: sorted((r[0] or "") for r in
                                   explore.month_range_filter(monthly, lo, hi).collect())
    assert months("2023-06", "2024-03") == ["2023-06", "2024-03"]
    assert months(None, None) == ["", "2023-05", "2023-06", "2024-03", "2024-04"]
    assert months("2024-01", None) == ["2024-03", "2024-04"]
