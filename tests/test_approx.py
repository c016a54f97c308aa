"""Approximate queries stay within their promised error, checked against
exact counts and ranks computed from the same tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ordersmith.plans import queries as q
from tests.conftest import table_dir


def test_region_estimates_within_five_percent(spark):
    folder = table_dir("odd")
    approx = {r[0]: r[1] for r in q.approx_region_customers(spark, folder).collect()}
    exact = {r["region"]: r["customer_count"] for r in q.regional_analysis(spark, folder).collect()}
    assert set(approx) == set(exact)
    for region, n in exact.items():
        assert abs(approx[region] - n) <= 0.05 * n, region


def test_product_median_rank_rule(spark):
    folder = table_dir("sf0.001")
    parsed = q.Landing(spark, folder).parsed_orders
    est = q.approx_product_medians(spark, folder)
    values = parsed.where(F.col("product").isNotNull() & F.col("amount").isNotNull()).select(
        "product", F.col("amount").cast("double").alias("a"))
    checked = (values.join(est, "product")
               .groupBy("product", "known_count", "approx_median")
               .agg(F.count_if(F.col("a") < F.col("approx_median")).alias("below"),
                    F.count_if(F.col("a") > F.col("approx_median")).alias("above"))
               .collect())
    assert checked
    for r in checked:
        slack = r["known_count"] / 2 + math.ceil(0.01 * r["known_count"])
        assert r["below"] <= slack and r["above"] <= slack, r["product"]


def test_amount_quantile_rank_rule(spark):
    folder = table_dir("sf0.001")
    facts = q.Landing(spark, folder).product_facts
    est = q.approx_amount_quantiles(spark, folder)
    rows = (facts.where((F.col("status") == "completed") & F.col("category").isNotNull()
                        & F.col("amount").isNotNull())
            .select("category", F.col("amount").cast("double").alias("a")))
    for qname, qv in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        checked = (rows.join(est, "category")
                   .groupBy("category", "amount_count", qname)
                   .agg(F.count_if(F.col("a") < F.col(qname)).alias("below"),
                        F.count_if(F.col("a") > F.col(qname)).alias("above"))
                   .collect())
        for r in checked:
            n = r["amount_count"]
            assert r["below"] <= qv * n + 0.01 * n
            assert r["above"] <= (1 - qv) * n + 0.01 * n
