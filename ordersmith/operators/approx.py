"""Approximate aggregates for very large inputs.

Both sketches used here are mergeable and of fixed size per group (a
HyperLogLog++ register set and a quantile summary), so Spark combines them
map-side and a hot group costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.operators.enrich import completed

#: Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
#: Quantile summary accuracy; rank error is at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000


def approx_region_customers(clean_customers: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers per region of the cleaned customers."""
    return (clean_customers.groupBy("region")
            .agg(F.approx_count_distinct("customer_id", rsd).alias("approx_customers")))


def approx_monthly_active_customers(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buying customers per order month."""
    return (completed(orders)
            .where(F.col("customer_id").isNotNull() & F.col("order_year_month").isNotNull())
            .groupBy("order_year_month")
            .agg(F.approx_count_distinct("customer_id", rsd).alias("approx_buyers")))


def approx_product_medians(parsed_orders: DataFrame,
                           accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per product: exact count of known amounts and an approximate median."""
    return (parsed_orders.where(F.col("product").isNotNull())
            .groupBy("product")
            .agg(F.count("amount").alias("known_count"),
                 F.percentile_approx(F.col("amount").cast("double"), 0.5, accuracy)
                 .alias("approx_median")))


def approx_amount_quantiles(facts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per category: amount count and approximate 50th, 90th and 99th percentiles."""
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (completed(facts)
            .where(F.col("category").isNotNull() & F.col("amount").isNotNull())
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("amount_count"), q.alias("_q"))
            .select("category", "amount_count", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))
