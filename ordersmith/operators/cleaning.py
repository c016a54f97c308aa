"""Cleaning rules for delivered customer and order rows.

``clean_customers``: one row per customer id, the latest signup version,
normalised name/email/region and an email validity flag.

``clean_orders``: rows with neither id dropped, mixed-format dates parsed,
missing amounts filled with the exact median of their product, statuses
mapped to the vocabulary and the order month derived.

Columns that these rules don't know pass through unchanged, behind the others.

Both take the typed scans from :mod:`ordersmith.sources.landing`.  ``clean_orders``
stores the medians before it returns; the rest is lazy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.functions.dates import parse_iso_date, parse_order_date, year_month
from ordersmith.functions.emails import is_valid_email, normalize_email
from ordersmith.functions.status import normalize_status
from ordersmith.functions.text import blank_to_null, strip_space
from ordersmith.operators.medians import fill_with_group_median

#: Region given to a customer that has none.
REGION_FOR_NULL = "Unknown"

CLEAN_ORDER_COLUMNS = ("order_id", "customer_id", "product", "amount", "order_date",
                       "status", "source_file", "received_at", "order_year_month")
CLEAN_CUSTOMER_COLUMNS = ("customer_id", "name", "email", "region", "signup_date",
                          "source_file", "received_at", "is_valid_email")


def unknown_columns(rows: DataFrame, known: Sequence[str]) -> list[str]:
    """Delivered columns that cleaning passes through."""
    return [c for c in rows.columns if c not in known]


# ---------------------------------------------------------------- customers

def normalize_customer_values(typed: DataFrame,
                              region_for_null: str = REGION_FOR_NULL) -> DataFrame:
    """Apply the per-row customer value rules, without deduplication."""
    return typed.select(
        "customer_id",
        strip_space("name").alias("name"),
        normalize_email("email").alias("email"),
        F.coalesce(blank_to_null(strip_space("region")), F.lit(region_for_null)).alias("region"),
        parse_iso_date("signup_date").alias("signup_date"),
        "source_file", "received_at", *unknown_columns(typed, CLEAN_CUSTOMER_COLUMNS))


def customer_version_order() -> list[Column]:
    """Preference among versions of one customer, best first.

    Latest signup date with null dates last, then later arrival, then the
    greater file name; the remaining columns only make the choice total.
    """
    return [F.desc_nulls_last("signup_date"), F.desc("received_at"), F.desc("source_file"),
            F.asc_nulls_first("name"), F.asc_nulls_first("email"), F.asc_nulls_first("region")]


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order``; null keys form one group.

    Planned as a window with a row-number limit, which Spark splits into a
    partial per-partition limit before the shuffle and a final one after, so
    even a very large group (all null ids) is cut down map-side.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_pick", F.row_number().over(w))
              .where(F.col("_pick") == 1).drop("_pick"))


def clean_customers(typed_customers: DataFrame,
                    region_for_null: str = REGION_FOR_NULL) -> DataFrame:
    """One cleaned row per customer id (the latest signup version)."""
    rows = normalize_customer_values(typed_customers, region_for_null)
    kept = latest_per_key(rows, "customer_id", customer_version_order())
    return kept.withColumn("is_valid_email", is_valid_email("email")) \
               .select(*CLEAN_CUSTOMER_COLUMNS, *unknown_columns(rows, CLEAN_CUSTOMER_COLUMNS))


# ------------------------------------------------------------------- orders

def drop_unrecoverable(orders: DataFrame) -> DataFrame:
    """Drop rows whose order_id and customer_id are both null."""
    return orders.where(F.col("order_id").isNotNull() | F.col("customer_id").isNotNull())


def parse_orders(typed_orders: DataFrame) -> DataFrame:
    """Every order rule except the median fill.

    Drops unrecoverable rows, parses the date, normalises the status and
    derives the month.  Amount stays as typed.
    """
    order_date = parse_order_date("order_date")
    return (drop_unrecoverable(typed_orders)
            .withColumn("order_date", order_date)
            .withColumn("status", normalize_status("status"))
            .withColumn("order_year_month", year_month("order_date"))
            .select(*CLEAN_ORDER_COLUMNS, *unknown_columns(typed_orders, CLEAN_ORDER_COLUMNS)))


def clean_orders(typed_orders: DataFrame) -> DataFrame:
    """Cleaned order rows; repeats are kept."""
    return fill_with_group_median(parse_orders(typed_orders))
