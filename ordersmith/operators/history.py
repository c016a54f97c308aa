"""Arrival-time views of the landing rows: late arrivals, re-deliveries and
versioned customer history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.operators.cleaning import latest_per_key

#: Days after the order day beyond which a row counts as late.
LATE_AFTER_DAYS = 2

#: Columns that identify one business record of an order row.
ORDER_BUSINESS_COLUMNS = ("order_id", "customer_id", "product", "amount", "order_date",
                          "status")
CUSTOMER_ATTRIBUTES = ("name", "email", "region", "signup_date")


def late_order_arrivals(parsed_orders: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per order month: rows, rows later than ``late_after_days`` and the largest delay.

    The delay is the UTC calendar date of ``received_at`` minus the order day,
    whatever the session time zone.
    """
    utc_day = F.date_from_unix_date(
        F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int"))
    delay = F.datediff(utc_day, F.col("order_date"))
    return (parsed_orders.where(F.col("order_date").isNotNull())
            .select("order_year_month", delay.alias("delay"))
            .groupBy("order_year_month")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_if(F.col("delay") > late_after_days).alias("late_rows"),
                 F.max("delay").cast("int").alias("max_delay_days")))


def order_redelivery_dedup(raw_orders: DataFrame) -> DataFrame:
    """One row per distinct business record (nulls equal), first arrival kept.

    Grouping treats nulls as equal, and the earliest ``(received_at,
    source_file)`` is taken with a min over a struct, which Spark reduces
    map-side; a record re-sent many times never gathers in one place whole.
    """
    first = F.min(F.struct("received_at", "source_file"))
    return (raw_orders.groupBy(*ORDER_BUSINESS_COLUMNS)
            .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
            .select(*ORDER_BUSINESS_COLUMNS, F.col("_first.source_file").alias("source_file"),
                    F.col("_first.received_at").alias("received_at"), "copies"))


def order_delivery_order() -> list[Column]:
    """Latest delivery first; ties to the greater file, then to the greater values."""
    return [F.desc("received_at"), F.desc("source_file")] + [
        F.desc_nulls_last(c) for c in ("customer_id", "product", "amount", "order_date", "status")]


def current_orders(orders: DataFrame, *within: str) -> DataFrame:
    """The latest delivered row of each order id; rows without one are left out.

    With column names in ``within``, the latest for each of their values.
    """
    return latest_per_key(orders.where(F.col("order_id").isNotNull()), ["order_id", *within],
                          order_delivery_order())


def customer_records(customer_values: DataFrame, *within: str) -> DataFrame:
    """Rows that were their customer's record at some instant.

    The record is the row that cleaning would keep among all that arrived until then.
    Other rows never become one, however many rows are added later.  With column names
    in ``within``, each of their values has records of its own.
    """
    # In a struct, nulls are the lowest values, as the preference asks for.
    rank = F.struct("signup_date", "received_at", "source_file", "name", "email", "region")
    so_far = Window.partitionBy("customer_id", *within).orderBy("received_at")
    return (customer_values.where(F.col("customer_id").isNotNull())
            .withColumn("_rank", rank).withColumn("_best", F.max("_rank").over(so_far))
            .where(F.col("_rank") == F.col("_best")).drop("_rank", "_best").distinct())


def record_versions(records: DataFrame) -> DataFrame:
    """Longest spans in which a customer's record had the same attributes.

    ``records`` has one row per customer and instant at which the record changed.
    """
    order = Window.partitionBy("customer_id").orderBy("received_at")
    attributes = F.struct(*CUSTOMER_ATTRIBUTES)
    starts = (records.withColumn("_same", attributes.eqNullSafe(F.lag(attributes).over(order)))
              .where(~F.col("_same")).withColumn("valid_to", F.lead("received_at").over(order)))
    return starts.select("customer_id", *CUSTOMER_ATTRIBUTES, "is_valid_email",
                         F.col("received_at").alias("valid_from"), "valid_to",
                         F.col("valid_to").isNull().alias("is_current"))


def customer_history(customer_values: DataFrame) -> DataFrame:
    """Versions of each customer's cleaned attributes with validity intervals.

    ``customer_values`` are customer rows after the per-row cleaning rules
    (no deduplication).  Rows of a customer are ordered by arrival; a new
    version starts where the attributes differ from the previous row (null
    equals null); rows that arrived at the same instant in the same file are
    taken in attribute order so the result is repeatable.  A customer's rows
    are few, so the per-customer window is small.
    """
    rows = customer_values.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "received_at", "source_file",
        F.struct(*CUSTOMER_ATTRIBUTES).alias("attrs"))
    ties = [F.asc_nulls_first(f"attrs.{c}") for c in CUSTOMER_ATTRIBUTES]
    order = Window.partitionBy("customer_id").orderBy("received_at", "source_file", *ties)
    previous = F.lag("attrs").over(order)
    starts = F.when(F.row_number().over(order) == 1, 1).when(
        ~F.col("attrs").eqNullSafe(previous), 1).otherwise(0)
    numbered = (rows.withColumn("_start", starts)
                    .withColumn("_version", F.sum("_start").over(order)))
    versions = (numbered.groupBy("customer_id", "_version")
                .agg(F.min("received_at").alias("valid_from"), F.first("attrs").alias("attrs")))
    by_start = Window.partitionBy("customer_id").orderBy("valid_from", "_version")
    valid_to = F.lead("valid_from").over(by_start)
    return versions.select(
        "customer_id", *[F.col(f"attrs.{c}").alias(c) for c in CUSTOMER_ATTRIBUTES],
        "valid_from", valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"))
