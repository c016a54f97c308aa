"""How revenue and customers develop, and checks of what the reports count.

Orders are reduced to one row per customer, order or month before rows are compared
with each other, so no window sees a whole hot product or month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.operators.enrich import completed
from ordersmith.operators.history import current_orders, order_delivery_order
from ordersmith.operators.reports import (CHURN_DAYS, completed_sales, monthly_revenue_exact,
                                          product_sales, reference_date)


def _purchases(orders: DataFrame) -> DataFrame:
    return completed(orders).where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())


def _total(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def churn_trend(orders: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Per month, how many buyers were churned at its end, newly lost or returned.

    A customer is churned from ``churn_days`` + 1 days after a purchase until the
    next one.  Each such span that holds a month's end adds one event to the month
    it starts in and one to the month it ends in; running sums give the rest.
    """
    days = _purchases(orders).select("customer_id", "order_date").distinct()
    own = Window.partitionBy("customer_id").orderBy("order_date")
    lost, back = F.trunc("lost_on", "month"), F.trunc("next", "month")
    churned = (F.col("lost_on") <= F.col("ref")) & (F.col("next").isNull() | (lost < back))
    events = (days.select(
        "order_date", F.lead("order_date").over(own).alias("next"),
        (F.row_number().over(own) == 1).alias("first"),
        F.date_add("order_date", churn_days + 1).alias("lost_on"),
        reference_date(orders).alias("ref"))
        .select(F.explode(F.array(
            F.struct(F.when(F.col("first"), F.trunc("order_date", "month")).alias("start"),
                     F.lit("new").alias("kind")),
            F.struct(F.when(churned, lost).alias("start"), F.lit("lost").alias("kind")),
            F.struct(F.when(churned, back).alias("start"), F.lit("back").alias("kind")))).alias("e"))
        .where("e.start is not null").groupBy("e.start")
        .agg(*[F.count_if(F.col("e.kind") == kind).alias(kind) for kind in ("new", "lost", "back")]))
    months = (days.agg(F.min("order_date").alias("first")).where("first is not null")
              .select(reference_date(orders).alias("ref"), "first")
              .select("ref", F.explode(F.expr("sequence(trunc(first, 'month'), trunc(ref, 'month'), "
                                              "interval 1 month)")).alias("start")))
    # One row a month: few enough for a window without a key.
    so_far = Window.orderBy("start")
    counts = months.join(events, "start", "left").na.fill(0).select(
        "start", "ref", F.sum("new").over(so_far).alias("buyers"),
        F.sum(F.col("lost") - F.col("back")).over(so_far).alias("churned_count"),
        F.col("lost").alias("newly_churned"), F.col("back").alias("returned"))
    return counts.select(
        F.date_format("start", "yyyy-MM").alias("month"),
        F.least(F.last_day("start"), "ref").alias("as_of"), "buyers", "churned_count",
        "newly_churned", "returned", (F.col("churned_count") / F.col("buyers")).alias("churned_share"))


def customer_retention(orders: DataFrame, medians: DataFrame) -> DataFrame:
    """Per month of first purchase and later month, active customers and revenue."""
    monthly = (completed_sales(_purchases(orders), ("customer_id", "order_year_month"), medians)
               .groupBy("customer_id", "order_year_month").agg(F.sum("revenue").alias("revenue")))
    cohort = F.min("order_year_month").over(Window.partitionBy("customer_id"))
    active = (monthly.withColumn("cohort_month", cohort)
              .groupBy("cohort_month", "order_year_month")
              .agg(F.count("*").alias("active_customers"),
                   _total(F.col("revenue")).cast("double").alias("revenue")))
    same = F.col("cohort_month") == F.col("order_year_month")
    size = F.max(F.when(same, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))

    def months(text: str) -> Column:
        return F.substring(text, 1, 4).cast("int") * 12 + F.substring(text, 6, 2).cast("int")

    return active.withColumn("cohort_size", size).select(
        "cohort_month", "order_year_month",
        (months("order_year_month") - months("cohort_month")).alias("months_since"),
        "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "revenue")


def revenue_reconciliation(orders: DataFrame, products: DataFrame,
                           medians: DataFrame) -> DataFrame:
    """Per month, reported revenue and what repeats in the catalog and in deliveries add to it."""
    month = ("order_year_month",)
    current = current_orders(orders).unionByName(orders.where(F.col("order_id").isNull()))
    parts = {"reported": product_sales(orders, products, month, medians),
             "once": completed_sales(orders, month, medians),
             "net": completed_sales(current, month, medians)}
    rows = None
    for name, sales in parts.items():
        part = monthly_revenue_exact(sales).withColumn("part", F.lit(name))
        rows = part if rows is None else rows.unionByName(part)
    totals = rows.groupBy(*month).agg(*[
        _total(F.when(F.col("part") == name, F.col("revenue"))).alias(name) for name in parts])
    return totals.select(
        *month, F.col("reported").cast("double").alias("reported_revenue"),
        (F.col("reported") - F.col("once")).cast("double").alias("catalog_excess"),
        (F.col("once") - F.col("net")).cast("double").alias("repeat_excess"),
        F.col("net").cast("double").alias("net_revenue"))


def revenue_restatement(orders: DataFrame) -> DataFrame:
    """Per order month, revenue as known when the month closed (UTC) and as known now.

    A row is its order's state from its arrival until the next row of that order.
    """
    own = Window.partitionBy("order_id")
    latest_first = own.orderBy(*order_delivery_order())
    with_id = orders.where(F.col("order_id").isNotNull()).select(
        "*", F.lag("received_at").over(latest_first).alias("replaced_at"),
        F.min("received_at").over(own).alias("first_at"))
    alone = orders.where(F.col("order_id").isNull()).select(
        "*", F.lit(None).cast("timestamp").alias("replaced_at"), F.col("received_at").alias("first_at"))
    next_month = F.add_months(F.trunc("order_date", "month"), 1)
    close = F.unix_date(next_month).cast("long") * 86_400_000_000

    def before_close(instant: str) -> Column:
        return F.unix_micros(instant) < close

    now = F.col("replaced_at").isNull()
    sold = F.when(F.col("status") == "completed", F.col("amount"))
    totals = (with_id.unionByName(alone).where(F.col("order_year_month").isNotNull())
              .groupBy("order_year_month").agg(
        _total(F.when(before_close("received_at") & (now | ~before_close("replaced_at")), sold))
        .alias("closed"),
        _total(F.when(now, sold)).alias("current"),
        _total(F.when(now & ~before_close("first_at"), sold)).alias("late")))
    changed = F.col("current") - F.col("closed") - F.col("late")
    return totals.select("order_year_month", *[
        F.col(c).cast("double").alias(f"{c}_revenue") for c in ("closed", "current", "late")],
        changed.cast("double").alias("changed_revenue"))
