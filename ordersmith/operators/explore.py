"""Dashboard views over the stored reports: month range, search, sorting and
headline figures.  Each is a plain DataFrame operator, so the same filters a
dashboard applies can run over reports of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Columns a dashboard user may sort the top-customer table by.
SORTABLE_COLUMNS = ("name", "region", "total_spend")
TEXT_COLLATION = "UNICODE"


def month_range_filter(monthly: DataFrame, from_month: str | None = "2023-06",
                       to_month: str | None = "2024-03") -> DataFrame:
    """Months within an inclusive ``yyyy-MM`` range; a None bound is open.

    The null month fails any bound, so it is kept only when both are None.
    """
    out = monthly
    if from_month:
        out = out.where(F.col("order_year_month") >= F.lit(from_month))
    if to_month:
        out = out.where(F.col("order_year_month") <= F.lit(to_month))
    return out


def customer_search(top: DataFrame, term: str = "north") -> DataFrame:
    """Rows whose name or region contains ``term`` as literal text, ignoring case."""
    if not term:
        return top
    needle = F.lower(F.lit(term))

    def has(c: str):
        return F.contains(F.lower(F.coalesce(F.col(c), F.lit(""))), needle)

    return top.where(has("name") | has("region"))


def sort_top_customers(top: DataFrame, sort_column: str = "total_spend",
                       descending: bool = True) -> DataFrame:
    """Order a (small, top-k) table and number its rows from 1.

    Text sorts by the Unicode Collation Algorithm (root locale), numbers
    numerically; nulls go last in both directions; ties by customer id.  The
    numbering window has no partition, which is fine because the input is
    already cut to the top k.
    """
    if sort_column not in SORTABLE_COLUMNS:
        raise ValueError(f"cannot sort by {sort_column!r}; choose one of {SORTABLE_COLUMNS}")
    key = F.col(sort_column)
    if sort_column != "total_spend":
        key = F.collate(key, TEXT_COLLATION)
    order = key.desc_nulls_last() if descending else key.asc_nulls_last()
    w = Window.orderBy(order, F.asc("customer_id"))
    return top.withColumn("position", F.row_number().over(w).cast("int"))


def dashboard_kpis(monthly_exact: DataFrame, top: DataFrame) -> DataFrame:
    """One row of headline figures.

    ``monthly_exact`` is the monthly revenue with exact decimal ``revenue``;
    ``top`` is the top-customer report.  Total revenue is summed exactly and
    converted once.
    """
    leader = F.min_by(F.struct("name", "total_spend"),
                      F.struct((-F.col("total_spend")).alias("s"), F.col("customer_id")))
    figures = top.agg(F.struct(leader.alias("first"),
                               F.count_if("churned").alias("churned"))).scalar()
    return monthly_exact.agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("total_revenue"),
        F.count(F.lit(1)).alias("revenue_months"),
        figures.getField("first").getField("name").alias("top_spender_name"),
        figures.getField("first").getField("total_spend").alias("top_spend"),
        figures.getField("churned").alias("churned_count"))
