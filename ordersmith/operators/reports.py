"""Business reports on completed orders.

Orders are added up per report key and product before anything is joined to them
(:func:`product_sales`), so a product or customer with a third of all orders costs
one partial sum per task.  Missing amounts count as the median of their product:
their number times the median, which is exact in decimals.

Amounts are summed as exact decimals and converted to double at the end, and an
all-null sum is 0.  Rounded figures are rounded half to even on the exact value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ordersmith.functions.money import round_half_even, sum_as_double
from ordersmith.operators.enrich import completed
from ordersmith.session import checkpointed

#: Number of customers in the top-spender report, and the churn window.
TOP_K = 10
CHURN_DAYS = 90
#: Totals of amounts; wide enough for any sum, with room for exact quotients.
TOTAL_TYPE = DecimalType(28, 3)


def reference_date(orders: DataFrame) -> Column:
    """The latest order date over all statuses, as a scalar subquery column."""
    return orders.agg(F.max("order_date")).scalar()


def churn_flag(last_order_date: str, ref: Column, days: int = CHURN_DAYS) -> Column:
    """Last order strictly more than ``days`` before ``ref``; false when unknown."""
    return F.coalesce(F.col(last_order_date) < F.date_sub(ref, days), F.lit(False))


def completed_sales(orders: DataFrame, keys: tuple[str, ...] = (),
                    medians: DataFrame | None = None) -> DataFrame:
    """Completed orders per ``keys`` and ``product``.

    Adds ``revenue`` (null without amounts), ``amounts`` and ``orders`` (numbers of
    amounts and order ids) and ``last_order_date``.  ``medians`` (``product``,
    ``median``) fill missing amounts; leave them out for cleaned orders.
    """
    sales = completed(orders).groupBy(*keys, "product").agg(
        F.sum("amount").alias("revenue"), F.count("amount").alias("amounts"),
        F.count_if(F.col("amount").isNull()).alias("missing"),
        F.count("order_id").alias("orders"), F.max("order_date").alias("last_order_date"))
    if medians is not None:
        fill = (F.col("missing") > 0) & F.col("median").isNotNull()
        filled = F.coalesce("revenue", F.lit(0)) + F.col("missing") * F.col("median")
        sales = (sales.join(medians.select("product", "median"), "product", "left")
                 .withColumn("revenue", F.when(fill, filled.cast(TOTAL_TYPE))
                             .otherwise(F.col("revenue")))
                 .withColumn("amounts", F.col("amounts") + F.when(fill, F.col("missing")).otherwise(0)))
    return sales.drop("missing", "median")


def product_sales(orders: DataFrame, products: DataFrame, keys: tuple[str, ...] = (),
                  medians: DataFrame | None = None) -> DataFrame:
    """:func:`completed_sales` per ``keys`` and catalog row of the product.

    A product name with several catalog rows counts once for each; one with none
    keeps a row.
    """
    listed = products.select("product_id", "product_name", "category")
    sales = completed_sales(orders, keys, medians)
    return sales.join(listed, F.col("product") == F.col("product_name"), "left").select(
        *keys, *listed.columns, "revenue", "amounts", "orders", "last_order_date")


def sales_by_each(orders: DataFrame, products: DataFrame, keys: tuple[str, ...],
                  medians: DataFrame | None = None) -> dict[str, DataFrame]:
    """:func:`product_sales` by each of several text columns, from one pass over the orders.

    The sums are stored, so reports that share them read no order again.
    """
    by = F.explode(F.array(*[F.struct(F.lit(k).alias("by"), F.col(k).alias("value")) for k in keys]))
    each = completed(orders).select("*", by.alias("_by")).select("*", "_by.by", "_by.value")
    stored = checkpointed(product_sales(each, products, ("by", "value"), medians))
    return {k: stored.where(F.col("by") == k).drop("by").withColumnRenamed("value", k) for k in keys}


def _revenue() -> Column:
    return F.coalesce(F.sum("revenue"), F.lit(0)).cast(TOTAL_TYPE)


def monthly_revenue_exact(sales: DataFrame) -> DataFrame:
    """Completed revenue per order month as an exact decimal (``revenue``)."""
    return sales.groupBy("order_year_month").agg(_revenue().alias("revenue"))


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Completed revenue per order month; orders without a date form a null month."""
    return (monthly_revenue_exact(sales)
            .select("order_year_month", F.col("revenue").cast("double").alias("total_revenue"))
            .orderBy(F.asc_nulls_last("order_year_month")))


def customer_spend(sales: DataFrame, *more_keys: str) -> DataFrame:
    """Exact spend, order count and last completed order per customer id."""
    return (sales.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id", *more_keys)
            .agg(_revenue().alias("spend"), F.sum("orders").alias("order_count"),
                 F.max("last_order_date").alias("last_order_date")))


def _named(spend: DataFrame, customers: DataFrame, how: str = "left") -> DataFrame:
    """Attach name and region; ``customers`` has one row per customer id."""
    return spend.join(customers.select("customer_id", "name", "region"), "customer_id", how)


def top_customers(sales: DataFrame, orders: DataFrame, customers: DataFrame, k: int = TOP_K,
                  churn_days: int = CHURN_DAYS) -> DataFrame:
    """The ``k`` highest completed spenders with a churn flag.

    ``orders`` supplies the reference date (latest order of any status).
    Ties in spend are ordered by customer id.
    """
    top = customer_spend(sales).orderBy(F.desc("spend"), F.asc("customer_id")).limit(k)
    ref = reference_date(orders)
    return (_named(top, customers).select(
                "customer_id", "name", "region", F.col("spend").cast("double").alias("total_spend"),
                "last_order_date",
                churn_flag("last_order_date", ref, churn_days).alias("churned"))
            .orderBy(F.desc("total_spend"), F.asc("customer_id")))


def category_performance(sales: DataFrame) -> DataFrame:
    """Per category: revenue, average order value and order count, in cents."""
    return (sales.where(F.col("category").isNotNull())
            .groupBy("category")
            .agg(_revenue().alias("_sum"), F.sum("amounts").alias("_n"),
                 F.sum("orders").alias("order_count"))
            .select("category",
                    round_half_even(F.col("_sum")).alias("total_revenue"),
                    round_half_even(F.try_divide(F.col("_sum"), F.col("_n"))).alias("avg_order_value"),
                    "order_count")
            .orderBy(F.desc("total_revenue"), F.asc("category")))


def regional_analysis(sales: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """Per customer region: customers, completed orders, revenue, revenue per customer.

    Every customer counts, so a region without a completed order is kept with zeros.
    """
    revenue = F.col("revenue")
    return (clean_customers.select("customer_id", "region")
            .join(customer_spend(sales), "customer_id", "left")
            .groupBy("region")
            .agg(F.count("customer_id").alias("customer_count"),
                 F.coalesce(F.sum("order_count"), F.lit(0)).alias("order_count"),
                 F.coalesce(F.sum("spend"), F.lit(0)).cast(TOTAL_TYPE).alias("revenue"))
            .select("region", "customer_count", "order_count",
                    revenue.cast("double").alias("total_revenue"),
                    round_half_even(F.try_divide(revenue, F.col("customer_count")))
                    .alias("avg_revenue_per_customer"))
            .orderBy("region"))


def spend_report(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer spend without the top-k cut, with spend as a double."""
    return _named(customer_spend(sales), customers).select(
        "customer_id", "name", "region", F.col("spend").cast("double").alias("total_spend"),
        "order_count", "last_order_date")


def churn_all_customers(orders: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Churn flag for every customer with a completed order."""
    ref = reference_date(orders)
    return (completed(orders).where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.max("order_date").alias("last_order_date"))
            .select("customer_id", "last_order_date", ref.alias("reference_date"))
            .select("customer_id", "last_order_date", "reference_date",
                    F.datediff("reference_date", "last_order_date").alias("days_since_last"),
                    churn_flag("last_order_date", F.col("reference_date"), churn_days)
                    .alias("churned")))


def churned_customers_by_region(orders: DataFrame, customers: DataFrame,
                                churn_days: int = CHURN_DAYS) -> DataFrame:
    """Buyers and churned buyers per region, with the churned share."""
    flagged = _named(churn_all_customers(orders, churn_days), customers, "inner")
    return (flagged.where(F.col("region").isNotNull()).groupBy("region")
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.count_if("churned").alias("churned_count"))
            .withColumn("churned_share", F.col("churned_count") / F.col("buyers")))


def top_customers_by_region(sales: DataFrame, orders: DataFrame, customers: DataFrame,
                            k: int = TOP_K, churn_days: int = CHURN_DAYS) -> DataFrame:
    """The ``k`` highest spenders within each region, ranked 1..k.

    A per-region row-number limit; Spark keeps only the top ``k`` of each
    region in every partition before the shuffle, so a large region never
    travels whole.
    """
    spend = _named(customer_spend(sales), customers, "inner").where(F.col("region").isNotNull())
    w = Window.partitionBy("region").orderBy(F.desc("spend"), F.asc("customer_id"))
    ranked = spend.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    ref = reference_date(orders)
    return ranked.select("region", F.col("rank").cast("int").alias("rank"), "customer_id",
                         "name", F.col("spend").cast("double").alias("total_spend"),
                         churn_flag("last_order_date", ref, churn_days).alias("churned"))


def monthly_revenue_by_category(sales: DataFrame) -> DataFrame:
    """Completed revenue and order count per month and category."""
    return (sales.where(F.col("category").isNotNull())
            .groupBy("order_year_month", "category")
            .agg(_revenue().cast("double").alias("total_revenue"),
                 F.sum("orders").alias("order_count")))


def monthly_revenue_by_region(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Completed revenue, orders and distinct buyers per month and region."""
    monthly = _named(customer_spend(sales, "order_year_month"), customers, "inner")
    return (monthly.where(F.col("region").isNotNull())
            .groupBy("order_year_month", "region")
            .agg(sum_as_double("spend").alias("total_revenue"),
                 F.sum("order_count").alias("order_count"),
                 F.count(F.lit(1)).alias("buyers")))


def product_performance(sales: DataFrame) -> DataFrame:
    """Completed revenue and order count per catalog product row."""
    return (sales.where(F.col("product_id").isNotNull())
            .groupBy("product_id", "product_name", "category")
            .agg(_revenue().cast("double").alias("total_revenue"),
                 F.sum("orders").alias("order_count")))


def status_mix_by_month(clean_orders: DataFrame) -> DataFrame:
    """Rows and value of cleaned orders per month and normalised status."""
    return (clean_orders.groupBy("order_year_month", "status")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 sum_as_double("amount").alias("total_amount")))


def customer_order_summary(clean_orders: DataFrame) -> DataFrame:
    """Per customer id: orders by status and first/last order date."""
    s = F.col("status")
    return (clean_orders.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.count_if(s == "completed").alias("completed_orders"),
                 F.count_if(s == "pending").alias("pending_orders"),
                 F.count_if(s == "cancelled").alias("cancelled_orders"),
                 F.count_if(s == "refunded").alias("refunded_orders"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date")))
