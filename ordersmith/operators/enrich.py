"""The order fact table: cleaned orders with their customer and product.

Both matches are left joins, so every cleaned order survives.  Customer ids
match by SQL equality (a null id never matches).  Products match by exact
product name; a name listed on several catalog rows gives one output row per
catalog row.

Join planning is left to Spark: with adaptive execution on, a side that turns
out small at run time is broadcast, and a large side is sort-merge joined
with skewed partitions (the hot product, the hot customer) split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_FACT_COLUMNS = ("order_id", "customer_id", "product", "amount", "order_date",
                      "status", "order_year_month")
CUSTOMER_FACT_COLUMNS = ("name", "email", "region", "signup_date", "is_valid_email")
PRODUCT_FACT_COLUMNS = ("product_id", "product_name", "category", "unit_price")

FULL_DATA_COLUMNS = ORDER_FACT_COLUMNS + CUSTOMER_FACT_COLUMNS + PRODUCT_FACT_COLUMNS


def attach_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Left match on customer_id; unmatched orders get null customer columns."""
    right = customers.select("customer_id", *CUSTOMER_FACT_COLUMNS)
    return orders.join(right, "customer_id", "left")


def attach_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Left match of ``product`` to catalog ``product_name`` by exact text."""
    right = products.select(*PRODUCT_FACT_COLUMNS)
    return orders.join(right, orders["product"] == right["product_name"], "left")


def order_products(clean_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders with product columns only, for reports that need no customer.

    Equal, row for row, to :func:`full_data` without the customer columns:
    the customer match is on a unique key and never adds or removes rows.
    """
    return attach_products(clean_orders.select(*ORDER_FACT_COLUMNS), products)


def full_data(clean_orders: DataFrame, clean_customers: DataFrame,
              products: DataFrame) -> DataFrame:
    """Every cleaned order with its cleaned customer and catalog product."""
    facts = attach_customers(clean_orders.select(*ORDER_FACT_COLUMNS), clean_customers)
    return attach_products(facts, products).select(*FULL_DATA_COLUMNS)


def completed(facts: DataFrame, status: str = "completed") -> DataFrame:
    """Rows whose status is exactly the revenue status."""
    return facts.where(F.col("status") == status)
