"""The cleaning job and the analysis job.

Cleaning: guard and read the raw customer and order tables (Parquet tables or
folders of CSV files) with declared schemas, clean both, store ``customers_clean`` and ``orders_clean`` as new
committed versions and return the cleaning report.  Products are not
cleaned.  Each stored table is one committed step; a run restarted with the
same ``run_id`` skips steps it already committed, so a stop part way never
loses or doubles output.

Analysis: read the stored cleaned tables with their types and the raw
catalog, store the four reports and return the
churn reference date with the unmatched-order audit counts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.operators import reports
from ordersmith.operators.cleaning import clean_customers, clean_orders
from ordersmith.operators.quality import cleaning_report, unmatched_count
from ordersmith.plans.storage import committed, publish, read_current
from ordersmith.schemas import RAW_CUSTOMER_SCHEMA, RAW_ORDER_SCHEMA, RAW_PRODUCT_SCHEMA
from ordersmith.sources.csv_folders import read_csv_folder
from ordersmith.sources.files import CSV_OPTIONS, escape_backslashes
from ordersmith.sources.guard import guarded_read
from ordersmith.sources.landing import (table_path, typed_customers, typed_orders)

CLEANING_STEPS = ("customers_clean", "orders_clean")
REPORT_NAMES = ("monthly_revenue", "top_customers", "category_performance",
                "regional_analysis")


def read_raw_inputs(spark: SparkSession, raw_dir: str) -> tuple[DataFrame, DataFrame]:
    """Guarded, typed customer and order scans of ``raw_dir``."""
    customers = guarded_read(spark, table_path(raw_dir, "customer_rows"), RAW_CUSTOMER_SCHEMA)
    orders = guarded_read(spark, table_path(raw_dir, "order_rows"), RAW_ORDER_SCHEMA)
    return typed_customers(customers), typed_orders(orders)


def _done_in_run(spark: SparkSession, table_dir: str, run_id: str) -> bool:
    return committed(spark, table_dir).where(F.col("run_id") == run_id).limit(1).count() > 0


def run_cleaning_job(spark: SparkSession, raw_dir: str, out_dir: str,
                     run_id: str | None = None,
                     steps: tuple[str, ...] = CLEANING_STEPS) -> DataFrame | None:
    """Clean the raw tables below ``raw_dir``; see :func:`clean_and_store`."""
    return clean_and_store(*read_raw_inputs(spark, raw_dir), out_dir, run_id, steps)


def run_csv_cleaning_job(spark: SparkSession, customers_dir: str, orders_dir: str, out_dir: str,
                         run_id: str | None = None) -> DataFrame | None:
    """Clean folders of raw CSV files, whatever the order of their columns.

    Columns beyond the declared ones are stored with the cleaned rows.  See
    :func:`clean_and_store`.
    """
    customers = read_csv_folder(spark, customers_dir, RAW_CUSTOMER_SCHEMA)
    orders = read_csv_folder(spark, orders_dir, RAW_ORDER_SCHEMA)
    return clean_and_store(typed_customers(customers), typed_orders(orders), out_dir, run_id)


def clean_and_store(typed_cust: DataFrame, typed_ord: DataFrame, out_dir: str,
                    run_id: str | None = None,
                    steps: tuple[str, ...] = CLEANING_STEPS) -> DataFrame | None:
    """Clean customers and orders, store both, return the cleaning report.

    ``run_id`` names the run for restarts: steps already committed under the
    same id are not redone.  ``steps`` limits which tables this invocation
    stores (a run stopped part way); it returns None until both are stored.
    """
    spark, run_id = typed_ord.sparkSession, run_id or uuid.uuid4().hex
    builders = {"customers_clean": lambda: clean_customers(typed_cust),
                "orders_clean": lambda: clean_orders(typed_ord)}
    for step in CLEANING_STEPS:
        if step not in steps:
            continue
        table_dir = f"{out_dir}/{step}"
        if not _done_in_run(spark, table_dir, run_id):
            publish(builders[step](), table_dir, "parquet", run_id=run_id)
    if not all(_done_in_run(spark, f"{out_dir}/{s}", run_id) for s in CLEANING_STEPS):
        return None
    stored_cust, stored_ord = read_cleaned(spark, out_dir)
    return cleaning_report(typed_cust, stored_cust, typed_ord, stored_ord)


def read_cleaned(spark: SparkSession, processed_dir: str) -> tuple[DataFrame, DataFrame]:
    """The stored cleaned customers and orders, with all their columns."""
    return (read_current(spark, f"{processed_dir}/customers_clean"),
            read_current(spark, f"{processed_dir}/orders_clean"))


def build_reports(customers: DataFrame, orders: DataFrame,
                  products: DataFrame) -> dict[str, DataFrame]:
    """The four stored reports over cleaned tables and the catalog."""
    by_customer = reports.product_sales(orders, products, ("customer_id",))
    return {
        "monthly_revenue": reports.monthly_revenue(
            reports.product_sales(orders, products, ("order_year_month",))),
        "top_customers": reports.top_customers(by_customer, orders, customers),
        "category_performance": reports.category_performance(
            reports.product_sales(orders, products)),
        "regional_analysis": reports.regional_analysis(by_customer, customers),
    }


def run_analysis_job(spark: SparkSession, processed_dir: str, raw_dir: str,
                     out_dir: str, run_id: str | None = None) -> DataFrame:
    """Store the four reports; return reference date and unmatched counts."""
    run_id = run_id or uuid.uuid4().hex
    customers, orders = read_cleaned(spark, processed_dir)
    products = spark.read.schema(RAW_PRODUCT_SCHEMA).parquet(table_path(raw_dir, "product_rows"))
    for name, report in build_reports(customers, orders, products).items():
        publish(escape_backslashes(report), f"{out_dir}/{name}", "csv", run_id=run_id, options=CSV_OPTIONS,
                single_file=True)
    return orders.agg(
        F.max("order_date").alias("reference_date"),
        unmatched_count(orders, customers, "customer_id", "customer_id")
        .alias("unmatched_customer_orders"),
        unmatched_count(orders, products, "product", "product_name")
        .alias("unmatched_product_orders"))
