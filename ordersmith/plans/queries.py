"""Ready-to-run queries over a folder of landing tables.

Each public function takes a session and the folder that holds
``customer_rows``, ``order_rows``, ``product_rows`` and ``landing_files`` and
returns a lazy DataFrame (jobs that store tables run their writes first and
return what they stored or report).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.operators import approx, churn_risk, explore, history, quality, reports, trends
from ordersmith.operators.cleaning import (clean_customers, clean_orders,
                                           normalize_customer_values, parse_orders)
from ordersmith.operators.enrich import full_data, order_products
from ordersmith.operators.medians import exact_group_median, stored_medians
from ordersmith.plans import jobs, upserts
from ordersmith.plans.storage import read_current
from ordersmith.schemas import (CLEAN_ORDER_SCHEMA, TOP_CUSTOMERS_SCHEMA,
                                CATEGORY_PERFORMANCE_SCHEMA, MONTHLY_REVENUE_SCHEMA,
                                REGIONAL_ANALYSIS_SCHEMA)
from ordersmith.session import fresh_work_dir
from ordersmith.sources import files
from ordersmith.sources.landing import (apply_null_tokens, landing_manifest, read_landing,
                                        typed_customers, typed_orders)


class Landing:
    """Lazily built views of one landing folder, shared by a query's steps."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark, self.base_dir = spark, base_dir

    @cached_property
    def raw_orders(self) -> DataFrame:
        return read_landing(self.spark, self.base_dir, "order_rows")

    @cached_property
    def raw_customers(self) -> DataFrame:
        return read_landing(self.spark, self.base_dir, "customer_rows")

    @cached_property
    def raw_products(self) -> DataFrame:
        return read_landing(self.spark, self.base_dir, "product_rows")

    @cached_property
    def text_orders(self) -> DataFrame:
        """Order rows after null tokens, amount still text."""
        return apply_null_tokens(self.raw_orders)

    @cached_property
    def orders(self) -> DataFrame:
        return typed_orders(self.raw_orders)

    @cached_property
    def customers(self) -> DataFrame:
        return typed_customers(self.raw_customers)

    @cached_property
    def products(self) -> DataFrame:
        return self.raw_products

    @cached_property
    def manifest(self) -> DataFrame:
        return landing_manifest(self.spark, self.base_dir)

    @cached_property
    def parsed_orders(self) -> DataFrame:
        """All order rules except the median fill."""
        return parse_orders(self.orders)

    @cached_property
    def clean_orders(self) -> DataFrame:
        return clean_orders(self.orders)

    @cached_property
    def clean_customers(self) -> DataFrame:
        return clean_customers(self.customers)

    @cached_property
    def facts(self) -> DataFrame:
        return full_data(self.clean_orders, self.clean_customers, self.products)

    @cached_property
    def product_facts(self) -> DataFrame:
        return order_products(self.clean_orders, self.products)

    @cached_property
    def medians(self) -> DataFrame:
        return exact_group_median(self.parsed_orders, "product", "amount")

    def sales(self, *keys: str) -> DataFrame:
        """Completed sales per keys and catalog row, missing amounts filled."""
        return reports.product_sales(self.parsed_orders, self.products, keys, self.medians)

    @cached_property
    def top(self) -> DataFrame:
        return reports.top_customers(self.sales("customer_id"), self.parsed_orders,
                                     self.clean_customers)


# ------------------------------------------------------------ typed scans

def typed_order_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order rows with a declared schema, null tokens as null, decimal amounts."""
    return Landing(spark, base_dir).orders


def typed_customer_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer rows with a declared schema and null tokens as null."""
    return Landing(spark, base_dir).customers


# --------------------------------------------------------------- cleaning

def clean_customers_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """One cleaned row per customer id."""
    return Landing(spark, base_dir).clean_customers


def clean_orders_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned order rows with median-filled amounts."""
    return Landing(spark, base_dir).clean_orders


def cleaning_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and nulls before and after cleaning, for customers and orders."""
    t = Landing(spark, base_dir)
    return quality.cleaning_report(t.customers, t.clean_customers, t.orders, t.parsed_orders)


def cleaning_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the cleaning job into a fresh work folder; return its report."""
    out = fresh_work_dir(spark, "cleaning_job")
    return jobs.run_cleaning_job(spark, base_dir, out)


def restart_cleaning_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stop a cleaning run after its first stored table, restart it, and
    return the stored orders table of the completed run."""
    out = fresh_work_dir(spark, "restart_cleaning_job")
    run_id = "restartable-run"
    jobs.run_cleaning_job(spark, base_dir, out, run_id=run_id, steps=("customers_clean",))
    jobs.run_cleaning_job(spark, base_dir, out, run_id=run_id)
    return read_current(spark, f"{out}/orders_clean", CLEAN_ORDER_SCHEMA)


# ---------------------------------------------------------------- analysis

def full_data_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order fact table."""
    return Landing(spark, base_dir).facts


def monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed revenue per order month."""
    return reports.monthly_revenue(Landing(spark, base_dir).sales("order_year_month"))


def top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten completed spenders with a churn flag."""
    return Landing(spark, base_dir).top


def category_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, average order value and orders per category."""
    return reports.category_performance(Landing(spark, base_dir).sales())


def regional_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers, orders and revenue per customer region."""
    t = Landing(spark, base_dir)
    return reports.regional_analysis(t.sales("customer_id"), t.clean_customers)


def analysis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean, then run the analysis job over the stored cleaned tables."""
    processed = fresh_work_dir(spark, "analysis_job_input")
    jobs.run_cleaning_job(spark, base_dir, processed)
    out = fresh_work_dir(spark, "analysis_job")
    return jobs.run_analysis_job(spark, processed, base_dir, out)


def customer_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed spend for every buying customer."""
    t = Landing(spark, base_dir)
    return reports.spend_report(t.sales("customer_id"), t.clean_customers)


def churn_all_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn flag for every customer with a completed order."""
    return reports.churn_all_customers(Landing(spark, base_dir).parsed_orders)


def churned_customers_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buyers and churned buyers per region."""
    t = Landing(spark, base_dir)
    return reports.churned_customers_by_region(t.parsed_orders, t.clean_customers)


def top_customers_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten spenders within each region."""
    t = Landing(spark, base_dir)
    return reports.top_customers_by_region(t.sales("customer_id"), t.parsed_orders,
                                           t.clean_customers)


def monthly_revenue_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed revenue and orders per month and category."""
    return reports.monthly_revenue_by_category(Landing(spark, base_dir).sales("order_year_month"))


def monthly_revenue_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed revenue, orders and buyers per month and region."""
    t = Landing(spark, base_dir)
    return reports.monthly_revenue_by_region(t.sales("order_year_month", "customer_id"),
                                             t.clean_customers)


def product_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed revenue and orders per catalog product row."""
    return reports.product_performance(Landing(spark, base_dir).sales())


def status_mix_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned orders and value per month and status."""
    return reports.status_mix_by_month(Landing(spark, base_dir).clean_orders)


def customer_order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders by status and first/last dates per customer id."""
    return reports.customer_order_summary(Landing(spark, base_dir).parsed_orders)


# --------------------------------------------------------------- dashboard

def month_range_filter(spark: SparkSession, base_dir: str, from_month: str | None = "2023-06",
                       to_month: str | None = "2024-03") -> DataFrame:
    """Monthly revenue within an inclusive month range."""
    return explore.month_range_filter(monthly_revenue(spark, base_dir), from_month, to_month)


def customer_search(spark: SparkSession, base_dir: str, term: str = "north") -> DataFrame:
    """Top customers whose name or region contains a term."""
    return explore.customer_search(top_customers(spark, base_dir), term)


def sort_top_customers(spark: SparkSession, base_dir: str, sort_column: str = "total_spend",
                       descending: bool = True) -> DataFrame:
    """Top customers ordered by a chosen column, with positions."""
    return explore.sort_top_customers(top_customers(spark, base_dir), sort_column, descending)


def dashboard_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline dashboard figures."""
    t = Landing(spark, base_dir)
    sales = reports.sales_by_each(t.parsed_orders, t.products, ("order_year_month", "customer_id"), t.medians)
    return explore.dashboard_kpis(
        reports.monthly_revenue_exact(sales["order_year_month"]),
        reports.top_customers(sales["customer_id"], t.parsed_orders, t.clean_customers))


# ----------------------------------------------------------------- audits

def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null counts per column of each landing table, after null tokens."""
    t = Landing(spark, base_dir)
    return quality.null_profile({
        "customer_rows": t.customers, "order_rows": t.text_orders,
        "product_rows": apply_null_tokens(t.products)})


def rejected_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unreadable order dates and unknown statuses, counted."""
    t = Landing(spark, base_dir)
    kept = t.text_orders.where(F.col("order_id").isNotNull() | F.col("customer_id").isNotNull())
    return quality.rejected_values(kept)


def file_quality_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order file, rows and defect counts."""
    return quality.file_quality_scorecard(Landing(spark, base_dir).text_orders)


def unmatched_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer ids on cleaned orders with no cleaned customer."""
    t = Landing(spark, base_dir)
    return quality.unmatched_customers(t.parsed_orders, t.clean_customers)


def unmatched_product_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product texts on cleaned orders with no catalog name."""
    t = Landing(spark, base_dir)
    return quality.unmatched_product_names(t.parsed_orders, t.products)


def duplicate_product_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog names listed on more than one row."""
    return quality.duplicate_product_names(Landing(spark, base_dir).products)


def customer_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers delivered more than once."""
    return quality.customer_duplicates(Landing(spark, base_dir).customers)


def email_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct delivered emails, normalised and judged."""
    return quality.email_validation(Landing(spark, base_dir).customers)


def order_date_parsing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct delivered order-date texts and their readings."""
    return quality.order_date_parsing(Landing(spark, base_dir).text_orders)


def signup_date_parsing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct delivered signup-date texts and their readings."""
    return quality.signup_date_parsing(Landing(spark, base_dir).customers)


def status_normalization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct delivered status texts and their normalised values."""
    return quality.status_normalization(Landing(spark, base_dir).text_orders)


def product_amount_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product, the exact median amount used for filling."""
    return quality.product_amount_medians(Landing(spark, base_dir).parsed_orders)


def landing_file_guard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each announced landing file classified as missing, empty, no_rows or ok."""
    t = Landing(spark, base_dir)
    return quality.landing_file_guard(t.manifest, t.raw_customers, t.raw_orders,
                                      t.raw_products)


def quarantine_bad_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the quarantined order rows and return the stored table."""
    from ordersmith.plans.storage import publish
    t = Landing(spark, base_dir)
    out = fresh_work_dir(spark, "quarantine")
    publish(quality.quarantine_rows(t.raw_orders), f"{out}/quarantine", "parquet")
    return read_current(spark, f"{out}/quarantine")


def amount_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders far above the median amount of their product."""
    orders = Landing(spark, base_dir).parsed_orders
    return quality.amount_outliers(orders, stored_medians(orders, "product", "amount")[0])


def delivery_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that arrived per file against the sender's own count."""
    names = ("sender_counts", "landing_files", "customer_rows", "order_rows", "product_rows")
    return quality.delivery_reconciliation(*[read_landing(spark, base_dir, n) for n in names])


def unmatched_text_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known products and customers that unmatched order texts probably mean."""
    t = Landing(spark, base_dir)
    known = {"product": t.products.select("product_name"),
             "customer_id": t.clean_customers.select("customer_id")}
    products, customers = [quality.text_repairs(
        t.parsed_orders, column, texts, reports.completed_sales(
            t.parsed_orders, tuple({column} - {"product"}), t.medians))
        for column, texts in known.items()]
    return products.unionByName(customers)


# ------------------------------------------------------------------ trends

def churn_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month, customers churned, newly lost and returned."""
    return trends.churn_trend(Landing(spark, base_dir).parsed_orders)


def customer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month of first purchase, who buys again in later months."""
    t = Landing(spark, base_dir)
    return trends.customer_retention(t.parsed_orders, t.medians)


def revenue_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month, how much reported revenue counts an order again."""
    t = Landing(spark, base_dir)
    return trends.revenue_reconciliation(t.parsed_orders, t.products, t.medians)


def revenue_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month, revenue as known at its close and as known now."""
    return trends.revenue_restatement(Landing(spark, base_dir).parsed_orders)


# --------------------------------------------------------- stored outputs

def report_csv_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the top-customer report as CSV and read it back typed."""
    out = fresh_work_dir(spark, "report_csv") + "/top_customers"
    files.write_csv(top_customers(spark, base_dir), out, single_file=True)
    return files.read_csv(spark, out, TOP_CUSTOMERS_SCHEMA)


def reload_clean_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write cleaned orders as CSV text and reload them with their types."""
    out = fresh_work_dir(spark, "reload_clean_orders") + "/orders_clean"
    files.write_csv(Landing(spark, base_dir).clean_orders, out)
    return files.read_csv(spark, out, CLEAN_ORDER_SCHEMA)


def report_json_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the four reports, then serve each stored report as JSON records."""
    processed = fresh_work_dir(spark, "json_records_input")
    jobs.run_cleaning_job(spark, base_dir, processed)
    out = fresh_work_dir(spark, "json_records")
    jobs.run_analysis_job(spark, processed, base_dir, out)
    schemas = {"monthly_revenue": MONTHLY_REVENUE_SCHEMA,
               "top_customers": TOP_CUSTOMERS_SCHEMA,
               "category_performance": CATEGORY_PERFORMANCE_SCHEMA,
               "regional_analysis": REGIONAL_ANALYSIS_SCHEMA}
    parts = []
    for name, schema in schemas.items():
        from ordersmith.plans.storage import current_version
        path, _ = current_version(spark, f"{out}/{name}")
        parts.append(files.json_records(name, files.read_csv(spark, path, schema)))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# ------------------------------------------------------ arrival and history

def late_order_arrivals(spark: SparkSession, base_dir: str, late_after_days: int = 2) -> DataFrame:
    """Per order month, rows arriving late and the largest delay."""
    return history.late_order_arrivals(Landing(spark, base_dir).parsed_orders, late_after_days)


def order_redelivery_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order rows delivered more than once collapsed to their first arrival."""
    return history.order_redelivery_dedup(Landing(spark, base_dir).raw_orders)


def customer_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versioned history of each customer's cleaned attributes."""
    return history.customer_history(normalize_customer_values(Landing(spark, base_dir).customers))


def _merged_in_two_runs(spark: SparkSession, base_dir: str, name: str,
                        merge: Callable[..., DataFrame]) -> DataFrame:
    """Merge the files of a landing table; the first run stops after one of them."""
    work = fresh_work_dir(spark, merge.__name__)
    rows = upserts.stored_by_file(read_landing(spark, base_dir, name), f"{work}/delivered")
    files = upserts.landed_files(landing_manifest(spark, base_dir), rows)
    merge(rows, files, f"{work}/merged", stop_after=1)
    return merge(rows, files, f"{work}/merged")


def customer_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge customer files one by one into a stored table, stopping after the
    first merge and resuming; return the stored table."""
    return _merged_in_two_runs(spark, base_dir, "customer_rows", upserts.customer_upsert_run)


def customer_upsert_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge customer files one by one into a table that keeps replaced versions,
    stopping after the first merge and resuming; return all versions."""
    return _merged_in_two_runs(spark, base_dir, "customer_rows", upserts.customer_versions_run)


def order_status_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge order files one by one into a stored current-order table, stopping
    after the first merge and resuming; return the stored table."""
    return _merged_in_two_runs(spark, base_dir, "order_rows", upserts.order_status_upsert_run)


def churn_risk_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each customer was to place no completed order in the last 90 days."""
    return churn_risk.churn_risk(Landing(spark, base_dir).parsed_orders)


# ------------------------------------------------------------ approximate

def approx_region_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct customers per region."""
    return approx.approx_region_customers(Landing(spark, base_dir).clean_customers)


def approx_monthly_active_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct buying customers per order month."""
    return approx.approx_monthly_active_customers(Landing(spark, base_dir).parsed_orders)


def approx_product_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median amount per product."""
    return approx.approx_product_medians(Landing(spark, base_dir).parsed_orders)


def approx_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate amount percentiles of completed orders per category."""
    return approx.approx_amount_quantiles(Landing(spark, base_dir).product_facts)


__all__ = [name for name in dir() if not name.startswith("_")]
