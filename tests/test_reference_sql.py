"""Every query with a DuckDB statement returns the same rows as that statement,
on the smallest table set and on the set with nulls, repeats and odd values."""

from __future__ import annotations

import pytest

from ordersmith.plans import queries as q
from ordersmith.plans import reference_sql as sql
from tests.conftest import duckdb_views, rows_of_duckdb, rows_of_spark, table_dir

CASES = {
    "typed_order_scan": (q.typed_order_scan, sql.TYPED_ORDER_SCAN_SQL),
    "typed_customer_scan": (q.typed_customer_scan, sql.TYPED_CUSTOMER_SCAN_SQL),
    "clean_orders": (q.clean_orders_query, sql.CLEAN_ORDERS_SQL),
    "clean_customers": (q.clean_customers_query, sql.CLEAN_CUSTOMERS_SQL),
    "full_data": (q.full_data_query, sql.FULL_DATA_SQL),
    "monthly_revenue": (q.monthly_revenue, sql.MONTHLY_REVENUE_SQL),
    "top_customers": (q.top_customers, sql.TOP_CUSTOMERS_SQL),
    "category_performance": (q.category_performance, sql.CATEGORY_PERFORMANCE_SQL),
    "regional_analysis": (q.regional_analysis, sql.REGIONAL_ANALYSIS_SQL),
    "customer_spend": (q.customer_spend, sql.CUSTOMER_SPEND_SQL),
    "churn_all_customers": (q.churn_all_customers, sql.CHURN_ALL_CUSTOMERS_SQL),
    "churned_customers_by_region": (q.churned_customers_by_region,
                                    sql.CHURNED_CUSTOMERS_BY_REGION_SQL),
    "top_customers_by_region": (q.top_customers_by_region, sql.TOP_CUSTOMERS_BY_REGION_SQL),
    "monthly_revenue_by_category": (q.monthly_revenue_by_category,
                                    sql.MONTHLY_REVENUE_BY_CATEGORY_SQL),
    "monthly_revenue_by_region": (q.monthly_revenue_by_region, sql.MONTHLY_REVENUE_BY_REGION_SQL),
    "product_performance": (q.product_performance, sql.PRODUCT_PERFORMANCE_SQL),
    "status_mix_by_month": (q.status_mix_by_month, sql.STATUS_MIX_BY_MONTH_SQL),
    "customer_order_summary": (q.customer_order_summary, sql.CUSTOMER_ORDER_SUMMARY_SQL),
    "month_range_filter": (q.month_range_filter, sql.MONTH_RANGE_FILTER_SQL),
    "customer_search": (q.customer_search, sql.CUSTOMER_SEARCH_SQL),
    "dashboard_kpis": (q.dashboard_kpis, sql.DASHBOARD_KPIS_SQL),
    "null_profile": (q.null_profile, sql.NULL_PROFILE_SQL),
    "rejected_values": (q.rejected_values, sql.REJECTED_VALUES_SQL),
    "file_quality_scorecard": (q.file_quality_scorecard, sql.FILE_QUALITY_SCORECARD_SQL),
    "unmatched_customers": (q.unmatched_customers, sql.UNMATCHED_CUSTOMERS_SQL),
    "unmatched_product_names": (q.unmatched_product_names, sql.UNMATCHED_PRODUCT_NAMES_SQL),
    "duplicate_product_names": (q.duplicate_product_names, sql.DUPLICATE_PRODUCT_NAMES_SQL),
    "customer_duplicates": (q.customer_duplicates, sql.CUSTOMER_DUPLICATES_SQL),
    "email_validation": (q.email_validation, sql.EMAIL_VALIDATION_SQL),
    "order_date_parsing": (q.order_date_parsing, sql.ORDER_DATE_PARSING_SQL),
    "signup_date_parsing": (q.signup_date_parsing, sql.SIGNUP_DATE_PARSING_SQL),
    "status_normalization": (q.status_normalization, sql.STATUS_NORMALIZATION_SQL),
    "product_amount_medians": (q.product_amount_medians, sql.PRODUCT_AMOUNT_MEDIANS_SQL),
    "landing_file_guard": (q.landing_file_guard, sql.LANDING_FILE_GUARD_SQL),
    "quarantine_bad_orders": (q.quarantine_bad_orders, sql.QUARANTINE_BAD_ORDERS_SQL),
    "report_csv_round_trip": (q.report_csv_round_trip, sql.TOP_CUSTOMERS_SQL),
    "reload_clean_orders": (q.reload_clean_orders, sql.CLEAN_ORDERS_SQL),
    "restart_cleaning_job": (q.restart_cleaning_job, sql.CLEAN_ORDERS_SQL),
    "analysis_job": (q.analysis_job, sql.ANALYSIS_JOB_SQL),
    "late_order_arrivals": (q.late_order_arrivals, sql.LATE_ORDER_ARRIVALS_SQL),
    "order_redelivery_dedup": (q.order_redelivery_dedup, sql.ORDER_REDELIVERY_DEDUP_SQL),
    "customer_history": (q.customer_history, sql.CUSTOMER_HISTORY_SQL),
    "customer_upsert": (q.customer_upsert, sql.CLEAN_CUSTOMERS_SQL),
    "order_status_upsert": (q.order_status_upsert, sql.ORDER_STATUS_UPSERT_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    folder = table_dir(request.param)
    return folder, duckdb_views(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, tables, name):
    folder, con = tables
    func, statement = CASES[name]
    got = rows_of_spark(func(spark, folder))
    want = rows_of_duckdb(con, statement)
    assert len(got) == len(want)
    mismatched = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatched, mismatched[:3]
