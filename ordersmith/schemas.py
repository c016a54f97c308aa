"""Declared schemas of the landing tables and of the cleaned tables."""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DoubleType, LongType, StringType,
                               StructField, StructType, TimestampType)

from ordersmith.functions.money import AMOUNT_TYPE


def _struct(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, TS = StringType(), TimestampType()

#: Landing tables exactly as delivered: all business fields are text.
RAW_CUSTOMER_SCHEMA = _struct(
    ("customer_id", S), ("name", S), ("email", S), ("region", S),
    ("signup_date", S), ("source_file", S), ("received_at", TS))

RAW_ORDER_SCHEMA = _struct(
    ("order_id", S), ("customer_id", S), ("product", S), ("amount", S),
    ("order_date", S), ("status", S), ("source_file", S), ("received_at", TS))

RAW_PRODUCT_SCHEMA = _struct(
    ("product_id", S), ("product_name", S), ("category", S),
    ("unit_price", DoubleType()), ("source_file", S))

LANDING_FILES_SCHEMA = _struct(
    ("file_name", S), ("dataset", S), ("landed_at", TS), ("byte_size", LongType()))

SENDER_COUNTS_SCHEMA = _struct(
    ("file_name", S), ("row_count", LongType()), ("declared_at", TS))

#: Typed order scan: null tokens removed and amount read as a decimal.
TYPED_ORDER_SCHEMA = _struct(
    ("order_id", S), ("customer_id", S), ("product", S), ("amount", AMOUNT_TYPE),
    ("order_date", S), ("status", S), ("source_file", S), ("received_at", TS))

CLEAN_ORDER_SCHEMA = _struct(
    ("order_id", S), ("customer_id", S), ("product", S), ("amount", AMOUNT_TYPE),
    ("order_date", DateType()), ("status", S), ("source_file", S),
    ("received_at", TS), ("order_year_month", S))

TOP_CUSTOMERS_SCHEMA = _struct(
    ("customer_id", S), ("name", S), ("region", S), ("total_spend", DoubleType()),
    ("last_order_date", DateType()), ("churned", BooleanType()))

MONTHLY_REVENUE_SCHEMA = _struct(("order_year_month", S), ("total_revenue", DoubleType()))

CATEGORY_PERFORMANCE_SCHEMA = _struct(
    ("category", S), ("total_revenue", DoubleType()), ("avg_order_value", DoubleType()),
    ("order_count", LongType()))

REGIONAL_ANALYSIS_SCHEMA = _struct(
    ("region", S), ("customer_count", LongType()), ("order_count", LongType()),
    ("total_revenue", DoubleType()), ("avg_revenue_per_customer", DoubleType()))
