"""Typed scans of the landing tables.

Each scan declares its schema, binds columns by name, turns null tokens into
nulls in every text column and (for orders) reads amount text as an exact
decimal.  No row is dropped or merged: repeats are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ordersmith.functions.money import parse_amount
from ordersmith.functions.text import NULL_TOKENS, null_tokens_to_null
from ordersmith.schemas import (LANDING_FILES_SCHEMA, RAW_CUSTOMER_SCHEMA,
                                RAW_ORDER_SCHEMA, RAW_PRODUCT_SCHEMA, SENDER_COUNTS_SCHEMA)

#: Landing table name -> declared schema.
LANDING_SCHEMAS = {
    "customer_rows": RAW_CUSTOMER_SCHEMA,
    "order_rows": RAW_ORDER_SCHEMA,
    "product_rows": RAW_PRODUCT_SCHEMA,
    "landing_files": LANDING_FILES_SCHEMA,
    "sender_counts": SENDER_COUNTS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of a stored table ``name`` below ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, base_dir: str, name: str,
                 schema: StructType | None = None) -> DataFrame:
    """Read a landing table with its declared schema; columns bind by name."""
    schema = schema or LANDING_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def apply_null_tokens(df: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Replace null tokens by nulls in every text column; keep column order."""
    return df.select([
        null_tokens_to_null(F.col(f.name), tokens).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields])


def typed_orders(raw_orders: DataFrame) -> DataFrame:
    """Order rows with null tokens removed and amount as decimal(18,3)."""
    df = apply_null_tokens(raw_orders)
    return df.withColumn("amount", parse_amount("amount"))


def typed_customers(raw_customers: DataFrame) -> DataFrame:
    """Customer rows with null tokens removed; signup_date stays text."""
    return apply_null_tokens(raw_customers)


def typed_order_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed scan of ``order_rows`` below ``base_dir``."""
    return typed_orders(read_landing(spark, base_dir, "order_rows"))


def typed_customer_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed scan of ``customer_rows`` below ``base_dir``."""
    return typed_customers(read_landing(spark, base_dir, "customer_rows"))


def landing_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landing-file manifest as stored, since a file may be named like a null token."""
    return read_landing(spark, base_dir, "landing_files")
