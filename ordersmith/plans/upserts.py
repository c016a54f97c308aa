"""Keep current tables up to date by merging landed files in order.

A merged table is partitioned by source file.  Merging a file writes only the rows of it
that can matter, such as the winning row of each key, and replaces the file's own
partition.  Readers pick the winners among all files.  The winners don't depend on how
rows are grouped, so merging a file twice, late or after a stopped run gives the same
table as merging all files once in order, and no merge rewrites what others stored.

Files that wait for their merge are taken in landing order, many in one job, since a job
for each would take longer than the work in it.  Each file still gets winners of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.functions.emails import is_valid_email
from ordersmith.operators.cleaning import (CLEAN_CUSTOMER_COLUMNS, customer_version_order,
                                           latest_per_key, normalize_customer_values, parse_orders)
from ordersmith.operators.history import current_orders, customer_records, record_versions
from ordersmith.sources.landing import typed_customers, typed_orders

#: Files merged by one job, at most; a stopped run repeats no more than these.
FILES_PER_JOB = 1000


def stored_by_file(rows: DataFrame, path: str) -> DataFrame:
    """Store delivered rows in one partition per source file, so that a merge reads only its own."""
    rows.hint("rebalance", "source_file").write.partitionBy("source_file").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def landed_files(manifest: DataFrame, rows: DataFrame) -> list[str]:
    """Files that carried ``rows``, in landing order of the manifest.

    Every file that delivered a row is listed (one not in the manifest goes
    last), so merging all of them covers every row.  The list is bounded by
    the number of files, not by the rows they carry.
    """
    landed = manifest.groupBy(F.col("file_name").alias("source_file")).agg(
        F.min("landed_at").alias("landed_at"))
    files = (rows.select("source_file").distinct().join(landed, "source_file", "left")
             .orderBy(F.asc_nulls_last("landed_at"), "source_file"))
    return [r["source_file"] for r in files.collect()]


def merge_rows(rows: DataFrame, table_dir: str) -> None:
    """Replace the partitions of the files that delivered ``rows``; leave all others."""
    (rows.hint("rebalance", "source_file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source_file").parquet(table_dir))


def merge_files(files: Sequence[str], rows: DataFrame, table_dir: str,
                winners: Callable[..., DataFrame], stop_after: int | None = None) -> DataFrame:
    """Merge ``files`` in order, skipping those the table has; return the winning rows.

    ``rows`` are cleaned rows of all files.  ``winners`` picks those that count, also
    within each value of the columns named after the rows; picking among the picks of
    parts must give the same as picking among all rows.  ``stop_after`` ends the call
    after that many files.
    """
    spark, schema = rows.sparkSession, winners(rows).schema
    merge_rows(spark.createDataFrame([], schema), table_dir)  # so that a new table can be read
    stored = spark.read.schema(schema).parquet(table_dir)
    done = {r["source_file"] for r in stored.select("source_file").distinct().collect()}
    waiting = [f for f in files if f not in done][:stop_after]
    for first in range(0, len(waiting), FILES_PER_JOB):
        landed = rows.where(F.col("source_file").isin(waiting[first:first + FILES_PER_JOB]))
        merge_rows(winners(landed, "source_file"), table_dir)
    return winners(spark.read.schema(schema).parquet(table_dir)).select(*schema.names)


def _customer_values(raw_customers: DataFrame) -> DataFrame:
    rows = normalize_customer_values(typed_customers(raw_customers))
    return rows.withColumn("is_valid_email", is_valid_email("email"))


def customer_winners(rows: DataFrame, *within: str) -> DataFrame:
    """Per customer id, and ``within`` columns if any, the version that the cleaning rules prefer."""
    return latest_per_key(rows, ["customer_id", *within], customer_version_order()).select(
        *CLEAN_CUSTOMER_COLUMNS)


def customer_upsert_run(raw_customers: DataFrame, files: Sequence[str], table_dir: str,
                        stop_after: int | None = None) -> DataFrame:
    """Merge landed customer files into the stored table with one row per customer."""
    return merge_files(files, _customer_values(raw_customers), table_dir, customer_winners, stop_after)


def customer_versions_run(raw_customers: DataFrame, files: Sequence[str], table_dir: str,
                          stop_after: int | None = None) -> DataFrame:
    """Merge landed customer files into a table that keeps replaced versions.

    Each version holds from ``valid_from`` until ``valid_to``; the last one is current.
    """
    records = merge_files(files, _customer_values(raw_customers), table_dir, customer_records, stop_after)
    return record_versions(records)


def order_status_upsert_run(raw_orders: DataFrame, files: Sequence[str], table_dir: str,
                            stop_after: int | None = None) -> DataFrame:
    """Merge landed order files into the stored table with one row per order id."""
    return merge_files(files, parse_orders(typed_orders(raw_orders)), table_dir, current_orders, stop_after)
