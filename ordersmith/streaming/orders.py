"""Order rows cleaned, audited and summed continuously as landing files arrive.

The source is a folder (or glob) of landing files read with the declared
raw schema.  Row-level outputs (cleaned rows, quarantine rows) go to file sinks, whose checkpoint and commit log give
exactly-once output across stops and restarts.  Running totals are kept in
the streaming state store and each micro-batch stores the whole result as a
new committed table version.

Amounts are not median-filled while streaming: the medians over the whole
history are not known until it has arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordersmith.operators.cleaning import parse_orders
from ordersmith.operators.enrich import completed
from ordersmith.operators.history import ORDER_BUSINESS_COLUMNS
from ordersmith.operators.quality import quarantine_rows
from ordersmith.plans.storage import publish
from ordersmith.schemas import RAW_ORDER_SCHEMA
from ordersmith.sources.landing import typed_orders


#: Files taken by one micro-batch, at most.  Each batch plans its query, sends the catalog
#: to all tasks and stores its state anew, so waiting files are better read together.
FILES_PER_BATCH = 1000

#: Tasks that share the rows of one product when they are matched to the catalog.
PRODUCT_SLICES = 8


def read_landing_stream(spark: SparkSession, source: str,
                        files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Raw order rows from landing files, oldest file first."""
    return (spark.readStream.schema(RAW_ORDER_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(source))


def clean_order_stream(raw: DataFrame) -> DataFrame:
    """Every order cleaning rule except the median fill, row by row."""
    return parse_orders(typed_orders(raw))


def _append(df: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    return (df.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True)
            .start(out_dir))


def _snapshots(df: DataFrame, table_dir: str, checkpoint: str) -> StreamingQuery:
    def store(batch: DataFrame, batch_id: int) -> None:
        publish(batch, table_dir, "parquet", run_id=f"batch-{batch_id}")
    return (df.writeStream.outputMode("complete").foreachBatch(store)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def start_clean_orders(raw: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Append cleaned rows of every arriving file to ``out_dir``."""
    return _append(clean_order_stream(raw), out_dir, checkpoint)


def start_quarantine(raw: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Append the quarantine rows (raw values plus reason) to ``out_dir``."""
    return _append(quarantine_rows(raw), out_dir, checkpoint)


def start_monthly_revenue(raw: DataFrame, table_dir: str, checkpoint: str) -> StreamingQuery:
    """Keep completed revenue per order month; late rows count in their month.

    No watermark: the state is one row per month, which stays small, and no
    row is ever dropped for arriving late.
    """
    totals = (completed(clean_order_stream(raw)).groupBy("order_year_month")
              .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("total_revenue")))
    return _snapshots(totals, table_dir, checkpoint)


def start_category_revenue(raw: DataFrame, products: DataFrame, table_dir: str,
                           checkpoint: str) -> StreamingQuery:
    """Keep completed revenue and orders per catalog category.

    Streamed rows are matched to the static catalog by exact product name;
    each matching catalog row counts once, unmatched rows not at all.

    Both sides are shuffled, since a catalog may be too large to send to every task.
    Stream joins are not split by size while they run, so the rows of each product are
    dealt out to ``PRODUCT_SLICES`` tasks.
    """
    catalog = (products.select("product_name", "category").where(F.col("category").isNotNull())
               .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PRODUCT_SLICES - 1)))))
    orders = completed(clean_order_stream(raw)).withColumn(
        "slice", F.pmod(F.xxhash64("order_id", "received_at"), F.lit(PRODUCT_SLICES)).cast("int"))
    matched = orders.join(catalog.hint("merge"), (F.col("product") == F.col("product_name"))
                          & (F.col("slice") == F.col("part")))
    totals = (matched.groupBy("category")
              .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("total_revenue"),
                   F.count("order_id").alias("order_count")))
    return _snapshots(totals, table_dir, checkpoint)


def first_arrivals(rows: DataFrame) -> DataFrame:
    """Each business record once, as first delivered.

    Records are told apart by all business columns, with nulls equal.  The earliest
    ``(received_at, source_file)`` wins, however late it comes.
    """
    first = rows.groupBy(*ORDER_BUSINESS_COLUMNS).agg(
        F.min(F.struct("received_at", "source_file")).alias("first"))
    return first.select("*", "first.*").select(*RAW_ORDER_SCHEMA.names)


def start_order_dedup(raw: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Append every record to ``out_dir`` when it first comes, or comes from earlier.

    What ``out_dir`` holds is the memory of the records seen: each batch is grouped with
    it, on disk where memory is short.  So a batch that is repeated after a stop, or read
    again with a new checkpoint, appends nothing twice.
    """
    spark = raw.sparkSession
    spark.createDataFrame([], RAW_ORDER_SCHEMA).write.mode("ignore").parquet(out_dir)

    def store(batch: DataFrame, batch_id: int) -> None:
        seen = batch.sparkSession.read.schema(RAW_ORDER_SCHEMA).parquet(out_dir)
        arrival = F.struct("received_at", "source_file")
        rows = (batch.select("*", arrival.alias("arrival"), F.lit(None).cast(
                    "struct<received_at:timestamp,source_file:string>").alias("stored"))
                .unionByName(seen.select("*", arrival.alias("arrival"), arrival.alias("stored"))))
        first = rows.groupBy(*ORDER_BUSINESS_COLUMNS).agg(
            F.min("arrival").alias("first"), F.min("stored").alias("stored"))
        (first.where(~F.col("first").eqNullSafe(F.col("stored")))
         .select("*", "first.*").select(*RAW_ORDER_SCHEMA.names)
         .write.mode("append").parquet(out_dir))

    return (raw.writeStream.foreachBatch(store)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_order_dedup(spark: SparkSession, out_dir: str) -> DataFrame:
    """The first arrivals that ``start_order_dedup`` has stored so far."""
    return first_arrivals(spark.read.schema(RAW_ORDER_SCHEMA).parquet(out_dir))
