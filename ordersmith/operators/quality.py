"""Data-quality audits: null profiles, rejected values, cleaning reports,
unmatched keys, duplicates, per-file scorecards and value-level views of the
cleaning rules.

All audits are aggregations that Spark combines map-side before the shuffle,
so a hot key (the busiest product, customer or file) costs one partial
aggregate per partition, never a whole group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.functions.dates import parse_iso_date, parse_order_date, year_month
from ordersmith.functions.emails import is_valid_email, normalize_email
from ordersmith.functions.money import PLAIN_DECIMAL, parse_amount
from ordersmith.functions.status import is_known_status, normalize_status
from ordersmith.functions.text import null_tokens_to_null, strip_space
from ordersmith.operators.medians import exact_group_median


def _null_counts(df: DataFrame, columns: Sequence[str]) -> list:
    present = set(df.columns)
    return [(F.count_if(F.col(c).isNull()) if c in present else F.lit(0)).cast("long").alias(c)
            for c in columns]


def _long_form(wide: DataFrame, columns: Sequence[str], name_col: str,
               value_col: str) -> DataFrame:
    ids = [c for c in wide.columns if c not in columns]
    return wide.unpivot(ids, list(columns), name_col, value_col)


# ------------------------------------------------------------ null profile

def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count and row count of every column of each named table."""
    parts = []
    for table_name, df in tables.items():
        wide = df.agg(F.count(F.lit(1)).alias("row_count"), *_null_counts(df, df.columns))
        long = _long_form(wide, df.columns, "column_name", "null_count")
        parts.append(long.select(F.lit(table_name).alias("table_name"), "column_name",
                                 F.col("null_count").cast("long").alias("null_count"),
                                 "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------- cleaning report

def _table_report(table_name: str, before: DataFrame, after: DataFrame, removed_metric: str,
                  nulls_after: dict[str, F.Column]) -> DataFrame:
    """Rows before/after, rows removed, and null counts per column on both sides.

    A column present on one side only gets a zero count on the other side.  Each
    side is read once; its rows count for or against the number removed.
    """
    columns = list(dict.fromkeys(list(before.columns) + list(after.columns)))

    def side(df: DataFrame, name: str, sign: int, known: dict[str, F.Column]) -> DataFrame:
        wide = df.agg(F.count(F.lit(1)).alias("_rows"), *_null_counts(df, columns))

        def entry(metric: str, column: str | None, value: F.Column) -> F.Column:
            return F.struct(F.lit(metric).alias("metric"),
                            F.lit(column).cast("string").alias("column_name"),
                            value.cast("long").alias("value"))

        entries = [entry(f"rows_{name}", None, F.col("_rows")),
                   entry(removed_metric, None, F.col("_rows") * sign)]
        entries += [entry(f"nulls_{name}", c, known.get(c, F.col(c))) for c in columns]
        return wide.select(F.explode(F.array(*entries)).alias("r")).select("r.*")

    return (side(before, "before", 1, {}).unionByName(side(after, "after", -1, nulls_after))
            .groupBy(F.lit(table_name).alias("table_name"), "metric", "column_name")
            .agg(F.sum("value").alias("value")))


def unfilled_amounts(orders: DataFrame) -> F.Column:
    """Scalar column: rows whose amount stays null because their product has none.

    The median fill reaches every other row, so no median is needed to count them.
    """
    missing = F.count_if(F.col("amount").isNull())
    per_product = orders.groupBy("product").agg(
        F.when(F.col("product").isNull() | (F.count("amount") == 0), missing)
        .otherwise(0).alias("unfilled"))
    return per_product.agg(F.coalesce(F.sum("unfilled"), F.lit(0))).scalar()


def cleaning_report(typed_customers: DataFrame, clean_customers: DataFrame,
                    typed_orders: DataFrame, orders: DataFrame) -> DataFrame:
    """Rows and nulls before and after cleaning, for customers and orders.

    ``orders`` may be cleaned ones or those without the median fill yet.
    """
    return _table_report("customers", typed_customers, clean_customers,
                         "duplicates_removed", {}).unionByName(
        _table_report("orders", typed_orders, orders, "unrecoverable_dropped",
                      {"amount": unfilled_amounts(orders)}))


# ---------------------------------------------------- rejected and unknown

def _bad_date(order_date) -> F.Column:
    return F.col(order_date).isNotNull() & parse_order_date(order_date).isNull()


def _bad_amount(amount_text) -> F.Column:
    return F.col(amount_text).isNotNull() & ~F.col(amount_text).rlike(PLAIN_DECIMAL)


def rejected_values(typed_text_orders: DataFrame) -> DataFrame:
    """Unreadable order-date texts and out-of-vocabulary status texts, counted.

    ``typed_text_orders`` are order rows after null tokens (and after the drop
    of rows with neither id).  Status values are reported stripped.
    """
    status_text = strip_space("status")
    candidates = F.array(
        F.when(_bad_date("order_date"),
               F.struct(F.lit("order_date").alias("column_name"),
                        F.col("order_date").alias("raw_value"))),
        F.when(~is_known_status(normalize_status("status")),
               F.struct(F.lit("status").alias("column_name"),
                        status_text.alias("raw_value"))))
    return (typed_text_orders
            .select(F.explode(F.filter(candidates, lambda x: x.isNotNull())).alias("r"))
            .groupBy("r.column_name", "r.raw_value")
            .agg(F.count(F.lit(1)).alias("row_count")))


def file_quality_scorecard(text_orders: DataFrame) -> DataFrame:
    """Per order file: rows and counts of each kind of defect.

    ``text_orders`` are order rows after null tokens with amount still text.
    """
    amount_value = parse_amount("amount")
    return (text_orders.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("order_id").isNull() & F.col("customer_id").isNull())
         .alias("unrecoverable"),
        F.count_if(amount_value.isNull()).alias("null_amount"),
        F.count_if(_bad_amount("amount")).alias("bad_amount"),
        F.count_if(_bad_date("order_date")).alias("bad_date"),
        F.count_if(F.col("order_date").isNull()).alias("null_date"),
        F.count_if(~is_known_status(normalize_status("status"))).alias("unknown_status")))


#: Reasons a delivered order row is set aside, in report order.
QUARANTINE_REASONS = ("unrecoverable", "bad_date", "bad_amount", "unknown_status")

_JUDGED = ("order_id", "customer_id", "amount", "order_date", "status")


def quarantine_rows(raw_orders: DataFrame) -> DataFrame:
    """Raw order rows that cleaning drops or alters, one row per reason.

    Reasons are judged on the null-token view of each row (see
    QUARANTINE_REASONS); the raw column values are returned unchanged, so a
    row repeated n times appears n times per reason.
    """
    t = {c: null_tokens_to_null(F.col(c)) for c in _JUDGED}
    checks = {
        "unrecoverable": t["order_id"].isNull() & t["customer_id"].isNull(),
        "bad_date": t["order_date"].isNotNull() & parse_order_date(t["order_date"]).isNull(),
        "bad_amount": t["amount"].isNotNull() & ~t["amount"].rlike(PLAIN_DECIMAL),
        "unknown_status": ~is_known_status(normalize_status(t["status"])),
    }
    reasons = F.filter(F.array(*[F.when(checks[r], F.lit(r)) for r in QUARANTINE_REASONS]),
                       lambda x: x.isNotNull())
    return raw_orders.select(*raw_orders.columns, F.explode(reasons).alias("reason"))


# ------------------------------------------------------------- unmatched

def _unmatched(orders: DataFrame, key: str, known: DataFrame) -> DataFrame:
    """Orders per value of ``key`` that ``known`` lacks; nulls form one row.

    Orders are counted per value first, so the join sees each value once.
    """
    return (orders.groupBy(key)
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.count_if(F.col("status") == "completed").alias("completed_count"))
            .join(known.toDF(key), key, "left_anti"))


def unmatched_customers(orders: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """Customer ids on orders with no cleaned customer; null ids form one row."""
    return _unmatched(orders, "customer_id", clean_customers.select("customer_id"))


def unmatched_product_names(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Product texts on orders that equal no catalog name; null forms one row."""
    return _unmatched(orders, "product", products.select("product_name"))


def text_repairs(orders: DataFrame, column: str, known: DataFrame, sales: DataFrame) -> DataFrame:
    """Unmatched texts that differ from known ones only in case or outer white space.

    ``known`` has one column of known texts; ``sales`` has ``column`` and ``revenue``
    of completed orders.  A text is suggested only where no other one fits.
    """
    known = known.toDF("text").where(F.col("text").isNotNull()).distinct()
    fitting = known.groupBy(F.lower(strip_space("text")).alias("plain")).agg(
        F.count("*").alias("candidates"), F.min("text").alias("text"))
    revenue = sales.groupBy(column).agg(F.sum("revenue").alias("revenue"))
    return (_unmatched(orders, column, known).withColumn("plain", F.lower(strip_space(column)))
            .join(fitting, "plain").join(revenue, column, "left")
            .select(F.lit(column).alias("column_name"), F.col(column).alias("raw_value"),
                    F.when(F.col("candidates") == 1, F.col("text")).alias("suggestion"),
                    "candidates", "order_count",
                    F.coalesce("revenue", F.lit(0)).cast("double").alias("completed_amount")))


def amount_outliers(orders: DataFrame, medians: DataFrame, factor: int = 10) -> DataFrame:
    """Orders with more than ``factor`` times the median amount of their product."""
    median = F.col("median")
    return (orders.join(medians, "product")
            .where((median > 0) & (F.col("amount") > median * factor))
            .select("order_id", "customer_id", "product", "amount", median.alias("median_amount"),
                    (F.col("amount").cast("double") / median.cast("double")).alias("times_median"),
                    "order_date", "status", "order_year_month", "source_file", "received_at"))


def delivery_reconciliation(declared: DataFrame, announced: DataFrame,
                            *delivered: DataFrame) -> DataFrame:
    """Per file, the rows that its sender counted last and those that arrived.

    All tables are combined in one pass, so no count is joined to another.
    """
    latest = F.when(F.col("row_count").isNotNull(), F.struct("declared_at", "row_count"))
    rows = declared.select("file_name", latest.alias("declared"), F.lit(0).alias("n"))
    for table, name, n in [(announced, "file_name", 0), *[(t, "source_file", 1) for t in delivered]]:
        rows = rows.unionByName(table.select(F.col(name).alias("file_name"), F.lit(n).alias("n")),
                                allowMissingColumns=True)
    expected, got = F.col("declared_rows"), F.col("received_rows")
    return (rows.groupBy("file_name").agg(F.max("declared").getField("row_count").alias("declared_rows"),
                                          F.sum("n").alias("received_rows"))
            .withColumn("outcome", F.when(expected.isNull(), "undeclared").when(got < expected, "short")
                        .when(got > expected, "over").otherwise("complete")))


def unmatched_count(orders: DataFrame, right: DataFrame, left_key: str,
                    right_key: str) -> F.Column:
    """Scalar column: orders whose ``left_key`` equals no ``right_key`` value."""
    return _unmatched(orders, left_key, right.select(right_key)).agg(
        F.coalesce(F.sum("order_count"), F.lit(0))).scalar()


# ------------------------------------------------------------- duplicates

def duplicate_product_names(products: DataFrame) -> DataFrame:
    """Catalog names listed on two or more rows."""
    return (products.where(F.col("product_name").isNotNull())
            .groupBy("product_name")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("product_id").alias("distinct_ids"),
                 F.count_distinct("category").alias("categories"))
            .where(F.col("row_count") >= 2))


def customer_duplicates(typed_customers: DataFrame) -> DataFrame:
    """Customer ids delivered more than once, with the signup date kept.

    The kept version follows the cleaning preference (latest signup date,
    null last, then later arrival, then greater file), found with a max over
    a struct so the whole group is reduced map-side.
    """
    signup = parse_iso_date("signup_date")
    pick = F.max(F.struct(signup.alias("signup_date"), F.col("received_at"),
                          F.col("source_file")))
    return (typed_customers.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct(normalize_email("email")).alias("distinct_emails"),
                 pick.alias("_kept"))
            .where(F.col("row_count") >= 2)
            .select("customer_id", "row_count", "distinct_emails",
                    F.col("_kept.signup_date").alias("kept_signup_date")))


# ------------------------------------------------ value-level rule views

def email_validation(typed_customers: DataFrame) -> DataFrame:
    """Each distinct delivered email text, normalised and judged."""
    raw = typed_customers.select(F.col("email").alias("raw_email")).where(
        F.col("raw_email").isNotNull()).distinct()
    email = normalize_email("raw_email")
    return raw.select("raw_email", email.alias("email"),
                      is_valid_email(email).alias("is_valid_email"))


def order_date_parsing(typed_orders: DataFrame) -> DataFrame:
    """Each distinct delivered order-date text with its parsed date and month."""
    counted = typed_orders.groupBy(F.col("order_date").alias("raw_value")).agg(
        F.count(F.lit(1)).alias("row_count"))
    parsed = parse_order_date("raw_value")
    return counted.select("raw_value", parsed.alias("order_date"),
                          year_month(parsed).alias("order_year_month"), "row_count")


def signup_date_parsing(typed_customers: DataFrame) -> DataFrame:
    """Each distinct delivered signup-date text with its strict reading."""
    counted = typed_customers.groupBy(F.col("signup_date").alias("raw_value")).agg(
        F.count(F.lit(1)).alias("row_count"))
    return counted.select("raw_value", parse_iso_date("raw_value").alias("signup_date"),
                          "row_count")


def status_normalization(typed_orders: DataFrame) -> DataFrame:
    """Each distinct delivered status text with its normalised value."""
    counted = typed_orders.groupBy(F.col("status").alias("raw_status")).agg(
        F.count(F.lit(1)).alias("row_count"))
    status = normalize_status("raw_status")
    return counted.select("raw_status", status.alias("status"),
                          is_known_status(status).alias("known"), "row_count")


def product_amount_medians(parsed_orders: DataFrame) -> DataFrame:
    """Per product text: known and missing amounts and the exact median."""
    counts = (parsed_orders.where(F.col("product").isNotNull())
              .groupBy("product")
              .agg(F.count("amount").alias("known_count"),
                   F.count_if(F.col("amount").isNull()).alias("filled_count")))
    medians = exact_group_median(parsed_orders, "product", "amount").select(
        "product", F.col("median").alias("median_amount"))
    return counts.join(medians, "product", "left")


# ------------------------------------------------------- landing manifest

def landing_file_guard(manifest: DataFrame, customers: DataFrame, orders: DataFrame,
                       products: DataFrame) -> DataFrame:
    """Classify each announced landing file as missing, empty, no_rows or ok."""
    files = (manifest.groupBy("file_name")
             .agg(F.max("dataset").alias("dataset"), F.max("byte_size").alias("byte_size")))
    delivered = (customers.select("source_file", F.lit("customers").alias("dataset"))
                 .unionByName(orders.select("source_file", F.lit("orders").alias("dataset")))
                 .unionByName(products.select("source_file",
                                              F.lit("products").alias("dataset")))
                 .groupBy("dataset", F.col("source_file").alias("file_name"))
                 .agg(F.count(F.lit(1)).alias("row_count")))
    joined = files.join(delivered, ["dataset", "file_name"], "left")
    rows = F.coalesce(F.col("row_count"), F.lit(0)).cast("long")
    size = F.col("byte_size")
    outcome = (F.when(size.isNull(), "missing").when(size == 0, "empty")
               .when(rows == 0, "no_rows").otherwise("ok"))
    return joined.select("file_name", "dataset", outcome.alias("outcome"),
                         rows.alias("row_count"))
