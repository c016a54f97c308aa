"""Stored outputs as text: header CSV with declared types, and JSON records.

CSV written here keeps text byte for byte (no edge trimming), writes nulls as
``\\N`` so they stay apart from empty strings (written as quoted ``""``), and
keeps timestamps to the microsecond.  A text that starts with a backslash gets
one more, so that the text ``\\N`` is not taken for a null.
Reading binds columns by header name and restores the declared types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DecimalType, DoubleType, IntegerType,
                               LongType, StringType, StructType, TimestampType)

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DATE_FORMAT = "yyyy-MM-dd"

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "encoding": "UTF-8",
    "nullValue": "\\N",
}


#: A CSV file with quoted line breaks is read by one task, so no file gets more rows.
ROWS_PER_FILE = 500_000


def escape_backslashes(df: DataFrame) -> DataFrame:
    """Put a backslash before every text that starts with one."""
    return df.select(*[
        F.when(F.col(f.name).startswith("\\"), F.concat(F.lit("\\"), f.name))
        .otherwise(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType)
        else F.col(f.name) for f in df.schema.fields])


def write_csv(df: DataFrame, path: str, single_file: bool = False,
              rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` as header CSV into a new folder ``path``.

    ``single_file`` gathers the rows into one file; use it only for reports
    whose size is bounded (a top-k table, one row per month or category).
    Files with more than ``rows_per_file`` rows are split.
    """
    out = escape_backslashes(df)
    out = out.coalesce(1) if single_file else out
    (out.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file)
     .options(**CSV_OPTIONS).csv(path))


def _restore(column: str, dtype):
    c = F.col(column)
    if isinstance(dtype, DateType):
        return F.try_to_date(c, DATE_FORMAT)
    if isinstance(dtype, TimestampType):
        return F.try_to_timestamp(c, F.lit(TIMESTAMP_FORMAT))
    if isinstance(dtype, (BooleanType, DoubleType, DecimalType, LongType, IntegerType)):
        return c.try_cast(dtype)
    return F.when(c.startswith("\\"), F.substring(c, 2, 2**31 - 1)).otherwise(c)


def read_csv(spark: SparkSession, path: str, schema: StructType,
             multi_line: bool = True) -> DataFrame:
    """Read header CSV, binding columns by header name, with declared types.

    ``multi_line`` allows quoted line breaks inside fields; each file is then
    read by one task, so parallelism comes from the number of files.
    """
    raw = (spark.read.options(**CSV_OPTIONS).option("inferSchema", "false")
           .option("multiLine", "true" if multi_line else "false").csv(path))
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    return raw.select(*[_restore(f.name, f.dataType).cast(f.dataType).alias(f.name)
                        for f in schema.fields])


def json_records(report_name: str, report: DataFrame) -> DataFrame:
    """One JSON object per report row, every column present, nulls as null."""
    record = F.to_json(F.struct(*[F.col(c) for c in report.columns]),
                       {"ignoreNullFields": "false"})
    return report.select(F.lit(report_name).alias("report"), record.alias("record"))
