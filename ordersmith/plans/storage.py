"""Versioned table outputs with an atomic switch to the new version.

A table folder holds immutable versions (``v-<id>/``) and a ``commits/``
log.  Writing a table writes a new version folder first and then appends
one commit record naming it; readers follow the latest commit.  A run that
stops part way leaves at most an uncommitted version that nobody reads, so
"overwrite" never exposes partial output and never deletes earlier data.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

COMMIT_SCHEMA = StructType([
    StructField("version", StringType()), StructField("committed_at_ns", LongType()),
    StructField("fmt", StringType()), StructField("run_id", StringType()),
])


def publish(df: DataFrame, table_dir: str, fmt: str = "parquet", run_id: str = "",
            options: dict[str, str] | None = None, single_file: bool = False) -> str:
    """Write ``df`` as a new version of ``table_dir`` and commit it."""
    spark = df.sparkSession
    version = f"v-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").format(fmt).options(**(options or {})).save(
        f"{table_dir}/{version}")
    record = spark.createDataFrame([(version, time.time_ns(), fmt, run_id)], COMMIT_SCHEMA)
    record.coalesce(1).write.mode("append").json(f"{table_dir}/commits")
    return f"{table_dir}/{version}"


def committed(spark: SparkSession, table_dir: str) -> DataFrame:
    """All commit records of a table (empty when nothing was committed)."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).json(f"{table_dir}/commits")
    except AnalysisException as error:
        # Any other failure must not pass for a table without commits.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], COMMIT_SCHEMA)


def current_version(spark: SparkSession, table_dir: str) -> tuple[str, str] | None:
    """``(path, fmt)`` of the latest committed version, or None."""
    row = committed(spark, table_dir).agg(
        F.max_by(F.struct("version", "fmt"), "committed_at_ns").alias("v")).first()
    if row is None or row["v"] is None:
        return None
    return f"{table_dir}/{row['v']['version']}", row["v"]["fmt"]


def read_current(spark: SparkSession, table_dir: str, schema: StructType | None = None,
                 options: dict[str, str] | None = None) -> DataFrame:
    """Read the latest committed version of ``table_dir``."""
    found = current_version(spark, table_dir)
    if found is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    path, fmt = found
    reader = spark.read.options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.format(fmt).load(path)
