"""Input guards: a missing, empty or row-less input fails with its own error.

Spark itself accepts an empty file and a header-only file and returns no
rows, which would let a cleaning run replace good output with nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class InputError(RuntimeError):
    """An input table cannot be used for a run."""


class MissingInputError(InputError):
    """The input path does not exist."""


class EmptyInputError(InputError):
    """The input exists but holds zero bytes."""


class NoRowsInputError(InputError):
    """The input has content (a header, a schema) but no rows."""


def input_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Path and size in bytes of each file at ``path``; raises MissingInputError.

    Listed with Spark's binary-file source, which reads only file metadata
    when the content column is not selected.
    """
    try:
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .load(path).select("path", "length"))
        return sorted((r["path"], r["length"]) for r in files.collect())
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise MissingInputError(f"input {path} does not exist") from exc
        raise


def guarded_read(spark: SparkSession, path: str, schema: StructType,
                 fmt: str = "parquet", **options) -> DataFrame:
    """Read ``path`` with a declared schema after checking it is usable."""
    if not any(size for _, size in input_files(spark, path)):
        raise EmptyInputError(f"input {path} is empty")
    df = spark.read.schema(schema).options(**options).format(fmt).load(path)
    if df.isEmpty():
        raise NoRowsInputError(f"input {path} holds no rows")
    return df
