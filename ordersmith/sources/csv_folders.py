"""Read folders of raw CSV files whose headers differ from file to file.

Spark binds CSV columns by position and takes the names from one file, so files with
another column order would swap their values.  Here the headers of all files are compared
first, in one job; files with equal headers are scanned together, and the scans are joined by name.
Fields may hold quotes (doubled), commas, backslashes and line breaks; a header is one line.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ordersmith.sources.guard import EmptyInputError, InputError, NoRowsInputError, input_files
from ordersmith.sources.landing import apply_null_tokens

RAW_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class MissingColumnsError(InputError):
    """A file has no column for a declared field."""


def as_pattern(path: str) -> str:
    """``path`` with characters escaped that would select several files."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """Files below ``path`` that aren't empty, by their column names in the order of the header.

    One scan hashes the first line of every file; only one file of each hash is opened again.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").text(path)
             .where(F.col("_metadata.file_block_start") == 0)
             .select(F.col("_metadata.file_path").alias("file"), F.xxhash64("value").alias("line"),
                     F.monotonically_increasing_id().alias("at")))
    alike = defaultdict(list)
    for row in lines.groupBy("file").agg(F.min_by("line", "at").alias("line")).collect():
        alike[row["line"]].append(as_pattern(unquote(row["file"])))

    groups = defaultdict(list)
    for same in alike.values():
        first = spark.read.text(same[0]).first()["value"].lstrip("\ufeff")
        groups[tuple(name.strip() for name in next(csv.reader([first])))] += same
    return {names: sorted(group) for names, group in groups.items()}


def read_csv_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of all CSV files below ``path``, with null tokens as nulls.

    Declared fields come first and get their types; a value that can't be read as such
    is null.  Columns that only some files bring follow by name, as text, null for the
    other files.  A folder that is missing, holds only empty files or only headers stops
    with an error of its own.
    """
    if not any(size for _, size in input_files(spark, path)):
        raise EmptyInputError(f"input {path} is empty")
    declared = [f.name for f in schema.fields]
    scans, extra = [], set()
    for names, group in sorted(files_by_header(spark, path).items()):
        missing = set(declared) - set(names)
        if missing:
            raise MissingColumnsError(f"{group[0]} lacks columns {sorted(missing)}")
        extra |= set(names) - set(declared)
        text = StructType([StructField(name, StringType()) for name in names])
        scans.append(spark.read.schema(text).options(**RAW_CSV_OPTIONS).csv(group))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), scans)
    if rows.isEmpty():
        raise NoRowsInputError(f"input {path} holds no rows")
    return apply_null_tokens(rows).select(
        *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields], *sorted(extra))
