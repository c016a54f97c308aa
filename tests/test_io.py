"""Input guards, CSV round trips and versioned outputs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from ordersmith.plans.storage import publish, read_current
from ordersmith.schemas import RAW_ORDER_SCHEMA, TOP_CUSTOMERS_SCHEMA
from ordersmith.sources import files
from ordersmith.sources.guard import (EmptyInputError, MissingInputError, NoRowsInputError,
                                      guarded_read)


def test_guard_distinguishes_three_failures(spark):
    folder = tempfile.mkdtemp(prefix="guard-")
    with pytest.raises(MissingInputError):
        guarded_read(spark, f"{folder}/absent.csv", RAW_ORDER_SCHEMA, "csv", header="true")
    open(f"{folder}/empty.csv", "w").close()
    with pytest.raises(EmptyInputError):
        guarded_read(spark, f"{folder}/empty.csv", RAW_ORDER_SCHEMA, "csv", header="true")
    with open(f"{folder}/header.csv", "w") as fh:
        fh.write(",".join(f.name for f in RAW_ORDER_SCHEMA.fields) + "\n")
    with pytest.raises(NoRowsInputError):
        guarded_read(spark, f"{folder}/header.csv", RAW_ORDER_SCHEMA, "csv", header="true")


def test_csv_round_trip_keeps_values(spark):
    rows = [("C1", "  padded ", "Ñorth", 12345678.9, dt.date(2024, 2, 29), True),
            ("C2", None, "", 0.1 + 0.2, None, False),
            ("C3", 'quote "and", comma', None, 1e-7, dt.date(2023, 1, 1), False)]
    df = spark.createDataFrame(rows, TOP_CUSTOMERS_SCHEMA)
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    files.write_csv(df, path, single_file=True)
    back = files.read_csv(spark, path, TOP_CUSTOMERS_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())


def test_large_csv_outputs_are_split(spark):
    out = f"{tempfile.mkdtemp()}/split"
    rows = spark.range(0, 1000, 1, 1).selectExpr("id", "concat('line\n', id) AS text")
    files.write_csv(rows, out, rows_per_file=300)
    assert len([name for name in os.listdir(out) if name.endswith(".csv")]) == 4
    assert sorted(files.read_csv(spark, out, rows.schema).collect()) == rows.collect()


def test_json_records_keep_nulls(spark):
    df = spark.createDataFrame([("a", None, 1.5)], "k string, v string, x double")
    rec = files.json_records("r", df).collect()[0]
    assert rec["report"] == "r" and rec["record"] == '{"k":"a","v":null,"x":1.5}'


def test_publish_switches_versions(spark):
    table = tempfile.mkdtemp(prefix="pub-") + "/t"
    publish(spark.range(3), table)
    publish(spark.range(5), table)
    assert read_current(spark, table).count() == 5
    assert len([d for d in os.listdir(table) if d.startswith("v-")]) == 2
