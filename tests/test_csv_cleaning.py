"""Cleaning folders of raw CSV files, on small files written by hand."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pytest

from ordersmith.plans.jobs import read_cleaned, run_csv_cleaning_job
from ordersmith.schemas import RAW_ORDER_SCHEMA
from ordersmith.sources.csv_folders import MissingColumnsError, files_by_header, read_csv_folder
from ordersmith.sources.files import json_records
from ordersmith.sources.guard import EmptyInputError, MissingInputError, NoRowsInputError

DAY = "2024-03-01T10:00:00Z"

ORDERS_A = f'''\
order_id,customer_id,product,amount,order_date,status,source_file,received_at
O1,C1,"Pen, ""blue""",10,2024-01-05,done,a.csv,{DAY}
O2,C1,"Pen, ""blue""",,05/01/2024, refund ,a.csv,{DAY}
NA,,Ink,3,2024-01-05,done,a.csv,{DAY}
'''
# The same columns in another order, and one that the rules don't know.
ORDERS_B = f'''\
\ufeffstatus,note,amount,received_at,source_file,order_date,product,customer_id,order_id
COMPLETED,"two
lines, a \\ and ""quotes"" ",20.5,{DAY},b.csv,01-06-2024,"Pen, ""blue""",C2,O3
odd,nan,-,{DAY},b.csv,,Unknown,C2,O4
'''
CUSTOMERS = f'''\
email,name,customer_id,region,signup_date,source_file,received_at,vip
ANN@X.ORG, Ann ,C1,,2023-01-01,c.csv,{DAY},no
ann@x.org,Anna,C1,North,2023-02-01,c.csv,{DAY},yes
bob,Bob,C2,South,NA,c.csv,{DAY},
'''


def folder(path, **files: str) -> str:
    os.makedirs(path, exist_ok=True)
    for name, text in files.items():
        (path / f"{name}.csv").write_text(text, encoding="utf-8", newline="")
    return str(path)


def test_columns_are_bound_by_header(spark, tmp_path):
    customers = folder(tmp_path / "customers", c=CUSTOMERS)
    orders = folder(tmp_path / "orders", **{"a": ORDERS_A, "b [1]": ORDERS_B, "empty": ""})
    report = run_csv_cleaning_job(spark, customers, orders, str(tmp_path / "out"))
    stored_customers, stored_orders = read_cleaned(spark, str(tmp_path / "out"))

    day, pen = dt.date(2024, 1, 5), 'Pen, "blue"'
    got = {r.order_id: r for r in stored_orders.collect()}
    assert [tuple(got[i])[:6] for i in ("O1", "O2", "O3", "O4")] == [
        ("O1", "C1", pen, Decimal("10"), day, "completed"),
        ("O2", "C1", pen, Decimal("15.25"), day, "refunded"),  # the median of its product
        ("O3", "C2", pen, Decimal("20.5"), dt.date(2024, 1, 6), "completed"),
        ("O4", "C2", "Unknown", None, None, "odd")]
    assert got["O3"].note == 'two\nlines, a \\ and "quotes" ' and got["O1"].note is got["O4"].note is None
    assert got["O3"].received_at == dt.datetime(2024, 3, 1, 10) and len(got) == 4
    assert {(r.customer_id, r.name, r.email, r.region, r.is_valid_email, r.vip)
            for r in stored_customers.collect()} == {
        ("C1", "Anna", "ann@x.org", "North", True, "yes"), ("C2", "Bob", "bob", "South", False, None)}

    values = {(r.table_name, r.metric, r.column_name): r.value for r in report.collect()}
    assert values["orders", "rows_before", None] == 5 and values["orders", "rows_after", None] == 4
    assert values["orders", "unrecoverable_dropped", None] == 1
    assert values["orders", "nulls_before", "amount"] == 2 and values["orders", "nulls_after", "amount"] == 1
    assert values["customers", "duplicates_removed", None] == 1
    assert values["customers", "nulls_before", "region"] == 1 and values["customers", "nulls_after", "region"] == 0


def test_each_unusable_input_has_its_own_error(spark, tmp_path):
    header = ORDERS_A.splitlines()[0] + "\n"
    cases = {MissingInputError: str(tmp_path / "absent"),
             EmptyInputError: folder(tmp_path / "empty", a="", b=""),
             NoRowsInputError: folder(tmp_path / "headers", a=header, b=""),
             MissingColumnsError: folder(tmp_path / "other", a="order_id,status\nO1,done\n")}
    for error, path in cases.items():
        with pytest.raises(error) as caught:
            read_csv_folder(spark, path, RAW_ORDER_SCHEMA)
        assert caught.type is error


def test_json_records_keep_nulls(spark):
    report = spark.createDataFrame([("North", None, 1.5), (None, True, None)], "region string, churned boolean, x double")
    got = [(r.report, json.loads(r.record)) for r in json_records("regions", report).collect()]
    assert got == [("regions", {"region": "North", "churned": None, "x": 1.5}),
                   ("regions", {"region": None, "churned": True, "x": None})]


def test_headers_are_read_together(spark, tmp_path):
    names = [f"100% é+{i} [{i}]" for i in range(40)]
    path = folder(tmp_path / "orders", **{name: ORDERS_A if i % 2 else ORDERS_B for i, name in enumerate(names)})
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup
    before = max(jobs(), default=-1)
    groups = files_by_header(spark, path)
    assert max(jobs(), default=-1) - before < 20
    found = {header[0]: sorted(file.rsplit("/", 1)[1] for file in files) for header, files in groups.items()}
    escaped = [name.replace("[", "\\[").replace("]", "\\]") + ".csv" for name in names]
    assert found == {"order_id": sorted(escaped[1::2]), "status": sorted(escaped[::2])}
    assert read_csv_folder(spark, path, RAW_ORDER_SCHEMA).count() == 20 * 3 + 20 * 2
