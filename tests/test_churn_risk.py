"""Churn risk: ranking quality on the tables, and no influence of what came later."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from tests.conftest import table_dir
from pyspark.sql import functions as F

from ordersmith.operators.churn_risk import churn_risk
from ordersmith.plans.queries import Landing

LAST = dt.date(2024, 12, 31)
SCHEMA = "customer_id string, order_date date, status string"


def ranking_quality(scored) -> float:
    """Chance that a random lapsed customer scores higher than a random other one."""
    lapsed = [s for out, s in scored if out]
    other = [s for out, s in scored if not out]
    return sum((a > b) + (a == b) / 2 for a in lapsed for b in other) / (len(lapsed) * len(other))


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_ranks_about_as_well_as_order_counts(spark, name):
    orders = Landing(spark, table_dir(name)).parsed_orders
    day = orders.agg(F.max("order_date")).first()[0] - dt.timedelta(90)
    counts = {r.customer_id: r["count"] for r in orders.where("status = 'completed' and customer_id is not null").where(
        F.col("order_date") <= F.lit(day)).groupBy("customer_id").count().collect()}
    rows = churn_risk(orders).collect()
    assert {r.customer_id for r in rows} == set(counts) and len(rows) == len(counts)
    assert all(0 <= r.churn_risk <= 1 for r in rows)
    by_count = ranking_quality([(r.lapsed, -counts[r.customer_id]) for r in rows])
    assert ranking_quality([(r.lapsed, r.churn_risk) for r in rows]) > by_count - 0.03


def test_later_orders_do_not_change_a_score(spark):
    pick = random.Random(2)
    rows = [(f"C{pick.randrange(60)}", LAST - dt.timedelta(pick.randrange(700)), "completed") for _ in range(900)]
    rows.append((None, LAST, "pending"))
    snapshot = LAST - dt.timedelta(90)
    known = [r for r in rows if r[1] <= snapshot]
    everyone = [(f"C{i}", LAST, "completed") for i in range(60)]
    first, second = ({r.customer_id: r for r in churn_risk(spark.createDataFrame(x, SCHEMA)).collect()}
                     for x in (rows, known + everyone))
    assert first.keys() == second.keys() and not any(r.lapsed for r in second.values())
    for customer, row in first.items():
        assert row.churn_risk == pytest.approx(second[customer].churn_risk, abs=1e-9)
        assert row.lapsed == all(r[0] != customer or r[1] <= snapshot for r in rows)


def test_too_little_history(spark):
    assert churn_risk(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [("a", LAST - dt.timedelta(95), "completed"), ("b", LAST, "completed")]
    assert [tuple(r) for r in churn_risk(spark.createDataFrame(rows, SCHEMA)).collect()] == [("a", True, 0.5)]
