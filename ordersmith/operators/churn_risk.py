"""How likely each customer is to place no completed order in the coming weeks.

A snapshot is a day at which customers are judged by their completed orders up to that
day; who lapsed is known once the following ``HORIZON`` days are over.  A logistic
regression learns from earlier snapshots, all of whose outcomes were known on the day to be
scored, so nothing later than that day influences a score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.operators.enrich import completed
from ordersmith.operators.reports import CHURN_DAYS
from ordersmith.session import checkpointed

HORIZON = CHURN_DAYS
#: Earlier snapshots to learn from, each a horizon before the next one.
TRAINING_SNAPSHOTS = 4
#: Logarithms of numbers of orders and of days up to the snapshot.
FEATURES = ("recent", "before", "older", "since_last", "since_first")

SCHEMA = "customer_id string, lapsed boolean, churn_risk double"


def snapshots(orders: DataFrame, days: list[dt.date]) -> DataFrame:
    """Features and outcome of every customer at each of ``days`` by which they had ordered.

    All snapshots come from one aggregation, so orders are read and shuffled once.
    """
    date = F.col("order_date")

    def at(day: dt.date):
        age = F.datediff(F.lit(day), date)

        def count(first: int, last: int | None = None):
            return F.log1p(F.count_if((age >= first) & (F.lit(True) if last is None else age < last)))

        known = age >= 0
        return F.struct(
            F.lit(day).alias("day"), F.count_if(known).alias("orders"),
            (F.count_if((age < 0) & (age >= -HORIZON)) == 0).alias("lapsed"),
            count(0, HORIZON).alias("recent"), count(HORIZON, 2 * HORIZON).alias("before"),
            count(2 * HORIZON).alias("older"), F.log1p(F.min(F.when(known, age))).alias("since_last"),
            F.log1p(F.max(F.when(known, age))).alias("since_first"))

    found = (completed(orders).where("customer_id is not null and order_date is not null")
             .groupBy("customer_id").agg(F.array(*[at(day) for day in days]).alias("at")))
    return found.select("customer_id", F.inline("at")).where("orders > 0").drop("orders")


def churn_risk(orders: DataFrame) -> DataFrame:
    """Probability of lapsing for every customer who had ordered by the latest full snapshot.

    That snapshot lies ``HORIZON`` days before the latest order date, so ``lapsed`` tells
    what happened.  Where earlier snapshots have no customers, or all had the same outcome,
    the share of them that lapsed is everyone's risk (one half without any).
    """
    last = orders.agg(F.max("order_date")).first()[0]
    if last is None:
        return orders.sparkSession.createDataFrame([], SCHEMA)
    days = [last - dt.timedelta(HORIZON * (i + 1)) for i in range(TRAINING_SNAPSHOTS + 1)]
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        checkpointed(snapshots(orders, days)))
    now, earlier = rows.where(F.col("day") == days[0]), rows.where(F.col("day") < days[0])
    earlier = earlier.withColumn("label", F.col("lapsed").cast("double"))
    share = earlier.agg(F.avg("label")).first()[0]
    if share is None or share in (0, 1):
        return now.select("customer_id", "lapsed", F.lit(0.5 if share is None else share).alias("churn_risk"))
    scored = LogisticRegression(regParam=1e-2).fit(earlier).transform(now)
    return scored.select("customer_id", "lapsed", vector_to_array("probability")[1].alias("churn_risk"))
