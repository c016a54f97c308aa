"""Read input tables and pick bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.session import checkpointed


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents whose labels are never learnt from.

    A row without an id counts as held out.
    """
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int,
                    per_class: bool = False) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents to learn from.

    Held-out documents and rows without a label or text are left out.  The rows
    are picked in the order of a hash of their id, so a table always gives the
    same sample; with ``per_class`` each class gets half of the rows.
    """
    known = (labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.min(label).cast("int").alias("label")))
    present = docs.where(F.col("text").isNotNull()).select("doc_id").distinct()
    known = known.join(present, "doc_id", "left_semi")

    def first(rows_of: DataFrame, n: int) -> DataFrame:
        return rows_of.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)

    if per_class:
        picked = first(known.where("label = 1"), rows // 2).unionAll(
            first(known.where("label = 0"), rows - rows // 2))
    else:
        picked = first(known, rows)
    # The picked ids are at most ``rows`` pairs of numbers, so they can be broadcast.
    return (docs.where(F.col("text").isNotNull()).select("doc_id", "text")
            .join(F.broadcast(picked), "doc_id"))


#: A table of keys and numbers with at most so many rows may be broadcast: about
#: 50 MB.  Larger ones are shuffled.
BROADCAST_ROWS = 1_000_000


def bounded(small: DataFrame) -> DataFrame:
    """``small``, marked for broadcast if a count shows that its size allows it.

    For stored or cheap tables of a few numbers a row, since it counts the rows.
    """
    return F.broadcast(small) if small.count() <= BROADCAST_ROWS else small


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``number`` from 0 in the given order, without sorting all in one task.

    Each task numbers a range of rows; only the number of rows of each range is gathered.
    """
    ranges = checkpointed(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                          .withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    sizes = {r["part"]: r["count"] for r in ranges.groupBy(part.alias("part")).count().collect()}
    starts = [0]
    for i in range(max(sizes, default=0)):
        starts.append(starts[-1] + sizes.get(i, 0))
    within = F.col("_at") - F.shiftleft(part, 33)
    return ranges.withColumn("number", within + F.lit(starts)[part]).drop("_at")
