"""Find documents with equal texts through a stored index of text digests.

The index is a Parquet table of one row per text, bucketed and sorted by digest.  New
documents are looked up with a sort-merge anti-join that moves only them, never the
index, and the digests not found are appended.  Texts are equal when every character
is; a null text counts as empty.  A document without an id is kept only where all
documents with its text have none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.session import checkpointed

#: Groups that hold more than this part of all documents are joined by broadcast, so that
#: none of them fills one task.  There can't be more such groups than 1000.
HOT_PART = 1000


class DigestIndex:
    """Digests of all texts seen so far, each with the document that stays.

    ``path`` is a folder on shared storage.  A later session that names it again, with
    the same number of buckets, goes on with what it holds.  Adding documents twice, as
    after a stopped run, changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.buckets = spark, buckets
        self.table = f"text_digests_{uuid.uuid4().hex}"
        spark.sql(f"CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS "
                  f"LOCATION '{path}'")

    def rows(self) -> DataFrame:
        return self.spark.table(self.table).hint("merge")

    def add(self, digests: DataFrame) -> None:
        """Append the texts of ``digests`` that are new; of equal ones the largest id stays.

        A text that the index already knows keeps its document, whatever the new ids are.
        """
        texts = digests.groupBy("digest").agg(F.max("doc_id").cast("long").alias("keep_id"))
        (texts.join(self.rows(), "digest", "left_anti").repartition(self.buckets, "digest")
         .write.insertInto(self.table))


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 ``digest`` of each whole text, stored for several uses."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    return checkpointed(docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest")))


def mark_copies(digests: DataFrame, index: DigestIndex) -> DataFrame:
    """One row per document: the one that stays for its text, and how many share the text.

    All ``digests`` must have been added to ``index``.  ``kept`` is true for the document
    that stays, on each of its rows if the table repeats it.
    """
    groups = checkpointed(digests.groupBy("digest").agg(F.count("*").alias("group_size"))
                          .join(index.rows(), "digest"))
    hot = F.broadcast(groups.where(F.col("group_size") > digests.count() / HOT_PART))
    found = digests.join(hot, "digest").unionByName(
        digests.join(hot, "digest", "left_anti").join(groups, "digest"))
    return found.select("doc_id", F.col("keep_id").cast(digests.schema["doc_id"].dataType).alias("keep_id"),
                        "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))
