"""Queries of this package: functions of a session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm import (decontamination, exact_copies, extraction, packing, personal_data,
                            quality, similarity, toxicity, warc)
from ordersmith.llm.tables import table
from ordersmith.session import fresh_work_dir


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document."""
    return personal_data.personal_data(table(spark, folder, "documents"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    return quality.quality_scores(table(spark, folder, "documents"),
                                  table(spark, folder, "labels"))


def find_leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, also with other numbers and names."""
    return decontamination.leaks(table(spark, folder, "documents"),
                                 table(spark, folder, "benchmark"))


def join_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose four-word shingles overlap by 85 % or more."""
    return similarity.near_duplicates(table(spark, folder, "documents"), size=4, percent=85)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Store all pages as WARC records and tell what can be read back of each."""
    pages = table(spark, folder, "pages")
    path = fresh_work_dir(spark, "page-archive")
    warc.write_archive(pages, path)
    kind = pages.schema["page_id"].dataType
    return warc.read_archive(spark, path).select(
        F.col("page_id").cast(kind).alias("page_id"), "payload_bytes",
        F.col("digest").alias("payload_digest"), "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extraction.extract_text(table(spark, folder, "pages"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled ones."""
    return toxicity.toxicity_scores(table(spark, folder, "documents"),
                                    table(spark, folder, "labels"))


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with equal texts, of which the one with the largest id stays.

    The index keeps what it saw first, so the upper half of the ids is added first.  It has
    a bucket for each shuffle partition, so that every task writes one file.
    """
    digests = exact_copies.text_digests(table(spark, folder, "documents"))
    index = exact_copies.DigestIndex(spark, fresh_work_dir(spark, "text-digests"),
                                     int(spark.conf.get("spark.sql.shuffle.partitions")))
    middle = digests.agg((F.min("doc_id") + F.max("doc_id")) / 2).first()[0]
    upper = F.coalesce(F.col("doc_id") > F.lit(middle), F.lit(False))
    for part in (digests.where(upper), digests.where(~upper)):
        index.add(part)
    return exact_copies.mark_copies(digests, index)
