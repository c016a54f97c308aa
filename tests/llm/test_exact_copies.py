"""Equal texts: against a plain grouping, over several deliveries and after a restart."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from ordersmith.llm.exact_copies import DigestIndex, mark_copies, text_digests
from ordersmith.llm.queries import find_exact_copies
from ordersmith.session import fresh_work_dir

SCHEMA = "doc_id long, text string, keep_id string, digest string"  # extra columns with clashing names


def marked(rows: list) -> dict:
    return {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows}


def test_largest_id_of_each_text_stays(spark):
    texts = ["a", "A", "a ", None, "", "long " * 50_000] + ["hot"] * 30 + ["a", "long " * 50_000]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, "alone", "x", "y"), (None, "hot", "x", "y")]
    digests = text_digests(spark.createDataFrame(rows, SCHEMA))
    index = DigestIndex(spark, fresh_work_dir(spark, "copies-test"), buckets=4)
    index.add(digests)
    got = mark_copies(digests, index).collect()
    assert len(got) == len(rows)
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    for text, ids in groups.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        last = max((i for i in ids if i is not None), default=None)
        found = sorted((str(r.doc_id), r.keep_id, r.group_size, r.kept) for r in got if r.text_sha256 == digest)
        assert found == sorted((str(i), last, len(ids), i == last) for i in ids)


def test_later_deliveries_keep_what_is_known(spark):
    path = fresh_work_dir(spark, "copies-test")
    first = text_digests(spark.createDataFrame([(5, "a"), (6, "b"), (7, "b")], "doc_id long, text string"))
    second = text_digests(spark.createDataFrame([(8, "a"), (1, "c"), (2, "c")], "doc_id long, text string"))
    DigestIndex(spark, path, buckets=4).add(first)
    index = DigestIndex(spark, path, buckets=4)  # as a later session opens it
    for _ in range(2):  # a delivery added again changes nothing
        index.add(second)
    assert sorted(r.keep_id for r in index.rows().collect()) == [2, 5, 7]
    assert marked(mark_copies(second, index).collect()) == {8: (5, 1, False), 1: (2, 2, False), 2: (2, 2, True)}


def test_lookup_does_not_move_the_index(spark):
    index = DigestIndex(spark, fresh_work_dir(spark, "copies-test"), buckets=8)
    new = spark.range(5).select(F.col("id").cast("string").cast("binary").alias("digest"))
    plan = new.join(index.rows(), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1


def test_index_has_one_file_for_each_shuffle_partition(spark, monkeypatch):
    folder = fresh_work_dir(spark, "copies-test")
    spark.range(500).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text")).write.parquet(
        f"{folder}/documents.parquet")
    monkeypatch.setattr("ordersmith.llm.queries.fresh_work_dir", lambda *_: f"{folder}/index")
    assert find_exact_copies(spark, folder).count() == 500
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(spark.read.parquet(f"{folder}/index").inputFiles()) == 2 * partitions  # two deliveries


def test_empty_table(spark):
    digests = text_digests(spark.createDataFrame([], "doc_id long, text string"))
    index = DigestIndex(spark, fresh_work_dir(spark, "copies-test"), buckets=2)
    index.add(digests)
    assert mark_copies(digests, index).collect() == []
