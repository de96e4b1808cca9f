"""Micro-batch writers are idempotent; the topic publisher continues offsets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pinsight.sinks.tables import append_batches, replace_snapshot
from pinsight.sinks.topic import FileTopic, publish_posts
from pinsight.schema import POST_FIELDS


def test_replayed_batch_replaces_its_own_output(spark, tmp_path):
    table = str(tmp_path / "t")
    write = append_batches(table)
    write(spark.range(3).toDF("x"), 0)
    write(spark.range(5).toDF("x"), 1)
    write(spark.range(5).toDF("x"), 1)
    rows = spark.read.parquet(table)
    assert rows.count() == 8
    assert rows.where(F.col("batch_id") == 1).count() == 5


def test_readers_see_whole_snapshots_only(spark, tmp_path):
    write = replace_snapshot("snapshot_test", str(tmp_path / "it's"))
    write(spark.range(3).toDF("x"), 0)
    before = spark.table("snapshot_test")
    failing = spark.range(2).select(F.raise_error(F.lit("made to fail for the test")).cast("bigint").alias("x"))
    with pytest.raises(Exception, match="made to fail"):
        write(failing, 1)
    assert sorted(r.x for r in spark.table("snapshot_test").collect()) == [0, 1, 2]
    write(spark.range(2).toDF("x"), 1)
    assert sorted(r.x for r in spark.table("snapshot_test").collect()) == [0, 1]
    assert before.count() == 3  # a query planned earlier still has its files
    write(spark.range(0).toDF("x"), 2)
    assert spark.table("snapshot_test").count() == 0
    spark.sql("DROP TABLE snapshot_test")


def test_publishing_twice_continues_offsets(spark, tmp_path):
    # Made-up posts for the publisher; only field presence matters.
    topic = FileTopic(str(tmp_path / "topic"), partitions=2)
    posts = spark.range(10).select(
        F.col("id").alias("request_id"),
        F.timestamp_seconds(F.col("id")).alias("received_at"),
        *[F.col("id").cast("string" if f not in ("index", "downloaded") else "bigint").alias(f) for f in POST_FIELDS],
    ).withColumn("downloaded", F.col("downloaded").cast("int"))
    publish_posts(posts.where("request_id < 6"), topic, ["received_at", "request_id"], ["request_id"])
    publish_posts(posts.where("request_id >= 6"), topic, ["received_at", "request_id"], ["request_id"])
    messages = spark.read.parquet(topic.messages)
    per_partition = messages.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("offset").alias("d"), F.max("offset").alias("hi")
    ).collect()
    assert sum(r.n for r in per_partition) == 10
    assert all(r.n == r.d == r.hi + 1 for r in per_partition)
    receipts = spark.read.parquet(topic.receipts)
    assert receipts.select("request_id").distinct().count() == 10
