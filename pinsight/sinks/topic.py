"""Publish posts as unkeyed JSON messages.

In production messages go to Kafka through Spark's Kafka sink. A
:class:`FileTopic` keeps the same envelope layout in a Parquet folder, which
Spark can replay as a stream; it assigns partitions and dense offsets the way
a broker would and records a receipt (partition, offset) per message.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinsight.functions.serialize import to_json_keep_nulls
from pinsight.operators.ordinal import sequence_numbers
from pinsight.schema import ENVELOPE, POST_FIELDS


@dataclass(frozen=True)
class FileTopic:
    """A topic stored as Parquet: envelopes under ``messages``, receipts under ``receipts``."""

    path: str
    name: str = "posts"
    partitions: int = 4

    @property
    def messages(self) -> str:
        return f"{self.path}/messages"

    @property
    def receipts(self) -> str:
        return f"{self.path}/receipts"


def post_message_value(*fields: str) -> F.Column:
    """UTF-8 JSON bytes of the contract fields, as the ingest endpoint publishes them."""
    return F.encode(to_json_keep_nulls(*(fields or POST_FIELDS)), "UTF-8")


def _end_offsets(topic: FileTopic, spark) -> DataFrame | None:
    """Next offset per partition of a topic that already holds messages; None for a new topic."""
    try:
        existing = spark.read.schema(ENVELOPE).parquet(topic.messages)
    except AnalysisException:
        return None
    return existing.groupBy("partition").agg((F.max("offset") + 1).alias("_start"))


def publish_posts(
    posts: DataFrame,
    topic: FileTopic,
    order: Sequence[str],
    receipt_keys: Sequence[str],
    timestamp: str | None = None,
) -> DataFrame:
    """Append one unkeyed message per row of ``posts`` to a file-backed topic.

    Rows are spread over the topic's partitions by a hash of
    ``receipt_keys``; within a partition offsets continue from the current
    end, following ``order``. The message time is the ``timestamp`` column
    (by default the first ``order`` column). Returns the receipts:
    ``receipt_keys`` with topic, partition and offset.
    """
    spark = posts.sparkSession
    ts = timestamp or order[0]
    carried = list(dict.fromkeys([*receipt_keys, *order, ts]))
    routed = posts.select(
        *carried,
        post_message_value().alias("value"),
        F.pmod(F.xxhash64(*receipt_keys), F.lit(topic.partitions)).cast("int").alias("partition"),
    )
    numbered = sequence_numbers(routed, order=list(order), group=["partition"], name="_seq")
    ends = _end_offsets(topic, spark)
    if ends is not None:
        numbered = numbered.join(F.broadcast(ends), on="partition", how="left")
        offset = F.coalesce(F.col("_start"), F.lit(0)) + F.col("_seq")
    else:
        offset = F.col("_seq")
    # Both writes below must see the same offsets even if a cached copy were
    # lost, and end offsets change once the envelopes are written: checkpoint.
    numbered = numbered.withColumn("offset", offset.cast("bigint")).checkpoint()
    envelopes = numbered.select(
        F.lit(None).cast("binary").alias("key"),
        "value",
        F.lit(topic.name).alias("topic"),
        "partition",
        "offset",
        F.col(ts).cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    envelopes.write.mode("append").parquet(topic.messages)
    receipts = numbered.select(*receipt_keys, F.lit(topic.name).alias("topic"), "partition", "offset")
    receipts.write.mode("append").parquet(topic.receipts)
    return spark.read.parquet(topic.receipts)


def publish_to_kafka(values: DataFrame, servers: str, topic: str) -> None:
    """Publish a ``value`` column to Kafka as unkeyed messages (needs the Kafka connector)."""
    values.select(F.col("value")).write.format("kafka").option(
        "kafka.bootstrap.servers", servers
    ).option("topic", topic).save()
