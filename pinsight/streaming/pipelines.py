"""Streaming pipelines over topic envelopes.

Each pipeline is the batch cleaning applied to a stream, plus one sink:

- posts: cleaned posts appended per micro-batch;
- category counts: a running count per category, re-published in full after
  every trigger (complete mode);
- window followers: per category and closed 30-minute window of message
  time, the rounded mean and largest follower count, emitted once when a
  5-minute watermark passes the window end (append mode);
- archive: raw messages landed in the lake as JSON records.

Landed copies of a topic can deliver a message again; each is passed on once
(see :mod:`pinsight.streaming.redelivery`). Kafka never re-delivers an offset
into a query, so for a Kafka source this can be turned off.

The ``*_query`` functions start a pipeline on any envelope stream with a
checkpoint and a writer, so the same code serves Kafka in production and
file-backed topics in tests.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pinsight.functions.cleaning import split_tags
from pinsight.functions.decode import utf8_text
from pinsight.functions.serialize import object_key
from pinsight.functions.stats import rounded_mean, utc_day
from pinsight.operators.messages import (
    clean_posts,
    decode_messages,
    decode_payloads,
    empty_post,
)
from pinsight.schema import CONTENT_FIELDS, MESSAGE_ID, POSITION_FIELDS, POST_FIELDS, WATERMARK, WINDOW
from pinsight.streaming.redelivery import pass_once

BatchWriter = Callable[[DataFrame, int], None]

# Columns of a cleaned post row: the eleven fields and the delivery position.
CLEAN_COLUMNS = (*POST_FIELDS, *POSITION_FIELDS)

# Post fields that the follower statistics read.
FOLLOWER_FIELDS = ("category", "follower_count")

# Lake archives are laid out by UTC day of message time, one folder per day.
ARCHIVE_PARTITION = "day"

# Timestamps in lake records keep microseconds and an explicit offset.
JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def cleaned_stream(
    envelopes: DataFrame, deduplicate: bool = True, fields: Sequence[str] = POST_FIELDS
) -> DataFrame:
    """Decoded, cleaned, non-empty posts with topic and position, one row per message.

    ``fields`` are the post fields that the pipeline reads; no others are
    parsed but those that tell whether a post is empty, nor kept.
    """
    needed = [f for f in POST_FIELDS if f in fields or f in CONTENT_FIELDS]
    cleaned = clean_posts(decode_messages(envelopes, needed))
    kept = [c for c in cleaned.columns if c in fields or c not in POST_FIELDS]
    marked = cleaned.select(*kept, empty_post().alias("_empty"))
    return (pass_once(marked) if deduplicate else marked).where(~F.col("_empty")).select(*kept)


def category_counts(cleaned: DataFrame) -> DataFrame:
    """Running count of cleaned messages per category; no event-time cutoff."""
    return cleaned.groupBy("category").agg(F.count(F.lit(1)).alias("count"))


def category_mean_followers(cleaned: DataFrame) -> DataFrame:
    """Running rounded mean follower count per category, with message counts; no cutoff."""
    return cleaned.groupBy("category").agg(
        rounded_mean("follower_count").alias("mean_follower_count"),
        F.count(F.lit(1)).alias("posts"),
        F.count("follower_count").alias("posts_with_followers"),
    )


def window_followers(cleaned: DataFrame, window: str = WINDOW, delay: str = WATERMARK) -> DataFrame:
    """Per category and tumbling window: rounded mean and largest follower count."""
    return (
        cleaned.withWatermark("timestamp", delay)
        .groupBy("category", F.window("timestamp", window))
        .agg(
            rounded_mean("follower_count").alias("mean_follower_count"),
            F.max("follower_count").alias("max_follower_count"),
        )
        .select(
            "category",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "mean_follower_count",
            "max_follower_count",
        )
    )


def window_tags(cleaned: DataFrame, window: str = WINDOW, delay: str = WATERMARK) -> DataFrame:
    """Per tag and closed window: the posts that were sent with it, and those of the window before.

    A post sent again within a window counts once. First each window's posts are
    told apart. Then every two windows in a row are one longer window, which
    closes with the later of them; what no open one needs is forgotten. Rows
    without a tag stay in, as a filter here would also hide their times from the
    watermark.
    """
    both = f"{int(2 * pd.Timedelta(window).total_seconds())} seconds"
    tag = F.explode_outer(split_tags("tag_list")).alias("tag")
    posts = (
        cleaned.withWatermark("timestamp", delay)
        .select("timestamp", "index", tag)
        .groupBy(F.window("timestamp", window), "tag", F.when(F.col("tag").isNotNull(), F.col("index")).alias("index"))
        .agg(F.count(F.lit(1)).alias("messages"))
        .select(F.window_time("window").alias("sent"), F.col("window.end").alias("end"), "tag", "index")
    )
    last = F.col("end") == F.col("both.end")
    return (
        posts.select(F.window("sent", both, window).alias("both"), "end", "tag", "index")
        .groupBy("both", "tag")
        .agg(F.count(F.when(last, F.col("index"))).alias("posts"), F.count(F.when(~last, F.col("index"))).alias("previous_posts"))
        .select((F.col("both.end") - F.expr(f"INTERVAL '{window}'")).alias("window_start"), F.col("both.end").alias("window_end"), "tag", "posts", "previous_posts")
    )


def rising_tags(counts: DataFrame, k: int) -> DataFrame:
    """Of each window of :func:`window_tags`, the ``k`` tags whose posts rose most; ties go to the lower name."""
    order = Window.partitionBy("window_start", "window_end").orderBy(F.desc("rise"), "tag")
    return (
        counts.withColumn("rise", F.col("posts") - F.col("previous_posts"))
        .where((F.col("rise") > 0) & F.col("tag").isNotNull())
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("window_start", "window_end", "rank", "tag", "posts", "previous_posts", "rise")
    )


def archive_records(envelopes: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Raw messages as lake records: object key, payload text and delivery position.

    The object key comes from the decoded index; NULL when the payload has none.
    """
    text = envelopes.select(*MESSAGE_ID, "timestamp", utf8_text(F.col("value")).alias("value"))
    decoded = decode_payloads(
        text, "value", keep=(*MESSAGE_ID, "timestamp", "value"), fields=("index",)
    )
    records = decoded.select(
        object_key(F.col("index")).alias("object_key"),
        "value",
        *POSITION_FIELDS,
        "topic",
        utc_day(F.col("timestamp")).alias(ARCHIVE_PARTITION),
    )
    return pass_once(records) if deduplicate else records


def post_records(envelopes: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Decoded, uncleaned posts with an index, as lake records with object key and position."""
    records = decode_messages(envelopes).select(
        object_key(F.col("index")).alias("object_key"),
        *POST_FIELDS,
        *POSITION_FIELDS,
        "topic",
        utc_day(F.col("timestamp")).alias(ARCHIVE_PARTITION),
    )
    return (pass_once(records) if deduplicate else records).where(F.col("index").isNotNull())


def start_batches(
    frame: DataFrame,
    writer: BatchWriter,
    checkpoint: str,
    output_mode: str = "append",
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``frame`` with a ``foreachBatch`` writer and a checkpoint.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; by default the
    query processes everything available and stops.
    """
    stream = (
        frame.writeStream.foreachBatch(writer)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    if name:
        stream = stream.queryName(name)
    return stream.start()


def start_json_sink(
    frame: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    partition_by: tuple[str, ...] = (),
) -> StreamingQuery:
    """Append ``frame`` to a JSON Lines folder with Spark's exactly-once file sink.

    ``partition_by`` columns become folder levels, so readers filtering on
    them skip whole folders.
    """
    writer = frame.writeStream.format("json")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    stream = (
        writer.option("path", path)
        .option("checkpointLocation", checkpoint)
        .option("timestampFormat", JSON_TIMESTAMP)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
    )
    return stream.start()


def posts_query(
    envelopes: DataFrame, writer: BatchWriter, checkpoint: str, deduplicate: bool = True, **options
) -> StreamingQuery:
    """Start the posts pipeline: cleaned, timestamped posts appended through ``writer``.

    ``envelopes`` is any topic stream (Kafka in production, where
    ``deduplicate=False`` suits); ``options`` go to :func:`start_batches`.
    """
    posts = cleaned_stream(envelopes, deduplicate).select(*CLEAN_COLUMNS)
    return start_batches(posts, writer, checkpoint, **options)


def category_counts_query(
    envelopes: DataFrame, writer: BatchWriter, checkpoint: str, deduplicate: bool = True, **options
) -> StreamingQuery:
    """Start the running count per category; ``writer`` receives the complete table each trigger."""
    counts = category_counts(cleaned_stream(envelopes, deduplicate, ("category",)))
    return start_batches(counts, writer, checkpoint, output_mode="complete", **options)


def window_followers_query(
    envelopes: DataFrame, writer: BatchWriter, checkpoint: str, deduplicate: bool = True, **options
) -> StreamingQuery:
    """Start the window statistics pipeline; ``writer`` receives each closed window once."""
    stats = window_followers(cleaned_stream(envelopes, deduplicate, FOLLOWER_FIELDS))
    return start_batches(stats, writer, checkpoint, **options)


def archive_query(
    envelopes: DataFrame, lake: str, checkpoint: str, deduplicate: bool = True, raw: bool = False
) -> StreamingQuery:
    """Start the archiver: messages landed as JSON records under day folders of ``lake``.

    With ``raw`` each record holds the payload text; otherwise the decoded,
    uncleaned post fields of messages that carry an index.
    """
    records = archive_records(envelopes, deduplicate) if raw else post_records(envelopes, deduplicate)
    return start_json_sink(records, lake, checkpoint, partition_by=(ARCHIVE_PARTITION,))
