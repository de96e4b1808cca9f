"""Streaming jobs over the post topic, each run to the end of its input.

Every job reads the topic as a stream from the earliest message, writes
through a checkpointed sink and returns the sink's content once the
available input is consumed. By default sink and checkpoint are new folders
under the session's work root; the main jobs also take an explicit output
folder and checkpoint, and re-running them with the same pair continues
where the last run stopped. Jobs that replace a whole table take its name in
the catalog instead of a folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import StreamingQueryException

from pinsight.config import run_folder
from pinsight.operators.latest import latest_by_key
from pinsight.plans.ingest import run_ingest
from pinsight.plans.topic import newest_before, rank_categories_per_window
from pinsight.schema import ENVELOPE, MESSAGE_ID, POSITION_FIELDS, POST_FIELDS, RAW_POST, WATERMARK
from pinsight.sinks.tables import (
    BATCH_COLUMN,
    append_batches,
    console_preview,
    fan_out,
    replace_snapshot,
)
from pinsight.sinks.topic import FileTopic
from pinsight.sources.lake import read_json_lake
from pinsight.sources.tables import topic_envelopes
from pinsight.sources.topic import envelope_file_stream, topic_table_stream
from pinsight.streaming.pipelines import (
    CLEAN_COLUMNS,
    FOLLOWER_FIELDS,
    JSON_TIMESTAMP,
    BatchWriter,
    archive_query,
    category_counts,
    category_counts_query,
    category_mean_followers,
    cleaned_stream,
    posts_query,
    rising_tags,
    start_batches,
    window_followers,
    window_followers_query,
    window_tags,
)
from pinsight.streaming.progress import ProgressTable
from pinsight.streaming.redelivery import pass_once
from pinsight.streaming.replay import land_for_replay, replay_stream

# Lake record written by the archiver: object key, raw post, delivery position.
LAKE_RECORD = T.StructType(
    [T.StructField("object_key", T.StringType()), *RAW_POST.fields]
    + [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("topic", T.StringType()),
    ]
)
RAW_MESSAGE_RECORD = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("topic", T.StringType()),
    ]
)


def _read_batches(spark: SparkSession, table: str, columns) -> DataFrame:
    return spark.read.parquet(table).drop(BATCH_COLUMN).select(*columns)


def _await(query) -> None:
    query.awaitTermination()


PLANNED_STOP = "planned stop after writing micro-batch"


def _crash_after(writer: BatchWriter, batch: int) -> BatchWriter:
    """Wrap ``writer`` so the query fails right after writing ``batch``, before its commit."""
    armed = {"on": True}

    def write(df: DataFrame, batch_id: int) -> None:
        writer(df, batch_id)
        if armed["on"] and batch_id == batch:
            armed["on"] = False
            raise RuntimeError(f"{PLANNED_STOP} {batch}")

    return write


def _run_with_restart(start: Callable[[BatchWriter], object], writer: BatchWriter, stop_after: int) -> None:
    """Run a query that fails after ``stop_after`` is written, then restart it to the end."""
    first = start(_crash_after(writer, stop_after))
    try:
        first.awaitTermination()
    except StreamingQueryException as failure:
        if PLANNED_STOP not in str(failure):
            raise
    else:
        raise RuntimeError(f"the query ended before micro-batch {stop_after}, where it was to stop")
    _await(start(writer))


def _capped_replay(spark: SparkSession, folder: str, cap: int, run: str, ordered: bool = True) -> DataFrame:
    """Stream of the topic's distinct messages, at most ``cap`` per micro-batch, in offset order if ``ordered``."""
    landed = land_for_replay(topic_envelopes(spark, folder), f"{run}/landed", cap=cap, ordered=ordered)
    return replay_stream(spark, landed)


# -------------------------------------------------------------------- posts


def stream_clean_posts(
    spark: SparkSession, folder: str, table: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Streaming job: decode, clean and append each micro-batch of posts to the posts table."""
    run = run_folder(spark, "posts_stream")
    table = table or f"{run}/posts"
    envelopes = topic_table_stream(spark, folder)
    _await(posts_query(envelopes, append_batches(table), checkpoint or f"{run}/checkpoint"))
    return _read_batches(spark, table, CLEAN_COLUMNS)


def stream_posts_restart(
    spark: SparkSession, folder: str, cap: int = 50, stop_after: int = 1
) -> DataFrame:
    """Posts stream stopped after a written but uncommitted micro-batch, then restarted.

    The replayed batch overwrites its own earlier output, so the table ends
    equal to one uninterrupted run.
    """
    run = run_folder(spark, "posts_restart")
    table = f"{run}/posts"
    source = _capped_replay(spark, folder, cap, run, ordered=False)
    posts = cleaned_stream(source, deduplicate=False).select(*CLEAN_COLUMNS)

    def start(writer: BatchWriter):
        return start_batches(posts, writer, f"{run}/checkpoint")

    _run_with_restart(start, append_batches(table), stop_after)
    return _read_batches(spark, table, CLEAN_COLUMNS)


# ------------------------------------------------------------------- counts


def _snapshot_writer(run: str, table: str | None) -> tuple[str, BatchWriter]:
    """The name of a catalog table, a new one if none is given, and the writer that replaces its rows."""
    job, number = run.split("/")[-2:]
    table = table or f"{job}_{number}"
    return table, replace_snapshot(table, f"{run}/snapshots")


def stream_category_counts(
    spark: SparkSession, folder: str, table: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Streaming job: running count per category, replacing the catalog's popularity ``table`` every trigger."""
    run = run_folder(spark, "category_popularity")
    table, writer = _snapshot_writer(run, table)
    _await(category_counts_query(topic_table_stream(spark, folder), writer, checkpoint or f"{run}/checkpoint"))
    return spark.table(table)


def stream_category_mean_followers(
    spark: SparkSession, folder: str, table: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Streaming job: running mean follower count per category, replacing its catalog ``table`` every trigger."""
    run = run_folder(spark, "category_mean_followers")
    table, writer = _snapshot_writer(run, table)
    means = category_mean_followers(cleaned_stream(topic_table_stream(spark, folder), fields=FOLLOWER_FIELDS))
    _await(start_batches(means, writer, checkpoint or f"{run}/checkpoint", output_mode="complete"))
    return spark.table(table)


def stream_category_counts_console(
    spark: SparkSession, folder: str, checkpoint: str | None = None
) -> DataFrame:
    """Console mode of the count job: print the complete count after every trigger.

    Nothing is written to a table. The returned rows are the final running
    count, read from the query's checkpointed state with Spark's state data
    source.
    """
    checkpoint = checkpoint or f"{run_folder(spark, 'category_counts_console')}/checkpoint"
    counts = category_counts(cleaned_stream(topic_table_stream(spark, folder), fields=("category",)))
    _await(start_batches(counts, console_preview(), checkpoint, output_mode="complete"))
    return running_counts_from_state(spark, checkpoint)


def running_counts_from_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The category count held in a count query's checkpointed aggregation state."""
    operators = spark.read.format("state-metadata").load(checkpoint)
    aggregate = operators.where(F.col("operatorName") == "stateStoreSave").select("operatorId").first()
    state = spark.read.format("statestore").option("operatorId", aggregate[0]).load(checkpoint)
    return state.select(F.col("key.category").alias("category"), F.col("value.count").alias("count"))


def stream_counts_restart(
    spark: SparkSession, folder: str, cap: int = 50, stop_after: int = 1
) -> DataFrame:
    """Running count stopped after a micro-batch and restarted from its checkpoint."""
    run = run_folder(spark, "counts_restart")
    table, write_counts = _snapshot_writer(run, None)
    replay = _capped_replay(spark, folder, cap, run, ordered=False)
    counts = category_counts(cleaned_stream(replay, deduplicate=False, fields=("category",)))

    def start(writer: BatchWriter):
        return start_batches(counts, writer, f"{run}/checkpoint", output_mode="complete")

    _run_with_restart(start, write_counts, stop_after)
    return spark.table(table)


# ------------------------------------------------------------------ windows

TRENDING_COLUMNS = ("window_start", "window_end", "rank", "tag", "posts", "previous_posts", "rise")
WINDOW_COLUMNS = ("category", "window_start", "window_end", "mean_follower_count", "max_follower_count")


def stream_window_followers(
    spark: SparkSession, folder: str, table: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Streaming job: per category and closed 30-minute window, append mean and largest followers."""
    run = run_folder(spark, "window_followers")
    table = table or f"{run}/window_stats"
    envelopes = topic_table_stream(spark, folder)
    _await(window_followers_query(envelopes, append_batches(table), checkpoint or f"{run}/checkpoint"))
    return _read_batches(spark, table, WINDOW_COLUMNS)


def legacy_mean_followers_table(spark: SparkSession, folder: str) -> DataFrame:
    """The window job feeding the legacy serving table ``mean_followers_per_category``.

    That table stores, per emitted window and category, the window's largest
    follower count under the column name ``mean_follower_count``, without
    the window bounds.
    """
    run = run_folder(spark, "legacy_window_table")
    table = f"{run}/mean_followers_per_category"
    stats = window_followers(cleaned_stream(topic_table_stream(spark, folder), fields=FOLLOWER_FIELDS))
    legacy = stats.select("category", F.col("max_follower_count").alias("mean_follower_count"))
    _await(start_batches(legacy, append_batches(table), f"{run}/checkpoint"))
    return _read_batches(spark, table, ("category", "mean_follower_count"))


def stream_top_category_per_window(spark: SparkSession, folder: str, k: int = 1) -> DataFrame:
    """As windows close, rank each window's categories by mean followers and append the top k.

    All categories of a window close in the same micro-batch, so ranking
    inside ``foreachBatch`` sees every candidate of the window.
    """
    run = run_folder(spark, "top_category_stream")
    stats_table, winners_table = f"{run}/window_stats", f"{run}/top_category"
    stats = window_followers(cleaned_stream(topic_table_stream(spark, folder), fields=FOLLOWER_FIELDS))
    winners = append_batches(winners_table)

    def write_winners(batch: DataFrame, batch_id: int) -> None:
        winners(rank_categories_per_window(batch, k), batch_id)

    writer = fan_out(append_batches(stats_table), write_winners)
    _await(start_batches(stats, writer, f"{run}/checkpoint"))
    return _read_batches(
        spark, winners_table, ("window_start", "window_end", "rank", "category", "mean_follower_count")
    )


def stream_trending_tags(
    spark: SparkSession, folder: str, k: int = 10, table: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Streaming job: as windows close, append the ``k`` tags whose number of posts rose most over the window before.

    All tags of a window close in the same micro-batch, so they are ranked there.
    """
    run = run_folder(spark, "trending_tags")
    table = table or f"{run}/trending_tags"
    counts = window_tags(cleaned_stream(topic_table_stream(spark, folder), fields=("index", "tag_list")))
    write = append_batches(table)

    def write_rising(batch: DataFrame, batch_id: int) -> None:
        write(rising_tags(batch, k), batch_id)

    _await(start_batches(counts, write_rising, checkpoint or f"{run}/checkpoint"))
    return _read_batches(spark, table, TRENDING_COLUMNS)


def stream_window_followers_incremental(spark: SparkSession, folder: str, cap: int = 50) -> DataFrame:
    """The window job fed at most ``cap`` messages per micro-batch from a landed replay."""
    run = run_folder(spark, "window_incremental")
    table = f"{run}/window_stats"
    replay = _capped_replay(spark, folder, cap, run)
    stats = window_followers(cleaned_stream(replay, deduplicate=False, fields=FOLLOWER_FIELDS))
    _await(start_batches(stats, append_batches(table), f"{run}/checkpoint"))
    return _read_batches(spark, table, WINDOW_COLUMNS)


def stream_windows_restart(
    spark: SparkSession, folder: str, cap: int = 50, stop_after: int = 1
) -> DataFrame:
    """Window job stopped after a written, uncommitted micro-batch and restarted.

    Open windows survive in the checkpointed state; the replayed batch
    replaces its own output, so no closed window is emitted twice or lost.
    """
    run = run_folder(spark, "windows_restart")
    table = f"{run}/window_stats"
    replay = _capped_replay(spark, folder, cap, run)
    stats = window_followers(cleaned_stream(replay, deduplicate=False, fields=FOLLOWER_FIELDS))

    def start(writer: BatchWriter):
        return start_batches(stats, writer, f"{run}/checkpoint")

    _run_with_restart(start, append_batches(table), stop_after)
    return _read_batches(spark, table, WINDOW_COLUMNS)


def late_rows_dropped(envelopes: DataFrame, run: str) -> DataFrame:
    """Run the window job on distinct messages; returns what each micro-batch read and dropped as too late."""
    stats = window_followers(cleaned_stream(envelopes, deduplicate=False, fields=FOLLOWER_FIELDS))
    with ProgressTable(envelopes.sparkSession, f"{run}/progress", run) as progress:
        _await(start_batches(stats, append_batches(f"{run}/window_stats"), f"{run}/checkpoint", name=run))
    return progress.read()


def stream_late_rows_dropped(spark: SparkSession, folder: str, cap: int = 50) -> DataFrame:
    """Per micro-batch of a capped replay, the rows the window job drops as too late.

    Counts come from the stateful operators' progress figures, which are
    written to a table while the query runs; one row per micro-batch: batch
    id, input rows, rows dropped by the watermark and the watermark in force.
    """
    run = run_folder(spark, "late_rows")
    return late_rows_dropped(_capped_replay(spark, folder, cap, run), run)


# ------------------------------------------------------------ re-deliveries


def stream_dedup_within_watermark(
    spark: SparkSession,
    folder: str,
    delay: str = WATERMARK,
    table: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Streaming job: append every message once to a table, whatever is delivered again.

    Returns one row per message of the topic: its position and time, ``late``
    if a message before it in its partition is newer by ``delay`` or more, and
    ``kept`` if it was passed on. Only late ones may be missing.
    """
    run = run_folder(spark, "deduplicated")
    table = table or f"{run}/messages"
    messages = pass_once(topic_table_stream(spark, folder), delay)
    _await(start_batches(messages, append_batches(table), checkpoint or f"{run}/checkpoint"))
    kept = spark.read.parquet(table).select(*MESSAGE_ID, F.lit(True).alias("kept"))
    late = F.coalesce(F.col("newest_before") >= F.col("timestamp") + F.expr(f"INTERVAL '{delay}'"), F.lit(False))
    seen = newest_before(topic_envelopes(spark, folder).select(*MESSAGE_ID, "timestamp"))
    return seen.join(kept, list(MESSAGE_ID), "left").select(
        *MESSAGE_ID, "timestamp", late.alias("late"), F.coalesce("kept", F.lit(False)).alias("kept")
    )


# ------------------------------------------------------------------ replay


def stream_rate_limited_replay(spark: SparkSession, folder: str, cap: int = 50) -> DataFrame:
    """Replay the whole topic from the earliest offset, at most ``cap`` messages per micro-batch.

    Envelopes pass through unchanged, one row per message.
    """
    run = run_folder(spark, "replay")
    table = f"{run}/envelopes"
    envelopes = _capped_replay(spark, folder, cap, run, ordered=False)
    _await(start_batches(envelopes, append_batches(table), f"{run}/checkpoint"))
    largest = spark.read.parquet(table).groupBy(BATCH_COLUMN).count().agg(F.max("count")).first()[0] or 0
    if largest > cap:
        raise RuntimeError(f"a micro-batch held {largest} messages, more than {cap}")
    return _read_batches(spark, table, ENVELOPE.fieldNames())


# ------------------------------------------------------------------ archive


def stream_archive_raw_messages(
    spark: SparkSession, folder: str, lake: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Streaming archiver: every message, uncleaned, landed as a JSON record with its key."""
    run = run_folder(spark, "archive_raw")
    lake = lake or f"{run}/lake"
    envelopes = topic_table_stream(spark, folder)
    _await(archive_query(envelopes, lake, checkpoint or f"{run}/checkpoint", raw=True))
    stored = spark.read.schema(RAW_MESSAGE_RECORD).option("timestampFormat", JSON_TIMESTAMP).json(lake)
    return stored.select("object_key", "value", *POSITION_FIELDS)


def _current_lake_posts(stored: DataFrame, order=POSITION_FIELDS, extra=()) -> DataFrame:
    keep = ["object_key", *[c for c in POST_FIELDS if c != "index"], *extra]
    return latest_by_key(stored, "index", order=order, keep=keep)


def archive_topic_to_lake(
    spark: SparkSession, folder: str, lake: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Archive job: stream posts into the lake, then resolve the current object per index."""
    run = run_folder(spark, "archive")
    lake = lake or f"{run}/lake"
    envelopes = topic_table_stream(spark, folder)
    _await(archive_query(envelopes, lake, checkpoint or f"{run}/checkpoint"))
    stored = read_json_lake(spark, lake, LAKE_RECORD)
    current = _current_lake_posts(stored.where(F.col("index").isNotNull()))
    return current.select("object_key", *POST_FIELDS, *POSITION_FIELDS)


def ingest_archive_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Validate posted bodies, publish accepted posts, archive them, read back the current posts.

    Rejected requests go to the quarantine table and never reach the topic.
    The current record per index is the accepted request received last,
    ties to the greater request id, found by joining archived messages with
    the topic's receipts.
    """
    run = run_folder(spark, "ingest_archive")
    topic = FileTopic(f"{run}/topic")
    run_ingest(spark, folder, topic=topic, quarantine=f"{run}/quarantine")
    lake = f"{run}/lake"
    envelopes = envelope_file_stream(spark, topic.messages, "*.parquet")
    _await(archive_query(envelopes, lake, f"{run}/checkpoint", deduplicate=False))
    stored = read_json_lake(spark, lake, LAKE_RECORD).where(F.col("index").isNotNull())
    receipts = spark.read.parquet(topic.receipts).select("topic", "partition", "offset", "request_id")
    joined = stored.join(receipts, on=["topic", "partition", "offset"])
    current = _current_lake_posts(joined, order=("timestamp", "request_id"))
    return current.select(
        "object_key", *POST_FIELDS, F.col("timestamp").alias("received_at"), "request_id"
    )
