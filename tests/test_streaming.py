"""Streaming jobs drained over the whole topic equal their reference SQL.

The watermark test feeds hand-made micro-batches, one file each, and checks
which windows the append-mode stream emits and when.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pinsight.sinks.tables import append_batches
from pinsight.sources.tables import topic_envelopes
from pinsight.sources.topic import envelope_file_stream
from pinsight.streaming import jobs
from pinsight.streaming.jobs_sql import STREAMING_SQL
from pinsight.streaming.pipelines import cleaned_stream, start_batches, window_followers
from tests.conftest import assert_same_rows, table_folder

ONE_PASS = [
    "stream_clean_posts",
    "stream_category_counts",
    "stream_category_counts_console",
    "stream_category_mean_followers",
    "stream_window_followers",
    "legacy_mean_followers_table",
    "stream_top_category_per_window",
    "stream_trending_tags",
    "stream_dedup_within_watermark",
    "stream_archive_raw_messages",
    "archive_topic_to_lake",
    "ingest_archive_end_to_end",
]
FROM_FOLDER = [
    "legacy_mean_followers_table",
    "stream_category_counts_console",
    "stream_category_counts",
    "stream_category_mean_followers",
    "stream_clean_posts",
    "stream_dedup_within_watermark",
    "stream_top_category_per_window",
    "stream_trending_tags",
    "stream_window_followers",
    "stream_archive_raw_messages",
    "archive_topic_to_lake",
]
CAPPED = ["stream_rate_limited_replay", "stream_posts_restart", "stream_counts_restart"]


@pytest.mark.parametrize("name", ONE_PASS)
def test_one_pass_stream_matches_sql(spark, name):
    path = table_folder("odd")
    assert_same_rows(getattr(jobs, name)(spark, path), STREAMING_SQL[name], path)


@pytest.fixture(scope="module")
def topic_in_files(spark, tmp_path_factory):
    """A table folder whose topic table is a folder of several files."""
    folder = str(tmp_path_factory.mktemp("tables"))
    topic_envelopes(spark, table_folder("sf0.001")).repartition(3).write.parquet(f"{folder}/pin_topic.parquet")
    return folder


@pytest.mark.parametrize("name", FROM_FOLDER)
def test_stream_reads_all_files_of_the_topic(spark, topic_in_files, name):
    assert_same_rows(getattr(jobs, name)(spark, topic_in_files), STREAMING_SQL[name], table_folder("sf0.001"))


@pytest.mark.parametrize("name", CAPPED)
def test_capped_stream_matches_sql(spark, name):
    path = table_folder("sf0.001")
    assert_same_rows(getattr(jobs, name)(spark, path), STREAMING_SQL[name], path)


def test_console_mode_prints_every_trigger(spark, capsys):
    jobs.stream_category_counts_console(spark, table_folder("sf0.001"))
    out = capsys.readouterr().out
    assert "Batch: 0" in out and "category|count|" in out


def _envelope(category, hh, mm, ss, followers, offset):
    # Made-up post for the watermark script; only the fields the window job reads matter.
    ts = dt.datetime(2024, 1, 1, hh, mm, ss, tzinfo=dt.timezone.utc)
    body = '{"category": "%s", "title": "t", "follower_count": %s}' % (
        category,
        "null" if followers is None else '"%d"' % followers,
    )
    return {
        "key": None,
        "value": body.encode(),
        "topic": "t",
        "partition": 0,
        "offset": offset,
        "timestamp": ts,
        "timestampType": 0,
    }


WATERMARK_SCRIPT = [
    [("a", 10, 0, 0, 10), ("a", 10, 29, 59, 15), ("b", 10, 10, 0, None)],
    [("a", 10, 34, 0, 7)],
    [("a", 10, 20, 0, 20), ("a", 10, 35, 0, 8)],
    [("c", 10, 5, 0, 1)],
    [("a", 10, 6, 0, 999), ("a", 10, 30, 0, 9)],
    [("b", 11, 5, 0, 3)],
]


@pytest.fixture
def watermark_stream(spark, tmp_path):
    """The script as a stream, one file and micro-batch for each step."""
    source = tmp_path / "topic"
    os.makedirs(source)
    schema = pa.schema(
        [
            ("key", pa.binary()),
            ("value", pa.binary()),
            ("topic", pa.string()),
            ("partition", pa.int32()),
            ("offset", pa.int64()),
            ("timestamp", pa.timestamp("us", tz="UTC")),
            ("timestampType", pa.int32()),
        ]
    )
    offset = 0
    for i, batch in enumerate(WATERMARK_SCRIPT):
        rows = []
        for row in batch:
            rows.append(_envelope(*row, offset))
            offset += 1
        path = source / f"batch-{i}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    return envelope_file_stream(spark, str(source), "*.parquet", 1)


def test_watermark_closes_windows_in_order(spark, tmp_path, watermark_stream):
    stats = window_followers(cleaned_stream(watermark_stream))
    table = str(tmp_path / "out")
    start_batches(stats, append_batches(table), str(tmp_path / "checkpoint")).awaitTermination()
    got = {
        (r.batch_id, r.window_start.strftime("%H:%M"), r.category, r.mean_follower_count, r.max_follower_count)
        for r in spark.read.parquet(table).collect()
    }
    assert got == {
        (3, "10:00", "a", 15, 20),
        (3, "10:00", "b", None, None),
        (3, "10:00", "c", 1, 1),
        (6, "10:30", "a", 8, 9),
    }


def test_the_one_late_row_is_counted(tmp_path, watermark_stream):
    progress = jobs.late_rows_dropped(watermark_stream, str(tmp_path / "run")).collect()
    dropped = {r.batch_id: (r.input_rows, r.late_rows_dropped) for r in progress}
    assert dropped == {0: (3, 0), 1: (1, 0), 2: (2, 0), 3: (1, 0), 4: (2, 1), 5: (1, 0), 6: (0, 0)}


def test_replay_keeps_order_and_cap(spark, tmp_path):
    """Offsets never go back from one micro-batch to the next, and none is over the cap."""
    replay = jobs._capped_replay(spark, table_folder("sf0.001"), 50, str(tmp_path))
    table = str(tmp_path / "out")
    start_batches(replay, append_batches(table), str(tmp_path / "checkpoint")).awaitTermination()
    batches = spark.read.parquet(table).groupBy("batch_id").agg(F.min("offset"), F.max("offset"), F.count("offset"))
    found = sorted(tuple(r) for r in batches.collect())
    assert len(found) > 5 and all(count <= 50 for *_, count in found)
    assert all(before[2] <= after[1] for before, after in zip(found, found[1:]))


def test_window_restart_emits_each_closed_window_once(spark):
    path = table_folder("sf0.001")
    restarted = jobs.stream_windows_restart(spark, path, stop_after=2)
    uninterrupted = jobs.stream_window_followers_incremental(spark, path)
    rows = [tuple(r) for r in restarted.collect()]
    assert len(rows) == len(set(rows))
    assert sorted(rows, key=str) == sorted((tuple(r) for r in uninterrupted.collect()), key=str)


def test_archive_is_laid_out_by_day(spark):
    archived = jobs.stream_archive_raw_messages(spark, table_folder("sf0.001"))
    files = archived.inputFiles()
    assert files and all("/day=" in f for f in files)


def test_rerun_with_same_checkpoint_adds_nothing(spark, tmp_path):
    path = table_folder("sf0.001")
    table, checkpoint = str(tmp_path / "posts"), str(tmp_path / "checkpoint")
    first = jobs.stream_clean_posts(spark, path, table=table, checkpoint=checkpoint).count()
    again = jobs.stream_clean_posts(spark, path, table=table, checkpoint=checkpoint).count()
    assert first > 0 and again == first


def test_console_mode_writes_no_table(spark, tmp_path):
    checkpoint = str(tmp_path / "checkpoint")
    counts = jobs.stream_category_counts_console(spark, table_folder("sf0.001"), checkpoint=checkpoint)
    assert counts.count() > 0
    assert sorted(p.name for p in tmp_path.iterdir()) == ["checkpoint"]
