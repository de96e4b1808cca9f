"""Audience reports and the incremental daily clean against SQL, and what daily runs read."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from pinsight.plans import audience_sql, daily
from pinsight.schema import POST_FIELDS
from tests.conftest import assert_same_rows, table_folder


def test_first_day_does_not_matter(spark):
    path = table_folder("odd")
    middle = daily.lake_writes(spark, path).agg(F.expr("timestamp_seconds(avg(unix_seconds(updated_at)))")).first()[0]
    for since in (date(1990, 1, 1), middle.date(), date(2990, 1, 1)):
        assert_same_rows(daily.incremental_daily_clean(spark, path, since), audience_sql.INCREMENTAL_DAILY_CLEAN, path)


def table_up_to(spark, path, target, moment):
    """The lake and topic as they were at a moment."""
    objects = daily.lake_objects(spark, path).where(F.col("last_modified") < moment)
    objects.write.parquet(f"{target}/pin_lake.parquet")
    daily.topic_envelopes(spark, path).where(F.col("timestamp") < moment).write.parquet(f"{target}/pin_topic.parquet")
    return target


def test_later_runs_read_new_days_only(spark, tmp_path):
    path, store = table_folder("odd"), str(tmp_path / "store")
    cut = F.lit("2026-05-08 15:00:00").cast("timestamp")
    earlier = table_up_to(spark, path, str(tmp_path / "earlier"), cut)
    daily.incremental_daily_clean(spark, earlier, store=store)
    old = sorted((tmp_path / "store" / "days").glob("day=*"))
    assert len(old) > 5 and old[-1].name == "day=2026-05-08"
    for folder in old[:-1]:  # a run that opened one of these would fail
        for file in folder.glob("part-*"):
            file.write_bytes(b"made unreadable for the test")
        for check in folder.glob(".part-*"):
            check.write_bytes(b"")
    assert_same_rows(daily.incremental_daily_clean(spark, path, store=store), audience_sql.INCREMENTAL_DAILY_CLEAN, path)
    cleaned = daily.DailyStore(spark, store).cleaned
    files = sorted(cleaned.rows(spark).inputFiles())
    assert_same_rows(daily.incremental_daily_clean(spark, path, store=store), audience_sql.INCREMENTAL_DAILY_CLEAN, path)
    assert sorted(cleaned.rows(spark).inputFiles()) == files


def test_day_filter_reaches_both_scans(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = daily.lake_writes(spark, table_folder("odd"), since=date(2026, 5, 8))._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(last_modified,2026-05-08" in plan and "GreaterThanOrEqual(timestamp,2026-05-08" in plan


def test_merging_replaces_adds_and_removes(spark, tmp_path):
    # Made-up posts; only index, title and time matter.
    def writes(*rows):
        given = spark.createDataFrame(
            [(i, title, datetime(2024, 1, day)) for i, title, day in rows], "index long, title string, updated_at timestamp"
        )
        kinds = {"downloaded": "int"}
        rest = {c: F.lit(None).cast(kinds.get(c, "string")) for c in POST_FIELDS if c not in ("index", "title")}
        order = {"object_key": F.lit("k"), "archived": F.lit(False), "partition": F.lit(0), "offset": F.lit(0)}
        return given.withColumns(rest | order)

    store = daily.DailyStore(spark, str(tmp_path))
    store.cleaned.create(spark.createDataFrame([], daily.CLEANED))
    assert store.merge(writes((1, "old", 1), (2, "gone", 1), (3, "kept", 1))) == 3
    late = writes((1, "newer", 2), (1, "new", 3), (2, None, 2), (4, "added", 2))
    assert [store.merge(late), store.merge(late)] == [3, 0]
    assert sorted((r["index"], r.title) for r in store.cleaned.read(spark).collect()) == [(1, "new"), (3, "kept"), (4, "added")]
