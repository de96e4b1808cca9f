"""Lake jobs equal their reference SQL; the inferred read sees every object."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pinsight.plans import lake
from pinsight.plans.lake_sql import LAKE_SQL
from pinsight.schema import LAKE_OBJECT
from pinsight.sinks.keyed import KeyedTable
from pinsight.sources.tables import lake_objects
from tests.conftest import assert_same_rows, table_folder


@pytest.mark.parametrize("folder", ("odd", "sf0.01"))
@pytest.mark.parametrize("name", sorted(LAKE_SQL))
def test_lake_job_matches_sql(spark, name, folder):
    path = table_folder(folder)
    df = getattr(lake, name)(spark, path)
    assert_same_rows(df, LAKE_SQL[name], path)


def test_inferred_read_covers_every_non_empty_object(spark):
    path = table_folder("odd")
    inferred = lake.read_lake_inferred(spark, path)
    objects = lake_objects(spark, path).where(F.col("body") != "")
    assert inferred.count() == objects.count()
    assert "category" in inferred.columns and "index" in inferred.columns


def test_upsert_replaces_only_changed_objects(spark, tmp_path):
    path = table_folder("odd")
    stored = KeyedTable(str(tmp_path / "lake"), "object_key", LAKE_OBJECT).create(lake_objects(spark, path))
    before = {r.object_key: r for r in stored.read(spark).collect()}
    merged = {tuple(r) for r in lake.lake_upsert_from_topic(spark, path, stored.path).collect()}
    after = {r.object_key: r for r in stored.read(spark).collect()}
    reconcile = lake.lake_topic_reconcile(spark, path)
    expected = reconcile.where(F.col("status").isin("topic_only", "topic_newer"))
    assert {k for k in after if after[k] != before.get(k)} == {f"pin_{r[0]}.json" for r in expected.select("index").collect()}
    assert set(before) <= set(after)
    files = sorted(stored.rows(spark).inputFiles())
    assert {tuple(r) for r in lake.lake_upsert_from_topic(spark, path, stored.path).collect()} == merged
    assert sorted(stored.rows(spark).inputFiles()) == files


def test_daily_job_previews_untagged_rows_and_schema(spark, capsys):
    lake.batch_clean_lake(spark, table_folder("odd"))
    out = capsys.readouterr().out
    assert "root" in out and "|-- follower_count: long" in out
    assert "tag_list" in out
