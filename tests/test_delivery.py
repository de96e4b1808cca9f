"""Delivery audit, lake repair and erasure against SQL, and what they leave in the lake."""

from __future__ import annotations

import pytest

from pinsight.plans import delivery, delivery_sql, lake
from pinsight.schema import LAKE_OBJECT
from pinsight.sinks.keyed import KeyedTable
from pinsight.sources.tables import lake_objects
from tests.conftest import assert_same_rows, table_folder


@pytest.mark.parametrize("folder", ("odd", "sf0.01"))
def test_jobs_match_sql(spark, folder):
    path = table_folder(folder)
    assert_same_rows(delivery.post_delivery_audit(spark, path), delivery_sql.POST_DELIVERY_AUDIT, path)
    assert_same_rows(delivery.lake_repair(spark, path), delivery_sql.LAKE_REPAIR, path)


@pytest.mark.parametrize("folder", ("odd", "sf0.01"))
def test_erasure_matches_sql(spark, folder):
    path = table_folder(folder)
    assert_same_rows(delivery.lake_erasure(spark, path), delivery_sql.LAKE_ERASURE, path)


def test_repaired_objects_pass_the_check(spark, tmp_path):
    path = table_folder("sf0.01")
    stored = KeyedTable(str(tmp_path / "lake"), "object_key", LAKE_OBJECT).create(lake_objects(spark, path))
    before = {r.object_key: r for r in stored.read(spark).collect()}
    report = delivery.lake_repair(spark, path, stored.path)
    replaced = {r.object_key for r in report.where("repaired_from IS NOT NULL").collect()}
    after = {r.object_key: r for r in stored.read(spark).collect()}
    assert {k for k in after if after[k] != before.get(k)} == replaced and replaced
    assert not replaced & {r.object_key for r in lake.find_damage(stored.read(spark)).collect()}
    assert delivery.lake_repair(spark, path, stored.path).where("repaired_from IS NOT NULL").count() == 0


def test_erased_posts_stay_out_of_the_lake(spark, tmp_path):
    path = table_folder("odd")
    stored = KeyedTable(str(tmp_path / "lake"), "object_key", LAKE_OBJECT).create(lake_objects(spark, path))
    before = {r.object_key: r for r in stored.read(spark).collect()}
    erased = {r.object_key for r in delivery.lake_erasure(spark, path, stored.path).collect()} - {None}
    after = {r.object_key: r for r in stored.read(spark).collect()}
    assert erased and set(before) - set(after) == erased and all(after[k] == before[k] for k in after)
    gone = stored.rows(spark).where("removed").collect()
    assert erased <= {r.object_key for r in gone} and {r.body for r in gone} == {""}
    files = sorted(stored.rows(spark).inputFiles())
    delivery.lake_erasure(spark, path, stored.path)
    assert sorted(stored.rows(spark).inputFiles()) == files
    lake.lake_upsert_from_topic(spark, path, stored.path)
    assert not {r.object_key for r in stored.read(spark).collect()} & {r.object_key for r in gone}
