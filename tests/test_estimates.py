"""Approximate reports stay within their stated error; JSON outputs round-trip."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from pinsight.plans import topic
from pinsight.schema import POST_FIELDS
from tests.conftest import table_folder


@pytest.mark.parametrize("folder", ("odd", "sf0.01"))
def test_distinct_estimate_within_error(spark, folder):
    path = table_folder(folder)
    exact = {
        r.category: (r.d, r.m)
        for r in topic.clean_topic_posts(spark, path)
        .groupBy("category")
        .agg(F.count_distinct("index").alias("d"), F.count(F.lit(1)).alias("m"))
        .collect()
    }
    got = topic.approx_distinct_posts_per_category(spark, path).collect()
    assert len(got) == len(exact)
    for r in got:
        d, m = exact[r.category]
        assert r.messages == m
        bound = 2 if d < 40 else 0.05 * d
        assert abs(r.distinct_posts_estimate - d) <= bound


@pytest.mark.parametrize("folder", ("odd", "sf0.01"))
def test_quantiles_within_rank_error(spark, folder):
    path = table_folder(folder)
    values = {}
    for r in topic.clean_topic_posts(spark, path).where(F.col("follower_count").isNotNull()).collect():
        values.setdefault(r.category, []).append(r.follower_count)
    for r in topic.approx_follower_quantiles_by_category(spark, path).collect():
        vals = sorted(values[r.category])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            target = q * n
            slack = 0.01 * n + 1
            assert lo - slack <= target <= hi + slack


def test_serialized_posts_parse_back(spark):
    path = table_folder("odd")
    cleaned = {(r.partition, r.offset): r for r in topic.clean_topic_posts(spark, path).collect()}
    for row in topic.serialize_posts_json(spark, path).collect():
        parsed = json.loads(row.json)
        assert set(parsed) == set(POST_FIELDS)
        source = cleaned[(row.partition, row.offset)]
        assert all(parsed[f] == source[f] for f in POST_FIELDS)
