"""Upstream-table jobs: range reads, positional fetch, seeded sampling, publishing."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pinsight.plans import upstream
from pinsight.plans.upstream_sql import (
    FETCH_SOURCE_ROW_AT_OFFSET,
    READ_SOURCE_TABLE,
    SOURCE_DUPLICATE_CONTENT,
)
from pinsight.schema import POST_FIELDS
from pinsight.sinks.topic import FileTopic
from pinsight.sources.tables import source_rows
from pinsight.sources.upstream import range_predicates
from tests.conftest import assert_same_rows, table_folder


@pytest.mark.parametrize(
    "ranges,lower,upper", [(1, None, None), (3, None, None), (8, None, None), (5, 100, 200), (4, -50, 10)]
)
def test_range_read_returns_every_row_once(spark, ranges, lower, upper):
    path = table_folder("odd")
    df = upstream.read_source_table(spark, path, ranges=ranges, lower=lower, upper=upper)
    assert_same_rows(df, READ_SOURCE_TABLE, path)


def test_range_predicates_cover_null_and_out_of_bounds():
    preds = range_predicates("index", 0, 100, 4)
    assert len(preds) == 4
    assert "IS NULL" in preds[0] and preds[-1].startswith("`index` >=")


def test_fetch_at_default_offset_matches_sql(spark):
    path = table_folder("odd")
    assert_same_rows(upstream.fetch_source_row_at_offset(spark, path), FETCH_SOURCE_ROW_AT_OFFSET, path)


@pytest.mark.parametrize("offset,n", [(0, 3), (497, 5), (500, 2), (10_000, 1)])
def test_fetch_at_offset_matches_sorted_slice(spark, offset, n):
    path = table_folder("odd")
    ordered = [r["index"] for r in source_rows(spark, path).orderBy("index").select("index").collect()]
    got = sorted(r["index"] for r in upstream.fetch_source_row_at_offset(spark, path, offset, n).collect())
    assert got == ordered[offset : offset + n]


def test_sample_is_exact_size_deterministic_and_uniform(spark):
    path = table_folder("sf0.01")
    rows = source_rows(spark, path)
    total = rows.count()
    n = 11001
    sample = upstream.sample_source_with_replacement(spark, path, n=n, seed=100)
    got = sample.collect()
    assert len(got) == n
    assert sorted(r.draw for r in got) == list(range(n))
    assert set(sample.columns) == {"draw", *rows.columns}
    again = upstream.sample_source_with_replacement(spark, path, n=n, seed=100)
    assert sorted((r.draw, r["index"]) for r in again.collect()) == sorted((r.draw, r["index"]) for r in got)
    # Chi-square of copy counts against uniform: reject only beyond the 0.001 level.
    counts = Counter(r["index"] for r in got)
    expected = n / total
    chi2 = sum((counts.get(i, 0) - expected) ** 2 / expected for i in [r["index"] for r in rows.collect()])
    dof = total - 1
    critical = dof + 3.09 * (2 * dof) ** 0.5 + 0.2 * 3.09**2
    assert chi2 < critical
    source = {tuple(r) for r in rows.collect()}
    assert all(tuple(r[1:]) in source for r in got)


def test_published_values_parse_back_to_the_contract_fields(spark, tmp_path):
    path = table_folder("odd")
    topic = FileTopic(str(tmp_path / "topic"))
    published = upstream.publish_source_rows(spark, path, topic=topic)
    complete = upstream.publishable_source_rows(spark, path)
    by_index = {r["index"]: r for r in complete.collect()}
    values = published.collect()
    assert len(values) == len(by_index)
    for row in values:
        parsed = json.loads(row.value)
        assert set(parsed) == set(POST_FIELDS)
        source = by_index[row["index"]]
        assert all(parsed[f] == source[f] for f in POST_FIELDS)
    messages = spark.read.parquet(topic.messages)
    assert messages.count() == len(values)
    per_partition = messages.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n"), F.min("offset").alias("lo"), F.max("offset").alias("hi")
    )
    assert all(r.lo == 0 and r.hi == r.n - 1 for r in per_partition.collect())
    assert messages.where(F.col("key").isNotNull()).count() == 0


@pytest.mark.parametrize("folder", ("odd", "sf0.01"))
def test_duplicate_content_matches_sql(spark, folder):
    path = table_folder(folder)
    assert_same_rows(upstream.source_duplicate_content(spark, path), SOURCE_DUPLICATE_CONTENT, path)
