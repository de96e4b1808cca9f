"""Physical plans: one JSON parse per payload, no Python UDFs, pruned scans, map-side combine."""

from __future__ import annotations

import re

from pinsight.functions.cleaning import NUMBER_PATTERN
from pinsight.plans import lake, topic
from pinsight.streaming.pipelines import cleaned_stream
from pinsight.sources.tables import lake_objects
from pinsight.sources.topic import topic_table_stream
from tests.conftest import table_folder


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_parses_each_payload_once(spark):
    plan = plan_text(topic.clean_topic_posts(spark, table_folder("sf0.001")))
    assert len(re.findall(r"from_json", plan)) == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_streaming_cleaning_shares_the_batch_decoder(spark):
    stream = cleaned_stream(topic_table_stream(spark, table_folder("sf0.001")))
    analyzed = stream._jdf.queryExecution().analyzed().toString()
    assert len(re.findall(r"from_json", analyzed)) == 1
    assert "Generate" in analyzed


def test_topic_scan_reads_only_needed_columns(spark):
    plan = plan_text(topic.topic_hourly_volume(spark, table_folder("sf0.001")))
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", plan).group(1)
    assert "timestampType" not in schema and "key" not in schema


def test_category_counts_combine_map_side(spark):
    plan = plan_text(topic.category_post_counts(spark, table_folder("sf0.001")))
    assert plan.count("HashAggregate") >= 4
    assert "SortAggregate" not in plan


def test_empty_post_filter_reads_computed_values(spark):
    plan = plan_text(topic.clean_topic_posts(spark, table_folder("sf0.001")))
    assert plan.count(NUMBER_PATTERN) == 1


def test_latest_record_is_an_aggregate_not_a_window(spark):
    plan = plan_text(lake.clean_lake(lake_objects(spark, table_folder("sf0.001"))))
    assert "Window" not in plan
    assert "partial_max" in plan


def test_cleaning_chain_needs_no_shuffle(spark):
    from pinsight.operators.messages import clean_posts, decode_messages, drop_empty_posts
    from pinsight.sources.tables import table_path

    envelopes = spark.read.parquet(table_path(table_folder("sf0.001"), "pin_topic"))
    plan = plan_text(drop_empty_posts(clean_posts(decode_messages(envelopes))))
    assert "Exchange" not in plan
    assert len(re.findall(r"from_json", plan)) == 1


def test_narrow_reports_parse_only_their_fields(spark):
    plan = plan_text(topic.lake_object_keys(spark, table_folder("sf0.001")))
    parse = re.search(r"from_json\((.*?)\), Some", plan).group(1)
    assert "StructField(index" in parse and "description" not in parse
    counts = plan_text(topic.category_post_counts(spark, table_folder("sf0.001")))
    assert "StructField(tag_list" not in counts and "StructField(description" in counts
