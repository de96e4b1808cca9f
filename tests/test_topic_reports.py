"""Each batch topic report equals its reference SQL on the odd and small tables."""

from __future__ import annotations

import pytest

from pinsight.plans import topic
from pinsight.plans.topic_sql import TOPIC_REPORTS_SQL
from tests.conftest import assert_same_rows, table_folder

FOLDERS = ("odd", "sf0.01")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(TOPIC_REPORTS_SQL))
def test_report_matches_sql(spark, name, folder):
    path = table_folder(folder)
    df = getattr(topic, name)(spark, path)
    assert_same_rows(df, TOPIC_REPORTS_SQL[name], path)


@pytest.mark.parametrize("block", (1, 7, 100))
def test_lateness_is_the_same_across_block_sizes(spark, block):
    path = table_folder("odd")
    df = topic.late_message_report(spark, path, block_offsets=block)
    assert_same_rows(df, TOPIC_REPORTS_SQL["late_message_report"], path)
