"""Requests traced to messages, against SQL."""

from __future__ import annotations

import pytest

from pinsight.plans import tracing, tracing_sql
from tests.conftest import assert_same_rows, table_folder


@pytest.mark.parametrize("folder", ("odd", "sf0.01"))
def test_tracing_matches_sql(spark, folder, tmp_path):
    path = table_folder(folder)
    strays = str(tmp_path / "strays")
    assert_same_rows(tracing.trace_requests_to_messages(spark, path, strays), tracing_sql.TRACE_REQUESTS_TO_MESSAGES, path)
    explained = tracing.published_messages(spark, path).select("partition", "offset").distinct().count() - spark.read.parquet(strays).count()
    assert explained == tracing.trace_requests_to_messages(spark, path).agg({"messages": "sum"}).first()[0]
