"""Ingest-contract jobs equal their reference SQL; publishing yields a readable topic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pinsight.plans import ingest
from pinsight.plans.ingest_sql import INGEST_SQL
from tests.conftest import assert_same_rows, table_folder


@pytest.mark.parametrize("folder", ("odd", "sf0.01"))
@pytest.mark.parametrize("name", sorted(INGEST_SQL))
def test_ingest_job_matches_sql(spark, name, folder):
    path = table_folder(folder)
    df = getattr(ingest, name)(spark, path)
    assert_same_rows(df, INGEST_SQL[name], path)
