"""Post versions and best known records against SQL and hand-written rows."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from pinsight.plans import history, history_sql
from pinsight.schema import POST_FIELDS
from tests.conftest import assert_same_rows, table_folder


@pytest.mark.parametrize("folder", ("odd", "sf0.01"))
def test_jobs_match_sql(spark, folder):
    path = table_folder(folder)
    assert_same_rows(history.post_version_history(spark, path), history_sql.POST_VERSION_HISTORY, path)
    assert_same_rows(history.best_known_posts(spark, path), history_sql.BEST_KNOWN_POSTS, path)


NOON = datetime(2024, 1, 1, 12)

# Made-up messages: index, title, minutes after noon, offset.
SENT = [
    (1, "a", 0, 0), (1, "a", 1, 1), (1, None, 2, 2), (1, "a", 3, 3), (1, "a", 3, 3),
    (1, "a", 200, 4), (1, "a", 400, 5), (1, "b", 401, 6), (1, "b", 600, 7), (1, "c", 600, 8), (1, "b", 600, 9), (1, "b", 900, 10),
    (2, "A", 0, 11), (2, "a", 0, 12), (None, "a", 0, 13),
]
# Title, first minute, first minute of the next version, messages.
VERSIONS = {
    1: [("a", 0, 2, 2), (None, 2, 3, 1), ("a", 3, 401, 3), ("b", 401, 600, 2), ("c", 600, 600, 1), ("b", 600, None, 2)],
    2: [("A", 0, 0, 1), ("a", 0, None, 1)],
}


@pytest.mark.parametrize("block", ("1 minute", "1 hour", "3 days"))
def test_versions_span_blocks(spark, block):
    rows = [(i, title, NOON + timedelta(minutes=m), offset) for i, title, m, offset in SENT]
    given = spark.createDataFrame(rows, "index long, title string, timestamp timestamp, offset long")
    rest = {c: F.lit(None).cast("string") for c in POST_FIELDS if c not in ("index", "title")}
    messages = given.withColumns(rest | {"topic": F.lit("t"), "partition": F.lit(0)})
    minutes = lambda t: None if t is None else int((t - NOON).total_seconds() // 60)
    found = {}
    for r in sorted(history.version_history(messages, block).collect(), key=lambda r: (r["index"], r.version)):
        found.setdefault(r["index"], []).append((r.title, minutes(r.valid_from), minutes(r.valid_to), r.messages))
        assert r.version == len(found[r["index"]])
    assert found == VERSIONS
