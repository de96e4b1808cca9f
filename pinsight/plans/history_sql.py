"""Reference SQL for the jobs on posts over time, in DuckDB's dialect."""

from __future__ import annotations

from pinsight.plans.lake_sql import LAKE_OBJECTS
from pinsight.plans.topic_sql import CLEANED_MESSAGES, CLEANING_STEPS, DECODED_MESSAGES, POST_COLUMNS

VALUES = [column.strip() for column in POST_COLUMNS.split(",") if column.strip() != '"index"']

POST_VERSION_HISTORY = f"""WITH {CLEANED_MESSAGES},
compared AS (
  SELECT *, row({", ".join(VALUES)}) AS content,
    row_number() OVER sent = 1 OR row({", ".join(VALUES)}) IS DISTINCT FROM lag(row({", ".join(VALUES)})) OVER sent AS starts
  FROM unfiltered WHERE "index" IS NOT NULL
  WINDOW sent AS (PARTITION BY "index" ORDER BY "timestamp", "partition", "offset")
),
numbered AS (
  SELECT *, CAST(sum(CAST(starts AS INTEGER)) OVER (
    PARTITION BY "index" ORDER BY "timestamp", "partition", "offset" ROWS UNBOUNDED PRECEDING) AS INTEGER) AS version
  FROM compared
),
versions AS (
  SELECT "index", version, {", ".join(f"any_value({v}) AS {v}" for v in VALUES)},
    min("timestamp") AS valid_from, count(*) AS messages
  FROM numbered GROUP BY "index", version
)
SELECT *, lead(valid_from) OVER (PARTITION BY "index" ORDER BY version) AS valid_to FROM versions"""

BEST_KNOWN_POSTS = f"""WITH {DECODED_MESSAGES.replace("decoded AS", "messages AS")},
{LAKE_OBJECTS},
decoded AS (
  SELECT {POST_COLUMNS}, "timestamp", "partition", "offset", '' AS topic FROM messages
  UNION ALL
  SELECT {POST_COLUMNS}, last_modified, -1, 0, object_key FROM lake_decoded WHERE NOT contains(object_key, '/') AND body <> ''
){CLEANING_STEPS},
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY "index" ORDER BY "timestamp", "partition", topic, "offset") AS n
  FROM unfiltered WHERE "index" IS NOT NULL
),
known AS (
  SELECT "index", max("timestamp") AS updated_at,
    {", ".join(f"arg_max({v}, n) FILTER (WHERE {v} IS NOT NULL) AS {v}, max(n) FILTER (WHERE {v} IS NOT NULL) AS n_{v}" for v in VALUES)},
    max(n) AS n
  FROM ordered GROUP BY "index"
)
SELECT {POST_COLUMNS}, updated_at,
  list_filter([{", ".join(f"CASE WHEN n_{v} < n THEN '{v}' END" for v in sorted(VALUES))}], lambda x: x IS NOT NULL) AS restored
FROM known WHERE NOT (title IS NULL AND description IS NULL AND follower_count IS NULL)"""
