"""Reference SQL for the delivery audit and the lake repair, in DuckDB's dialect."""

from __future__ import annotations

from pinsight.plans.ingest_sql import INGEST_VALIDATE_PUBLISH, QUARANTINE_REJECTED_REQUESTS
from pinsight.plans.lake_sql import LAKE_INTEGRITY_CHECK, LAKE_OBJECTS
from pinsight.plans.topic_sql import DECODED_FIELDS, DECODE_TOPIC_POSTS, POST_COLUMNS

POST_DELIVERY_AUDIT = f"""WITH accepted AS ({INGEST_VALIDATE_PUBLISH}),
quarantined AS ({QUARANTINE_REJECTED_REQUESTS}),
rejected AS (
  SELECT {DECODED_FIELDS} request_id
  FROM (SELECT request_id, CASE WHEN coalesce(json_valid(body), false)
      AND json_type(CASE WHEN coalesce(json_valid(body), false) THEN body ELSE 'null' END) = 'OBJECT'
    THEN body ELSE '{{}}' END AS j FROM quarantined)
),
messages AS ({DECODE_TOPIC_POSTS}),
lake AS (WITH {LAKE_OBJECTS} SELECT * FROM lake_current),
seen AS (
  SELECT "index", 'source' AS stage FROM pin_source
  UNION ALL SELECT "index", 'accepted' FROM accepted
  UNION ALL SELECT "index", 'rejected' FROM rejected
  UNION ALL SELECT "index", 'messages' FROM messages
  UNION ALL SELECT "index", 'lake' FROM lake
),
counted AS (
  SELECT "index", count(*) FILTER (WHERE stage = 'source') > 0 AS in_source,
    count(*) FILTER (WHERE stage = 'accepted') AS accepted,
    count(*) FILTER (WHERE stage = 'rejected') AS rejected,
    count(*) FILTER (WHERE stage = 'messages') AS messages,
    count(*) FILTER (WHERE stage = 'lake') > 0 AS in_lake
  FROM seen WHERE "index" IS NOT NULL GROUP BY 1
)
SELECT *, CASE WHEN NOT in_source THEN 'source' WHEN accepted = 0 THEN 'ingest'
  WHEN messages = 0 THEN 'topic' WHEN NOT in_lake THEN 'lake' END AS first_missing
FROM counted"""

LAKE_REPAIR = f"""WITH checked AS ({LAKE_INTEGRITY_CHECK}),
damaged AS (
  SELECT object_key, problem, TRY_CAST(regexp_extract(object_key, '^pin_(-?[0-9]+)\\.json$', 1) AS BIGINT) AS n
  FROM checked WHERE problem IN ('empty_body', 'bad_json', 'no_index', 'key_mismatch')
),
keyed AS (
  SELECT object_key, problem,
    CASE WHEN 'pin_' || CAST(n AS VARCHAR) || '.json' = object_key THEN n END AS n FROM damaged
),
messages AS ({DECODE_TOPIC_POSTS}),
posts AS (
  SELECT {POST_COLUMNS}, 'topic' AS origin FROM (
    SELECT * FROM messages WHERE "index" IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY "index" ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1)
  UNION ALL
  SELECT DISTINCT {POST_COLUMNS}, 'source' FROM pin_source
  WHERE {" AND ".join(f"{column.strip()} IS NOT NULL" for column in POST_COLUMNS.split(","))}
),
best AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY "index" ORDER BY origin DESC) = 1)
SELECT object_key, problem, origin AS repaired_from, {POST_COLUMNS} FROM keyed LEFT JOIN best ON "index" = n"""

LAKE_ERASURE = f"""WITH {LAKE_OBJECTS},
seen AS (
  SELECT object_key, "index", json_extract_string(CASE WHEN is_object THEN body ELSE '{{}}' END, '$.poster_name') AS named,
    regexp_extract(object_key, '[^/]*$') AS file,
    TRY_CAST(regexp_extract(object_key, 'pin_(-?[0-9]+)\\.json$', 1) AS BIGINT) AS n
  FROM lake_decoded
),
found AS (
  SELECT named AS poster_name, object_key FROM seen WHERE named <> ''
  UNION
  SELECT s.poster_name, object_key FROM seen JOIN pin_source s
    ON s."index" = seen."index" OR (s."index" = n AND file = 'pin_' || CAST(n AS VARCHAR) || '.json')
  WHERE s.poster_name <> ''
)
SELECT erasure_id, requested_at, object_key FROM pin_erasures LEFT JOIN found USING (poster_name)"""
