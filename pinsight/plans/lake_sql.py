"""Reference SQL for the lake jobs, in DuckDB's dialect.

Views ``pin_lake`` (stored objects) and ``pin_topic`` (landed topic) are read.
Lake bodies are decoded with the same rules as topic payloads.
"""

from __future__ import annotations

from pinsight.plans.topic_sql import CLEANING_STEPS, DECODED_FIELDS, DECODED_MESSAGES, POST_COLUMNS

LAKE_OBJECTS = r"""
lake_src AS (
  SELECT object_key, last_modified, size_bytes, body,
    coalesce(json_valid(body), false)
      AND json_type(CASE WHEN coalesce(json_valid(body), false) THEN body ELSE 'null' END) = 'OBJECT'
      AS is_object
  FROM pin_lake
),
lake_decoded AS (
  SELECT {FIELDS} object_key, last_modified, size_bytes, body, is_object
  FROM (SELECT *, CASE WHEN is_object THEN body ELSE '{}' END AS j FROM lake_src)
),
lake_current AS (
  SELECT * FROM lake_decoded
  WHERE NOT contains(object_key, '/') AND body <> '' AND "index" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY "index" ORDER BY last_modified DESC, object_key DESC) = 1
)""".replace("{FIELDS}", DECODED_FIELDS.strip("\n") + "\n")

LAKE_CLEANED = (
    "WITH "
    + LAKE_OBJECTS
    + """,
decoded AS (
  SELECT """
    + POST_COLUMNS
    + """, last_modified AS "timestamp", NULL AS "partition", NULL AS "offset",
    object_key AS topic
  FROM lake_current
)"""
    + CLEANING_STEPS
)

BATCH_CLEAN_LAKE = f"{LAKE_CLEANED}\nSELECT {POST_COLUMNS} FROM cleaned"

LAKE_POSTS_MISSING_TAGS = f"{LAKE_CLEANED}\nSELECT {POST_COLUMNS} FROM cleaned WHERE tag_list IS NULL"

LAKE_CATEGORY_SUMMARY = f"""{LAKE_CLEANED}
SELECT category, count(*) AS posts, CAST(round(avg(follower_count)) AS BIGINT) AS mean_follower_count,
  max(follower_count) AS max_follower_count
FROM cleaned GROUP BY category"""

LAKE_INTEGRITY_CHECK = f"""WITH {LAKE_OBJECTS}
SELECT object_key, problem FROM (
  SELECT object_key, CASE
    WHEN contains(object_key, '/') THEN 'stray_key'
    WHEN body = '' THEN 'empty_body'
    WHEN NOT is_object THEN 'bad_json'
    WHEN "index" IS NULL THEN 'no_index'
    WHEN object_key <> 'pin_' || CAST("index" AS VARCHAR) || '.json' THEN 'key_mismatch'
    WHEN size_bytes <> octet_length(encode(body)) THEN 'size_mismatch'
  END AS problem
  FROM lake_decoded
) WHERE problem IS NOT NULL"""

_TOPIC_CURRENT = (
    DECODED_MESSAGES
    + """,
topic_current AS (
  SELECT * FROM decoded WHERE "index" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY "index"
                             ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
)"""
)

LAKE_UPSERT_FROM_TOPIC = f"""WITH {LAKE_OBJECTS}, {_TOPIC_CURRENT},
candidates AS (
  SELECT {POST_COLUMNS}, last_modified AS updated_at, 'lake' AS origin, 0 AS prefer FROM lake_current
  UNION ALL
  SELECT {POST_COLUMNS}, "timestamp" AS updated_at, 'topic' AS origin, 1 AS prefer FROM topic_current
)
SELECT 'pin_' || CAST("index" AS VARCHAR) || '.json' AS object_key, {POST_COLUMNS}, updated_at, origin
FROM candidates
QUALIFY row_number() OVER (PARTITION BY "index" ORDER BY updated_at DESC, prefer DESC) = 1"""

LAKE_TOPIC_RECONCILE = f"""WITH {LAKE_OBJECTS}, {_TOPIC_CURRENT}
SELECT coalesce(l."index", t."index") AS "index",
  CASE WHEN t."index" IS NULL THEN 'lake_only'
       WHEN l."index" IS NULL THEN 'topic_only'
       WHEN l.category IS NOT DISTINCT FROM t.category
        AND l.unique_id IS NOT DISTINCT FROM t.unique_id
        AND l.title IS NOT DISTINCT FROM t.title
        AND l.description IS NOT DISTINCT FROM t.description
        AND l.follower_count IS NOT DISTINCT FROM t.follower_count
        AND l.tag_list IS NOT DISTINCT FROM t.tag_list
        AND l.is_image_or_video IS NOT DISTINCT FROM t.is_image_or_video
        AND l.image_src IS NOT DISTINCT FROM t.image_src
        AND l.downloaded IS NOT DISTINCT FROM t.downloaded
        AND l.save_location IS NOT DISTINCT FROM t.save_location THEN 'same'
       WHEN t."timestamp" >= l.last_modified THEN 'topic_newer'
       ELSE 'lake_newer' END AS status,
  l.last_modified AS lake_modified, t."timestamp" AS topic_timestamp
FROM lake_current l FULL OUTER JOIN topic_current t ON l."index" = t."index\""""

LAKE_COMPACTION = f"""WITH {LAKE_OBJECTS}
SELECT object_key, {POST_COLUMNS}, last_modified, CAST(timezone('UTC', last_modified) AS DATE) AS day
FROM lake_current"""

# Job name -> reference SQL.
LAKE_SQL = {
    "batch_clean_lake": BATCH_CLEAN_LAKE,
    "lake_posts_missing_tags": LAKE_POSTS_MISSING_TAGS,
    "lake_category_summary": LAKE_CATEGORY_SUMMARY,
    "lake_integrity_check": LAKE_INTEGRITY_CHECK,
    "lake_upsert_from_topic": LAKE_UPSERT_FROM_TOPIC,
    "lake_topic_reconcile": LAKE_TOPIC_RECONCILE,
    "lake_compaction": LAKE_COMPACTION,
}
