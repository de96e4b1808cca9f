"""Reference SQL for the streaming jobs, in DuckDB's dialect.

A stream that has drained the whole topic must hold what these batch
statements compute over the ``pin_topic`` view: the same cleaned posts and
counts as the batch jobs, and for the windowed job only the windows a
5-minute watermark has closed (window end at or before the latest cleaned
message time minus five minutes).
"""

from __future__ import annotations

from pinsight.plans.ingest_sql import INGEST_VALIDATE_PUBLISH
from pinsight.plans.topic_sql import (
    CATEGORY_MEAN_FOLLOWERS,
    CATEGORY_POST_COUNTS,
    CLEANED_MESSAGES,
    CLEAN_TOPIC_POSTS,
    CLOSED_WINDOW_FOLLOWER_STATS,
    DECODED_MESSAGES,
    POST_COLUMNS,
)

LEGACY_MEAN_FOLLOWERS_TABLE = f"""SELECT category, max_follower_count AS mean_follower_count
FROM ({CLOSED_WINDOW_FOLLOWER_STATS})"""

TOP_CATEGORY_PER_CLOSED_WINDOW = f"""SELECT window_start, window_end,
  CAST(row_number() OVER (PARTITION BY window_start
                          ORDER BY mean_follower_count DESC, category) AS INTEGER) AS rank,
  category, mean_follower_count
FROM ({CLOSED_WINDOW_FOLLOWER_STATS})
WHERE category IS NOT NULL AND mean_follower_count IS NOT NULL
QUALIFY rank <= 1"""

TRENDING_TAGS = f"""WITH {CLEANED_MESSAGES},
tagged AS (
  SELECT time_bucket(INTERVAL 30 MINUTE, "timestamp") AS window_start, "index", unnest(string_split(tag_list, ',')) AS tag FROM cleaned
),
used AS (
  SELECT window_start, trim(tag, ' ') AS tag, count(DISTINCT "index") AS posts FROM tagged WHERE trim(tag, ' ') <> '' GROUP BY 1, 2
),
compared AS (
  SELECT u.window_start, u.window_start + INTERVAL 30 MINUTE AS window_end, u.tag, u.posts, coalesce(p.posts, 0) AS previous_posts
  FROM used u LEFT JOIN used p ON p.tag = u.tag AND p.window_start = u.window_start - INTERVAL 30 MINUTE
)
SELECT window_start, window_end,
  CAST(row_number() OVER (PARTITION BY window_start ORDER BY posts - previous_posts DESC, tag) AS INTEGER) AS rank,
  tag, posts, previous_posts, posts - previous_posts AS rise
FROM compared
WHERE posts > previous_posts AND window_end <= (SELECT max("timestamp") FROM cleaned) - INTERVAL 5 MINUTE
QUALIFY rank <= 10"""

DELIVERED_MESSAGES = """SELECT topic, "partition", "offset", "timestamp",
  coalesce(max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= "timestamp" + INTERVAL 5 MINUTE, false) AS late,
  true AS kept
FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM pin_topic)"""

DISTINCT_ENVELOPES = "SELECT DISTINCT * FROM pin_topic"

ARCHIVED_RAW_MESSAGES = f"""WITH {DECODED_MESSAGES}
SELECT CASE WHEN "index" IS NOT NULL THEN 'pin_' || CAST("index" AS VARCHAR) || '.json' END
         AS object_key,
  v AS value, "timestamp", "partition", "offset"
FROM decoded"""

CURRENT_ARCHIVED_POSTS = f"""WITH {DECODED_MESSAGES}
SELECT 'pin_' || CAST("index" AS VARCHAR) || '.json' AS object_key, {POST_COLUMNS},
  "timestamp", "partition", "offset"
FROM decoded WHERE "index" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY "index"
                           ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1"""

CURRENT_INGESTED_POSTS = f"""SELECT 'pin_' || CAST("index" AS VARCHAR) || '.json' AS object_key,
  {POST_COLUMNS}, received_at, request_id
FROM ({INGEST_VALIDATE_PUBLISH})
QUALIFY row_number() OVER (PARTITION BY "index" ORDER BY received_at DESC, request_id DESC) = 1"""

# Job name -> reference SQL.
STREAMING_SQL = {
    "stream_clean_posts": CLEAN_TOPIC_POSTS,
    "stream_posts_restart": CLEAN_TOPIC_POSTS,
    "stream_category_counts": CATEGORY_POST_COUNTS,
    "stream_category_counts_console": CATEGORY_POST_COUNTS,
    "stream_counts_restart": CATEGORY_POST_COUNTS,
    "stream_category_mean_followers": CATEGORY_MEAN_FOLLOWERS,
    "stream_window_followers": CLOSED_WINDOW_FOLLOWER_STATS,
    "legacy_mean_followers_table": LEGACY_MEAN_FOLLOWERS_TABLE,
    "stream_top_category_per_window": TOP_CATEGORY_PER_CLOSED_WINDOW,
    "stream_trending_tags": TRENDING_TAGS,
    "stream_dedup_within_watermark": DELIVERED_MESSAGES,
    "stream_rate_limited_replay": DISTINCT_ENVELOPES,
    "stream_archive_raw_messages": ARCHIVED_RAW_MESSAGES,
    "archive_topic_to_lake": CURRENT_ARCHIVED_POSTS,
    "ingest_archive_end_to_end": CURRENT_INGESTED_POSTS,
}
