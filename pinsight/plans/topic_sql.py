"""Reference SQL for the topic reports, in DuckDB's dialect.

Each constant states, over a view ``pin_topic`` of the landed topic, what the
Spark job of the same name returns. The tests run both and compare. The SQL
is written independently of the Spark plans: it decodes with DuckDB's JSON
functions and cleans with its string functions.
"""

from __future__ import annotations

# The eleven raw post fields decoded from a JSON object text column ``j``.
DECODED_FIELDS = r"""
    json_extract_string(j, '$.category') AS category,
    CASE WHEN regexp_full_match(json_extract_string(j, '$.index'), '[+-]?[0-9]+')
         THEN TRY_CAST(json_extract_string(j, '$.index') AS BIGINT) END AS "index",
    json_extract_string(j, '$.unique_id') AS unique_id,
    json_extract_string(j, '$.title') AS title,
    json_extract_string(j, '$.description') AS description,
    json_extract_string(j, '$.follower_count') AS follower_count,
    json_extract_string(j, '$.tag_list') AS tag_list,
    json_extract_string(j, '$.is_image_or_video') AS is_image_or_video,
    json_extract_string(j, '$.image_src') AS image_src,
    CASE WHEN json_type(j, '$.downloaded') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.downloaded') AS INTEGER) END AS downloaded,
    json_extract_string(j, '$.save_location') AS save_location,
"""

# One row per distinct message, payload decoded without cleaning.
DECODED_MESSAGES = r"""
msgs AS (
  SELECT topic, "partition", "offset", any_value("timestamp") AS "timestamp",
         any_value(decode(value)) AS v, any_value(octet_length(value)) AS vbytes
  FROM pin_topic GROUP BY topic, "partition", "offset"
),
checked AS (
  SELECT *, coalesce(json_valid(v), false) AS valid FROM msgs
),
objects AS (
  SELECT *, CASE WHEN valid AND json_type(CASE WHEN valid THEN v ELSE 'null' END) = 'OBJECT'
                 THEN v ELSE '{}' END AS j,
         valid AND json_type(CASE WHEN valid THEN v ELSE 'null' END) = 'OBJECT' AS is_object
  FROM checked
),
decoded AS (
  SELECT
{FIELDS}    "timestamp", "partition", "offset", topic, v, vbytes
  FROM objects
)""".replace("{FIELDS}", DECODED_FIELDS.strip("\n") + "\n")

# Cleaning rules applied to a ``decoded`` CTE, before (``unfiltered``) and after
# (``cleaned``) the empty-post filter; carries timestamp, partition, offset, topic.
CLEANING_STEPS = r""",
fc_parts AS (
  SELECT *,
    CASE WHEN follower_count = 'User Info Error' THEN NULL ELSE trim(follower_count) END AS fc_text
  FROM decoded
),
unfiltered AS (
  SELECT category, "index", unique_id,
    nullif(title, 'No Title Data Available') AS title,
    nullif(description, 'No description available Story format') AS description,
    CASE WHEN regexp_full_match(fc_text, '([+-]?)([0-9]+)(\.([0-9]+))?([kM]?)') THEN
      TRY_CAST(
        (CASE WHEN regexp_extract(fc_text, '^([+-]?)', 1) = '-' THEN -1 ELSE 1 END)
        * TRY_CAST(
            regexp_extract(fc_text, '^[+-]?([0-9]+)', 1)
            || rpad(coalesce(nullif(regexp_extract(fc_text, '\.([0-9]+)', 1), ''), ''),
                    CASE right(fc_text, 1) WHEN 'k' THEN 3 WHEN 'M' THEN 6 ELSE 0 END, '0')
          AS HUGEINT)
        AS BIGINT)
    END AS follower_count,
    nullif(tag_list, 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e') AS tag_list,
    is_image_or_video,
    nullif(image_src, 'Image src error.') AS image_src,
    downloaded,
    replace(save_location, 'Local save in ', '') AS save_location,
    "timestamp", "partition", "offset", topic
  FROM fc_parts
),
cleaned AS (
  SELECT * FROM unfiltered
  WHERE NOT (title IS NULL AND description IS NULL AND follower_count IS NULL)
)"""

CLEANED_MESSAGES = DECODED_MESSAGES + CLEANING_STEPS

POST_COLUMNS = (
    'category, "index", unique_id, title, description, follower_count, tag_list, '
    "is_image_or_video, image_src, downloaded, save_location"
)

DECODE_TOPIC_POSTS = f"""WITH {DECODED_MESSAGES}
SELECT {POST_COLUMNS}, "timestamp", "partition", "offset" FROM decoded"""

CLEAN_TOPIC_POSTS = f"""WITH {CLEANED_MESSAGES}
SELECT {POST_COLUMNS}, "timestamp", "partition", "offset" FROM cleaned"""

TOPIC_POSTS_MISSING_TAGS = f"""WITH {CLEANED_MESSAGES}
SELECT {POST_COLUMNS}, "timestamp", "partition", "offset" FROM cleaned WHERE tag_list IS NULL"""

DROPPED_EMPTY_POSTS = f"""WITH {CLEANED_MESSAGES},
flagged AS (
  SELECT u.*, d.category IS NULL AND d."index" IS NULL AND d.unique_id IS NULL AND d.title IS NULL
    AND d.description IS NULL AND d.follower_count IS NULL AND d.tag_list IS NULL
    AND d.is_image_or_video IS NULL AND d.image_src IS NULL AND d.downloaded IS NULL
    AND d.save_location IS NULL AS no_fields
  FROM unfiltered u JOIN decoded d USING (topic, "partition", "offset")
)
SELECT "partition", "offset", "timestamp",
       CASE WHEN no_fields THEN 'no_fields' ELSE 'empty' END AS reason
FROM flagged WHERE title IS NULL AND description IS NULL AND follower_count IS NULL"""

CATEGORY_POST_COUNTS = f"""WITH {CLEANED_MESSAGES}
SELECT category, count(*) AS "count" FROM cleaned GROUP BY category"""

CATEGORY_MEAN_FOLLOWERS = f"""WITH {CLEANED_MESSAGES}
SELECT category, CAST(round(avg(follower_count)) AS BIGINT) AS mean_follower_count,
       count(*) AS posts, count(follower_count) AS posts_with_followers
FROM cleaned GROUP BY category"""

WINDOW_FOLLOWER_STATS = f"""WITH {CLEANED_MESSAGES}
SELECT category,
  time_bucket(INTERVAL 30 MINUTE, "timestamp") AS window_start,
  time_bucket(INTERVAL 30 MINUTE, "timestamp") + INTERVAL 30 MINUTE AS window_end,
  CAST(round(avg(follower_count)) AS BIGINT) AS mean_follower_count,
  max(follower_count) AS max_follower_count
FROM cleaned GROUP BY 1, 2, 3"""

WINDOW_MEAN_FOLLOWERS = f"""SELECT category, window_start, window_end, mean_follower_count
FROM ({WINDOW_FOLLOWER_STATS})"""

TOP_CATEGORY_PER_WINDOW = f"""SELECT window_start, window_end,
  CAST(row_number() OVER (PARTITION BY window_start
                          ORDER BY mean_follower_count DESC, category) AS INTEGER) AS rank,
  category, mean_follower_count
FROM ({WINDOW_FOLLOWER_STATS})
WHERE category IS NOT NULL AND mean_follower_count IS NOT NULL
QUALIFY rank <= 1"""

WINDOW_POST_COUNTS = f"""WITH {CLEANED_MESSAGES}
SELECT category,
  time_bucket(INTERVAL 30 MINUTE, "timestamp") AS window_start,
  time_bucket(INTERVAL 30 MINUTE, "timestamp") + INTERVAL 30 MINUTE AS window_end,
  count(*) AS messages, count(DISTINCT "index") AS distinct_posts
FROM cleaned GROUP BY 1, 2, 3"""

CURRENT_POSTS_FROM_TOPIC = f"""WITH {CLEANED_MESSAGES},
newest AS (
  SELECT topic, "partition", "offset" FROM decoded WHERE "index" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY "index"
                             ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT {POST_COLUMNS}, "timestamp", "partition", "offset"
FROM cleaned JOIN newest USING (topic, "partition", "offset")"""

DAILY_CATEGORY_SUMMARY = f"""WITH {CLEANED_MESSAGES}
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, category,
  count(*) AS messages, count(DISTINCT "index") AS distinct_posts,
  count(*) FILTER (WHERE is_image_or_video = 'video') AS videos,
  CAST(round(avg(follower_count)) AS BIGINT) AS mean_follower_count,
  max(follower_count) AS max_follower_count
FROM cleaned GROUP BY 1, 2"""

DUPLICATE_POST_REPORT = f"""WITH {DECODED_MESSAGES}
SELECT "index", count(*) AS sends,
  count(DISTINCT ({POST_COLUMNS})) AS versions,
  min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM decoded WHERE "index" IS NOT NULL
GROUP BY "index" HAVING count(*) >= 2"""

MEDIA_MIX_BY_CATEGORY = f"""WITH {CLEANED_MESSAGES}
SELECT category, is_image_or_video, count(*) AS messages,
  count(*) / sum(count(*)) OVER (PARTITION BY category) AS share
FROM cleaned GROUP BY category, is_image_or_video"""

FOLLOWER_HISTOGRAM_BY_CATEGORY = f"""WITH {CLEANED_MESSAGES}
SELECT category,
  CAST(CASE WHEN follower_count >= 1 THEN floor(log10(follower_count))
            WHEN follower_count = 0 THEN -1
            WHEN follower_count < 0 THEN -2 END AS INTEGER) AS bucket,
  count(*) AS posts
FROM cleaned GROUP BY 1, 2"""

POST_FOLLOWER_GROWTH = f"""WITH {CLEANED_MESSAGES}
SELECT "index", count(*) AS messages,
  arg_min(follower_count, ("timestamp", "partition", "offset")) AS first_followers,
  arg_max(follower_count, ("timestamp", "partition", "offset")) AS last_followers,
  arg_max(follower_count, ("timestamp", "partition", "offset"))
    - arg_min(follower_count, ("timestamp", "partition", "offset")) AS change
FROM cleaned WHERE "index" IS NOT NULL AND follower_count IS NOT NULL
GROUP BY "index" HAVING count(*) >= 2"""

QUALITY_BY_CATEGORY = f"""WITH {CLEANED_MESSAGES}
SELECT category, count(*) AS messages,
  count(*) FILTER (WHERE title IS NULL) AS missing_title,
  count(*) FILTER (WHERE description IS NULL) AS missing_description,
  count(*) FILTER (WHERE follower_count IS NULL) AS missing_followers,
  count(*) FILTER (WHERE tag_list IS NULL) AS missing_tags,
  count(*) FILTER (WHERE image_src IS NULL) AS missing_image,
  count(*) FILTER (WHERE title IS NULL AND description IS NULL AND follower_count IS NULL)
    AS dropped
FROM unfiltered GROUP BY category"""

TOPIC_HOURLY_VOLUME = f"""WITH {DECODED_MESSAGES}
SELECT "partition", time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour,
  count(*) AS messages, CAST(coalesce(sum(vbytes), 0) AS BIGINT) AS payload_bytes
FROM decoded GROUP BY 1, 2"""

TOP_CATEGORIES_BY_COUNT = f"""SELECT CAST(row_number() OVER (ORDER BY "count" DESC, category) AS INTEGER) AS rank,
  category, "count"
FROM ({CATEGORY_POST_COUNTS}) WHERE category IS NOT NULL
QUALIFY rank <= 5"""

MOST_SENT_POSTS = f"""WITH {DECODED_MESSAGES},
counts AS (SELECT "index", count(*) AS messages FROM decoded WHERE "index" IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, "index") AS INTEGER) AS rank,
  "index", messages, messages / (SELECT count(*) FROM decoded) AS share
FROM counts QUALIFY rank <= 10"""

TOPIC_DELIVERY_METADATA = """SELECT DISTINCT topic, "partition", "offset", "timestamp", "key",
  CAST(octet_length(value) AS INTEGER) AS payload_bytes
FROM pin_topic"""

PARSE_FOLLOWER_COUNTS = f"""WITH {CLEANED_MESSAGES},
joined AS (
  SELECT d.follower_count AS raw, u.follower_count AS followers
  FROM decoded d JOIN unfiltered u USING (topic, "partition", "offset")
)
SELECT raw, any_value(followers) AS followers, count(*) AS messages FROM joined GROUP BY raw"""

STRIP_SAVE_LOCATIONS = f"""WITH {DECODED_MESSAGES}
SELECT save_location AS raw, replace(save_location, 'Local save in ', '') AS location,
  count(*) AS messages
FROM decoded GROUP BY save_location"""

PLACEHOLDER_NULL_COUNTS = f"""WITH {DECODED_MESSAGES}
SELECT 'title' AS "column", 'No Title Data Available' AS placeholder,
  count(*) FILTER (WHERE title = 'No Title Data Available') AS matches,
  count(*) FILTER (WHERE title IS NULL) AS already_null FROM decoded
UNION ALL
SELECT 'description', 'No description available Story format',
  count(*) FILTER (WHERE description = 'No description available Story format'),
  count(*) FILTER (WHERE description IS NULL) FROM decoded
UNION ALL
SELECT 'follower_count', 'User Info Error',
  count(*) FILTER (WHERE follower_count = 'User Info Error'),
  count(*) FILTER (WHERE follower_count IS NULL) FROM decoded
UNION ALL
SELECT 'tag_list', 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e',
  count(*) FILTER (WHERE tag_list = 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e'),
  count(*) FILTER (WHERE tag_list IS NULL) FROM decoded
UNION ALL
SELECT 'image_src', 'Image src error.',
  count(*) FILTER (WHERE image_src = 'Image src error.'),
  count(*) FILTER (WHERE image_src IS NULL) FROM decoded"""

SERIALIZE_POSTS_JSON = f"""WITH {CLEANED_MESSAGES}
SELECT "partition", "offset",
  to_json(struct_pack(category, "index", unique_id, title, description, follower_count, tag_list,
                      is_image_or_video, image_src, downloaded, save_location)) AS json
FROM cleaned"""

LAKE_OBJECT_KEYS = f"""WITH {DECODED_MESSAGES}
SELECT "index", 'pin_' || CAST("index" AS VARCHAR) || '.json' AS object_key, count(*) AS messages
FROM decoded WHERE "index" IS NOT NULL GROUP BY "index\""""

TOPIC_OFFSET_COVERAGE = """SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
  count(DISTINCT "offset") AS messages,
  max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
  count(*) - count(DISTINCT "offset") AS redelivered,
  min("timestamp") AS first_time, max("timestamp") AS last_time
FROM pin_topic GROUP BY topic, "partition\""""

LATE_MESSAGE_REPORT = """WITH msgs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM pin_topic
),
lag AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM msgs
)
SELECT "partition", "offset", "timestamp",
  (epoch_us(earlier) - epoch_us("timestamp")) / 1e6 AS behind_seconds,
  (epoch_us(earlier) - epoch_us("timestamp")) / 1e6 > 300 AS beyond_watermark
FROM lag WHERE earlier > "timestamp\""""

CATEGORY_SPELLING_VARIANTS = f"""WITH {CLEANED_MESSAGES},
counts AS (
  SELECT category, lower(trim(category)) AS normalized, count(*) AS messages
  FROM cleaned WHERE category IS NOT NULL GROUP BY category
)
SELECT normalized, category, messages FROM counts
QUALIFY count(*) OVER (PARTITION BY normalized) >= 2"""

CLOSED_WINDOW_FOLLOWER_STATS = f"""WITH {CLEANED_MESSAGES},
stats AS (
  SELECT category,
    time_bucket(INTERVAL 30 MINUTE, "timestamp") AS window_start,
    time_bucket(INTERVAL 30 MINUTE, "timestamp") + INTERVAL 30 MINUTE AS window_end,
    CAST(round(avg(follower_count)) AS BIGINT) AS mean_follower_count,
    max(follower_count) AS max_follower_count
  FROM cleaned GROUP BY 1, 2, 3
)
SELECT * FROM stats
WHERE window_end <= (SELECT max("timestamp") FROM cleaned) - INTERVAL 5 MINUTE"""

CATEGORY_TOP_POSTS = f"""SELECT category,
  CAST(row_number() OVER (PARTITION BY category ORDER BY follower_count DESC, "index") AS INTEGER)
    AS rank,
  "index", follower_count, title
FROM ({CURRENT_POSTS_FROM_TOPIC})
WHERE category IS NOT NULL AND follower_count IS NOT NULL
QUALIFY rank <= 3"""

CATEGORY_DAILY_TREND = f"""WITH {CLEANED_MESSAGES},
daily AS (
  SELECT category, CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS messages
  FROM cleaned GROUP BY 1, 2
)
SELECT d.day, d.category, d.messages, coalesce(p.messages, 0) AS previous_messages,
  d.messages - coalesce(p.messages, 0) AS change
FROM daily d LEFT JOIN daily p
  ON d.category IS NOT DISTINCT FROM p.category AND p.day = d.day - INTERVAL 1 DAY"""

TOPIC_PARTITION_SKEW = """WITH msgs AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM pin_topic),
volume AS (
  SELECT "partition", time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour, count(*) AS messages
  FROM msgs GROUP BY 1, 2
)
SELECT "partition", hour, messages,
  messages / sum(messages) OVER (PARTITION BY hour) AS share,
  1.0 / count(*) OVER (PARTITION BY hour) AS even_share,
  (messages / sum(messages) OVER (PARTITION BY hour)) * count(*) OVER (PARTITION BY hour) AS skew
FROM volume"""

POST_ENGAGEMENT_RANKING = f"""WITH {CLEANED_MESSAGES},
growth AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, "index", count(*) AS messages,
    arg_min(follower_count, ("timestamp", "partition", "offset")) AS first_followers,
    arg_max(follower_count, ("timestamp", "partition", "offset")) AS last_followers
  FROM cleaned WHERE "index" IS NOT NULL AND follower_count IS NOT NULL
  GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY last_followers - first_followers DESC,
                                    "index") AS INTEGER) AS rank,
  "index", messages, first_followers, last_followers, last_followers - first_followers AS growth
FROM growth QUALIFY rank <= 10"""

# Job name -> reference SQL, for the reports whose output is exact.
TOPIC_REPORTS_SQL = {
    "decode_topic_posts": DECODE_TOPIC_POSTS,
    "clean_topic_posts": CLEAN_TOPIC_POSTS,
    "topic_posts_missing_tags": TOPIC_POSTS_MISSING_TAGS,
    "dropped_empty_posts": DROPPED_EMPTY_POSTS,
    "category_post_counts": CATEGORY_POST_COUNTS,
    "category_mean_followers": CATEGORY_MEAN_FOLLOWERS,
    "window_follower_stats": WINDOW_FOLLOWER_STATS,
    "window_mean_followers": WINDOW_MEAN_FOLLOWERS,
    "top_category_per_window": TOP_CATEGORY_PER_WINDOW,
    "window_post_counts": WINDOW_POST_COUNTS,
    "current_posts_from_topic": CURRENT_POSTS_FROM_TOPIC,
    "daily_category_summary": DAILY_CATEGORY_SUMMARY,
    "duplicate_post_report": DUPLICATE_POST_REPORT,
    "media_mix_by_category": MEDIA_MIX_BY_CATEGORY,
    "follower_histogram_by_category": FOLLOWER_HISTOGRAM_BY_CATEGORY,
    "post_follower_growth": POST_FOLLOWER_GROWTH,
    "quality_by_category": QUALITY_BY_CATEGORY,
    "topic_hourly_volume": TOPIC_HOURLY_VOLUME,
    "top_categories_by_count": TOP_CATEGORIES_BY_COUNT,
    "most_sent_posts": MOST_SENT_POSTS,
    "topic_delivery_metadata": TOPIC_DELIVERY_METADATA,
    "parse_follower_counts": PARSE_FOLLOWER_COUNTS,
    "strip_save_locations": STRIP_SAVE_LOCATIONS,
    "placeholder_null_counts": PLACEHOLDER_NULL_COUNTS,
    "lake_object_keys": LAKE_OBJECT_KEYS,
    "late_message_report": LATE_MESSAGE_REPORT,
    "category_spelling_variants": CATEGORY_SPELLING_VARIANTS,
    "closed_window_follower_stats": CLOSED_WINDOW_FOLLOWER_STATS,
    "category_top_posts": CATEGORY_TOP_POSTS,
    "category_daily_trend": CATEGORY_DAILY_TREND,
    "topic_partition_skew": TOPIC_PARTITION_SKEW,
    "post_engagement_ranking": POST_ENGAGEMENT_RANKING,
}
