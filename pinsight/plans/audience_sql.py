"""Reference SQL for the audience reports and the daily clean, in DuckDB's dialect."""

from __future__ import annotations

from pinsight.plans.lake_sql import LAKE_UPSERT_FROM_TOPIC
from pinsight.plans.topic_sql import CLEANING_STEPS, CURRENT_POSTS_FROM_TOPIC, POST_COLUMNS

TAG_ASSOCIATIONS = f"""WITH current_posts AS ({CURRENT_POSTS_FROM_TOPIC}),
tags AS (
  SELECT DISTINCT "index", trim(tag, ' ') AS tag
  FROM (SELECT "index", unnest(string_split(tag_list, ',')) AS tag FROM current_posts)
  WHERE trim(tag, ' ') <> ''
),
used AS (SELECT tag, count(*) AS posts FROM tags GROUP BY tag),
pairs AS (
  SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n
  FROM tags a JOIN tags b ON a."index" = b."index" AND a.tag < b.tag GROUP BY 1, 2
)
SELECT tag_a, tag_b, n AS posts_together, a.posts AS posts_a, b.posts AS posts_b,
  n * CAST((SELECT count(DISTINCT "index") FROM tags) AS DOUBLE) / (CAST(a.posts AS DOUBLE) * b.posts) AS lift
FROM pairs JOIN used a ON a.tag = tag_a JOIN used b ON b.tag = tag_b"""

RELATED_POSTS = f"""WITH current_posts AS ({CURRENT_POSTS_FROM_TOPIC}),
tags AS (
  SELECT DISTINCT "index", trim(tag, ' ') AS tag
  FROM (SELECT "index", unnest(string_split(tag_list, ',')) AS tag FROM current_posts)
  WHERE trim(tag, ' ') <> ''
),
weights AS (
  SELECT tag, pow(ln((SELECT count(DISTINCT "index") FROM tags) / count(*)), 2) AS w FROM tags GROUP BY tag
),
weighed AS (SELECT * FROM tags JOIN weights USING (tag)),
totals AS (SELECT "index", sum(w) AS total FROM weighed GROUP BY 1),
pairs AS (
  SELECT a."index", b."index" AS related_index, sum(a.w) AS common
  FROM weighed a JOIN weighed b ON a.tag = b.tag AND a."index" <> b."index" GROUP BY 1, 2 HAVING sum(a.w) > 0
),
scored AS (
  SELECT p."index", related_index, common / sqrt(a.total * b.total) AS similarity
  FROM pairs p JOIN totals a ON a."index" = p."index" JOIN totals b ON b."index" = related_index
)
SELECT "index", CAST(row_number() OVER (PARTITION BY "index" ORDER BY round(similarity, 9) DESC, related_index) AS INTEGER) AS rank,
  related_index, similarity
FROM scored QUALIFY rank <= 10"""

POSTER_PROFILES = f"""WITH current_posts AS ({CURRENT_POSTS_FROM_TOPIC}),
named AS (
  SELECT * FROM current_posts
  JOIN (SELECT DISTINCT "index", poster_name FROM pin_source WHERE poster_name <> '') USING ("index")
),
main AS (
  SELECT poster_name, category FROM named WHERE category IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY poster_name ORDER BY count(*) DESC, category) = 1
),
told AS (
  SELECT poster_name, follower_count FROM named WHERE follower_count IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY poster_name ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT n.poster_name, any_value(t.follower_count) AS followers, count(*) AS posts,
  count(DISTINCT n.category) AS categories, any_value(m.category) AS top_category, max(n."timestamp") AS last_sent
FROM named n LEFT JOIN main m USING (poster_name) LEFT JOIN told t USING (poster_name) GROUP BY 1"""

INCREMENTAL_DAILY_CLEAN = f"""WITH merged AS ({LAKE_UPSERT_FROM_TOPIC}),
decoded AS (
  SELECT {POST_COLUMNS}, updated_at AS "timestamp", NULL AS "partition", NULL AS "offset", NULL AS topic FROM merged
){CLEANING_STEPS}
SELECT {POST_COLUMNS}, "timestamp" AS updated_at FROM cleaned"""
