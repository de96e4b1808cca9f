"""Reference SQL for tracing requests, in DuckDB's dialect."""

from __future__ import annotations

from pinsight.plans.ingest_sql import INGEST_VALIDATE_PUBLISH, VALIDATE_REQUESTS
from pinsight.plans.topic_sql import DECODED_MESSAGES, POST_COLUMNS

TRACE_REQUESTS_TO_MESSAGES = f"""WITH {DECODED_MESSAGES.replace("pin_topic", "pin_published")},
named AS (
  SELECT DISTINCT topic, "partition", "offset",
    list_filter(headers, lambda h: h.key = 'request-id')[-1].value AS header
  FROM pin_published
),
belonging AS (
  SELECT r.request_id, d.* FROM decoded d JOIN named USING (topic, "partition", "offset")
  JOIN pin_requests r ON encode(CAST(r.request_id AS VARCHAR)) = header
),
accepted AS ({INGEST_VALIDATE_PUBLISH}),
verdicts AS ({VALIDATE_REQUESTS}),
compared AS (
  SELECT b.request_id, b."timestamp", a.request_id IS NOT NULL AND (
    {" OR ".join(f"a.{c.strip()} IS DISTINCT FROM b.{c.strip()}" for c in POST_COLUMNS.split(","))}) AS altered
  FROM belonging b LEFT JOIN accepted a USING (request_id)
),
counted AS (
  SELECT v.request_id, v.accepted, r.received_at, count(c.request_id) AS messages,
    count(*) FILTER (WHERE c.altered) AS altered, min(c."timestamp") AS first_sent
  FROM verdicts v JOIN pin_requests r USING (request_id) LEFT JOIN compared c USING (request_id) GROUP BY ALL
)
SELECT request_id, accepted, messages, altered, first_sent,
  (epoch_us(first_sent) - epoch_us(received_at)) / 1000000.0 AS seconds,
  CASE WHEN accepted THEN CASE messages WHEN 0 THEN 'lost' WHEN 1 THEN 'published' ELSE 'repeated' END
    WHEN messages > 0 THEN 'leaked' ELSE 'rejected' END AS outcome
FROM counted"""
