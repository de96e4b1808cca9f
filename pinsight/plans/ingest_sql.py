"""Reference SQL for the ingest-contract jobs, in DuckDB's dialect.

The contract is restated with DuckDB's JSON type inspection: a body must be
one JSON object whose eleven contract fields are present, non-null and of a
coercible JSON type. Tests compare these statements with the Spark jobs.
"""

from __future__ import annotations

TEXT_FIELDS = (
    "category",
    "unique_id",
    "title",
    "description",
    "follower_count",
    "tag_list",
    "is_image_or_video",
    "image_src",
    "save_location",
)
ALL_FIELDS = sorted((*TEXT_FIELDS, "index", "downloaded"))
NUMBER_TYPES = "('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')"


def _field_checks() -> str:
    cols = []
    for f in ALL_FIELDS:
        t = f"json_type(j, '$.{f}')"
        s = f"json_extract_string(j, '$.{f}')"
        cols.append(f"{t} IS NULL OR {t} = 'NULL' AS m_{f}")
        if f in ("index", "downloaded"):
            sql_type = "BIGINT" if f == "index" else "INTEGER"
            value = (
                f"CASE WHEN {t} IN ('UBIGINT', 'BIGINT') THEN TRY_CAST({s} AS {sql_type}) "
                f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '\\s*[+-]?[0-9]+\\s*') "
                f"THEN TRY_CAST(trim({s}, ' \t\n\r\f') AS {sql_type}) END"
            )
        else:
            value = f"CASE WHEN {t} = 'VARCHAR' OR {t} IN {NUMBER_TYPES} THEN {s} END"
        cols.append(f"{value} AS v_{f}")
    return ",\n    ".join(cols)


def _reasons() -> str:
    codes = [f"CASE WHEN m_{f} THEN 'missing:{f}' END" for f in ALL_FIELDS]
    codes += [f"CASE WHEN NOT m_{f} AND v_{f} IS NULL THEN 'type:{f}' END" for f in ALL_FIELDS]
    return (
        "CASE WHEN NOT is_object THEN ['not_json'] ELSE "
        f"list_filter([{', '.join(codes)}], lambda x: x IS NOT NULL) END"
    )


def validated(source: str, keys: str) -> str:
    """CTEs ending in ``verdicts``: ``keys``, body, accepted, reasons and coerced ``v_<field>``."""
    return f"""
src AS ({source}),
objects AS (
  SELECT {keys}, body,
    coalesce(json_valid(body), false) AND coalesce(regexp_matches(body, '^[ \\t\\n\\r]*\\{{'), false)
      AS is_object
  FROM src
),
inspected AS (
  SELECT {keys}, body, is_object, CASE WHEN is_object THEN body ELSE '{{}}' END AS j FROM objects
),
checked AS (
  SELECT {keys}, body, is_object,
    {_field_checks()}
  FROM inspected
),
verdicts AS (
  SELECT *, {_reasons()} AS reasons FROM checked
),
judged AS (
  SELECT *, len(reasons) = 0 AS accepted FROM verdicts
)"""


REQUESTS = validated("SELECT request_id, received_at, body FROM pin_requests", "request_id, received_at")
TOPIC_PAYLOADS = validated(
    'SELECT DISTINCT topic, "partition", "offset", decode(value) AS body FROM pin_topic',
    'topic, "partition", "offset"',
)

VALIDATE_REQUESTS = f"WITH {REQUESTS} SELECT request_id, accepted, reasons FROM judged"

QUARANTINE_REJECTED_REQUESTS = (
    f"WITH {REQUESTS} SELECT request_id, received_at, body, reasons FROM judged WHERE NOT accepted"
)

INGEST_VALIDATE_PUBLISH = f"""WITH {REQUESTS}
SELECT request_id, received_at, v_category AS category, v_index AS "index", v_unique_id AS unique_id,
  v_title AS title, v_description AS description, v_follower_count AS follower_count,
  v_tag_list AS tag_list, v_is_image_or_video AS is_image_or_video, v_image_src AS image_src,
  v_downloaded AS downloaded, v_save_location AS save_location
FROM judged WHERE accepted"""

INGEST_REJECTION_SUMMARY = f"""WITH {REQUESTS}
SELECT reason, count(*) AS requests
FROM (SELECT unnest(reasons) AS reason FROM judged WHERE NOT accepted) GROUP BY reason"""

INGEST_ACCEPTANCE_BY_HOUR = f"""WITH {REQUESTS}
SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS hour, count(*) AS requests,
  count(*) FILTER (WHERE accepted) AS accepted, count(*) FILTER (WHERE NOT accepted) AS rejected
FROM judged GROUP BY 1"""

REQUEST_BODY_REPEATS = """SELECT min(request_id) AS first_request_id, body, count(*) AS requests,
  min(received_at) AS first_received, max(received_at) AS last_received
FROM pin_requests WHERE body IS NOT NULL AND body <> ''
GROUP BY body HAVING count(*) >= 2"""

VALIDATE_TOPIC_PAYLOADS = f"""WITH {TOPIC_PAYLOADS}
SELECT "partition", "offset", accepted, reasons FROM judged"""

TOPIC_REJECTION_SUMMARY = f"""WITH {TOPIC_PAYLOADS}
SELECT reason, count(*) AS messages
FROM (SELECT unnest(reasons) AS reason FROM judged WHERE NOT accepted) GROUP BY reason"""

# Job name -> reference SQL.
INGEST_SQL = {
    "validate_requests": VALIDATE_REQUESTS,
    "quarantine_rejected_requests": QUARANTINE_REJECTED_REQUESTS,
    "ingest_validate_publish": INGEST_VALIDATE_PUBLISH,
    "ingest_rejection_summary": INGEST_REJECTION_SUMMARY,
    "ingest_acceptance_by_hour": INGEST_ACCEPTANCE_BY_HOUR,
    "request_body_repeats": REQUEST_BODY_REPEATS,
    "validate_topic_payloads": VALIDATE_TOPIC_PAYLOADS,
    "topic_rejection_summary": TOPIC_REJECTION_SUMMARY,
}
