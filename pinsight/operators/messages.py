"""Operators on topic messages: decode, de-duplicate re-deliveries, clean.

A message is identified by (topic, partition, offset). A landed copy of a
topic may hold the same message more than once; those rows are exact copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from pinsight.functions.cleaning import clean_post_columns
from pinsight.functions.decode import parse_payload, post_columns, utf8_text
from pinsight.schema import CONTENT_FIELDS, POSITION_FIELDS, POST_FIELDS


def decode_payloads(
    df: DataFrame, payload: str, keep: Sequence[str], fields: Sequence[str] = POST_FIELDS
) -> DataFrame:
    """Decode a column of JSON text, or of its UTF-8 bytes, into raw post fields (all eleven by default).

    ``keep`` names further columns to return.

    The payload is parsed exactly once. The parsed struct is flattened through
    a generator (``inline_outer`` of a one-element array), which Catalyst
    cannot push filters or field extractions through; selecting the struct's
    fields directly would let it split the parse into one per field.
    """
    sent = F.col(payload)
    text = utf8_text(sent) if isinstance(df.schema[payload].dataType, BinaryType) else sent
    parsed = df.select(*keep, sent.alias("_sent"), F.array(parse_payload(text, fields)).alias("_posts"))
    flat = parsed.select(*keep, "_sent", F.inline_outer("_posts"))
    return flat.select(*keep, *post_columns(F.col("_sent").cast("string"), fields))


def decode_messages(envelopes: DataFrame, fields: Sequence[str] = POST_FIELDS) -> DataFrame:
    """Envelopes to raw posts: post fields (all eleven by default) plus position and topic."""
    decoded = decode_payloads(
        envelopes,
        "value",
        keep=("topic", "partition", "offset", "timestamp"),
        fields=fields,
    )
    return decoded.select(*[f for f in POST_FIELDS if f in fields], *POSITION_FIELDS, "topic")


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset) of a stored topic; re-delivered copies collapse into one.

    Every column must be derived from the message alone, so the rows of one
    message are identical. This is a whole-row ``distinct``: a hash aggregate
    with a map-side combine, so copies in one input split never cross the
    shuffle. For streams see :func:`pinsight.streaming.redelivery.pass_once`.
    """
    return df.distinct()


def clean_posts(raw: DataFrame) -> DataFrame:
    """Apply the cleaning rules to raw posts, keeping every row.

    Cleaned values are computed behind a generator so that a later filter
    on them (such as :func:`drop_empty_posts`) reads the computed values
    instead of Catalyst re-evaluating the rules inside the filter.
    """
    cleaned = clean_post_columns()
    columns = raw.columns
    element = F.struct(*[cleaned.get(c, F.col(c)).alias(c) for c in columns])
    return raw.select(F.inline_outer(F.array(element)))


def drop_empty_posts(cleaned: DataFrame, subset: Sequence[str] = CONTENT_FIELDS) -> DataFrame:
    """Drop posts whose title, description and follower count are all NULL."""
    return cleaned.na.drop(how="all", subset=list(subset))


def empty_post(subset: Sequence[str] = CONTENT_FIELDS) -> Column:
    """TRUE for rows that :func:`drop_empty_posts` removes."""
    cond = None
    for name in subset:
        term = F.col(name).isNull()
        cond = term if cond is None else cond & term
    return cond


def missing_tags(cleaned: DataFrame, column: str = "tag_list") -> DataFrame:
    """Cleaned posts without tags; the main result keeps them."""
    return cleaned.where(F.col(column).isNull())


__all__ = [
    "clean_posts",
    "decode_messages",
    "decode_payloads",
    "distinct_messages",
    "drop_empty_posts",
    "empty_post",
    "missing_tags",
]
