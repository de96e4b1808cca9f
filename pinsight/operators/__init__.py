"""DataFrame-to-DataFrame operators shared by batch and streaming jobs."""

from pinsight.operators.latest import latest_by_key
from pinsight.operators.messages import (
    clean_posts,
    decode_messages,
    decode_payloads,
    distinct_messages,
    drop_empty_posts,
    empty_post,
    missing_tags,
)

__all__ = [
    "clean_posts",
    "decode_messages",
    "decode_payloads",
    "distinct_messages",
    "drop_empty_posts",
    "empty_post",
    "latest_by_key",
    "missing_tags",
]
