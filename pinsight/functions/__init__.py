"""Column-level functions shared by batch and streaming jobs."""

from pinsight.functions.cleaning import (
    clean_post_columns,
    null_if_placeholder,
    parse_follower_count,
    strip_save_preamble,
)
from pinsight.functions.contract import validate_body
from pinsight.functions.decode import integer_text_to_long, parse_payload, post_columns, utf8_text
from pinsight.functions.serialize import object_key, to_json_keep_nulls
from pinsight.functions.stats import rounded_mean, utc_day, utc_hour

__all__ = [
    "clean_post_columns",
    "integer_text_to_long",
    "null_if_placeholder",
    "object_key",
    "parse_follower_count",
    "parse_payload",
    "post_columns",
    "rounded_mean",
    "strip_save_preamble",
    "to_json_keep_nulls",
    "utc_day",
    "utc_hour",
    "utf8_text",
    "validate_body",
]
