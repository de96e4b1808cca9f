"""Cleaning rules for post fields.

Placeholders become NULL by exact match, follower counts with a ``k`` or ``M``
suffix become 64-bit integers, and the scraper's save preamble is removed
from paths. All rules are built-in expressions, so they run inside
whole-stage code generation and behave the same in batch and streaming.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pinsight.schema import PLACEHOLDERS, SAVE_PREAMBLE

# Follower count number after trimming spaces and removing a case-sensitive
# thousand (k) or million (M) suffix: sign, whole digits, optional fraction.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Decimal digits contributed by each suffix.
SUFFIX_DIGITS = {"": 0, "k": 3, "M": 6}


def null_if_placeholder(column: Column, placeholder: str) -> Column:
    """NULL where the text equals the placeholder exactly, else the text."""
    return F.nullif(column, F.lit(placeholder))


def strip_save_preamble(column: Column, preamble: str = SAVE_PREAMBLE) -> Column:
    """Remove every occurrence of the save preamble, scanning left to right."""
    return F.replace(column, F.lit(preamble), F.lit(""))


def split_tags(column: str) -> Column:
    """The distinct tags of a comma-separated list, sorted, without the spaces around them; NULL for NULL."""
    tags = F.transform(F.split(column, ","), lambda tag: F.trim(tag))
    return F.array_sort(F.array_distinct(F.filter(tags, lambda tag: tag != "")))


def parse_follower_count(column: Column) -> Column:
    """Follower count text as a 64-bit integer, truncated toward zero.

    ``742`` gives 742, ``25k`` 25000, ``2.25M`` 2250000, `` 12 `` 12 and
    ``-3k`` -3000. Anything else (``User Info Error``, ``5K``, ``1,200``,
    ``k``, empty text, values beyond BIGINT) gives NULL.

    The value is built with exact integer arithmetic: whole digits followed
    by as many fraction digits as the suffix shifts left of the point
    (padded with zeros), read as a decimal integer. Fraction digits further
    right only hold the part that truncation removes. One regular
    expression validates the text; the rest is plain string slicing.
    """
    text = F.trim(column)
    shift = (
        F.when(text.endswith("k"), F.lit(SUFFIX_DIGITS["k"]))
        .when(text.endswith("M"), F.lit(SUFFIX_DIGITS["M"]))
        .otherwise(F.lit(SUFFIX_DIGITS[""]))
    )
    number = text.substr(F.lit(1), F.length(text) - F.when(shift > 0, 1).otherwise(0))
    valid = number.rlike(NUMBER_PATTERN)
    unsigned = F.ltrim(number, F.lit("+-"))
    whole = F.substring_index(unsigned, ".", 1)
    fraction = F.when(unsigned.contains("."), F.substring_index(unsigned, ".", -1)).otherwise(F.lit(""))
    # rpad both pads and cuts the fraction to exactly ``shift`` digits.
    digits = F.ltrim(F.concat(whole, F.rpad(fraction, shift, F.lit("0"))), F.lit("0"))
    magnitude = F.when(digits == "", F.lit("0")).otherwise(digits).try_cast("decimal(38,0)")
    signed = F.when(number.startswith("-"), -magnitude).otherwise(magnitude)
    return F.when(valid, signed.try_cast("bigint"))


def clean_post_columns(prefix: str = "") -> dict[str, Column]:
    """Cleaned replacements for the columns the cleaning rules touch."""

    def c(name: str) -> Column:
        return F.col(f"{prefix}{name}")

    cleaned = {
        name: null_if_placeholder(c(name), text)
        for name, text in PLACEHOLDERS.items()
        if name != "follower_count"
    }
    cleaned["follower_count"] = parse_follower_count(
        null_if_placeholder(c("follower_count"), PLACEHOLDERS["follower_count"])
    )
    cleaned["save_location"] = strip_save_preamble(c("save_location"))
    return cleaned
