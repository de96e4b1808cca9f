"""What the text operators count as a word, in Spark SQL and in task code.

A word is a maximal run of characters other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
``bytes.split()`` splits UTF-8 text at exactly these.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text; none for NULL."""
    return text.split() if text else []
