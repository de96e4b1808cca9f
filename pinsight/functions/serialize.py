"""Encode posts as JSON text and derive their lake object keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lake object key layout: prefix, post index in decimal, suffix.
OBJECT_KEY_PREFIX = "pin_"
OBJECT_KEY_SUFFIX = ".json"


def to_json_keep_nulls(*columns: Column | str) -> Column:
    """One JSON object of the given columns; NULL fields are written as ``null``."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def object_key(index: Column) -> Column:
    """Lake object key ``pin_<index>.json``; NULL when the index is NULL."""
    return F.concat(F.lit(OBJECT_KEY_PREFIX), index.cast("string"), F.lit(OBJECT_KEY_SUFFIX))
