"""Keep the newest record per key.

The newest row is found with ``max`` over a struct whose leading fields are
the ordering columns. Unlike a ranking window, this aggregate combines
map-side, so a hot key holding a large share of all rows is reduced to one
row per input split before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(
    df: DataFrame, key: str | Sequence[str], order: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """One row per ``key``: the row greatest in ``order`` (lexicographic, descending wins).

    ``order`` columns must identify a row within its key, so ties cannot occur.
    Output columns are the key, then ``order``, then ``keep``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    packed = F.max(F.struct(*order, *keep)).alias("_newest")
    reduced = df.groupBy(*keys).agg(packed)
    return reduced.select(*keys, *[F.col(f"_newest.{c}").alias(c) for c in (*order, *keep)])
