"""Read the upstream relational table of posts in parallel ranges of a numeric key.

Range predicates follow Spark's JDBC stride partitioning: the first range
also takes keys below the lower bound and NULL keys, the last takes keys at
or above its start, so every row is read exactly once whatever the bounds.
The same predicates drive a JDBC read (one query per range) or a filtered
scan of any DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def range_predicates(column: str, lower: int, upper: int, ranges: int) -> list[str]:
    """SQL predicates splitting ``column`` into ``ranges`` disjoint, covering ranges."""
    if ranges < 1:
        raise ValueError("ranges must be at least 1")
    if ranges == 1 or upper <= lower:
        return ["1 = 1"]
    stride = max((upper - lower) // ranges, 1)
    bounds = [lower + stride * i for i in range(1, ranges)]
    bounds = sorted(set(b for b in bounds if b <= upper))
    preds = [f"`{column}` < {bounds[0]} OR `{column}` IS NULL"]
    for lo, hi in zip(bounds, bounds[1:]):
        preds.append(f"`{column}` >= {lo} AND `{column}` < {hi}")
    preds.append(f"`{column}` >= {bounds[-1]}")
    return preds


def read_ranges(df: DataFrame, column: str, predicates: list[str]) -> DataFrame:
    """Union of one filtered scan per predicate; each filter reaches the scan."""
    parts = [df.where(p) for p in predicates]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_jdbc_ranges(
    spark: SparkSession, url: str, table: str, properties: dict[str, str], predicates: list[str]
) -> DataFrame:
    """Relational table read with one parallel query per range predicate."""
    return spark.read.jdbc(url=url, table=table, predicates=predicates, properties=properties)


def key_bounds(df: DataFrame, column: str) -> tuple[int, int]:
    """Least and greatest key, from one aggregate over the key column."""
    row = df.agg(F.min(column), F.max(column)).first()
    return (row[0] or 0, row[1] or 0)
