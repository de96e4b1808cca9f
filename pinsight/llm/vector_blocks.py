"""Compare a set of query vectors with all rows of a table, block by block.

Rows and queries are hashed into blocks, and every pair of blocks meets in one
task. So each query sees every row, no task holds more than two blocks, and a
table of any size is only copied once per block of queries.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors of one block at most, on average.
ROWS = 1 << 16
QUERIES = 1 << 14
#: Pairs of blocks for each partition of a shuffle, so that partitions come out even.
SPREAD = 6


def scaled(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component; NULL where the vector or a component is NULL or not finite."""
    x = vector.cast("array<double>")
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < F.lit(float("inf")), F.lit(False)))
    return F.when(finite, F.transform(x, lambda v: F.floor(v * scale)))


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of 64-bit integers; short ones are filled up with zeros."""
    values = vectors.combine_chunks()
    values = values.chunk(0) if isinstance(values, pa.ChunkedArray) else values
    lengths = values.value_lengths().to_numpy(zero_copy_only=False).astype("i8")
    flat = values.flatten().to_numpy()
    if (lengths == width).all():
        return flat.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width), "i8")
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def width_of(*vectors: pa.ChunkedArray) -> int:
    """Length of the longest vector."""
    return max((pc.max(pc.list_value_length(v)).as_py() or 0 for v in vectors), default=0)


def compare_blocks(
    queries: DataFrame, rows: DataFrame, id_column: str, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``compare`` to every pair of a block of ``queries`` and a block of ``rows``.

    Both frames have ``id_column``, by which they are dealt.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    query_blocks = -(-queries.count() // QUERIES) or 1
    row_blocks = max(-(-rows.count() // ROWS), -(-SPREAD * partitions // query_blocks))

    def dealt(frame: DataFrame, own: int, others: int, cell: Callable[[Column, Column], Column]) -> DataFrame:
        block = F.pmod(F.xxhash64(id_column), F.lit(own))
        other = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return (
            frame.withColumns({"block": block, "other": other})
            .withColumn("cell", cell(F.col("block"), F.col("other")).cast("bigint"))
            .drop("block", "other")
            .repartition(partitions, "cell")
            .groupBy("cell")
        )

    left = dealt(queries, query_blocks, row_blocks, lambda query, row: query * row_blocks + row)
    right = dealt(rows, row_blocks, query_blocks, lambda row, query: query * row_blocks + row)
    return left.cogroup(right).applyInArrow(compare, schema)


def best(query: np.ndarray, score: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Indexes of each query's ``count`` highest scores, ties to the smaller id, in that order."""
    order = np.lexsort((ids, -score, query))
    query = query[order]
    first = np.flatnonzero(np.r_[True, query[1:] != query[:-1]]) if len(query) else np.empty(0, "i8")
    place = np.arange(len(query)) - np.repeat(first, np.diff(np.r_[first, len(query)]))
    return order[place < count]
