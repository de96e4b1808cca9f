"""Dense row positions, computed without funnelling rows through one task.

Spark's ``row_number`` over a window with no partition moves every row into
a single task. Here rows are range-partitioned on the ordering columns and
sorted within each partition; each row's position inside its partition comes
from ``monotonically_increasing_id`` (partition id in the upper 31 bits,
record number in the lower 33, as documented), and a small per-partition
count table supplies the offset of each partition. Only that table, at most
one row per Spark partition and group, is ever gathered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pinsight.config import work_root

_LOCAL_BITS = 33


def sequence_numbers(
    df: DataFrame,
    order: Sequence[str | Column],
    group: Sequence[str] = (),
    name: str = "seq",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... following ``order`` within each ``group``.

    ``group`` columns must be non-null and few in number (for example topic
    partitions): the per-partition count table holds at most one row per
    Spark partition and group. ``order`` should identify rows within a group
    so positions are deterministic. The range-sorted rows are checkpointed
    to the session's checkpoint folder so their ids stay stable.
    """
    spark = df.sparkSession
    work_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group, *order]
    tagged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_row_id", _LOCAL_BITS))
        .withColumn("_local", F.col("_row_id").bitwiseAND((1 << _LOCAL_BITS) - 1))
        .drop("_row_id")
        .checkpoint()
    )
    chunks = tagged.groupBy("_pid", *group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    earlier = (Window.partitionBy(*group) if group else Window).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    chunks = chunks.withColumn("_base", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    positioned = tagged.join(
        F.broadcast(chunks.select("_pid", *group, "_base", "_first")), on=["_pid", *group]
    )
    seq = F.col("_base") + F.col("_local") - F.col("_first")
    return positioned.withColumn(name, seq.cast("bigint")).drop("_pid", "_local", "_base", "_first")


def rows_at_positions(df: DataFrame, key: str, first: int, count: int, accuracy: int = 10_000) -> DataFrame:
    """Rows at positions ``first`` to ``first + count - 1`` of ``df`` sorted by ``key``, a unique number.

    Selection instead of a sort: a quantile sketch narrows the keys to a range
    around the wanted positions, and only that range is put in order. How many
    keys lie below it is counted exactly. Should the sketch be off, a wider
    range is taken. ``accuracy`` is the sketch's: it finds a rank to within
    one part in so many.
    """
    keys = df.select(key).where(F.col(key).isNotNull())
    total = keys.count()
    last = min(first + count, total) - 1
    if first > last:
        return df.limit(0)
    margin = 1 / accuracy
    while True:
        shares = [max(0.0, first / total - margin), min(1.0, (last + 1) / total + margin)]
        low, high = keys.agg(F.percentile_approx(key, shares, accuracy)).first()[0]
        low, high = (None if shares[0] == 0 else low), (None if shares[1] == 1 else high)
        below = 0 if low is None else keys.where(F.col(key) < low).count()
        within = keys if low is None else keys.where(F.col(key) >= low)
        within = within if high is None else within.where(F.col(key) <= high)
        if below <= first and last < below + within.count():
            break
        margin *= 4
    places = sequence_numbers(within, order=[key])
    wanted = places.where(F.col("seq").between(first - below, last - below)).select(key)
    return df.join(wanted, on=key, how="left_semi")


def sample_with_replacement(
    df: DataFrame, key: str, n: int, seed: int, draw: str = "draw"
) -> DataFrame:
    """``n`` independent uniform draws of rows of ``df``, with replacement.

    Draw ``d`` picks position ``xxhash64(seed, d) mod R`` of the rows sorted
    by ``key`` (unique), so the same seed and input give the same sample
    whatever the partitioning. Draws and positions meet in an ordinary
    equi-join; no row is copied to the driver.
    """
    spark = df.sparkSession
    seqs = sequence_numbers(df.select(key), order=[key])
    total = seqs.agg(F.count(F.lit(1))).scalar()
    draws = spark.range(n).select(
        F.col("id").alias(draw),
        F.pmod(F.xxhash64(F.lit(seed), F.col("id")), total).alias("seq"),
    )
    picked = draws.join(seqs, on="seq").select(draw, key)
    return picked.join(df, on=key).select(draw, *df.columns)
