"""Dense positions match a plain sort whatever the partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pinsight.operators.ordinal import rows_at_positions, sequence_numbers


@pytest.mark.parametrize("partitions", (1, 3, 16))
def test_positions_follow_the_order(spark, partitions):
    df = spark.range(0, 500).select(F.pmod(F.col("id") * 7919, 1000).alias("k"))
    got = sequence_numbers(df, order=["k"], partitions=partitions).collect()
    assert sorted((r.seq, r.k) for r in got) == list(enumerate(sorted(r.k for r in df.collect())))


@pytest.mark.parametrize("partitions", (2, 9))
def test_positions_restart_per_group(spark, partitions):
    df = spark.range(0, 300).select(
        (F.col("id") % 3).cast("int").alias("g"), F.pmod(F.col("id") * 31, 997).alias("k")
    )
    got = sequence_numbers(df, order=["k"], group=["g"], partitions=partitions).collect()
    for g in range(3):
        keys = sorted(r.k for r in got if r.g == g)
        assert sorted((r.seq, r.k) for r in got if r.g == g) == list(enumerate(keys))


@pytest.mark.parametrize("accuracy", (3, 100, 10_000))
def test_rows_at_positions_equal_a_sort(spark, accuracy):
    """Keys are uneven, and a coarse sketch needs wider ranges."""
    df = spark.range(0, 700).select((F.col("id") * F.col("id") % 100_003 - 40_000).alias("k"), "id").where("k IS NOT NULL")
    df = df.dropDuplicates(["k"])
    keys = sorted(r.k for r in df.collect())
    for first, count in ((0, 1), (len(keys) // 2, 3), (len(keys) - 2, 5), (len(keys), 1), (5, 0)):
        found = rows_at_positions(df, "k", first, count, accuracy)
        assert sorted(r.k for r in found.collect()) == keys[first : first + count]
        assert found.columns == ["k", "id"]
    assert rows_at_positions(df.limit(0), "k", 0, 1).count() == 0
