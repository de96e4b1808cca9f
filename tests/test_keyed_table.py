"""Tables that are changed by key. All records are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from pinsight.sinks.keyed import KeyedTable

RECORD = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType())])


def test_only_altered_buckets_are_rewritten(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "t"), "id", RECORD, buckets=8)
    table.create(spark.range(100).select("id", F.lit("old").alias("text")))
    files = set(table.rows(spark).inputFiles())
    assert table.replace(spark.createDataFrame([(1, "old"), (2, "old")], RECORD)) == 0
    assert set(table.rows(spark).inputFiles()) == files
    changes = spark.createDataFrame([(1, "new"), (2, "old"), (200, None)], RECORD)
    assert table.replace(changes) == 2
    assert 6 <= len(files & set(table.rows(spark).inputFiles())) < 8
    found = {r.id: r.text for r in table.read(spark).collect()}
    assert found == {**{i: "old" for i in range(100)}, 1: "new", 200: None}
    assert table.replace(changes) == 0


def test_a_bucket_can_lose_all_records_and_get_them_back(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "t"), "id", RECORD, buckets=2)
    table.create(spark.createDataFrame([], RECORD))
    assert table.read(spark).count() == 0
    rows = spark.createDataFrame([(1, "a"), (2, "b")], RECORD)
    assert table.replace(rows) == 2
    assert table.replace(rows, removed=F.lit(True)) == 2
    assert table.read(spark).count() == 0 and table.rows(spark).where("removed").count() == 2
    assert table.replace(rows, removed=F.col("id") == 1) == 1
    assert [r.id for r in table.read(spark).collect()] == [2]
