"""Tables whose records are replaced by key.

Records lie in one folder for each hash bucket of their key. A change rewrites
the buckets that it alters and no other file. Removed records leave their key
behind, so that later changes can tell, and a bucket never becomes empty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pinsight.config import work_root


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet folder of records with a unique ``key``.

    ``schema`` describes a record, the key included. With about ``buckets``
    times the size of a task's data in the table, a bucket is one task's work.
    """

    path: str
    key: str
    schema: T.StructType
    buckets: int = 64

    def _laid_out(self, records: DataFrame, removed: Column) -> DataFrame:
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        return records.select(*self.schema.names, removed.alias("removed"), bucket.alias("bucket"))

    def _write(self, rows: DataFrame) -> None:
        rows.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(self.path)

    def create(self, records: DataFrame) -> KeyedTable:
        """Store the first records; the folder must be new or empty."""
        self._write(self._laid_out(records, F.lit(False)))
        return self

    def rows(self, spark: SparkSession) -> DataFrame:
        """All records, and removed ones with ``removed`` set."""
        layout = T.StructType([*self.schema.fields, T.StructField("removed", T.BooleanType()), T.StructField("bucket", T.IntegerType())])
        return spark.read.schema(layout).parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """The records."""
        return self.rows(spark).where(~F.col("removed")).select(*self.schema.names)

    def replace(self, changes: DataFrame, removed: Column | None = None) -> int:
        """Put each record of ``changes`` in the place of the one with its key; returns how many differ from what is stored.

        Where ``removed`` holds, the record counts as removed from now on.
        Keys must be unique in ``changes``. Frames read from the table before
        this are no longer valid.
        """
        spark = changes.sparkSession
        work_root(spark)
        new = self._laid_out(changes, F.lit(False) if removed is None else removed).checkpoint()
        stored = self.rows(spark)
        record = F.struct(*self.schema.names, "removed")
        before = self._of_buckets(stored, new).select(self.key, record.alias("_before"))
        altered = new.join(before, self.key, "left").where(~record.eqNullSafe(F.col("_before"))).select(*new.columns).checkpoint()
        count = altered.count()
        if count:
            others = self._of_buckets(stored, altered).join(altered.select(self.key), self.key, "left_anti")
            self._write(others.select(*altered.columns).union(altered))
        return count

    def _of_buckets(self, stored: DataFrame, changes: DataFrame) -> DataFrame:
        """Stored rows in the buckets of ``changes``; other folders are not read."""
        touched = [row[0] for row in changes.select("bucket").distinct().collect()]  # at most self.buckets
        return stored.where(F.col("bucket").isin(touched))
