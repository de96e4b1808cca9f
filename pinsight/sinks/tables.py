"""Table writers for batch jobs and streaming micro-batches.

File tables are Parquet folders, and snapshots tables of the catalog. Streaming writers are ``foreachBatch``
callbacks and are idempotent: a replayed micro-batch replaces its own
earlier output instead of adding to it, so a restart after a failure between
write and commit never duplicates rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempted_at"


def tag_attempt(batch: DataFrame, batch_id: int) -> DataFrame:
    """Add the micro-batch's id and the time of this attempt to write it."""
    now = datetime.now(timezone.utc)
    return batch.withColumns({BATCH_COLUMN: F.lit(batch_id).cast("bigint"), ATTEMPT_COLUMN: F.lit(now)})


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a batch result as a Parquet table."""
    df.write.mode(mode).parquet(path)


def append_batches(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer appending each micro-batch under ``batch_id=<id>``.

    Writing a batch overwrites only its own folder, so a batch that Spark
    re-runs after a restart replaces what it wrote before.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")

    return write


def replace_snapshot(table: str, path: str, kept: int = 2) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer replacing the whole catalog table ``table`` with each micro-batch (complete mode).

    Each snapshot is written to a new folder under ``path``. The catalog points
    the table to it only when it is whole, so readers see the old rows or the
    new ones, never a missing or half-written table. The last ``kept`` snapshots
    stay for queries that still read them; older ones of this writer are removed.
    """
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        snapshot = f"{path}/{uuid.uuid4().hex}"
        batch.write.parquet(snapshot)
        if spark.catalog.tableExists(table):
            location = snapshot.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        else:
            spark.catalog.createTable(table, snapshot, "parquet", batch.schema)
        written.append(snapshot)
        while len(written) > kept:
            old = spark._jvm.org.apache.hadoop.fs.Path(written.pop(0))
            old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)

    return write


def jdbc_append(url: str, table: str, properties: dict[str, str]) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer appending rows to a relational table, tagged by :func:`tag_attempt`.

    Relational appends are at-least-once across restarts. Of a batch that was
    written more than once, the rows with the latest ``attempted_at`` are whole;
    readers or a cleanup step drop the others.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        tag_attempt(batch, batch_id).write.mode("append").jdbc(url=url, table=table, properties=properties)

    return write


def jdbc_replace(url: str, table: str, properties: dict[str, str]) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer replacing a relational table's rows, keeping its definition.

    ``truncate`` makes Spark empty the table instead of dropping and
    re-creating it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").option("truncate", "true").jdbc(
            url=url, table=table, properties=properties
        )

    return write


def console_preview(rows: int = 20, truncate: bool = True) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer printing up to ``rows`` rows of each micro-batch to standard output."""

    def write(batch: DataFrame, batch_id: int) -> None:
        print("-------------------------------------------")
        print(f"Batch: {batch_id}")
        print("-------------------------------------------")
        # A preview may read a few partitions only, but every one must save its state.
        batch.persist()
        try:
            batch.count()
            batch.show(rows, truncate=truncate)
        finally:
            batch.unpersist()

    return write


def fan_out(*writers: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """One ``foreachBatch`` callback running several writers on a cached micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for writer in writers:
                writer(batch, batch_id)
        finally:
            batch.unpersist()

    return write
