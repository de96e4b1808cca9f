"""Daily clean that reads only the lake days written since its last run.

A store keeps what the runs need of each other:

- ``days``: the writes to the lake as raw posts, one folder per UTC day;
- ``cleaned``: the current cleaned post of each index, replaced by key;
- ``runs``: from which day on each run read, and the newest write it saw.
"""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pinsight.config import run_folder
from pinsight.functions.stats import utc_day
from pinsight.operators.latest import latest_by_key
from pinsight.operators.messages import clean_posts, decode_messages, empty_post
from pinsight.schema import CLEAN_POST, POST_FIELDS, RAW_POST
from pinsight.sinks.keyed import KeyedTable
from pinsight.sources.lake import decoded_objects
from pinsight.sources.tables import lake_objects, topic_envelopes

#: Orders the writes of one post: by time, then archived messages before stored objects.
WRITE_ORDER = ("updated_at", "archived", "object_key", "partition", "offset")
WRITE = (
    T.StructType(list(RAW_POST.fields))
    .add("updated_at", "timestamp")
    .add("archived", "boolean")
    .add("object_key", "string")
    .add("partition", "integer")
    .add("offset", "long")
    .add("day", "date")
)
CLEANED = T.StructType([*CLEAN_POST.fields, T.StructField("updated_at", T.TimestampType())])
RUN = "since date, newest_write timestamp"


def written(frame: DataFrame, column: str, since: date | None, before: date | None) -> DataFrame:
    """Rows written on the UTC days from ``since`` to the one before ``before``; the filter reaches the scan."""
    start = lambda day: F.lit(datetime.combine(day, time(), timezone.utc))
    frame = frame if since is None else frame.where(F.col(column) >= start(since))
    return frame if before is None else frame.where(F.col(column) < start(before))


def lake_writes(spark: SparkSession, folder: str, since: date | None = None, before: date | None = None) -> DataFrame:
    """Writes to the lake on some days as raw posts: stored objects, and topic messages archived into it."""
    stored = decoded_objects(written(lake_objects(spark, folder), "last_modified", since, before)).select(
        *POST_FIELDS,
        F.col("last_modified").alias("updated_at"),
        F.lit(False).alias("archived"),
        "object_key",
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
    )
    archived = decode_messages(written(topic_envelopes(spark, folder), "timestamp", since, before)).select(
        *POST_FIELDS,
        F.col("timestamp").alias("updated_at"),
        F.lit(True).alias("archived"),
        F.lit(None).cast("string").alias("object_key"),
        "partition",
        "offset",
    )
    writes = stored.unionByName(archived).where(F.col("index").isNotNull())
    return writes.withColumn("day", utc_day(F.col("updated_at")))


def newest_write(spark: SparkSession, folder: str) -> datetime | None:
    """Time of the latest write to the lake."""
    objects = lake_objects(spark, folder).agg(F.max("last_modified").alias("at"))
    messages = topic_envelopes(spark, folder).agg(F.max("timestamp").alias("at"))
    return objects.union(messages).agg(F.max("at")).first()[0]


class DailyStore:
    """The tables that daily runs share, under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.cleaned = KeyedTable(f"{path}/cleaned", "index", CLEANED)

    def last_run(self) -> datetime | None:
        """The newest write that a run has seen; None before the first run."""
        try:
            return self.spark.read.schema(RUN).parquet(f"{self.path}/runs").agg(F.max("newest_write")).first()[0]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def days(self, since: date | None = None) -> DataFrame:
        """Stored writes from a day on; folders of earlier days are not read."""
        stored = self.spark.read.schema(WRITE).parquet(f"{self.path}/days")
        return stored if since is None else stored.where(F.col("day") >= F.lit(since))

    def land(self, writes: DataFrame) -> None:
        """Store writes by day; a day that is landed again replaces its folder."""
        writes.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{self.path}/days")

    def merge(self, writes: DataFrame) -> int:
        """Bring the cleaned posts up to date with later writes; returns how many changed.

        A post with a write gets the record of its newest one, or is removed
        if that is empty after cleaning. All others stay.
        """
        newest = latest_by_key(writes, "index", order=WRITE_ORDER, keep=[c for c in POST_FIELDS if c != "index"])
        return self.cleaned.replace(clean_posts(newest), removed=empty_post())

    def record(self, since: date, newest: datetime) -> None:
        """Note that a run is complete."""
        self.spark.createDataFrame([(since, newest)], RUN).write.mode("append").parquet(f"{self.path}/runs")


def incremental_daily_clean(
    spark: SparkSession, folder: str, since: date | None = None, store: str | None = None
) -> DataFrame:
    """Merge what was written to the lake since the last run into the stored cleaned posts.

    ``store`` is the folder that the runs share, by default a new one under the
    work root. A run reads the writes from the UTC day ``since`` on: by default
    the day that the last run ended in, as it may have gone on, or in the first
    run the day of the latest write. The first run also lands all days before.
    Repeating a run changes nothing. Returns the cleaned posts, one row per
    post with content, and when each was written.
    """
    days = DailyStore(spark, store or run_folder(spark, "daily_clean"))
    seen, newest = days.last_run(), newest_write(spark, folder)
    if newest is None:
        return spark.createDataFrame([], CLEANED)
    day_of = lambda moment: moment.astimezone(timezone.utc).date()
    since = since or day_of(seen or newest)
    if seen is None:
        days.cleaned.create(spark.createDataFrame([], CLEANED))
        days.land(lake_writes(spark, folder, before=since))
        days.merge(days.days())
    days.land(lake_writes(spark, folder, since=since))
    days.merge(days.days(since))
    days.record(since, newest)
    return days.cleaned.read(spark)
