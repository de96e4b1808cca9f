"""Read the pipeline's stored tables.

Tables are Parquet datasets named ``<name>.parquet`` inside one folder. Reads
are lazy; Spark prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one stored table."""
    return spark.read.parquet(table_path(folder, name))


def topic_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Landed copy of the post topic, in the envelope layout of the Kafka source."""
    return read_table(spark, folder, "pin_topic")


def source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Upstream relational table of posts."""
    return read_table(spark, folder, "pin_source")


def ingest_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Bodies posted to the ingest endpoint."""
    return read_table(spark, folder, "pin_requests")


def lake_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lake objects: object key, write time, size and JSON body."""
    return read_table(spark, folder, "pin_lake")


def erasure_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Posters' requests to have their posts erased: number, time and poster name."""
    return read_table(spark, folder, "pin_erasures")


def published_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Landed copy of the topic that the ingest endpoint publishes to, with message headers."""
    return read_table(spark, folder, "pin_published")
