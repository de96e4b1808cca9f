"""Message streams of the post topic.

Production jobs subscribe to Kafka. Offline, and for replays of a landed
copy, the same envelope layout is read from Parquet files with Spark's file
stream source, which tracks processed files in the query checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pinsight.schema import ENVELOPE


def kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic from ``starting_offsets``, optionally capping each micro-batch.

    ``min_partitions`` splits large topic partitions into more Spark tasks,
    so payload parsing is not limited to one task per topic partition.
    Needs the Spark Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load()


def envelope_file_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of envelopes from Parquet files in ``folder``, oldest files first.

    ``file_glob`` restricts the files read (for example one table of a
    folder); ``max_files_per_trigger`` caps each micro-batch at that many
    files, which with files of at most N messages caps it at N times that.
    """
    reader = spark.readStream.schema(ENVELOPE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def topic_table_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored topic table ``pin_topic`` of a table folder, read as a stream.

    The table is one Parquet file or a folder of them. Spark's file stream source
    takes a plain path for a folder, so the path is given as a pattern.
    """
    table = f"{folder.rstrip('/')}/{{pin_topic}}.parquet"
    return envelope_file_stream(spark, table, max_files_per_trigger=max_files_per_trigger)
