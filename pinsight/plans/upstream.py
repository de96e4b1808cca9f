"""Jobs over the upstream relational table of posts.

The posting replay fetches rows at random positions of this table and sends
them to the ingest endpoint; these jobs do the same work in bulk on Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinsight.config import run_folder
from pinsight.operators.ordinal import rows_at_positions, sample_with_replacement
from pinsight.schema import ENVELOPE, MESSAGE_ID, POST_FIELDS
from pinsight.sinks.topic import FileTopic, publish_posts
from pinsight.sources.tables import source_rows
from pinsight.sources.upstream import key_bounds, range_predicates, read_ranges


def read_source_table(
    spark: SparkSession,
    folder: str,
    ranges: int = 8,
    lower: int | None = None,
    upper: int | None = None,
) -> DataFrame:
    """The upstream table read in ``ranges`` parallel ranges of ``index``, every row once."""
    rows = source_rows(spark, folder)
    if lower is None or upper is None:
        lo, hi = key_bounds(rows, "index")
        lower = lo if lower is None else lower
        upper = hi if upper is None else upper
    return read_ranges(rows, "index", range_predicates("index", lower, upper, ranges))


def fetch_source_row_at_offset(
    spark: SparkSession, folder: str, offset: int | None = None, n: int = 1
) -> DataFrame:
    """Rows at positions ``offset`` to ``offset + n - 1`` of the table ordered by index.

    By default ``offset`` is half the row count, rounded down.
    """
    rows = source_rows(spark, folder)
    return rows_at_positions(rows, "index", rows.count() // 2 if offset is None else offset, n)


def sample_source_with_replacement(
    spark: SparkSession, folder: str, n: int = 11001, seed: int = 100
) -> DataFrame:
    """``n`` seeded uniform draws of upstream rows with replacement, numbered 0 to n-1."""
    return sample_with_replacement(source_rows(spark, folder), "index", n, seed)


def source_duplicate_content(spark: SparkSession, folder: str) -> DataFrame:
    """Upstream posts stored under several indexes: rows sharing a ``unique_id``.

    Per shared id: how many rows, their indexes ascending, and whether the
    rows agree in every column other than the index (NULL equal to NULL).
    Contents are compared through a SHA-256 digest, so the shuffle carries
    32 bytes per row instead of whole posts; ids held by a single row are
    dropped by a map-side-combined count before any index list is built.
    """
    rows = source_rows(spark, folder).where(F.col("unique_id").isNotNull())
    others = [c for c in rows.columns if c != "index"]
    digest = F.unhex(F.sha2(F.to_json(F.struct(*others), {"ignoreNullFields": "false"}), 256))
    narrow = rows.select("unique_id", "index", digest.alias("content"))
    shared = narrow.groupBy("unique_id").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= 2)
    return (
        narrow.join(shared, on="unique_id", how="left_semi")
        .groupBy("unique_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sort_array(F.collect_list("index")).alias("indexes"),
            (F.count_distinct("content") == 1).alias("same_content"),
        )
    )


def publishable_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Upstream rows that satisfy the ingest contract: no NULL among the eleven fields."""
    rows = source_rows(spark, folder)
    complete = None
    for name in POST_FIELDS:
        term = F.col(name).isNotNull()
        complete = term if complete is None else complete & term
    return rows.where(complete)


def publish_source_rows(
    spark: SparkSession, folder: str, topic: FileTopic | None = None
) -> DataFrame:
    """Publish each complete upstream row as one unkeyed JSON message of the eleven fields.

    Returns ``index`` and the JSON ``value`` of each published message.
    """
    topic = topic or FileTopic(run_folder(spark, "topic"))
    rows = publishable_source_rows(spark, folder).withColumn("published_at", F.current_timestamp())
    receipts = publish_posts(rows, topic, order=["index"], receipt_keys=["index"], timestamp="published_at")
    messages = spark.read.schema(ENVELOPE).parquet(topic.messages).select(*MESSAGE_ID, F.col("value").cast("string"))
    return receipts.join(messages, list(MESSAGE_ID)).select("index", "value")
