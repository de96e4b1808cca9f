"""What is known of every post over time: its successive versions, and the fullest record of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pinsight.config import work_root
from pinsight.operators.messages import clean_posts, decode_messages, drop_empty_posts
from pinsight.schema import MESSAGE_ID, POSITION_FIELDS, POST_FIELDS
from pinsight.sources.lake import decoded_objects
from pinsight.sources.tables import lake_objects, topic_envelopes

VALUES = [c for c in POST_FIELDS if c != "index"]


def block_runs(messages: DataFrame, block: str) -> DataFrame:
    """Runs of consecutive messages with equal content, within one post and time block.

    Returns ``index``, ``block``, ``run`` from 1, ``content``, ``valid_from``,
    ``next_from`` (where the block's next run starts, else NULL) and
    ``messages``. Copies of a message lie side by side and count once.
    """
    blocks = Window.partitionBy("index", "block")
    order = blocks.orderBy(*POSITION_FIELDS, "topic")
    before = lambda *columns: F.lag(F.struct(*columns)).over(order)
    content = F.struct(*VALUES)
    once = (
        messages.where(F.col("index").isNotNull())
        .withColumn("block", F.window("timestamp", block)["start"])
        .withColumn("copy", before(*MESSAGE_ID).eqNullSafe(F.struct(*MESSAGE_ID)))
        .where(~F.col("copy"))
    )
    numbered = once.select(
        "index", "block", *POSITION_FIELDS, "topic", content.alias("content"),
        before(*VALUES).alias("previous"),
        F.row_number().over(order).alias("place"),
        F.count(F.lit(1)).over(blocks).alias("size"),
    )
    starts = numbered.where((F.col("place") == 1) | ~F.col("content").eqNullSafe(F.col("previous")))
    return starts.select(
        "index", "block", "content",
        F.row_number().over(order).alias("run"),
        F.col("timestamp").alias("valid_from"),
        F.lead("timestamp").over(order).alias("next_from"),
        (F.coalesce(F.lead("place").over(order), F.col("size") + 1) - F.col("place")).alias("messages"),
    )


def version_history(messages: DataFrame, block: str = "1 hour") -> DataFrame:
    """Successive versions of each post's content, with the period each was current.

    ``messages`` has the post fields and the message's id and time. Runs are
    found within blocks of time and joined across them from one summary row
    per post and block. So a post that is sent all the time is the work of as
    many tasks as it has blocks.
    """
    work_root(messages.sparkSession)
    runs = block_runs(messages, block).checkpoint()
    first = lambda column, run: F.max(F.when(F.col("run") == run, F.col(column)))
    blocks = runs.groupBy("index", "block").agg(
        F.max("run").alias("runs"),
        F.max_by("content", "run").alias("last"),
        F.min_by("content", "run").alias("first"),
        first("valid_from", 1).alias("from_1"),
        first("valid_from", 2).alias("from_2"),
    )
    order = Window.partitionBy("index").orderBy("block")
    # The first run goes on with the block before if that ends with the same content.
    known = F.row_number().over(order) > 1
    linked = blocks.withColumn("goes_on", (known & F.col("first").eqNullSafe(F.lag("last").over(order))).cast("int"))
    opened = F.when(F.col("goes_on") == 0, F.col("from_1")).otherwise(F.col("from_2"))
    carried = linked.withColumn("opened", opened).select(
        "index", "block", "goes_on",
        F.coalesce(F.sum(F.col("runs") - F.col("goes_on")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"),
        F.first("opened", ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing)).alias("later_from"),
    )
    placed = runs.join(carried, ["index", "block"]).select(
        "index",
        (F.col("earlier") + F.col("run") - F.col("goes_on")).cast("int").alias("version"),
        F.struct("valid_from", "block", "content").alias("start"),
        F.coalesce("next_from", "later_from").alias("valid_to"),
        "messages",
    )
    versions = placed.groupBy("index", "version").agg(
        F.min_by("start", F.struct("start.valid_from", "start.block")).alias("start"),
        F.max("valid_to").alias("valid_to"),
        F.sum("messages").alias("messages"),
    )
    return versions.select("index", "version", "start.content.*", "start.valid_from", "valid_to", "messages")


def post_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every post that the topic has carried, cleaned, and when it was current.

    Content that comes back after another version is a version of its own. The
    last version has no ``valid_to``; where two start at the same time, the
    first ends as it starts.
    """
    return version_history(clean_posts(decode_messages(topic_envelopes(spark, folder))))


def best_known_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The fullest record of every post: each field's newest value that isn't missing.

    Messages and lake objects count alike, in the order they were written;
    ``restored`` names the fields that the newest record lacks. Each field's
    newest value is a maximum, so a post with very many records is combined
    before the shuffle.
    """
    objects = decoded_objects(lake_objects(spark, folder)).select(
        *POST_FIELDS, F.struct(F.col("last_modified").alias("at"), F.lit(0).alias("kind"), "object_key", F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset")).alias("written")
    )
    messages = decode_messages(topic_envelopes(spark, folder)).select(
        *POST_FIELDS, F.struct(F.col("timestamp").alias("at"), F.lit(1).alias("kind"), F.lit("").alias("object_key"), "partition", "offset").alias("written")
    )
    records = clean_posts(objects.union(messages)).where(F.col("index").isNotNull())

    def newest(name: str) -> Column:
        return F.max(F.when(F.col(name).isNotNull(), F.struct("written", name))).alias(name)

    known = records.groupBy("index").agg(F.max("written").alias("written"), *[newest(name) for name in VALUES])
    lacking = [F.when(F.col(name)["written"] < F.col("written"), F.lit(name)) for name in sorted(VALUES)]
    return drop_empty_posts(
        known.select(
            "index", *[F.col(name)[name].alias(name) for name in VALUES],
            F.col("written.at").alias("updated_at"), F.array_compact(F.array(*lacking)).alias("restored"),
        )
    ).select(*POST_FIELDS, "updated_at", "restored")
