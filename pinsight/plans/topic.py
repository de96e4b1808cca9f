"""Batch jobs over the landed copy of the post topic.

Every job reads ``pin_topic`` from a table folder, decodes each payload once,
collapses re-delivered copies of a message and, where asked, cleans posts and
drops the empty ones. Aggregates are declarative so Spark combines them
map-side before any shuffle; a hot post or category is reduced per input
split and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pinsight.functions.cleaning import parse_follower_count, strip_save_preamble
from pinsight.functions.serialize import object_key, to_json_keep_nulls
from pinsight.functions.stats import rounded_mean, utc_day, utc_hour
from pinsight.operators.latest import latest_by_key
from pinsight.operators.messages import (
    clean_posts,
    decode_messages,
    distinct_messages,
    drop_empty_posts,
    empty_post,
)
from pinsight.schema import (
    CONTENT_FIELDS,
    MESSAGE_ID,
    PLACEHOLDERS,
    POSITION_FIELDS,
    POST_FIELDS,
    WATERMARK,
    WINDOW,
)
from pinsight.sources.tables import topic_envelopes

CLEAN_COLUMNS = (*POST_FIELDS, *POSITION_FIELDS)


# ---------------------------------------------------------------- building blocks


def decoded_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct message decoded into raw post fields, with topic and position."""
    return distinct_messages(decode_messages(topic_envelopes(spark, folder)))


def cleaned_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct messages, cleaned, empty posts dropped; keeps the topic column.

    Cleaning and the empty-post filter run before the de-duplicating shuffle,
    which is safe because copies of a message are identical.
    """
    raw = decode_messages(topic_envelopes(spark, folder))
    return distinct_messages(drop_empty_posts(clean_posts(raw)))


def _clean_projection(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Cleaned distinct messages narrowed to ``columns`` before the de-duplicating shuffle."""
    fields = {c for c in columns if c in POST_FIELDS} | set(CONTENT_FIELDS)
    raw = decode_messages(topic_envelopes(spark, folder), fields=fields)
    narrow = drop_empty_posts(clean_posts(raw)).select(*MESSAGE_ID, *columns)
    return distinct_messages(narrow)


def _window(ts: str = "timestamp") -> tuple[Column, Column, Column]:
    w = F.window(ts, WINDOW)
    return w, F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")


# ------------------------------------------------------------------------ decoding


def decode_topic_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic message decoded into the eleven post fields plus time, partition and offset."""
    return decoded_posts(spark, folder).select(*CLEAN_COLUMNS)


def clean_topic_posts(spark: SparkSession, folder: str) -> DataFrame:
    """All topic messages cleaned: placeholders to NULL, counts to integers, empty posts dropped."""
    return cleaned_posts(spark, folder).select(*CLEAN_COLUMNS)


def topic_posts_missing_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned topic posts without tags; they stay in the main result too."""
    return clean_topic_posts(spark, folder).where(F.col("tag_list").isNull())


def dropped_empty_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine list of messages the cleaning filter drops.

    ``reason`` is ``no_fields`` when the payload yielded no field at all (NULL,
    non-JSON, non-object or empty object), else ``empty``.
    """
    cleaned = clean_posts(decode_messages(topic_envelopes(spark, folder)))
    no_fields = None
    for name in POST_FIELDS:
        term = F.col(name).isNull()
        no_fields = term if no_fields is None else no_fields & term
    dropped = cleaned.where(empty_post()).select(
        *MESSAGE_ID,
        "timestamp",
        F.when(no_fields, F.lit("no_fields")).otherwise(F.lit("empty")).alias("reason"),
    )
    return distinct_messages(dropped).select("partition", "offset", "timestamp", "reason")


def serialize_posts_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned post as one line of JSON text that keeps NULL fields."""
    return cleaned_posts(spark, folder).select(
        "partition", "offset", to_json_keep_nulls(*POST_FIELDS).alias("json")
    )


def topic_delivery_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery receipt of each message: topic, partition, offset, key, time and payload size."""
    env = topic_envelopes(spark, folder).select(
        *MESSAGE_ID, "timestamp", "key", F.octet_length("value").alias("payload_bytes")
    )
    return distinct_messages(env).select(
        "topic", "partition", "offset", "timestamp", "key", "payload_bytes"
    )


# ------------------------------------------------------------ field-level reports


def parse_follower_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw follower-count text with its cleaned value and message count.

    Texts are counted first and parsed once per distinct text.
    """
    raw = decode_messages(topic_envelopes(spark, folder), fields=("follower_count",)).select(
        *MESSAGE_ID, "follower_count"
    )
    counts = distinct_messages(raw).groupBy(F.col("follower_count").alias("raw")).agg(
        F.count(F.lit(1)).alias("messages")
    )
    followers = parse_follower_count(F.nullif(F.col("raw"), F.lit(PLACEHOLDERS["follower_count"])))
    return counts.select("raw", followers.alias("followers"), "messages")


def strip_save_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw save location with the path left after removing the preamble."""
    raw = decode_messages(topic_envelopes(spark, folder), fields=("save_location",)).select(
        *MESSAGE_ID, "save_location"
    )
    counts = distinct_messages(raw).groupBy(F.col("save_location").alias("raw")).agg(
        F.count(F.lit(1)).alias("messages")
    )
    return counts.select("raw", strip_save_preamble(F.col("raw")).alias("location"), "messages")


def placeholder_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per placeholder rule, messages carrying the placeholder and messages already NULL."""
    raw = decode_messages(topic_envelopes(spark, folder), fields=tuple(PLACEHOLDERS)).select(
        *MESSAGE_ID, *PLACEHOLDERS
    )
    distinct = distinct_messages(raw)
    aggs = []
    for name, text in PLACEHOLDERS.items():
        aggs.append(F.count_if(F.col(name) == F.lit(text)).alias(f"{name}__matches"))
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"{name}__null"))
    totals = distinct.agg(*aggs)
    rows = ", ".join(
        f"'{name}', '{text}', `{name}__matches`, `{name}__null`" for name, text in PLACEHOLDERS.items()
    )
    return totals.selectExpr(
        f"stack({len(PLACEHOLDERS)}, {rows}) AS (column, placeholder, matches, already_null)"
    )


def lake_object_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Lake object key of every post index seen in the topic, with its message count."""
    raw = decode_messages(topic_envelopes(spark, folder), fields=("index",)).select(
        *MESSAGE_ID, "index"
    )
    counts = (
        distinct_messages(raw)
        .where(F.col("index").isNotNull())
        .groupBy("index")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    return counts.select("index", object_key(F.col("index")).alias("object_key"), "messages")


# --------------------------------------------------------------- category reports


def category_post_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned messages per category, exact spelling, NULL its own group."""
    return (
        _clean_projection(spark, folder, "category")
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def category_mean_followers(spark: SparkSession, folder: str) -> DataFrame:
    """Category popularity without windows: rounded mean follower count per category."""
    return (
        _clean_projection(spark, folder, "category", "follower_count")
        .groupBy("category")
        .agg(
            rounded_mean("follower_count").alias("mean_follower_count"),
            F.count(F.lit(1)).alias("posts"),
            F.count("follower_count").alias("posts_with_followers"),
        )
    )


def top_categories_by_count(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k categories with the most cleaned posts, ties broken by name."""
    counts = category_post_counts(spark, folder).where(F.col("category").isNotNull())
    top = counts.orderBy(F.desc("count"), F.asc("category")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("category")))
    return top.select(rank.alias("rank"), "category", "count")


def media_mix_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per category, how cleaned posts split across media labels."""
    counts = (
        _clean_projection(spark, folder, "category", "is_image_or_video")
        .groupBy("category", "is_image_or_video")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    per_category = Window.partitionBy("category")
    return counts.withColumn(
        "share", F.col("messages") / F.sum("messages").over(per_category)
    )


def follower_histogram_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned posts per category in powers-of-ten follower-count buckets."""
    fc = F.col("follower_count")
    bucket = (
        F.when(fc >= 1, F.length(fc.cast("string")) - 1)
        .when(fc == 0, F.lit(-1))
        .when(fc < 0, F.lit(-2))
        .cast("int")
    )
    return (
        _clean_projection(spark, folder, "category", "follower_count")
        .groupBy("category", bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def quality_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: messages, how many miss each cleaned field, and how many the filter drops."""
    fields = ("category", *PLACEHOLDERS)
    cleaned = clean_posts(decode_messages(topic_envelopes(spark, folder), fields=fields))
    narrow = cleaned.select(
        *MESSAGE_ID,
        "category",
        *[F.col(c).isNull().alias(f"no_{c}") for c in PLACEHOLDERS],
        empty_post().alias("dropped"),
    )
    return (
        distinct_messages(narrow)
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if("no_title").alias("missing_title"),
            F.count_if("no_description").alias("missing_description"),
            F.count_if("no_follower_count").alias("missing_followers"),
            F.count_if("no_tag_list").alias("missing_tags"),
            F.count_if("no_image_src").alias("missing_image"),
            F.count_if("dropped").alias("dropped"),
        )
    )


def daily_category_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and category: messages, distinct posts, videos, mean and largest followers."""
    posts = _clean_projection(
        spark, folder, "category", "index", "is_image_or_video", "follower_count", "timestamp"
    )
    return posts.groupBy(utc_day(F.col("timestamp")).alias("day"), "category").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("index").alias("distinct_posts"),
        F.count_if(F.col("is_image_or_video") == "video").alias("videos"),
        rounded_mean("follower_count").alias("mean_follower_count"),
        F.max("follower_count").alias("max_follower_count"),
    )


def approx_distinct_posts_per_category(
    spark: SparkSession, folder: str, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct posts per category, with exact message counts."""
    return (
        _clean_projection(spark, folder, "category", "index")
        .groupBy("category")
        .agg(
            F.approx_count_distinct("index", rsd).alias("distinct_posts_estimate"),
            F.count(F.lit(1)).alias("messages"),
        )
    )


def approx_follower_quantiles_by_category(
    spark: SparkSession, folder: str, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile follower counts per category.

    ``percentile_approx`` keeps a mergeable sketch per group, so the result's
    rank error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("follower_count", [0.5, 0.9, 0.99], accuracy)
    stats = (
        _clean_projection(spark, folder, "category", "follower_count")
        .where(F.col("follower_count").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    )
    return stats.select(
        "category", "n", *[F.col("q")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))]
    )


# Letters whose full lower-case mapping differs from the simple one: capital I
# with dot above (full: i plus combining dot) and capital sigma (full: final
# sigma at the end of a word), with their simple lower-case forms.
SPECIAL_CASED = "\u0130\u03a3"
SIMPLE_LOWER = "i\u03c3"


def simple_lower(text: Column) -> Column:
    """Lower-case every letter by its Unicode simple case mapping."""
    return F.lower(F.translate(text, SPECIAL_CASED, SIMPLE_LOWER))


def category_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Categories stored under several spellings differing only by case or surrounding spaces."""
    counts = (
        _clean_projection(spark, folder, "category")
        .where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("messages"))
        .withColumn("normalized", simple_lower(F.trim(F.col("category"))))
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("normalized"))
    return (
        counts.withColumn("spellings", spellings)
        .where(F.col("spellings") >= 2)
        .select("normalized", "category", "messages")
    )


# ----------------------------------------------------------------- window reports


def window_follower_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded mean and largest follower count per category and 30-minute window, all windows."""
    w, start, end = _window()
    return (
        _clean_projection(spark, folder, "category", "follower_count", "timestamp")
        .groupBy("category", w)
        .agg(
            rounded_mean("follower_count").alias("mean_follower_count"),
            F.max("follower_count").alias("max_follower_count"),
        )
        .select("category", start, end, "mean_follower_count", "max_follower_count")
    )


def window_mean_followers(spark: SparkSession, folder: str) -> DataFrame:
    """Windowed statistics narrowed to the mean, keeping the window bounds."""
    return window_follower_stats(spark, folder).select(
        "category", "window_start", "window_end", "mean_follower_count"
    )


def rank_categories_per_window(stats: DataFrame, k: int = 1) -> DataFrame:
    """Top-k categories by mean follower count within each window; ties go to the lower name."""
    order = Window.partitionBy("window_start").orderBy(
        F.desc("mean_follower_count"), F.asc("category")
    )
    return (
        stats.where(F.col("category").isNotNull() & F.col("mean_follower_count").isNotNull())
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("window_start", "window_end", "rank", "category", "mean_follower_count")
    )


def top_category_per_window(spark: SparkSession, folder: str, k: int = 1) -> DataFrame:
    """Per 30-minute window, the category with the highest mean follower count."""
    return rank_categories_per_window(window_follower_stats(spark, folder), k)


def window_post_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per category and 30-minute window, cleaned messages and distinct posts."""
    w, start, end = _window()
    return (
        _clean_projection(spark, folder, "category", "index", "timestamp")
        .groupBy("category", w)
        .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("index").alias("distinct_posts"))
        .select("category", start, end, "messages", "distinct_posts")
    )


def closed_window_follower_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Batch back-fill of the window statistics table: only windows a 5-minute watermark closed.

    Gives the rows the streaming window job emits when it reads the whole
    topic in one pass, for rebuilding its serving table without a stream.
    """
    stats = window_follower_stats(spark, folder)
    newest = _clean_projection(spark, folder, "timestamp").agg(F.max("timestamp"))
    cutoff = newest.scalar() - F.expr(f"INTERVAL {WATERMARK}")
    return stats.where(F.col("window_end") <= cutoff)


# ------------------------------------------------------------------- post reports


def current_posts_from_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Newest message per post index, then cleaned; empty current posts have no row.

    Re-delivered copies need no de-duplication here: they are identical, so
    the newest-row aggregate picks the same row either way.
    """
    raw = decode_messages(topic_envelopes(spark, folder)).where(F.col("index").isNotNull())
    keep = [c for c in POST_FIELDS if c != "index"]
    current = latest_by_key(raw, "index", order=POSITION_FIELDS, keep=keep)
    return drop_empty_posts(clean_posts(current)).select(*CLEAN_COLUMNS)


def duplicate_post_report(spark: SparkSession, folder: str) -> DataFrame:
    """Posts carried by two or more messages, with distinct payload versions and first/last time.

    A version is identified by a SHA-256 digest of the eleven decoded fields
    written as JSON with NULLs kept, so the distinct count shuffles 32 bytes
    per message instead of whole posts.
    """
    raw = decode_messages(topic_envelopes(spark, folder)).where(F.col("index").isNotNull())
    digest = F.unhex(F.sha2(to_json_keep_nulls(*POST_FIELDS), 256))
    narrow = distinct_messages(raw.select(*MESSAGE_ID, "index", "timestamp", digest.alias("version")))
    return (
        narrow.groupBy("index")
        .agg(
            F.count(F.lit(1)).alias("sends"),
            F.count_distinct("version").alias("versions"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .where(F.col("sends") >= 2)
    )


def post_follower_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Per post, follower count of its first and last message and the change between them."""
    posts = _clean_projection(
        spark, folder, "index", "follower_count", "timestamp"
    ).where(F.col("index").isNotNull() & F.col("follower_count").isNotNull())
    position = F.struct("timestamp", "partition", "offset")
    return (
        posts.groupBy("index")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min_by("follower_count", position).alias("first_followers"),
            F.max_by("follower_count", position).alias("last_followers"),
        )
        .where(F.col("messages") >= 2)
        .withColumn("change", F.col("last_followers") - F.col("first_followers"))
    )


def post_engagement_ranking(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per UTC day, the k posts whose follower count grew most between their first and last message.

    Only posts with two or more cleaned messages carrying a follower count
    that day are ranked; ties go to the lower index. Growth per (day, post)
    is a map-side-combined aggregate, and the per-day top-k runs as a
    partial limit before the shuffle.
    """
    posts = _clean_projection(spark, folder, "index", "follower_count", "timestamp").where(
        F.col("index").isNotNull() & F.col("follower_count").isNotNull()
    )
    position = F.struct("timestamp", "partition", "offset")
    growth = (
        posts.groupBy(utc_day(F.col("timestamp")).alias("day"), "index")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min_by("follower_count", position).alias("first_followers"),
            F.max_by("follower_count", position).alias("last_followers"),
        )
        .where(F.col("messages") >= 2)
        .withColumn("growth", F.col("last_followers") - F.col("first_followers"))
    )
    order = Window.partitionBy("day").orderBy(F.desc("growth"), F.asc("index"))
    return (
        growth.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("day", "rank", "index", "messages", "first_followers", "last_followers", "growth")
    )


def most_sent_posts(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k post indexes carried by the most messages, with their share of all messages."""
    raw = decode_messages(topic_envelopes(spark, folder), fields=("index",)).select(
        *MESSAGE_ID, "index"
    )
    messages = distinct_messages(raw)
    total = messages.agg(F.count(F.lit(1))).scalar()
    counts = (
        messages.where(F.col("index").isNotNull())
        .groupBy("index")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    top = counts.orderBy(F.desc("messages"), F.asc("index")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("messages"), F.asc("index")))
    return top.select(
        rank.alias("rank"), "index", "messages", (F.col("messages") / total).alias("share")
    )


# -------------------------------------------------------------- delivery reports


def topic_hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and payload bytes per topic partition and UTC hour."""
    env = topic_envelopes(spark, folder).select(
        *MESSAGE_ID, "timestamp", F.coalesce(F.octet_length("value"), F.lit(0)).alias("bytes")
    )
    return (
        distinct_messages(env)
        .groupBy("partition", utc_hour(F.col("timestamp")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("messages"), F.sum("bytes").cast("bigint").alias("payload_bytes"))
    )


def topic_partition_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition and UTC hour, the partition's share of the hour's messages.

    ``even_share`` is one over the partitions active in that hour and
    ``skew`` the share divided by it, so 1.0 means a balanced partition.
    The per-hour totals are windows over the already aggregated
    (partition, hour) rows.
    """
    volume = topic_hourly_volume(spark, folder)
    per_hour = Window.partitionBy("hour")
    share = F.col("messages") / F.sum("messages").over(per_hour)
    even = F.lit(1.0) / F.count(F.lit(1)).over(per_hour)
    return volume.select(
        "partition",
        "hour",
        "messages",
        share.alias("share"),
        even.alias("even_share"),
        (share / even).alias("skew"),
    )


def topic_offset_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: offset range, distinct, missing and re-delivered offsets, time span.

    Copies are counted per offset first, so a partition holding a large share
    of the topic is still aggregated in parallel.
    """
    per_offset = (
        topic_envelopes(spark, folder)
        .groupBy(*MESSAGE_ID)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("ts"))
    )
    return (
        per_offset.groupBy("topic", "partition")
        .agg(
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.count(F.lit(1)).alias("messages"),
            F.sum(F.col("copies") - 1).cast("bigint").alias("redelivered"),
            F.min("ts").alias("first_time"),
            F.max("ts").alias("last_time"),
        )
        .select(
            "topic",
            "partition",
            "min_offset",
            "max_offset",
            "messages",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing"),
            "redelivered",
            "first_time",
            "last_time",
        )
    )


def newest_before(envelopes: DataFrame, block_offsets: int = 1_000_000) -> DataFrame:
    """Distinct messages with ``newest_before``, the latest time among smaller offsets of their partition.

    ``envelopes`` has the message id and ``timestamp``. The running maximum is
    computed per block of ``block_offsets`` offsets and carried across blocks
    from a small per-block summary, so no task ever holds a whole topic
    partition.
    """
    messages = distinct_messages(envelopes).withColumn("block", F.floor(F.col("offset") / F.lit(block_offsets)))
    part = ["topic", "partition"]
    blocks = messages.groupBy(*part, "block").agg(F.max("timestamp").alias("block_max"))
    before_block = Window.partitionBy(*part).orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = blocks.select(*part, "block", F.max("block_max").over(before_block).alias("carry"))
    within = Window.partitionBy(*part, "block").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    lagged = messages.withColumn("earlier", F.max("timestamp").over(within)).join(
        carried, on=[*part, "block"], how="left"
    )
    return lagged.withColumn("newest_before", F.greatest("earlier", "carry")).drop("block", "earlier", "carry")


def late_message_report(
    spark: SparkSession, folder: str, block_offsets: int = 1_000_000
) -> DataFrame:
    """How far each message's time lags behind earlier messages of its partition."""
    env = topic_envelopes(spark, folder).select(*MESSAGE_ID, "timestamp")
    lagged = newest_before(env, block_offsets)
    behind = (F.unix_micros("newest_before") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return (
        lagged.select("partition", "offset", "timestamp", behind.alias("behind_seconds"))
        .where(F.col("behind_seconds") > 0)
        .withColumn("beyond_watermark", F.col("behind_seconds") > 300)
    )


def category_top_posts(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Per category, the k current posts with the largest follower count, ties to the lower index.

    Spark turns the ``row_number() <= k`` filter into a partial per-task
    top-k ahead of the shuffle, so a category holding a large share of all
    posts ships at most k rows per task.
    """
    current = current_posts_from_topic(spark, folder).where(
        F.col("category").isNotNull() & F.col("follower_count").isNotNull()
    )
    order = Window.partitionBy("category").orderBy(F.desc("follower_count"), F.asc("index"))
    return (
        current.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("category", "rank", "index", "follower_count", "title")
    )


def category_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned messages per category and UTC day, with the previous day's count and the change.

    ``previous_messages`` is the count on the calendar day before (0 when
    the category had none that day). Both sides of the day-to-day join are
    already aggregated, one row per category and day.
    """
    daily = (
        _clean_projection(spark, folder, "category", "timestamp")
        .groupBy("category", utc_day(F.col("timestamp")).alias("day"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    before = daily.select(
        F.col("category").alias("_category"),
        F.date_add("day", 1).alias("_day"),
        F.col("messages").alias("previous_messages"),
    )
    joined = daily.join(
        before,
        on=F.col("category").eqNullSafe(F.col("_category")) & (F.col("day") == F.col("_day")),
        how="left",
    )
    previous = F.coalesce(F.col("previous_messages"), F.lit(0)).cast("bigint")
    return joined.select(
        "day",
        "category",
        "messages",
        previous.alias("previous_messages"),
        (F.col("messages") - previous).alias("change"),
    )
