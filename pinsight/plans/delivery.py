"""Follow posts from the upstream table to the lake, repair damaged lake objects and erase unwanted ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinsight.config import run_folder
from pinsight.functions.contract import is_json_object, parse_body
from pinsight.functions.serialize import object_key
from pinsight.operators.latest import latest_by_key
from pinsight.operators.messages import decode_messages, decode_payloads, distinct_messages
from pinsight.plans.ingest import validated_requests
from pinsight.plans.lake import as_objects, find_damage, keyed_lake
from pinsight.plans.upstream import publishable_source_rows
from pinsight.schema import MESSAGE_ID, POSITION_FIELDS, POST_FIELDS
from pinsight.sinks.tables import write_table
from pinsight.sources.lake import decoded_objects
from pinsight.sources.tables import erasure_requests, lake_objects, source_rows, topic_envelopes

#: Problems that a new body mends; a wrong size alone leaves the post readable.
DAMAGED = ("empty_body", "bad_json", "no_index", "key_mismatch")


def post_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """For every post, where it was seen, and the first stage that lacks it.

    Sightings of all stages are counted per post in one aggregation, which
    combines before its shuffle, so a post sent very often is no burden.
    """
    requests = validated_requests(spark, folder)
    rejected = requests.where(~F.col("accepted")).select("body")
    messages = distinct_messages(decode_messages(topic_envelopes(spark, folder), fields=("index",)).select(*MESSAGE_ID, "index"))
    seen = {
        "source": source_rows(spark, folder),
        "accepted": requests.where("accepted"),
        "rejected": decode_payloads(rejected, "body", keep=(), fields=("index",)),
        "messages": messages,
        "lake": decoded_objects(lake_objects(spark, folder)),
    }
    sightings = reduce(DataFrame.union, [df.select("index", F.lit(stage).alias("stage")) for stage, df in seen.items()])
    count = lambda stage: F.count_if(F.col("stage") == stage)
    counted = sightings.where(F.col("index").isNotNull()).groupBy("index").agg(
        (count("source") > 0).alias("in_source"),
        *[count(stage).alias(stage) for stage in ("accepted", "rejected", "messages")],
        (count("lake") > 0).alias("in_lake"),
    )
    missing = (
        F.when(~F.col("in_source"), "source")
        .when(F.col("accepted") == 0, "ingest")
        .when(F.col("messages") == 0, "topic")
        .when(~F.col("in_lake"), "lake")
    )
    return counted.withColumn("first_missing", missing)


def keyed_index(key: Column) -> Column:
    """The post index that an object key names, or NULL."""
    index = F.regexp_extract(key, r"^pin_(-?[0-9]+)\.json\z", 1).try_cast("bigint")
    return F.when(object_key(index) == key, index)


def lake_repair(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """Replace damaged lake objects by the post's newest message or, failing that, its upstream row.

    Each replacement takes the damaged object's place in ``lake`` (see
    :func:`pinsight.plans.lake.keyed_lake`); no other object is written.
    Returns every damaged object with its replacement, if any.
    """
    objects = keyed_lake(spark, folder, lake)
    damaged = find_damage(objects.read(spark)).where(F.col("problem").isin(*DAMAGED))
    damaged = damaged.withColumn("_index", keyed_index(F.col("object_key")))
    wanted = damaged.select(F.col("_index").alias("index"))
    fields = [c for c in POST_FIELDS if c != "index"]
    sent = decode_messages(topic_envelopes(spark, folder)).join(wanted, "index", "left_semi")
    newest = latest_by_key(sent, "index", order=POSITION_FIELDS, keep=fields)
    upstream = publishable_source_rows(spark, folder).join(wanted, "index", "left_semi").select(*POST_FIELDS).distinct()
    post = lambda df, name: df.select(F.col("index").alias("_index"), F.struct(*POST_FIELDS).alias(name))
    found = damaged.join(post(newest, "_topic"), "_index", "left").join(post(upstream, "_source"), "_index", "left")
    origin = F.when(F.col("_topic").isNotNull(), "topic").when(F.col("_source").isNotNull(), "source")
    best = F.coalesce("_topic", "_source")  # a whole post, never fields of both
    repaired = found.select(
        "object_key", "problem", origin.alias("repaired_from"), *[best[c].alias(c) for c in POST_FIELDS]
    )
    out = run_folder(spark, "lake_repair")
    write_table(repaired, out)
    report = spark.read.parquet(out)
    objects.replace(as_objects(report.where(F.col("repaired_from").isNotNull()), F.current_timestamp()))
    return report


def lake_erasure(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """Remove every lake object with a post of someone who asked for erasure.

    An object is removed for a name if its body names that poster, or if its
    body or key has the index of a post that is the poster's upstream. Names
    compare exactly; NULL and empty ones match nothing. Removed objects lose
    their content in ``lake`` (see :func:`pinsight.plans.lake.keyed_lake`) but
    leave their key and date, which keeps them out when messages are merged
    in later. So does the key of every post of such a name, stored or not.

    Returns one row per request and object; a request without any has a NULL
    ``object_key``. Objects that an earlier run removed are reported again.
    """
    objects = keyed_lake(spark, folder, lake)
    requests = erasure_requests(spark, folder)
    names = requests.where(F.col("poster_name") != "").select("poster_name").distinct()
    posts = source_rows(spark, folder).join(names, "poster_name", "left_semi").select("index", "poster_name")

    body = F.col("body")
    is_object = is_json_object(body, parse_body(body))
    named = F.when(is_object, F.from_json(body, "poster_name string")["poster_name"])
    seen = decode_payloads(objects.rows(spark), "body", keep=("object_key", "body"), fields=("index",))
    seen = seen.select("object_key", "index", named.alias("poster_name"), keyed_index(F.substring_index("object_key", "/", -1)).alias("keyed"))
    by_name = seen.join(names, "poster_name").select("poster_name", "object_key")
    places = seen.select("object_key", F.explode(F.array_distinct(F.array_compact(F.array("index", "keyed")))).alias("index"))
    by_post = places.join(posts, "index").select("poster_name", "object_key")
    log = run_folder(spark, "lake_erasure")
    write_table(by_name.union(by_post).distinct(), log)
    found = spark.read.parquet(log)

    barred = found.select("object_key").union(posts.select(object_key(F.col("index")))).distinct()
    dated = barred.join(objects.rows(spark).select("object_key", "last_modified"), "object_key", "left")
    emptied = dated.select("object_key", "last_modified", F.lit(0).cast("bigint").alias("size_bytes"), F.lit("").alias("body"))
    objects.replace(emptied, removed=F.lit(True))
    return requests.join(found, "poster_name", "left").select("erasure_id", "requested_at", "object_key")
