"""Jobs over the raw lake: the daily batch clean and lake maintenance reports."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pinsight.config import run_folder
from pinsight.functions.contract import is_json_object, parse_body
from pinsight.functions.serialize import object_key, to_json_keep_nulls
from pinsight.functions.stats import rounded_mean, utc_day
from pinsight.operators.latest import latest_by_key
from pinsight.operators.messages import (
    clean_posts,
    decode_messages,
    decode_payloads,
    drop_empty_posts,
    missing_tags,
)
from pinsight.schema import LAKE_OBJECT, POSITION_FIELDS, POST_FIELDS
from pinsight.sinks.keyed import KeyedTable
from pinsight.sinks.tables import write_table
from pinsight.sources.lake import current_lake_records
from pinsight.sources.tables import lake_objects, topic_envelopes

RAW_FIELDS = list(POST_FIELDS)


def clean_lake(objects: DataFrame) -> DataFrame:
    """Current record per index, cleaned; indexes whose current record is empty have no row."""
    return drop_empty_posts(clean_posts(current_lake_records(objects))).select(*POST_FIELDS)


def batch_clean_lake(spark: SparkSession, folder: str, preview: bool = True) -> DataFrame:
    """Daily batch job: current lake record per index, cleaned, empty records dropped.

    With ``preview`` (the default) the job also shows up to 20 cleaned rows
    without tags and prints the cleaned schema, as the operator's check. The
    table is stored under the work root first, so that the check reads it
    instead of cleaning the lake twice.
    """
    cleaned = clean_lake(lake_objects(spark, folder))
    if preview:
        target = run_folder(spark, "clean_lake")
        write_table(cleaned, target)
        cleaned = spark.read.parquet(target)
        missing_tags(cleaned).show(20)
        cleaned.printSchema()
    return cleaned


def lake_posts_missing_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned current lake posts without tags."""
    return missing_tags(clean_lake(lake_objects(spark, folder)))


def lake_category_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per category of the cleaned lake: current posts, mean and largest follower count."""
    return (
        clean_lake(lake_objects(spark, folder))
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            rounded_mean("follower_count").alias("mean_follower_count"),
            F.max("follower_count").alias("max_follower_count"),
        )
    )


def keyed_lake(spark: SparkSession, folder: str, lake: str | None = None) -> KeyedTable:
    """The lake with its objects in reach by key: ``lake``, or else a new copy of the stored objects under the work root."""
    if lake:
        return KeyedTable(lake, "object_key", LAKE_OBJECT)
    copy = KeyedTable(run_folder(spark, "lake"), "object_key", LAKE_OBJECT)
    return copy.create(lake_objects(spark, folder))


def as_objects(posts: DataFrame, modified: Column) -> DataFrame:
    """Raw posts with an ``object_key`` as lake objects, written at the time ``modified``."""
    body = to_json_keep_nulls(*RAW_FIELDS)
    return posts.select("object_key", modified.alias("last_modified"), F.octet_length(body).cast("bigint").alias("size_bytes"), body.alias("body"))


def find_damage(objects: DataFrame) -> DataFrame:
    """Lake objects failing a check, with the first problem found.

    Checks in order: stray key, empty body, body not one JSON object, no
    decodable index, key not matching the index, size not matching the body.
    """
    decoded = decode_payloads(
        objects, "body", keep=("object_key", "size_bytes", "body"), fields=("index",)
    ).select("object_key", "size_bytes", "body", "index")
    is_object = is_json_object(F.col("body"), parse_body(F.col("body")))
    problem = (
        F.when(F.col("object_key").contains("/"), F.lit("stray_key"))
        .when(F.col("body") == "", F.lit("empty_body"))
        .when(~is_object, F.lit("bad_json"))
        .when(F.col("index").isNull(), F.lit("no_index"))
        .when(F.col("object_key") != object_key(F.col("index")), F.lit("key_mismatch"))
        .when(F.col("size_bytes") != F.octet_length("body"), F.lit("size_mismatch"))
    )
    return decoded.select("object_key", problem.alias("problem")).where(F.col("problem").isNotNull())


def lake_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every lake object that fails a check, with the first problem found."""
    return find_damage(lake_objects(spark, folder))


def topic_current_records(spark: SparkSession, folder: str) -> DataFrame:
    """Newest raw record per post index among topic messages, with its position."""
    decoded = decode_messages(topic_envelopes(spark, folder)).where(F.col("index").isNotNull())
    keep = [c for c in POST_FIELDS if c != "index"]
    return latest_by_key(decoded, "index", order=POSITION_FIELDS, keep=keep)


def lake_upsert_from_topic(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """Merge the topic's newest message per index into the lake.

    Per index the record with the later date wins (lake records are dated by
    write time, topic records by message time); on equal dates the topic
    wins. Where a message with other content wins, it replaces the post's
    object in ``lake`` (see :func:`keyed_lake`). All other objects keep their
    files, and so do removed ones: what was erased stays out. Returns one row
    per index with its current record.
    """
    objects = keyed_lake(spark, folder, lake)
    stored = current_lake_records(objects.read(spark)).select(
        *RAW_FIELDS, F.col("last_modified").alias("updated_at"), F.lit("lake").alias("origin")
    )
    topic = topic_current_records(spark, folder).select(
        *RAW_FIELDS, F.col("timestamp").alias("updated_at"), F.lit("topic").alias("origin")
    )
    erased = objects.rows(spark).where("removed").select("object_key")
    post = F.struct(*RAW_FIELDS)
    record = F.struct("updated_at", "origin", post.alias("post"))  # "topic" sorts behind "lake"
    both = stored.unionByName(topic).groupBy("index").agg(
        F.max(record).alias("newest"), F.max(F.when(F.col("origin") == "lake", post)).alias("stored")
    )
    merged = both.select(
        object_key(F.col("index")).alias("object_key"), "newest.post.*", "newest.updated_at", "newest.origin",
        (~F.col("newest.post").eqNullSafe(F.col("stored"))).alias("changed"),
    ).join(erased, "object_key", "left_anti")
    report = run_folder(spark, "lake_upsert")
    write_table(merged, report)
    merged = spark.read.parquet(report)
    objects.replace(as_objects(merged.where("changed"), F.col("updated_at")))
    return merged.drop("changed")


def lake_compaction(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rewrite the raw lake as Parquet: one current raw record per post index, by UTC day.

    The current record per index (latest write, ties to the greater key) is
    stored with its object key and write time under ``day=`` folders of the
    write's UTC date, in ``target`` (by default a new folder under the work
    root). Later jobs read typed columns and can skip days instead of
    parsing every JSON object. Returns the stored table.
    """
    target = target or run_folder(spark, "lake_parquet")
    current = current_lake_records(lake_objects(spark, folder))
    compacted = current.select(
        "object_key", *RAW_FIELDS, "last_modified", utc_day(F.col("last_modified")).alias("day")
    )
    compacted.write.mode("overwrite").partitionBy("day").parquet(target)
    return spark.read.parquet(target).select("object_key", *RAW_FIELDS, "last_modified", "day")


def lake_topic_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every post index by comparing the stored lake with the topic's newest message."""
    lake = current_lake_records(lake_objects(spark, folder)).select(
        "index", F.struct(*RAW_FIELDS).alias("lake_post"), F.col("last_modified").alias("lake_modified")
    )
    topic = topic_current_records(spark, folder).select(
        "index", F.struct(*RAW_FIELDS).alias("topic_post"), F.col("timestamp").alias("topic_timestamp")
    )
    joined = lake.join(topic, on="index", how="full_outer")
    same = F.lit(True)
    for name in RAW_FIELDS:
        same = same & F.col(f"lake_post.{name}").eqNullSafe(F.col(f"topic_post.{name}"))
    status = (
        F.when(F.col("topic_post").isNull(), F.lit("lake_only"))
        .when(F.col("lake_post").isNull(), F.lit("topic_only"))
        .when(same, F.lit("same"))
        .when(F.col("topic_timestamp") >= F.col("lake_modified"), F.lit("topic_newer"))
        .otherwise(F.lit("lake_newer"))
    )
    return joined.select("index", status.alias("status"), "lake_modified", "topic_timestamp")


def inferred_schema(objects: DataFrame) -> T.StructType:
    """Columns and types that hold the bodies of all objects, in alphabetical order.

    Every body is parsed once, and their types are merged where they are read.
    Numbers with a fraction become doubles; fields of several types, text.
    """
    body = F.col("body")
    whole = is_json_object(body, parse_body(body))
    kinds = objects.select(F.when(whole, F.try_parse_json(body)).alias("body")).where(F.col("body").isNotNull())
    found = kinds.agg(F.schema_of_variant_agg("body")).first()[0]
    if not found.startswith("OBJECT<"):  # there is no readable body
        return T.StructType()
    types = re.sub(r"DECIMAL\(\d+,\s*\d+\)|FLOAT", "DOUBLE", found.replace("OBJECT<", "STRUCT<"))
    merged = re.sub(r"\b(?:VARIANT|VOID)\b", "STRING", types)
    struct = T.DataType.fromDDL(merged)
    return T.StructType(sorted(struct.fields, key=lambda field: field.name))


def read_lake_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw lake object read as JSON with columns and types inferred from the bodies.

    Unreadable bodies are in ``_corrupt_record``; empty ones are no records.
    """
    objects = lake_objects(spark, folder).where(F.col("body") != "")
    schema = inferred_schema(objects).add("_corrupt_record", T.StringType())
    return objects.select(F.inline(F.array(F.from_json("body", schema, {"columnNameOfCorruptRecord": "_corrupt_record"}))))
