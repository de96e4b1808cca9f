"""Ingest jobs: validate posted bodies, quarantine rejects, publish accepted posts.

The ingest endpoint receives one JSON body per request. A body is accepted
only if it satisfies the eleven-field post contract; unknown keys such as
``poster_name`` are removed. Accepted posts are published as unkeyed JSON
messages; rejected requests go to a quarantine table with their reasons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinsight.config import run_folder
from pinsight.functions.decode import utf8_text
from pinsight.functions.stats import utc_hour
from pinsight.operators.messages import distinct_messages
from pinsight.operators.validation import split_verdicts, with_verdict
from pinsight.schema import MESSAGE_ID, POST_FIELDS
from pinsight.sinks.tables import write_table
from pinsight.sinks.topic import FileTopic, publish_posts
from pinsight.sources.tables import ingest_requests, topic_envelopes

REQUEST_KEYS = ("request_id", "received_at")


def validated_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every request with its verdict, reasons and coerced fields."""
    requests = ingest_requests(spark, folder)
    return with_verdict(requests, F.col("body"), keep=(*REQUEST_KEYS, "body"))


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of every ingest request under the post contract, with rejection reasons."""
    return validated_requests(spark, folder).select("request_id", "accepted", "reasons")


def quarantine_rejected_requests(
    spark: SparkSession, folder: str, quarantine: str | None = None
) -> DataFrame:
    """Rejected requests with their raw body and reasons, written to a quarantine table.

    ``quarantine`` is the table's folder; by default a new folder under the
    session's work root. Returns the stored table.
    """
    target = quarantine or run_folder(spark, "quarantine")
    rejected = validated_requests(spark, folder).where(~F.col("accepted"))
    write_table(rejected.select(*REQUEST_KEYS, "body", "reasons"), target)
    return spark.read.parquet(target)


def ingest_rejection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected requests per reason code; a request counts under each of its codes."""
    rejected = validated_requests(spark, folder).where(~F.col("accepted"))
    return (
        rejected.select(F.explode("reasons").alias("reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def ingest_acceptance_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour: requests received, accepted and rejected."""
    return (
        validated_requests(spark, folder)
        .groupBy(utc_hour(F.col("received_at")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if("accepted").alias("accepted"),
            F.count_if(~F.col("accepted")).alias("rejected"),
        )
    )


def request_body_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Bodies sent in two or more requests, such as client retries, with count and time span."""
    requests = ingest_requests(spark, folder).where(
        F.col("body").isNotNull() & (F.col("body") != "")
    )
    return (
        requests.groupBy("body")
        .agg(
            F.min("request_id").alias("first_request_id"),
            F.count(F.lit(1)).alias("requests"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("requests") >= 2)
        .select("first_request_id", "body", "requests", "first_received", "last_received")
    )


def run_ingest(
    spark: SparkSession, folder: str, topic: FileTopic, quarantine: str
) -> DataFrame:
    """Validate every request once, publish accepted posts, quarantine the rest.

    Verdicts are stored once under the work root so publishing and
    quarantining read the same result. Accepted posts are published in order
    of arrival (received_at, then request_id) with the arrival time as
    message time. Returns the stored verdicts.
    """
    verdicts_path = run_folder(spark, "verdicts")
    write_table(validated_requests(spark, folder), verdicts_path)
    verdicts = spark.read.parquet(verdicts_path)
    accepted, rejected = split_verdicts(verdicts)
    publish_posts(
        accepted.select(*REQUEST_KEYS, *POST_FIELDS),
        topic,
        order=("received_at", "request_id"),
        receipt_keys=("request_id",),
        timestamp="received_at",
    )
    write_table(rejected.select(*REQUEST_KEYS, "body", "reasons"), quarantine)
    return verdicts


def ingest_validate_publish(
    spark: SparkSession, folder: str, topic: FileTopic | None = None
) -> DataFrame:
    """Validate every request and publish each accepted post as one unkeyed JSON message.

    Messages go to ``topic`` (by default a new file-backed topic under the
    work root); the topic's receipt table records the partition and offset
    given to each request, and rejected requests land in a quarantine
    table. Returns the accepted requests with their coerced fields.
    """
    topic = topic or FileTopic(run_folder(spark, "topic"))
    verdicts = run_ingest(spark, folder, topic, quarantine=run_folder(spark, "quarantine"))
    return verdicts.where(F.col("accepted")).select(*REQUEST_KEYS, *POST_FIELDS)


def validated_topic_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict per distinct topic message.

    Payloads are judged where they are read and only the verdict columns
    cross the de-duplicating shuffle; re-delivered copies are identical, so
    they get identical verdicts.
    """
    env = topic_envelopes(spark, folder)
    judged = with_verdict(env, utf8_text(F.col("value")), keep=MESSAGE_ID).select(
        *MESSAGE_ID, "accepted", "reasons"
    )
    return distinct_messages(judged)


def validate_topic_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The ingest contract applied to every topic payload, flagging ones that bypassed it."""
    return validated_topic_payloads(spark, folder).select(
        "partition", "offset", "accepted", "reasons"
    )


def topic_rejection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Topic messages failing the ingest contract, per reason code."""
    rejected = validated_topic_payloads(spark, folder).where(~F.col("accepted"))
    return (
        rejected.select(F.explode("reasons").alias("reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
