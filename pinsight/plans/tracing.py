"""Trace ingest requests to the messages published for them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinsight.config import run_folder
from pinsight.functions.decode import utf8_text
from pinsight.operators.messages import decode_payloads
from pinsight.plans.ingest import validated_requests
from pinsight.schema import MESSAGE_ID, POST_FIELDS
from pinsight.sinks.tables import write_table
from pinsight.sources.tables import ingest_requests, published_messages

REQUEST_HEADER = "request-id"


def request_of(headers: Column, name: str = REQUEST_HEADER) -> Column:
    """The request number that a message's last header called ``name`` gives in plain decimal, or NULL."""
    text = utf8_text(F.get(F.reverse(F.filter(headers, lambda h: h["key"] == name)), F.lit(0))["value"])
    number = F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint"))
    return F.when(number.cast("string") == text, number)


def trace_requests_to_messages(spark: SparkSession, folder: str, unexplained: str | None = None) -> DataFrame:
    """What became of each ingest request: how many messages it has, how many of them are altered, and when the first was sent.

    ``outcome`` is ``lost``, ``published`` or ``repeated`` for accepted
    requests, ``leaked`` or ``rejected`` for others. Messages that belong to no
    request are written to ``unexplained``, by default a new folder under the
    work root. Messages are counted per request and content before they meet
    the requests, so one that was published very often is no burden.
    """
    sent = published_messages(spark, folder).select(*MESSAGE_ID, "timestamp", "value", request_of(F.col("headers")).alias("request_id"))
    known = ingest_requests(spark, folder).select("request_id")
    strays = sent.join(known, "request_id", "left_anti").distinct()
    write_table(strays, unexplained or run_folder(spark, "unexplained_messages"))

    kept = ("request_id", *MESSAGE_ID, "timestamp")
    decoded = decode_payloads(sent.where(F.col("request_id").isNotNull()), "value", keep=kept)
    messages = (
        decoded.select(*kept, F.struct(*POST_FIELDS).alias("sent"))
        .distinct()
        .groupBy("request_id", "sent")
        .agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_sent"))
    )
    requests = validated_requests(spark, folder).select("request_id", "received_at", "accepted", F.struct(*POST_FIELDS).alias("post"))
    altered = F.col("accepted") & ~F.col("sent").eqNullSafe(F.col("post"))
    traced = requests.join(messages, "request_id", "left").groupBy("request_id", "accepted", "received_at").agg(
        F.coalesce(F.sum("messages"), F.lit(0)).alias("messages"),
        F.coalesce(F.sum(F.when(altered, F.col("messages"))), F.lit(0)).alias("altered"),
        F.min("first_sent").alias("first_sent"),
    )
    outcome = (
        F.when(F.col("accepted"), F.when(F.col("messages") == 0, "lost").when(F.col("messages") == 1, "published").otherwise("repeated"))
        .when(F.col("messages") > 0, "leaked")
        .otherwise("rejected")
    )
    seconds = (F.unix_micros("first_sent") - F.unix_micros("received_at")) / F.lit(1_000_000.0)
    return traced.select("request_id", "accepted", "messages", "altered", "first_sent", seconds.alias("seconds"), outcome.alias("outcome"))
