"""Field names, schemas and placeholder texts of the post data model.

A post is a flat record of eleven contract fields. Upstream rows also carry
``poster_name``, which the ingest contract removes. Messages travel in the
envelope layout of a Kafka topic.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven contract fields, in contract order.
POST_FIELDS = (
    "category",
    "index",
    "unique_id",
    "title",
    "description",
    "follower_count",
    "tag_list",
    "is_image_or_video",
    "image_src",
    "downloaded",
    "save_location",
)

# Contract fields that are integers; every other contract field is text.
INTEGER_FIELDS = {"index": T.LongType(), "downloaded": T.IntegerType()}
TEXT_FIELDS = tuple(f for f in POST_FIELDS if f not in INTEGER_FIELDS)

# Missing-value placeholders the scraper writes instead of NULL, per column.
# Matching is exact: case-sensitive and untrimmed.
PLACEHOLDERS = {
    "title": "No Title Data Available",
    "description": "No description available Story format",
    "follower_count": "User Info Error",
    "tag_list": "N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e",
    "image_src": "Image src error.",
}

# Text the scraper puts in front of every save path.
SAVE_PREAMBLE = "Local save in "

# A post with none of these left after cleaning carries no usable content.
CONTENT_FIELDS = ("title", "description", "follower_count")

# Raw decoded post: every text field as text, index and downloaded as integers.
RAW_POST = T.StructType(
    [T.StructField(f, INTEGER_FIELDS.get(f, T.StringType())) for f in POST_FIELDS]
)

# Schema handed to the JSON parser. index is read as text so that both JSON
# integers and digit strings reach the integer rule; downloaded must be a JSON
# integer, so the parser reads it as INT directly.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField(f, T.IntegerType() if f == "downloaded" else T.StringType())
        for f in POST_FIELDS
    ]
)

# Cleaned post: follower_count becomes a 64-bit integer.
CLEAN_POST = T.StructType(
    [
        T.StructField(f, T.LongType() if f == "follower_count" else RAW_POST[f].dataType)
        for f in POST_FIELDS
    ]
)

# Delivery position carried next to every decoded post.
POSITION_FIELDS = ("timestamp", "partition", "offset")

# Envelope of a message as Spark's Kafka source delivers it.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
MESSAGE_ID = ("topic", "partition", "offset")

# Upstream relational table of posts.
SOURCE_ROW = T.StructType(
    [
        T.StructField("index", T.LongType()),
        T.StructField("unique_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("poster_name", T.StringType()),
        T.StructField("follower_count", T.StringType()),
        T.StructField("tag_list", T.StringType()),
        T.StructField("is_image_or_video", T.StringType()),
        T.StructField("image_src", T.StringType()),
        T.StructField("downloaded", T.IntegerType()),
        T.StructField("save_location", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

# Bodies posted to the ingest endpoint.
REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# Raw lake objects: one JSON body per object key.
LAKE_OBJECT = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)

# Window length and lateness allowance of the follower statistics.
WINDOW = "30 minutes"
WATERMARK = "5 minutes"
