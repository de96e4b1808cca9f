"""Read the raw lake of post objects.

Each lake object holds one post as JSON under the key ``pin_<index>.json``.
In object storage the lake is a prefix of JSON files read with
``spark.read.json``; the stored object table keeps key, write time, size and
body per object. Records are decoded with the fixed post schema, never by
inference, so a malformed object cannot change the schema of the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pinsight.operators.latest import latest_by_key
from pinsight.operators.messages import decode_payloads
from pinsight.schema import POST_FIELDS


def read_json_lake(
    spark: SparkSession, uri: str, schema: StructType | None = None, sampling_ratio: float = 1.0
) -> DataFrame:
    """JSON Lines objects under ``uri`` (any Hadoop path, ``s3a://`` included).

    With ``schema`` no inference pass is made; without it Spark scans the
    objects (all of them, or the ``sampling_ratio`` share) once to infer
    columns and types before reading.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("samplingRatio", str(sampling_ratio))
    return reader.json(uri)


def is_lake_record(object_key: str = "object_key") -> F.Column:
    """Objects under a sub-folder (key containing '/') are not lake records."""
    return ~F.col(object_key).contains("/")


def decoded_objects(objects: DataFrame) -> DataFrame:
    """Lake records decoded into raw post fields, keeping key and write time.

    Stray keys and empty bodies yield no record.
    """
    records = objects.where(is_lake_record() & (F.col("body") != ""))
    return decode_payloads(records, "body", keep=("object_key", "last_modified"))


def current_lake_records(objects: DataFrame) -> DataFrame:
    """One raw record per post index: the latest write, ties to the greater key."""
    decoded = decoded_objects(objects).where(F.col("index").isNotNull())
    keep = [c for c in POST_FIELDS if c != "index"]
    return latest_by_key(decoded, "index", order=("last_modified", "object_key"), keep=keep)
