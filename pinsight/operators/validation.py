"""Validate records against the ingest contract."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinsight.functions.contract import field_value, is_json_object, parse_body, verdict_columns
from pinsight.schema import POST_FIELDS


def _barrier(df: DataFrame, keep: Sequence[str], *columns: Column) -> DataFrame:
    """Project ``columns`` behind a generator so later expressions read them, not recompute them.

    Catalyst's common-subexpression elimination skips expressions inside
    conditional branches, so a parse referenced from several ``CASE`` arms
    would run once per arm; a one-element ``inline_outer`` materialises it.
    """
    return df.select(*keep, F.inline_outer(F.array(F.struct(*columns))))


def with_verdict(df: DataFrame, body: Column, keep: Sequence[str]) -> DataFrame:
    """Add ``accepted``, ``reasons`` and the eleven coerced fields for each body.

    The body is parsed once, each contract field looked up once, and the
    verdict built from those values.
    """
    parsed = _barrier(df, keep, body.alias("_body"), parse_body(body).alias("_parsed"))
    fields = _barrier(
        parsed,
        (*keep, "_body"),
        is_json_object(F.col("_body"), F.col("_parsed")).alias("_is_object"),
        *[field_value(F.col("_parsed"), name).alias(f"_f_{name}") for name in POST_FIELDS],
    )
    verdict = verdict_columns(
        F.col("_body"), F.col("_is_object"), {name: F.col(f"_f_{name}") for name in POST_FIELDS}
    )
    return fields.select(*keep, *[c.alias(name) for name, c in verdict.items()])


def split_verdicts(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) halves of a validated frame."""
    return validated.where(F.col("accepted")), validated.where(~F.col("accepted"))
