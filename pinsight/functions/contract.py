"""The ingest contract as column expressions.

A body is accepted when it is one JSON object holding each of the eleven
contract fields, non-null and coercible: text fields take a JSON string or a
number's text, never an object, array or boolean; ``index`` (BIGINT) and
``downloaded`` (INT) take a JSON integer or a string holding an integer,
surrounding white space allowed, within range. Unknown keys are dropped.
Rejections carry reason codes in ascending code-point order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pinsight.functions.decode import number_as_sent
from pinsight.schema import INTEGER_FIELDS, POST_FIELDS

NOT_JSON = "not_json"
MISSING = "missing:"
WRONG_TYPE = "type:"

# An integer inside a JSON string, white space allowed around it.
PADDED_INTEGER = r"^\s*[+-]?[0-9]+\s*$"
# JSON text whose first significant character opens an object.
OPENS_OBJECT = r"^[ \t\n\r]*\{"
# Follows the body in the array it is parsed in, so that text behind the JSON value is noticed.
END_MARK = "end of body"


def parse_body(body: Column) -> Column:
    """The body parsed once, as a VARIANT array of the body and an end mark; NULL when it is not valid JSON."""
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{END_MARK}"]')))


def is_json_object(body: Column, parsed: Column) -> Column:
    """TRUE when the body is one JSON object and nothing else."""
    def whole(p: Column) -> Column:
        return (F.try_variant_get(p, "$[1]", "string") == END_MARK) & F.try_variant_get(p, "$[2]", "variant").isNull()

    return F.coalesce(F.exists(F.array(parsed), whole) & body.rlike(OPENS_OBJECT), F.lit(False))


def field_value(parsed: Column, name: str) -> Column:
    """One top-level field of a parsed body as a VARIANT; SQL NULL when absent."""
    return F.try_variant_get(parsed, f"$[0].{name}", "variant")


def _is_number(kind: Column) -> Column:
    return kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def _integer_value(value: Column, kind: Column, sql_type: str) -> Column:
    """Integer from a JSON integer or an integer-holding string; NULL if it does not coerce."""
    text = F.try_variant_get(value, "$", "string")
    from_text = F.when(
        text.rlike(PADDED_INTEGER),
        F.regexp_replace(text, r"^\s+|\s+$", "").try_cast(sql_type),
    )
    return (
        F.when(kind == "BIGINT", F.try_variant_get(value, "$", sql_type))
        .when(kind == "STRING", from_text)
    )


def _text_value(body: Column, name: str, value: Column, kind: Column) -> Column:
    """Text from a JSON string or a number's literal text; NULL if it does not coerce."""
    text = F.try_variant_get(value, "$", "string")
    exact = (kind == "STRING") | ((kind == "BIGINT") & (text != "0"))
    return F.when(exact, text).when(_is_number(kind), number_as_sent(body, name, text))


def verdict_columns(body: Column, is_object: Column, fields: dict[str, Column]) -> dict[str, Column]:
    """Verdict, reason codes and coerced fields from a body, its object test and field values.

    ``fields`` maps each contract field to its VARIANT value (see
    :func:`field_value`). Returns ``reasons`` (ARRAY<STRING>), ``accepted``
    (BOOLEAN) and the eleven coerced contract fields.
    """
    values: dict[str, Column] = {}
    missing: dict[str, Column] = {}
    for name in POST_FIELDS:
        value = fields[name]
        kind = F.schema_of_variant(value)
        if name in INTEGER_FIELDS:
            sql_type = "bigint" if name == "index" else "int"
            values[name] = _integer_value(value, kind, sql_type)
        else:
            values[name] = _text_value(body, name, value, kind)
        missing[name] = value.isNull() | F.is_variant_null(value)

    field_codes = [
        F.when(missing[name], F.lit(MISSING + name)) for name in sorted(POST_FIELDS)
    ] + [
        F.when(~missing[name] & values[name].isNull(), F.lit(WRONG_TYPE + name))
        for name in sorted(POST_FIELDS)
    ]
    reasons = F.when(~is_object, F.array(F.lit(NOT_JSON))).otherwise(
        F.array_compact(F.array(*field_codes))
    )
    out = {"reasons": reasons, "accepted": F.size(reasons) == 0}
    for name in POST_FIELDS:
        out[name] = F.when(is_object, values[name])
    return out


def validate_body(body: Column) -> dict[str, Column]:
    """Verdict columns of one posted body, as plain expressions.

    Convenient for small inputs; :func:`pinsight.operators.validation.with_verdict`
    computes the same columns with the body parsed once per row.
    """
    parsed = parse_body(body)
    return verdict_columns(
        body, is_json_object(body, parsed), {name: field_value(parsed, name) for name in POST_FIELDS}
    )
