"""Turn message payloads into post fields.

A payload is UTF-8 JSON text of one post. Decoding is lenient: anything that
is not one JSON object gives a post whose eleven fields are all NULL, and a
field of the wrong JSON type is NULL on its own while the others are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from collections.abc import Sequence

from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from pinsight.schema import PAYLOAD_SCHEMA, POST_FIELDS, TEXT_FIELDS

# An integer written as text: optional sign, ASCII digits, nothing else.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# Quotes and numbers as the JSON standard has them.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The parser stops after the first JSON value and ignores what follows. So texts are parsed as the
# first element of an array; its second, which has this field, is reached only if nothing else follows.
END_MARK = "_end"


# How JSON parsers write numbers that they have taken apart: with a fraction or exponent, or as infinite. -0 becomes 0.
NOT_INTEGER = r"^(?:-?[0-9]+(?:\.[0-9]+(?:E-?[0-9]+)?|E-?[0-9]+)|\"?-?Infinity\"?)\z"
# Sorts behind all of them and before texts that start with a letter.
BEHIND_NUMBERS = ":"


def number_as_sent(text: Column, name: str, value: Column) -> Column:
    """The literal text of a number in field ``name`` of JSON ``text``, where ``value``, as parsed, may differ from it.

    Only values that look like such numbers are looked up, so ordinary texts
    cost nothing. A key that is part of a string has escaped quotes and isn't
    mistaken for the field. Without a number there, ``value`` stays.
    """
    token = rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)\s*[,}}]'
    # Named once only: what stands in a plan twice is worked out in advance, for every row.
    last = F.try_element_at(F.regexp_extract_all(text, F.lit(token), F.lit(1)), F.lit(-1))
    return F.coalesce(last, value)


def utf8_text(payload: Column) -> Column:
    """Binary payload as text; invalid UTF-8 byte sequences become U+FFFD."""
    return F.call_function("make_valid_utf8", payload.cast("string"))


def integer_text_to_long(text: Column) -> Column:
    """Text of only a sign and digits as a 64-bit integer; NULL otherwise or on overflow."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def payload_schema(fields: Sequence[str] = POST_FIELDS) -> StructType:
    """The parser schema narrowed to ``fields``, in contract order."""
    return StructType([f for f in PAYLOAD_SCHEMA.fields if f.name in fields])


def parse_payload(text: Column, fields: Sequence[str] = POST_FIELDS) -> Column:
    """Parse JSON text against the fixed post schema; one parse per payload.

    NULL unless the text is one JSON object with nothing but white space
    around it.

    Text fields take a JSON string's text, a number's literal text or the
    compact JSON of an object or array. ``index`` accepts a JSON integer or a
    digit string; ``downloaded`` only a JSON integer within INT range. Each
    field is decoded on its own, so narrowing ``fields`` to those a job reads
    changes no value and skips building the others (long descriptions
    included).
    """
    marked = StructType([*payload_schema(fields).fields, StructField(END_MARK, IntegerType())])
    array = F.concat(F.lit("["), text, F.lit(f',{{"{END_MARK}":1}}]'))
    found = F.array(F.from_json(array, ArrayType(marked), STRICT_JSON))
    whole = F.transform(found, lambda f: F.when((F.size(f) == 2) & f[1][END_MARK].isNotNull(), f[0]))
    return F.get(whole, F.lit(0))


def post_columns(text: Column, fields: Sequence[str] = POST_FIELDS) -> list[Column]:
    """Typed post fields from the parser's output columns and the ``text`` it parsed."""
    cols = []
    for name in [f for f in POST_FIELDS if f in fields]:
        field = F.col(name)
        if name == "index":
            field = integer_text_to_long(field)
        elif name in TEXT_FIELDS:
            rewritten = (field < BEHIND_NUMBERS) & (field.rlike(NOT_INTEGER) | (field == "0"))
            field = F.when(rewritten, number_as_sent(text, name, field)).otherwise(field)
        cols.append(field.alias(name))
    return cols
