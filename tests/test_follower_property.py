"""The follower-count parser against a plain-Python statement of the rule, on generated text."""

from __future__ import annotations

import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pinsight.functions.cleaning import parse_follower_count

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
RULE = re.compile(r"([+-]?)([0-9]+)(?:\.([0-9]+))?([kM]?)")


def expected(text: str | None) -> int | None:
    if text is None:
        return None
    m = RULE.fullmatch(text.strip(" "))
    if not m:
        return None
    sign, whole, fraction, suffix = m.groups()
    value = Decimal(f"{whole}.{fraction or '0'}") * {"": 1, "k": 1000, "M": 1000000}[suffix]
    value = int(value)  # int() of a Decimal truncates toward zero
    value = -value if sign == "-" else value
    return value if LONG_MIN <= value <= LONG_MAX else None


pieces = st.sampled_from(["", " ", "  ", "+", "-", "0", "00", "7", "12", "999", ".", ".5", ".05", "k", "M", "K", ",", "x"])
texts = st.one_of(
    st.lists(pieces, max_size=6).map("".join),
    st.from_regex(r"\A ?[+-]?[0-9]{1,22}(\.[0-9]{1,9})?[kM]? ?\Z", fullmatch=True),
    st.none(),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=60))
def test_parser_agrees_with_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    got = [r.v for r in df.select(parse_follower_count(F.col("raw")).alias("v")).collect()]
    assert got == [expected(v) for v in values]
