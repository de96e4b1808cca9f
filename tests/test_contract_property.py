"""Contract verdicts against a plain-Python statement of the rule, on generated bodies."""

from __future__ import annotations

import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pinsight.operators.validation import with_verdict
from pinsight.schema import POST_FIELDS

INT_RANGE = {"index": (-(2**63), 2**63 - 1), "downloaded": (-(2**31), 2**31 - 1)}
PADDED_INT = re.compile(r"\s*[+-]?[0-9]+\s*")


def expected(body: str | None) -> tuple[list[str], dict]:
    if body is None:
        return ["not_json"], {}
    try:
        obj = json.loads(body)
    except ValueError:
        return ["not_json"], {}
    if not isinstance(obj, dict):
        return ["not_json"], {}
    missing, wrong, ints = [], [], {}
    for name in sorted(POST_FIELDS):
        value = obj.get(name)
        if value is None:
            missing.append(f"missing:{name}")
            continue
        if name in INT_RANGE:
            lo, hi = INT_RANGE[name]
            number = None
            if isinstance(value, int) and not isinstance(value, bool):
                number = value
            elif isinstance(value, str) and PADDED_INT.fullmatch(value):
                number = int(value.strip())
            if number is None or not lo <= number <= hi:
                wrong.append(f"type:{name}")
            else:
                ints[name] = number
        elif isinstance(value, bool) or not isinstance(value, (str, int, float)):
            wrong.append(f"type:{name}")
    return missing + wrong, ints


text = st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=126), max_size=8)
scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**70), max_value=2**70),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    text,
    st.from_regex(r"\A[ \t]?[+-]?[0-9]{1,20}[ \t]?\Z", fullmatch=True),
    st.lists(st.integers(0, 3), max_size=2),
    st.dictionaries(st.sampled_from(["x", "y"]), st.integers(0, 3), max_size=2),
)
posts = st.dictionaries(st.sampled_from([*POST_FIELDS, "poster_name", "Title"]), scalars, max_size=13)
valid_text = st.one_of(text, st.integers(-1000, 10**6))
valid_int = st.one_of(
    st.integers(-(2**31), 2**31 - 1), st.from_regex(r"\A ?[0-9]{1,9} ?\Z", fullmatch=True)
)
complete = st.fixed_dictionaries(
    {name: (valid_int if name in INT_RANGE else valid_text) for name in POST_FIELDS},
    optional={"poster_name": text},
)
retitled = st.tuples(complete, scalars).map(lambda pair: {**pair[0], "title": pair[1]})
bodies = st.one_of(
    complete.map(json.dumps),
    retitled.map(json.dumps),
    posts.map(json.dumps),
    posts.map(lambda d: json.dumps(d, indent=2)),
    posts.map(lambda d: json.dumps(d)[:-3]),
    st.sampled_from(["", "null", "[]", "42", '"s"', "ping", None]),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(bodies, min_size=1, max_size=40))
def test_verdicts_agree_with_rule(spark, batch):
    # Generated bodies; they stand for what clients post and are made up for the test.
    df = spark.createDataFrame(list(enumerate(batch)), "id int, body string")
    got = {r.id: r for r in with_verdict(df, F.col("body"), keep=("id",)).collect()}
    for i, body in enumerate(batch):
        reasons, ints = expected(body)
        assert got[i].reasons == reasons, body
        assert got[i].accepted == (not reasons)
        if not reasons:
            assert (got[i]["index"], got[i].downloaded) == (ints["index"], ints["downloaded"])
