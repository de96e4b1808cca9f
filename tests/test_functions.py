"""Column functions on small hand-made inputs, including odd values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pinsight.functions.cleaning import parse_follower_count, strip_save_preamble
from pinsight.functions.contract import validate_body
from pinsight.operators.messages import clean_posts, decode_payloads, drop_empty_posts
from pinsight.schema import POST_FIELDS

FOLLOWER_CASES = [
    ("742", 742),
    ("25k", 25000),
    ("3M", 3000000),
    ("-3k", -3000),
    (" 12 ", 12),
    ("12.7", 12),
    ("1.5k", 1500),
    ("2.25M", 2250000),
    ("5k ", 5000),
    ("+40", 40),
    ("007", 7),
    ("-0.5k", -500),
    ("0.0000009M", 0),
    ("1.2345678k", 1234),
    ("9223372036854775807", 9223372036854775807),
    ("9223372036854775808", None),
    ("00000000000000000000000000000000000000000012", 12),
    ("User Info Error", None),
    ("", None),
    ("5K", None),
    ("1,200", None),
    ("k", None),
    ("1k2k", None),
    ("99999999999999M", None),
    (".5k", None),
    ("5.", None),
    ("\t7", None),
    (None, None),
]


def test_follower_counts(spark):
    df = spark.createDataFrame([(t,) for t, _ in FOLLOWER_CASES], "raw string")
    got = [r.v for r in df.select(parse_follower_count(F.col("raw")).alias("v")).collect()]
    assert got == [v for _, v in FOLLOWER_CASES]


def test_save_preamble_removed_everywhere(spark):
    rows = [("Local save in /a/Local save in b",), ("/data/x",), ("local save in /x",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = [r.v for r in df.select(strip_save_preamble(F.col("s")).alias("v")).collect()]
    assert got == ["/a/b", "/data/x", "local save in /x", None]


def _decode(spark, payloads):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "id int, body string")
    return {r.id: r for r in decode_payloads(df, "body", keep=("id",)).collect()}


def test_decoding_is_lenient_per_field(spark):
    # Made-up payloads covering the shapes producers send.
    got = _decode(
        spark,
        [
            '{"category": "a", "index": "4895", "downloaded": "1", "title": {"x": 1}}',
            '{"category": "a", "index": "abc", "downloaded": 1, "follower_count": 12}',
            '{"category": "a", "index": 12.0, "downloaded": 99999999999}',
            '{"Category": "a", "poster_name": "n"}',
            '{"category": "caf\\u00e9 \\ud83c\\udf3f"}',
            '{"category": "trunc',
            "ping",
            "null",
            "[]",
            None,
        ],
    )
    assert (got[0]["index"], got[0].downloaded, got[0].title) == (4895, None, '{"x":1}')
    assert (got[1]["index"], got[1].downloaded, got[1].follower_count) == (None, 1, "12")
    assert (got[2]["index"], got[2].downloaded, got[2].category) == (None, None, "a")
    assert got[3].category is None
    assert got[4].category == "café 🌿"
    for i in range(5, 10):
        assert all(got[i][f] is None for f in POST_FIELDS)


def test_cleaning_filter_rules(spark):
    # Made-up posts for the row filter.
    payloads = [
        '{"title": "No Title Data Available", "description": "No description available Story format",'
        ' "follower_count": "User Info Error"}',
        '{"title": "No Title Data Available", "description": "No description available Story format",'
        ' "follower_count": "abc"}',
        '{"title": "No Title Data Available", "description": "No description available Story format",'
        ' "follower_count": "0"}',
        '{"title": "", "description": "No description available Story format",'
        ' "follower_count": "User Info Error"}',
        '{"title": "no title data available", "description": "No description available"}',
    ]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "id int, body string")
    cleaned = drop_empty_posts(clean_posts(decode_payloads(df, "body", keep=("id",))))
    got = {r.id: r for r in cleaned.collect()}
    assert set(got) == {2, 3, 4}
    assert got[2].follower_count == 0
    assert got[4].title == "no title data available"
    assert got[4].description == "No description available"


# Made-up request bodies for the contract checks, with their expected reason codes.
VALIDATION_CASES = [
    (
        '{"category": "a", "index": " 12 ", "unique_id": "u", "title": "t", "description": "d",'
        ' "follower_count": 12, "tag_list": "x", "is_image_or_video": "image", "image_src": "s",'
        ' "downloaded": "1", "save_location": "p", "poster_name": "n"}',
        [],
    ),
    (None, ["not_json"]),
    ("", ["not_json"]),
    ("[1]", ["not_json"]),
    ('{"category": "a"', ["not_json"]),
    (
        '{"category": "a", "index": "abc", "unique_id": "u", "title": {"x": 1}, "description": null,'
        ' "follower_count": "1", "tag_list": true, "is_image_or_video": "image", "image_src": "s",'
        ' "downloaded": 1.0, "save_location": ["p"]}',
        [
            "missing:description",
            "type:downloaded",
            "type:index",
            "type:save_location",
            "type:tag_list",
            "type:title",
        ],
    ),
    (
        "{}",
        [f"missing:{f}" for f in sorted(POST_FIELDS)],
    ),
]


def test_contract_verdicts_and_reasons(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(VALIDATION_CASES)], "id int, body string")
    verdict = validate_body(F.col("body"))
    got = {
        r.id: r
        for r in df.select("id", *[c.alias(n) for n, c in verdict.items()]).collect()
    }
    for i, (_, reasons) in enumerate(VALIDATION_CASES):
        assert got[i].reasons == reasons
        assert got[i].accepted == (not reasons)
    assert (got[0]["index"], got[0].downloaded, got[0].follower_count) == (12, 1, "12")


@pytest.mark.parametrize("text", ["null", "42", '"s"'])
def test_non_object_json_is_not_json(spark, text):
    df = spark.createDataFrame([(text,)], "body string")
    row = df.select(validate_body(F.col("body"))["reasons"].alias("r")).first()
    assert row.r == ["not_json"]


def test_simple_lower_case_mapping(spark):
    from pinsight.plans.topic import simple_lower

    rows = [("İstanbul",), ("ΟΔΟΣ",), ("Travel",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = [r.v for r in df.select(simple_lower(F.col("s")).alias("v")).collect()]
    assert got == ["istanbul", "οδοσ", "travel", None]
