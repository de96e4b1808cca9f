"""Text that only looks like a number or a post. All payloads are made up for the tests."""

from pyspark.sql import functions as F

from pinsight.functions.cleaning import parse_follower_count
from pinsight.functions.contract import is_json_object, parse_body
from pinsight.functions.decode import integer_text_to_long, parse_payload
from pinsight.operators.messages import decode_payloads
from pinsight.operators.validation import with_verdict
from pinsight.schema import POST_FIELDS


def test_final_newline_is_no_integer(spark):
    texts = spark.createDataFrame([("12\n",), ("12",)], "text string")
    rows = texts.select(parse_follower_count(F.col("text")), integer_text_to_long(F.col("text"))).collect()
    assert [tuple(r) for r in rows] == [(None, None), (12, 12)]


def test_single_quotes_are_no_json(spark):
    texts = spark.createDataFrame([("{'index': 7}",), ('{"index": 7}',)], "text string")
    assert [r[0] for r in texts.select(parse_payload(F.col("text"))["index"]).collect()] == [None, "7"]


def test_only_one_whole_object_is_a_post(spark):
    post = '{"index": 7, "downloaded": "1"}'
    others = [f"{post} xyz", post * 2, f"{post}]", f"{post}] x", f"{post},{post}", f"{post},", f"[{post}]", "null", "[]", "5", '"x"', "", post[:-1], None]
    texts = spark.createDataFrame([(post,), (f" {post}\n",), *[(t,) for t in others]], "text string")
    text = F.col("text")
    rows = texts.select(parse_payload(text)["index"], is_json_object(text, parse_body(text))).collect()
    assert [tuple(r) for r in rows] == [("7", True)] * 2 + [(None, False)] * len(others)


def test_positions_use_the_configured_partitions(spark):
    from pinsight.operators.ordinal import sequence_numbers

    found = sequence_numbers(spark.range(100), order=["id"])
    assert [r.seq for r in found.orderBy("id").collect()] == list(range(100))


def test_numbers_in_text_fields_keep_their_literal_text(spark):
    """The same number as title and follower count; ``index`` and ``downloaded`` need integers."""
    numbers = ["1.50", "1e3", "-0", "0", "-2.5E-07", "1" * 50, "12345678901234567890", "7", "1e999"]
    rest = ", ".join(f'"{name}": "x"' for name in POST_FIELDS if name not in ("title", "follower_count", "index", "downloaded"))
    body = lambda n: f'{{"title":{n}, {rest}, "index": 7, "downloaded": 1, "follower_count" : {n}}}'
    texts = spark.createDataFrame([(n, body(n)) for n in numbers], "number string, text string")
    decoded = decode_payloads(texts, "text", keep=("number",)).collect()
    assert [(r.title, r.follower_count, r["index"]) for r in decoded] == [(n, n, 7) for n in numbers]
    judged = with_verdict(texts, F.col("text"), keep=("number",)).collect()
    assert [(r.title, r.follower_count, r.accepted) for r in judged] == [(n, n, True) for n in numbers]


def test_strings_that_look_like_numbers_stay(spark):
    body = r'{"title": "1.0", "description": "\"title\": 1.00, ", "tag_list": "0", "follower_count": "1.5"}'
    row = decode_payloads(spark.createDataFrame([(body,)], "text string"), "text", keep=()).first()
    assert (row.title, row.description, row.tag_list, row.follower_count) == ("1.0", '"title": 1.00, ', "0", "1.5")
