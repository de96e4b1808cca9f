"""Vector search and negative mining against plain comparisons of all pairs. All vectors are made up for the tests."""

import math
import random

import pytest
from pyspark.sql import functions as F

from pinsight.llm import hard_negatives, topk_search, vector_blocks
from pinsight.llm.hard_negatives import hard_negatives as mine
from pinsight.llm.topk_search import top_k

SCHEMA = "vec_id long, vector array<long>, label int, score string"


def dot(a, b):
    return sum(x * y for x, y in zip(a, b))


def made_up_rows(seed, count=400, hot=100, size=40):
    """Random vectors; ``hot`` of them are equal, some are short, zero or very large, and some have a NULL."""
    rng = random.Random(seed)
    vector = lambda: [rng.randint(-size, size) for _ in range(9)]
    same = vector()
    rows = [(i, same if i % 4 == 1 and i < 4 * hot else vector(), rng.randrange(3), "x") for i in range(count)]
    rows += [(count, [], 0, "x"), (count + 1, [5, 5], 1, "x"), (count + 2, [0] * 9, 2, "x"), (count + 3, None, 1, "x"), (None, same, 1, "x")]
    rows += [(count + 4, [size * 10**6] * 9, 0, "x"), (count + 5, vector(), None, "x")]
    rng.shuffle(rows)
    return rows


def expected_top(queries, rows, k):
    out = set()
    for query_id, vector in {q[0]: q[1] for q in queries if q[0] is not None and q[1] is not None}.items():
        scores = sorted((-dot(vector, r[1]), r[0]) for r in rows if r[0] is not None and r[1] is not None and r[0] != query_id)
        out |= {(query_id, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize(("k", "lists"), [(1, 1), (7, 2), (20, 3), (500, 2)])
def test_top_k_equals_comparing_all_pairs(spark, monkeypatch, k, lists):
    monkeypatch.setattr(vector_blocks, "QUERIES", 40)
    monkeypatch.setattr(topk_search, "_PAIRS", 50)
    rows = made_up_rows(k)
    frame = spark.createDataFrame(rows, SCHEMA)
    queries = [r for r in rows if r[0] is None or r[0] % 5 == 0 or r[0] > 400]
    found = top_k(spark.createDataFrame(queries, SCHEMA), frame, k, lists)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert {tuple(r) for r in found.collect()} == expected_top(queries, rows, k)


def test_top_k_of_repeated_rows_and_empty_tables(spark):
    rows = [(1, [1, 2]), (2, [3, 1]), (2, [3, 1]), (3, [0, 0])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    assert sorted(map(tuple, top_k(frame, frame, 2).where("query_id < 3").collect())) == [(1, 1, 2, 5), (1, 2, 2, 5), (2, 1, 1, 5), (2, 2, 3, 0)]
    assert top_k(frame.limit(0), frame, 2).count() == 0
    assert top_k(frame, frame.limit(0), 2).count() == 0


def test_scaled_vectors(spark):
    values = [[0.5, -0.26], [1.0, None], [1.0, math.nan], [math.inf], [], None]
    frame = spark.createDataFrame([(v,) for v in values], "x array<double>").select(vector_blocks.scaled(F.col("x"), 4))
    assert [r[0] for r in frame.collect()] == [[2, -2], None, None, None, [], None]


def expected_negatives(anchors, rows, positives, negatives, low, high):
    usable = [r for r in rows if None not in r[:3]]
    out = set()
    for anchor, vector, label, _ in {a[0]: a for a in anchors if None not in a[:3]}.values():
        scores = sorted((-dot(vector, r[1]), r[0], r[2]) for r in usable if r[0] != anchor)
        for score, positive, _ in [s for s in scores if s[2] == label][:positives]:
            near = [(i, -s) for s, i, other in scores if other != label and low * -score <= 100 * -s <= high * -score]
            out |= {(anchor, positive, rank, i, -score, s) for rank, (i, s) in enumerate(near[:negatives], 1)}
    return out


@pytest.mark.parametrize(("positives", "negatives", "first"), [(5, 10, 64), (2, 3, 1), (300, 1, 8)])
def test_hard_negatives_equal_comparing_all_pairs(spark, monkeypatch, positives, negatives, first):
    monkeypatch.setattr(hard_negatives, "FIRST", first)
    monkeypatch.setattr(vector_blocks, "QUERIES", 15)
    rows = made_up_rows(positives)
    anchors = [r for r in rows if r[0] is None or r[0] % 10 == 0 or r[0] > 400]
    found = mine(spark.createDataFrame(anchors, SCHEMA), spark.createDataFrame(rows, SCHEMA), positives, negatives)
    assert {tuple(r) for r in found.collect()} == expected_negatives(anchors, rows, positives, negatives, 30, 90)


def test_hard_negatives_of_empty_tables(spark):
    frame = spark.createDataFrame([(1, [1], 1)], "vec_id long, vector array<long>, label int")
    assert mine(frame, frame.limit(0)).count() == mine(frame.limit(0), frame).count() == mine(frame, frame).count() == 0
