"""Mine hard negatives: rows of another label that score close below an anchor's positives.

Both the positives of an anchor and its negatives are found by threshold joins
over inverted indexes, one index for each block of rows:

1. The index leaves out the last dimensions of a row as long as the norm of
   what is left out bounds their share of any score to a small part.
2. For an anchor, the indexed dimensions are added up to partial scores. With
   the norms of what remains on both sides, these bound the full scores.
3. Only rows whose bound reaches a threshold are scored exactly. The threshold
   is lowered until every window of scores that is asked for holds enough rows,
   or nothing below can belong to it.

A block returns just the first rows of each window, so the size of a label or
of a group of equal vectors doesn't matter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pinsight.config import work_root
from pinsight.llm.vector_blocks import compare_blocks, matrix, width_of

#: Left-out dimensions can add this share of the product of the norms to a score at most.
COVERED = 1 / 8
#: Rows scored exactly at the first threshold, and how many times more at each lower one.
FIRST, MORE = 64, 4
_SCORES = 1 << 21
_ALL = np.iinfo("i8")


def suffix_norms(vectors: np.ndarray) -> np.ndarray:
    """Norms of each vector's dimensions from every position on; 0 behind the last."""
    squares = np.cumsum((vectors.astype("f8") ** 2)[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.pad(squares, ((0, 0), (0, 1))))


class NormIndex:
    """Inverted index over a block of vectors, without the dimensions that norms cover."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        norms = suffix_norms(vectors)
        share = norms**2 <= COVERED * norms[:, :1] ** 2
        self.cut = share.argmax(axis=1)  # the first position from which on a row is left out
        self.rest = norms[np.arange(len(ids)), self.cut]
        self.longest = norms[:, 0].max(initial=0)
        # One list of values for each dimension, with zeros for the rows it doesn't have.
        self.lists = np.where(np.arange(vectors.shape[1]) < self.cut[:, None], vectors, 0).T.astype("f8")

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query, upper bounds on the scores of all rows."""
        norms = suffix_norms(queries)
        rounding = 1e-12 * self.longest * norms[:, :1]
        return queries.astype("f8") @ self.lists + norms[:, self.cut] * self.rest + rounding

    def windows(
        self, query: np.ndarray, bound: np.ndarray, rows: np.ndarray, low: np.ndarray, high: np.ndarray, count: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """The ``count`` best of ``rows`` with a score from ``low`` to ``high``, for each pair of these: ids and scores."""
        bound, some = bound[rows], FIRST
        while True:
            if some < len(rows):
                parted = np.argpartition(-bound, some)
                near, threshold = rows[parted[:some]], bound[parted[some]]
            else:
                near, threshold = rows, -np.inf
            score = self.vectors[near] @ query
            within = (score >= low[:, None]) & (score <= high[:, None])
            full = (within & (score > threshold)).sum(axis=1) >= count
            if (full | (threshold < low)).all():
                break
            some *= MORE
        order = np.lexsort((self.ids[near], -score))
        first = [order[inside[order]][:count] for inside in within]
        return [(self.ids[near[at]], score[at]) for at in first]


def _each_query(asked: pa.Table, block: pa.Table):
    """Every query of one block with an index over the other: its place, vector, bounds and whether rows share its label."""
    if not (asked.num_rows and block.num_rows):
        return
    width = width_of(asked["vector"], block["vector"])
    index = NormIndex(block["vec_id"].to_numpy(), matrix(block["vector"], width))
    labels, vectors = block["label"].to_numpy(), matrix(asked["vector"], width)
    step = max(1, _SCORES // block.num_rows)
    for i in range(0, asked.num_rows, step):
        bounds = index.bounds(vectors[i : i + step])
        for at, bound in enumerate(bounds, i):
            yield at, index, vectors[at], bound, labels == asked["label"][at].as_py()


def _table(found: list[tuple], names: list[str]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, "i8")] * len(names)
    return pa.table(dict(zip(names, columns)))


def nearest_of_label(anchors: DataFrame, rows: DataFrame, count: int) -> DataFrame:
    """``anchor_id``, ``positive_id`` and ``positive_score`` of each anchor's ``count`` best other rows of its label."""
    names = ["anchor_id", "positive_id", "positive_score"]

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        for at, index, vector, bound, same in _each_query(asked, block):
            anchor = asked["vec_id"][at].as_py()
            others = np.flatnonzero(same & (index.ids != anchor))
            ((ids, score),) = index.windows(vector, bound, others, np.array([_ALL.min]), np.array([_ALL.max]), count)
            found.append((np.full(len(ids), anchor), ids, score))
        return _table(found, names)

    near = compare_blocks(anchors, rows, "vec_id", search, "anchor_id bigint, positive_id bigint, positive_score bigint")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    return near.withColumn("place", place).where(F.col("place") <= count).drop("place")


def hard_negatives(
    anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90)
) -> DataFrame:
    """For each anchor and each of its positives, rows of another label that score somewhat lower.

    Both frames have ``vec_id``, ``vector`` (an array of bigints, see
    :func:`~pinsight.llm.vector_blocks.scaled`) and ``label``; other columns
    are ignored. Scores are inner products with the anchor. Its positives are
    the ``positives`` best other rows of its label. Negatives are the
    ``negatives`` best rows of other labels whose score is from ``percent[0]``
    to ``percent[1]`` per cent of the positive's; there are none where that is
    negative. Ties go to the smaller ``vec_id``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a NULL in one of the
    three columns take no part, a shorter vector counts as filled up with
    zeros, and repeated rows count one by one; of repeated anchors, the
    smallest row counts. Without rows or anchors there are no results. Scores
    must fit 56 bits.
    """
    work_root(rows.sparkSession)
    used = ["vec_id", "vector", "label"]
    anchors, rows = (df.select(*used).na.drop() for df in (anchors, rows))
    anchors = anchors.groupBy("vec_id").agg(F.min(F.struct("vector", "label")).alias("a")).select("vec_id", "a.*")
    pair = F.struct("positive_score", "positive_id")
    chosen = nearest_of_label(anchors, rows, positives).groupBy("anchor_id").agg(F.collect_list(pair).alias("positives"))
    asked = anchors.join(chosen.withColumnRenamed("anchor_id", "vec_id"), "vec_id").checkpoint()
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        for at, index, vector, bound, same in _each_query(asked, block):
            anchor, pairs = asked["vec_id"][at].as_py(), asked["positives"][at].as_py()
            score = np.array([p["positive_score"] for p in pairs])
            low, high = -(-percent[0] * score // 100), percent[1] * score // 100
            windows = index.windows(vector, bound, np.flatnonzero(~same), low, high, negatives)
            for p, (ids, scores) in zip(pairs, windows):
                found.append((np.full(len(ids), anchor), np.full(len(ids), p["positive_id"]), np.full(len(ids), p["positive_score"]), ids, scores))
        return _table(found, names)

    near = compare_blocks(asked, rows, "vec_id", search, ", ".join(f"{name} bigint" for name in names))
    place = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = near.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
