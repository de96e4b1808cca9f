"""Exact search for the rows with the highest inner products, by a three-phase uniform threshold.

A score is a sum over groups of dimensions, and every block of rows keeps one
list of part scores for each group. A row whose score reaches some cutoff must
reach an equal share of it in at least one list. The search uses this in three
phases:

1. Every block looks up the rows that head its lists and reports their best
   scores. The k-th best of all reports is a cutoff that the k-th best row of
   the table reaches for certain.
2. The cutoffs go back to all blocks. Each collects the rows that have at least
   the uniform share of the cutoff in one of its lists.
3. The scores of only these rows are worked out exactly, in 64-bit integers,
   and those that reach the cutoff are returned and ranked.

What is exchanged is a few scores for each query and block, then little more
than the results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pinsight.config import work_root
from pinsight.llm.vector_blocks import best, compare_blocks, matrix, scaled, width_of

LISTS = 2
#: Part scores held at a time, and pairs whose exact scores are.
_SCORES = 1 << 21
_PAIRS = 1 << 16


class ScoreLists:
    """One block of rows: for a query, the part scores of all rows, in one list for each group of dimensions."""

    def __init__(self, vectors: np.ndarray, lists: int):
        self.vectors = vectors
        self.groups = [g for g in np.array_split(np.arange(vectors.shape[1]), lists) if len(g)]
        self.parts = [vectors[:, g].astype("f8").T.copy() for g in self.groups]
        self.longest = float(np.sqrt((vectors.astype("f8") ** 2).sum(axis=1)).max(initial=0))

    def part_scores(self, queries: np.ndarray):
        for group, part in zip(self.groups, self.parts):
            yield queries[:, group].astype("f8") @ part

    def rounding(self, queries: np.ndarray) -> np.ndarray:
        """A bound on the rounding errors of part scores; these are 0 for all but very large numbers."""
        return 1e-12 * self.longest * np.sqrt((queries.astype("f8") ** 2).sum(axis=1))

    def exact(self, queries: np.ndarray, query: np.ndarray, row: np.ndarray) -> np.ndarray:
        scores = np.empty(len(query), "i8")
        for i in range(0, len(query), _PAIRS):
            some = slice(i, i + _PAIRS)
            scores[some] = np.einsum("ij,ij->i", queries[query[some]], self.vectors[row[some]])
        return scores

    def heads(self, queries: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a row that is among the first ``count`` of one of its lists."""
        rows = len(self.vectors)
        found = [np.argpartition(-part, count - 1, axis=1)[:, :count] if rows > count else np.tile(np.arange(rows), (len(queries), 1)) for part in self.part_scores(queries)]
        pairs = np.unique(np.concatenate([f + np.arange(len(queries))[:, None] * rows for f in found], axis=1)) if found else np.arange(len(queries) * rows)
        return pairs // rows, pairs % rows

    def reaching(self, queries: np.ndarray, cutoff: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a row with the uniform share of the cutoff in one list at least."""
        share = (cutoff / max(1, len(self.groups)) - self.rounding(queries))[:, None]
        there = np.zeros((len(queries), len(self.vectors)), bool)
        for part in self.part_scores(queries):
            there |= part >= share
        return np.nonzero(there if self.groups else ~there)


def _block(rows: pa.Table, queries: pa.Table, lists: int) -> tuple[ScoreLists, np.ndarray]:
    width = width_of(rows["vector"], queries["vector"])
    return ScoreLists(matrix(rows["vector"], width), lists), matrix(queries["vector"], width)


def top_k(queries: DataFrame, rows: DataFrame, k: int = 20, lists: int = LISTS) -> DataFrame:
    """The ``k`` rows with the highest inner product with each query, all if there are fewer.

    Both frames have ``vec_id`` and ``vector``, an array of bigints (see
    :func:`~pinsight.llm.vector_blocks.scaled`); other columns are ignored. A
    query's own ``vec_id`` is no result of it. Ties go to the smaller
    ``vec_id``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``. Rows without ``vec_id`` or ``vector`` take no part, a shorter
    vector counts as filled up with zeros, and repeated rows are results one by
    one; of repeated queries, the one with the smallest vector counts. Without
    rows or queries there are no results. Scores must fit 64 bits.
    """
    work_root(rows.sparkSession)
    whole = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    rows, queries = (df.select("vec_id", "vector").where(whole) for df in (rows, queries))
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))

    def first_scores(asked: pa.Table, block: pa.Table) -> pa.Table:
        ids = asked["vec_id"].to_numpy()
        found = []
        if asked.num_rows and block.num_rows:
            held, vectors = _block(block, asked, lists)
            own = block["vec_id"].to_numpy()
            step = max(1, _SCORES // len(own))
            for i in range(0, len(ids), step):
                query, row = held.heads(vectors[i : i + step], k + 1)  # one more, as a query itself may be there
                other = own[row] != ids[i + query]
                query, row = query[other], row[other]
                score = held.exact(vectors[i : i + step], query, row)
                top = best(query, score, own[row], k)
                found.append((ids[i + query[top]], score[top]))
        query, score = map(np.concatenate, zip(*found)) if found else (np.empty(0, "i8"),) * 2
        return pa.table({"query_id": query, "score": score})

    reported = compare_blocks(queries, rows, "vec_id", first_scores, "query_id bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score")))
    # Fewer than k reports are all rows there are; then everything is a result.
    kth = reported.withColumn("place", place).where(F.col("place") <= k).groupBy("query_id").agg(
        F.when(F.count(F.lit(1)) == k, F.min("score")).alias("cutoff")
    )
    asked = queries.join(kth.withColumnRenamed("query_id", "vec_id"), "vec_id").checkpoint()

    def resolved(asked: pa.Table, block: pa.Table) -> pa.Table:
        ids = asked["vec_id"].to_numpy()
        found = []
        if asked.num_rows and block.num_rows:
            held, vectors = _block(block, asked, lists)
            own = block["vec_id"].to_numpy()
            cutoff = asked["cutoff"].fill_null(np.iinfo("i8").min).to_numpy()
            step = max(1, _SCORES // len(own))
            for i in range(0, len(ids), step):
                some = cutoff[i : i + step]
                query, row = held.reaching(vectors[i : i + step], some.astype("f8"))
                score = held.exact(vectors[i : i + step], query, row)
                good = (score >= some[query]) & (own[row] != ids[i + query])
                query, row, score = query[good], row[good], score[good]
                top = best(query, score, own[row], k)
                found.append((ids[i + query[top]], own[row[top]], score[top]))
        query, row, score = map(np.concatenate, zip(*found)) if found else (np.empty(0, "i8"),) * 3
        return pa.table({"query_id": query, "vec_id": row, "score": score})

    collected = compare_blocks(asked, rows, "vec_id", resolved, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return collected.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
