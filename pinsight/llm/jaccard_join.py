"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with equal shingle sets become one set at once. For the others:

1. Shingles are ordered from rare to frequent. Two similar sets always share
   one of their first few, so only sets that share such a rare shingle can be
   similar. Connected through these, they form small families; every link lies
   within a family, however frequent a passage is elsewhere.
2. Within a family, shingles are hashed into groups and each set is a point of
   group counts in an R-tree. The sum of the smaller counts of two points
   bounds their overlap, and the largest counts in a node bound it for all sets
   below, so most pairs are never looked at. The rest are verified exactly,
   unless they are connected already.
3. A large family, such as near copies of one text in a third of all documents,
   is dealt into blocks of bounded size. Some of its sets are in every block and
   connect them. What is then outside the family's largest group is compared
   with all of its blocks once more, so no link is lost.

Shingles that only one set has are dropped on the way; they can't overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pinsight.config import work_root
from pinsight.llm.columns import bring_back, set_aside
from pinsight.llm.graphs import connected_components
from pinsight.llm.shingles import KEY_BITS, dealt, frequent_keys, is_dealt, sampled, shingle_set, whole_key

#: What a shingle's code has room for, next to its hash.
MOST_SETS = (1 << (63 - KEY_BITS)) - 1
GROUPS = 32
FAN_OUT = 16
#: Shingles of one block of a family: a megabyte of codes.
BLOCK_SHINGLES = 1 << 17
#: About so many sets of a family are in all of its blocks.
BRIDGES = 16
_ROWS = 200_000


def _signature(shingles: np.ndarray) -> int:
    """A signed 64-bit hash of a whole set."""
    from xxhash import xxh3_64_intdigest

    return int(np.uint64(xxh3_64_intdigest(shingles.tobytes())).view("i8"))


def shingle_sizes(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``set_id``, equal for equal sets, of every document."""
    kind = dict(docs.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), words) for text in batch.column(1)]
            columns = [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([_signature(s) for s in sets], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_id"])

    texts = docs.select("doc_id", F.col("text").cast("binary"))
    return texts.mapInArrow(run, f"doc_id {kind}, n_shingles bigint, set_id bigint")


def shingle_rows(docs: DataFrame, words: int, frequent: np.ndarray = np.empty(0, "i8")) -> DataFrame:
    """``shingle``, ``set_id`` and ``size`` for each shingle of each document; ``frequent`` ones are dealt into parts.

    A task tells equal sets once only. Hashes keep 48 bits: a collision within
    a pair of texts, the only kind that could matter, is one in 10^8 at most.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(sets: dict[int, np.ndarray]) -> pa.RecordBatch:
            sizes = np.array([len(s) for s in sets.values()])
            keys = np.concatenate(list(sets.values())) >> np.uint64(64 - KEY_BITS)
            ids = np.repeat(np.array(list(sets), "i8"), sizes)
            columns = [pa.array(dealt(keys.view("i8"), ids, frequent)), pa.array(ids), pa.array(np.repeat(sizes, sizes).astype("i4"))]
            return pa.RecordBatch.from_arrays(columns, names=["shingle", "set_id", "size"])

        told: set[int] = set()
        for batch in batches:
            sets, held = {}, 0
            for text in batch.column(0):
                shingles = shingle_set(text.as_py(), words)
                set_id = _signature(shingles)
                if len(shingles) and set_id not in told:
                    told.add(set_id)
                    sets[set_id] = shingles
                    held += len(shingles)
                if held > _ROWS:
                    yield rows(sets)
                    sets, held = {}, 0
            if sets:
                yield rows(sets)

    return docs.select(F.col("text").cast("binary")).mapInArrow(run, "shingle bigint, set_id bigint, size int")


def candidate_sets(rows: DataFrame, percent: int) -> DataFrame:
    """Sets that may have a similar one: ``set_id``, ``size``, ``shared`` shingles and ``rare``, the first of them in order.

    A set of n shingles overlaps a similar one in ``percent`` of n at least,
    so one of its first n - percent of n + 1 is common to both. Those that no
    other set has come first and fill places.
    """
    once = rows.repartition("shingle").distinct()
    sets = F.count(F.lit(1)).over(Window.partitionBy("shingle"))
    # A part of a frequent shingle is shared for certain. Its sets needn't be counted, as any order will do.
    shared = once.withColumn("sets", F.when(is_dealt("shingle"), F.lit(MOST_SETS)).otherwise(sets)).where("sets > 1")
    # How many sets have it, then the hash: sorts from rare to frequent and still tells shingles apart.
    code = F.shiftleft(F.least("sets", F.lit(MOST_SETS)).cast("bigint"), KEY_BITS) + whole_key("shingle")
    by_set = shared.groupBy("set_id", "size").agg(F.sort_array(F.collect_list(code)).alias("shared"))
    needed = F.floor((F.col("size") * percent + 99) / 100)
    places = (F.size("shared") - needed + 1).cast("int")  # less those that only this set has
    return (
        by_set.withColumn("places", places)
        .where("places > 0")
        .select("set_id", "size", "shared", F.slice("shared", F.lit(1), F.col("places")).alias("rare"))
    )


def families(candidates: DataFrame) -> DataFrame:
    """``set_id`` and ``family`` of the sets that share a rare shingle with another, directly or through others."""
    held = candidates.select("set_id", F.explode("rare").alias("shingle"))
    first = held.groupBy("shingle").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last")).where("first < last")
    edges = held.join(first, "shingle").select(F.col("set_id").alias("a"), F.col("first").alias("b"))
    return connected_components(edges).select(F.col("node").alias("set_id"), F.col("component").alias("family"))


class CountTree:
    """R-tree over points of group counts, packed in the order given, for bounds on overlaps."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.levels = [(points, sizes)]  # the points, then for each node its largest counts and smallest size
        while len(self.levels[-1][0]) > FAN_OUT:
            below, least = self.levels[-1]
            starts = np.arange(0, len(below), FAN_OUT)
            self.levels.append((np.maximum.reduceat(below, starts), np.minimum.reduceat(least, starts)))

    def near(self, i: int, percent: int) -> np.ndarray:
        """Points before ``i`` whose bound allows them to be similar to it."""
        point, size = self.levels[0][0][i], self.levels[0][1][i]
        at = np.arange(len(self.levels[-1][0]))
        for depth in reversed(range(len(self.levels))):
            counts, least = self.levels[depth]
            at = at[at <= i // FAN_OUT**depth]
            bound = np.minimum(counts[at], point).sum(axis=1)
            at = at[bound * (100 + percent) >= percent * (least[at] + size)]
            if depth:
                at = (at[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                at = at[at < len(self.levels[depth - 1][0])]
        return at[at < i]


def link_sets(sizes: np.ndarray, shared: list[np.ndarray], percent: int, group: np.ndarray, begin: int) -> np.ndarray:
    """Connect similar sets; returns for each the index of its group's first one.

    ``group`` has these indexes for what is connected already. Sets from
    ``begin`` on are compared with all before them.
    """
    lengths = np.array([len(s) for s in shared])
    ends = np.cumsum(lengths)
    order, keys = np.unique(np.concatenate(shared), return_inverse=True)
    points = np.zeros((len(sizes), GROUPS), "i8")
    np.add.at(points, (np.repeat(np.arange(len(sizes)), lengths), (order % GROUPS)[keys]), 1)
    tree, group, mark = CountTree(points, sizes), group.copy(), np.zeros(len(order), bool)
    for i in range(begin, len(sizes)):
        own = keys[ends[i] - lengths[i] : ends[i]]
        mark[own] = True
        near = tree.near(i, percent)
        while len(near := near[group[near] != group[i]]):
            some, near = near[:FAN_OUT], near[FAN_OUT:]
            overlap = np.array([mark[keys[ends[j] - lengths[j] : ends[j]]].sum() for j in some])
            for j in some[100 * overlap >= percent * (sizes[i] + sizes[some] - overlap)]:
                a, b = sorted((group[i], group[j]))
                if a != b:
                    group[group == b] = a
        mark[own] = False
    return group


def family_blocks(candidates: DataFrame, block_shingles: int) -> DataFrame:
    """Deal each family into blocks: ``set_id``, ``family``, ``codes``, ``blocks``, its own ``block`` and ``bridge``.

    ``codes`` is the number of shared shingles, ``blocks`` how many its family
    has; a ``bridge`` belongs to all of them.
    """
    held = candidates.select("set_id", F.size("shared").alias("codes")).join(families(candidates), "set_id")
    totals = held.groupBy("family").agg(F.sum("codes").alias("all"), F.count(F.lit(1)).alias("sets"))
    blocks = F.greatest(F.lit(1), F.least(F.ceil(F.col("all") / block_shingles), F.floor(F.col("sets") / (4 * BRIDGES))))
    return (
        held.join(totals, "family")
        .withColumn("blocks", blocks.cast("int"))
        .withColumn("block", F.pmod(F.xxhash64(F.lit("block"), "set_id"), F.col("blocks")).cast("int"))
        .withColumn("bridge", F.pmod(F.xxhash64(F.lit("bridge"), "set_id"), F.col("sets")) < BRIDGES)
        .drop("all", "sets")
    )


def group_links(members: DataFrame, percent: int) -> DataFrame:
    """``a`` and ``b``: groups that a link connects.

    ``members`` has ``set_id``, ``size``, ``shared`` and ``group``; ``late``
    ones are compared with all others of their ``family``, ``block`` and ``turn``.
    """

    def run(table: pa.Table) -> pa.Table:
        ids, size, late, known = (table[name].to_numpy() for name in ("set_id", "size", "late", "group"))
        order = np.lexsort((ids, size, late))
        shared = table["shared"].combine_chunks()
        values, offsets = shared.values.to_numpy(), shared.offsets.to_numpy()
        known = known[order]
        _, first, where = np.unique(known, return_index=True, return_inverse=True)
        sets = [values[offsets[i] : offsets[i + 1]] for i in order]
        group = link_sets(size[order].astype("i8"), sets, percent, first[where], int((~late).sum()))
        links = np.unique(np.stack([known, known[group]], axis=1)[known != known[group]], axis=0)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return members.groupBy("family", "block", "turn").applyInArrow(run, "a bigint, b bigint")


def similar_sets(candidates: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """``set_id`` and ``group`` of all sets that have a similar one; sets of a group are connected by links."""
    placed = family_blocks(candidates, block_shingles).checkpoint()
    sets = candidates.select("set_id", "size", "shared")
    every = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    dealt = placed.select(
        "set_id",
        "family",
        F.explode(F.when(F.col("bridge"), every("blocks")).otherwise(F.array("block"))).alias("block"),
        F.lit(0).alias("turn"),
        F.col("set_id").alias("group"),
        F.lit(True).alias("late"),
    )
    grouped = connected_components(group_links(sets.join(dealt, "set_id"), percent))
    grouped = grouped.select(F.col("node").alias("set_id"), F.col("component").alias("group"))

    # Families of several blocks: all but the largest group meets every block, some of it each turn.
    spread = placed.where("blocks > 1").join(grouped, "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    groups = spread.groupBy("family", "group").agg(F.count(F.lit(1)).alias("sets"), F.sum("codes").alias("codes"))
    rest = (
        groups.groupBy("family")
        .agg(F.max(F.struct("sets", "group", "codes")).alias("main"), F.sum("codes").alias("all"))
        .withColumn("turns", F.ceil((F.col("all") - F.col("main.codes")) / block_shingles).cast("int"))
        .where("turns > 0")
        .select("family", F.col("main.group").alias("main"), "turns")
    )
    spread = spread.join(rest, "family")
    key = ["set_id", "family", "group"]
    met = spread.select(*key, "block", F.explode(every("turns")).alias("turn"), F.lit(False).alias("late"))
    turn = F.pmod(F.xxhash64(F.lit("turn"), "set_id"), F.col("turns")).cast("int")
    late = spread.where("group <> main").select(*key, F.explode(every("blocks")).alias("block"), turn.alias("turn"), F.lit(True).alias("late"))
    joined = connected_components(group_links(sets.join(met.unionByName(late), "set_id"), percent))
    joined = joined.select(F.col("node").alias("group"), "component")
    # A set alone in its group so far is known by its own id.
    alone = joined.join(grouped, "group", "left_anti").select(F.col("group").alias("set_id"), F.col("component").alias("group"))
    return grouped.join(joined, "group", "left").select("set_id", F.coalesce("component", "group").alias("group")).union(alone)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are
    compared with A-Z in lower case; a text with fewer than ``words`` is one
    shingle. Returns ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` that links lead to, itself included. NULL texts and
    texts without words have no shingles and are linked with nothing.
    Repeated rows are linked like any copies. ``block_shingles`` bounds what
    one task compares at a time; it changes no result.
    """
    work_root(docs.sparkSession)
    sizes = shingle_sizes(docs, words).checkpoint()
    frequent = frequent_keys(shingle_rows(sampled(docs), words), "shingle", "set_id")
    candidates = candidate_sets(shingle_rows(docs, words, frequent), percent).checkpoint()
    grouped = similar_sets(candidates, percent, block_shingles)
    sets = sizes.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    placed = sets.join(grouped, "set_id", "left").withColumn("group", F.coalesce("group", "set_id")).checkpoint()
    components = placed.groupBy("group").agg(F.min("first").alias("component"))
    of_set = placed.join(components, "group").select("set_id", "component")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return sizes.join(of_set, "set_id", "left").select("doc_id", "n_shingles", component.alias("component_id"))


def one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near-duplicates: of each group, the one with the smallest ``doc_id`` stays.

    Rows with a NULL ``doc_id`` stay. Of repeated rows of one id, one stays.
    """
    groups = near_duplicates(docs.where(F.col("doc_id").isNotNull()), words, percent)
    repeated = groups.where("component_id <> doc_id").select("doc_id").distinct()
    rows = set_aside(docs, "doc_id")
    first = rows.where(F.col("doc_id").isNotNull()).join(repeated, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return bring_back(first.union(rows.where(F.col("doc_id").isNull())), docs.columns)
