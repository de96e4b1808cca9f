"""Merkle manifest of a dataset: one digest for all documents, and proofs for each.

Documents are the leaves of one tree per group, in the order of their ids; the
roots of the groups are the leaves of a last tree. A leaf's place in its tree
is a rank query, so nothing is sorted:

1. The ids of a group form bitmaps, one for each range of 32,768 ids that has
   any. Each comes with a directory of the bits set before it and before every
   64 bytes within.
2. An id's rank, and so its place, is what the directory says plus the bits
   between there and its own.
3. A node's place divided by the tree's arity is its parent's, and the rest its
   slot. So each level is one aggregation into arrays of slots.

Proofs are kept once for each run of leaves, from its parent up to the root.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pinsight.config import work_root
from pinsight.operators.ordinal import sequence_numbers

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 8
RANGE_IDS = 1 << 15
BLOCK_BYTES = 64
_SIDES = "array<struct<before: string, after: string>>"


@dataclass(frozen=True)
class Manifest:
    """Stored tables of a manifest: bitmaps with their directories, and the runs of leaves with their proofs."""

    directory: DataFrame
    runs: DataFrame
    fields: Sequence[str]
    group: str


def record_digest(fields: Sequence[str]) -> Column:
    """SHA-256 over the fields as text, each behind its length in bytes; ``-`` for NULL."""
    def part(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[part(name) for name in fields]), 256)


def _tree(group: str) -> Column:
    """The group as a text that is never NULL and sorts like it, NULL first."""
    return F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))


def _placed(frame: DataFrame, group: str) -> DataFrame:
    """Add ``tree``, the ``range`` of the document's id and its ``bit`` in there; a NULL id comes before all others."""
    doc_id = F.col("doc_id")
    return frame.withColumns({
        "tree": _tree(group),
        "range": F.coalesce(F.floor(doc_id / F.lit(RANGE_IDS)), F.lit(-(1 << 62))),
        "bit": F.coalesce(F.pmod(doc_id, F.lit(RANGE_IDS)), F.lit(0)),
    })


def rank_directory(docs: DataFrame, group: str) -> DataFrame:
    """For each ``tree`` and ``range``: the ``bitmap`` of its ids, the ids ``before`` it and before each block of it, and the tree's ``leaves``."""
    bitmaps = _placed(docs.select("doc_id", group), group).groupBy("tree", "range").agg(F.bitmap_construct_agg("bit").alias("bitmap"))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = F.sequence(F.lit(0), F.lit(RANGE_IDS // 8 - 1), F.lit(BLOCK_BYTES))
    return bitmaps.withColumn("ids", F.bitmap_count("bitmap")).select(
        "tree",
        "range",
        "bitmap",
        F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"),
        F.transform(starts, lambda at: F.bitmap_count(F.substring("bitmap", F.lit(1), at))).alias("blocks"),
        F.sum("ids").over(whole).alias("leaves"),
    )


def with_places(docs: DataFrame, directory: DataFrame) -> DataFrame:
    """Add each document's ``place`` in its tree and the tree's ``leaves``; NULL if the directory lacks its id."""
    byte = F.shiftright("bit", 3).cast("int")
    block = F.floor(byte / BLOCK_BYTES).cast("int")
    own = F.conv(F.hex(F.substring("bitmap", byte + 1, F.lit(1))), 16, 10).cast("int")
    mask = F.call_function("shiftleft", F.lit(1), F.pmod("bit", F.lit(8)).cast("int"))
    rank = (
        F.col("before")
        + F.get("blocks", block)
        + F.bitmap_count(F.substring("bitmap", block * BLOCK_BYTES + 1, byte - block * BLOCK_BYTES))
        + F.bit_count(own.bitwiseAND(mask - 1))
    )
    found = docs.join(directory, ["tree", "range"], "left")
    place = F.when(own.bitwiseAND(mask) != 0, rank)
    return found.withColumn("place", place).drop("range", "bit", "bitmap", "before", "blocks")


def _runs(nodes: DataFrame, arity: int) -> DataFrame:
    """Nodes of one level as runs: ``tree``, ``run``, the digests in its ``slots``, how many ``nodes`` the level has, and the run's own ``digest``."""
    slot = F.pmod("place", F.lit(arity))
    slots = F.array(*[F.max(F.when(slot == i, F.col("digest"))) for i in range(arity)])
    runs = nodes.groupBy("tree", F.floor(F.col("place") / arity).alias("run"), "nodes").agg(slots.alias("slots"))
    return runs.withColumn("digest", F.when(F.col("nodes") == 1, F.col("slots")[0]).otherwise(F.sha2(F.concat_ws("", "slots"), 256)))


def _siblings(slots: Column, slot: Column) -> Column:
    """What stands before and after a slot in its run."""
    return F.struct(
        F.concat_ws("", F.slice(slots, F.lit(1), slot)).alias("before"),
        F.concat_ws("", F.slice(slots, slot + 2, F.size(slots))).alias("after"),
    )


def build_levels(nodes: DataFrame, arity: int, most: int) -> list[DataFrame]:
    """The runs of every level of the trees over ``nodes`` (``tree``, ``place``, ``nodes``, ``digest``), from the leaves up.

    ``most`` is the number of leaves of the largest tree.
    """
    levels = [_runs(nodes, arity).checkpoint()]
    while (most := -(-most // arity)) > 1:
        above = levels[-1].where(F.col("nodes") > arity).select(
            "tree", F.col("run").alias("place"), F.ceil(F.col("nodes") / arity).alias("nodes"), "digest"
        )
        levels.append(_runs(above, arity).checkpoint())
    return levels


def with_proofs(levels: list[DataFrame], tops: DataFrame | None, arity: int) -> DataFrame:
    """The lowest runs with ``root``, the digest at the top of their tree, and ``path``, the siblings from the run up to there.

    ``tops`` has for each ``tree`` what its root, ``top``, continues with: a ``path`` and a ``root`` of its own.
    """
    def top_runs(runs: DataFrame) -> DataFrame:
        alone = runs.where(F.col("nodes") <= arity)
        if tops is None:
            return alone.select("tree", "run", "nodes", "slots", F.col("digest").alias("top"), F.col("digest").alias("root"), F.array().cast(_SIDES).alias("path"))
        return alone.join(tops, "tree").select("tree", "run", "nodes", "slots", F.col("digest").alias("top"), "root", "path")

    above = top_runs(levels[-1])
    for runs in reversed(levels[:-1]):
        parents = above.select("tree", F.col("run").alias("parent"), F.col("slots").alias("around"), "top", "root", "path")
        below = runs.where(F.col("nodes") > arity).withColumn("parent", F.floor(F.col("run") / arity)).join(parents, ["tree", "parent"])
        path = F.concat(F.array(_siblings(F.col("around"), F.pmod("run", F.lit(arity)).cast("int"))), F.col("path"))
        above = below.select("tree", "run", "nodes", "slots", "top", "root", path.alias("path")).union(top_runs(runs))
    return above


def build_manifest(docs: DataFrame, fields: Sequence[str] = FIELDS, group: str = "lang", arity: int = ARITY) -> Manifest:
    """Build the manifest of ``docs`` over ``fields``, with one tree for each value of ``group``.

    ``docs`` has ``doc_id``, a bigint, ``group`` and the fields; other columns
    are ignored. Every ``arity`` consecutive nodes become the SHA-256 of their
    digests until one is left, also where the last run has one node only. Groups
    are ordered by their bytes, NULL first. A NULL id comes first in its group.
    Repeated rows are one leaf; of different rows with one id, the one with the
    greatest digest is the leaf, and the others fail their verification. An
    empty table has an empty manifest.
    """
    work_root(docs.sparkSession)
    directory = rank_directory(docs, group).checkpoint()
    leaves = _placed(docs.select("doc_id", group, record_digest(fields).alias("digest")), group).select("tree", "range", "bit", "digest")
    nodes = with_places(leaves, directory).withColumnRenamed("leaves", "nodes")
    most = directory.agg(F.max("leaves")).first()[0] or 0
    levels = build_levels(nodes, arity, most)

    roots = None
    for runs in levels:
        done = runs.where(F.col("nodes") <= arity).select("tree", "digest")
        roots = done if roots is None else roots.union(done)
    trees = sequence_numbers(roots, order=["tree"], name="place").checkpoint()
    count = trees.count()
    last = build_levels(trees.select(F.lit("").alias("tree"), "place", F.lit(count).cast("bigint").alias("nodes"), "digest"), arity, count)
    tops = with_places_of_roots(trees, with_proofs(last, None, arity), arity)
    return Manifest(directory, with_proofs(levels, tops, arity).checkpoint(), tuple(fields), group)


def with_places_of_roots(trees: DataFrame, runs: DataFrame, arity: int) -> DataFrame:
    """For each ``tree``, the ``path`` from its root to the ``root`` of all."""
    around = runs.select("run", "nodes", "slots", "root", "path")
    found = trees.select("tree", F.floor(F.col("place") / arity).alias("run"), F.pmod("place", F.lit(arity)).cast("int").alias("slot")).join(around, "run")
    return found.select("tree", "root", _path(F.col("nodes"), F.col("slots"), F.col("slot"), F.col("path")).alias("path"))


def _path(nodes: Column, slots: Column, slot: Column, path: Column) -> Column:
    """A node's siblings up to the root; a node that is alone in its tree is the root itself."""
    return F.when(nodes == 1, path).otherwise(F.concat(F.array(_siblings(slots, slot)), path))


def verify(docs: DataFrame, manifest: Manifest, arity: int = ARITY) -> DataFrame:
    """Check documents, as they are now, against a manifest.

    Returns for each row of ``docs`` its ``doc_id``; ``leaf``, ``subroot`` (of
    its group) and ``root`` as the manifest has them; ``proof_sha256``, the
    digest of the siblings on the way to the root; ``folded_root``, what the
    document and these siblings give now; and ``verified``, whether that is the
    root. Of a document that the manifest lacks, all but ``doc_id`` and
    ``verified`` are NULL.
    """
    now = _placed(docs.select("doc_id", manifest.group, record_digest(manifest.fields).alias("now")), manifest.group)
    placed = with_places(now.select("doc_id", "tree", "range", "bit", "now"), manifest.directory).drop("leaves")
    slot = F.pmod("place", F.lit(arity)).cast("int")
    held = placed.withColumns({"run": F.floor(F.col("place") / arity), "slot": slot}).join(manifest.runs, ["tree", "run"], "left")
    path = held.select(
        "doc_id", "now", "root", F.col("top").alias("subroot"), F.get("slots", F.col("slot")).alias("leaf"),
        _path(F.col("nodes"), F.col("slots"), F.col("slot"), F.col("path")).alias("path"),
    )
    siblings = F.concat_ws("", F.transform("path", lambda p: F.concat(p.before, p.after)))
    fold = F.aggregate("path", F.col("now"), lambda digest, p: F.sha2(F.concat(p.before, digest, p.after), 256))
    return path.select(
        "doc_id", "leaf", "subroot", "root",
        F.when(F.col("path").isNotNull(), F.sha2(siblings, 256)).alias("proof_sha256"),
        fold.alias("folded_root"),
    ).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
