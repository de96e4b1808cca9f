"""Mix sources to target weights by systematic sampling.

Every source gets a target number of words. The expected number of copies of
each of its documents is target / source size; running through the source,
the expected copies are summed up, one random offset per source is added, and
a document is emitted once for every integer that the sum crosses. So a
document appears ``floor`` or ``ceil`` of its expected copies, and the total
is as even as the order of the documents allows. They are taken by size, which
spreads long and short ones evenly over the sample.

The running sum needs each document's rank within its source. Ranks are put
together from counts per (source, size, block of document ids), so no task
ever holds a whole source or a whole group of copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pinsight.llm.columns import OTHERS, bring_back, set_aside
from pinsight.llm.words import word_count

ID_BLOCKS = 256


def _uniform(*keys: Column) -> Column:
    """A number in [0, 1) that depends on the keys only."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 52)) / F.lit(float(1 << 52))


def source_targets(
    sizes: DataFrame, weights: Sequence[float], share: float, max_copies: float
) -> DataFrame:
    """Add ``target`` to a table of ``_source`` and ``source_size``, one row per source.

    Sources in code-point order, NULL last, weigh ``weights``, repeating, and
    divide ``share`` times all words. A target stops at ``max_copies`` times
    the source's size and the excess goes to the others by weight. In other
    words, targets are min(weight * level, cap) for the one level at which
    they add up; a window over the sources finds it.
    """
    order = Window.orderBy("_source")
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"),
    )
    weighed = sizes.withColumns({"_weight": weight, "_cap": F.lit(float(max_copies)) * F.col("source_size")})
    fills = Window.orderBy(F.col("_cap") / F.col("_weight"), "_source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy().orderBy(F.lit(0)).rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    left = F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(fills), F.lit(0.0))
    level = left / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(fills), F.lit(0.0)))
    return (
        weighed.withColumn("_level", level)
        .withColumn("_level", F.max("_level").over(everything))
        .withColumn("target", F.least(F.col("_weight") * F.col("_level"), F.col("_cap")))
        .drop("_weight", "_cap", "_level")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_copies: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Decide how many copies of each document a mix of the sources takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``. Returns its columns and
    ``size`` (words), ``source_size``, ``target`` (words wanted from the
    source), ``copies`` and ``taken`` (words taken: copies * size); input
    columns of these names are replaced. NULL and empty texts have size 0, a
    NULL source is a source of its own, repeated rows count one by one, and an
    empty table gives an empty result. The same rows and seed give the same
    mix, however they are partitioned.
    """
    sized = set_aside(docs, "doc_id", "text", "source").withColumns(
        {
            "size": word_count(F.col("text")),
            # Sorts in code-point order, NULL last.
            "_source": F.coalesce(F.concat(F.lit("0"), F.col("source")), F.lit("1")),
            "_block": F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(ID_BLOCKS)),
        }
    )
    cell = ["_source", "size", "_block"]
    cells = sized.groupBy(*cell).agg(F.count(F.lit(1)).alias("_rows"))
    by_size = cells.groupBy("_source", "size").agg(F.sum("_rows").alias("_rows"))
    sources = by_size.groupBy("_source").agg(
        F.sum(F.col("size") * F.col("_rows")).alias("source_size")
    )
    before = Window.unboundedPreceding, -1
    smaller = by_size.select(
        "_source",
        "size",
        F.coalesce(
            F.sum("_rows").over(Window.partitionBy("_source").orderBy("size").rowsBetween(*before)), F.lit(0)
        ).alias("_smaller"),
    )
    earlier = F.coalesce(
        F.sum("_rows").over(Window.partitionBy("_source", "size").orderBy("_block").rowsBetween(*before)), F.lit(0)
    )
    starts = (
        cells.withColumn("_earlier", earlier)
        .join(smaller, ["_source", "size"])
        .join(source_targets(sources, weights, share, max_copies), "_source")
        .select(*cell, "source_size", "target", (F.col("_smaller") + F.col("_earlier")).alias("_start"))
    )
    rank = F.col("_start") + F.row_number().over(Window.partitionBy(*cell).orderBy("doc_id"))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = _uniform(F.lit(seed), F.col("_source"))
    crossed = F.floor(F.col("_rank") * expected + offset) - F.floor((F.col("_rank") - 1) * expected + offset)
    mixed = (
        sized.join(starts, cell)
        .withColumn("_rank", rank)
        .withColumn("copies", crossed.cast("bigint"))
        .withColumn("taken", F.col("copies") * F.col("size"))
    )
    added = ("size", "source_size", "target", "copies", "taken")
    return bring_back(mixed.select("doc_id", "text", "source", OTHERS, *added), docs.columns, *added)


def take_copies(mixed: DataFrame) -> DataFrame:
    """One row for each copy that ``mix_sources`` takes; documents with none are left out."""
    taken = set_aside(mixed.where(F.col("copies") > 0), "copies")
    return bring_back(taken.select("*", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("col"), mixed.columns)
