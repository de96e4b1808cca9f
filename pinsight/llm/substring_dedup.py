"""Remove passages that an earlier document already has.

A window of some words is removed from a document if the same words stand in a
document with a smaller id. All windows are compared, on these lines:

1. Each window is known by an anchor, the smallest hash of a few words in it.
   Consecutive windows with one anchor form a run. Equal windows have equal
   anchors, so only runs whose anchor stands in two documents matter.
2. Their words are dealt into shards by anchor, equal runs once with their
   smallest document. Each shard builds a compressed FM-index, and backward
   search over its wavelet tree finds for every window of the shard the
   earliest document that has it.
3. Each document cuts out the windows for which that is another one.

A document whose whole text an earlier one has is cut without a search. An
anchor that very many documents share, such as a common line, would fill a
shard. Its runs are dealt window by window instead.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pinsight.llm.columns import OTHERS, bring_back, set_aside
from pinsight.llm.fm_index import FMIndex
from pinsight.llm.shingles import KEY_BITS, dealt, frequent_keys, is_dealt, run_hashes, sampled, whole_key, word_hashes
from pinsight.llm.words import words_of

ANCHOR_WORDS = 5
#: An anchor in more documents than this is dealt window by window.
COMMON = 1000
SHARDS_PER_PARTITION = 16
_ROWS = 200_000
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def anchored_runs(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: the anchor, the first window and how many there are."""
    count = len(words) - window + 1
    if count < 1:
        return np.empty(0, "i8"), np.empty(0, "i4"), np.empty(0, "i4")
    parts = run_hashes(word_hashes(words), ANCHOR_WORDS) >> np.uint64(64 - KEY_BITS)
    anchors = parts[:count]
    for i in range(1, window - ANCHOR_WORDS + 1):
        anchors = np.minimum(anchors, parts[i : i + count])
    bounds = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, [count]]).astype("i4")
    return anchors[bounds[:-1]].view("i8"), bounds[:-1], np.diff(bounds)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def run_rows(texts: DataFrame, window: int, frequent: np.ndarray = np.empty(0, "i8")) -> DataFrame:
    """``doc_id``, ``text_id``, ``anchor``, ``start`` and ``count`` of each run; ``frequent`` anchors are dealt into parts.

    A task skips a text that it has seen in a document with a smaller id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first: dict[int, int] = {}
        for batch in batches:
            ids = batch.column(1).to_numpy()
            found, held = [], 0
            for i, (doc_id, text_id, text) in enumerate(zip(batch.column(0).to_pylist(), ids.tolist(), batch.column(2))):
                copied = first.setdefault(text_id, doc_id) < doc_id
                first[text_id] = min(first[text_id], doc_id)
                found.append(anchored_runs([] if copied else words_of(text.as_py()), window))
                held += len(found[-1][0])
                if held > _ROWS or i == batch.num_rows - 1:
                    at = np.repeat(np.arange(i + 1 - len(found), i + 1), [len(f[0]) for f in found])
                    anchors, starts, counts = (np.concatenate(c) for c in zip(*found))
                    columns = [batch.column(0).take(pa.array(at)), ids[at], dealt(anchors, ids[at], frequent), starts, counts]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "text_id", "anchor", "start", "count"])
                    found, held = [], 0

    columns = texts.select("doc_id", "text_id", F.col("text").cast("binary"))
    return columns.mapInArrow(run, "doc_id bigint, text_id bigint, anchor bigint, start int, count int")


def shared_runs(texts: DataFrame, window: int) -> DataFrame:
    """``doc_id``, ``text_id`` and ``runs``: those whose anchor a different text has too."""
    frequent = frequent_keys(run_rows(sampled(texts), window), "anchor", "text_id")
    same = Window.partitionBy("anchor")
    counted = run_rows(texts, window, frequent).repartition("anchor").withColumns(
        {"first": F.min("text_id").over(same), "last": F.max("text_id").over(same), "rows": F.count(F.lit(1)).over(same)}
    )
    # A part of a frequent anchor is shared for certain, and common.
    common = is_dealt("anchor") | (F.col("rows") > COMMON)
    shared = F.struct(whole_key("anchor").alias("anchor"), "start", "count", common.alias("common"))
    return counted.where(is_dealt("anchor") | (F.col("first") < F.col("last"))).groupBy("doc_id", "text_id").agg(F.collect_list(shared).alias("runs"))


def run_words(texts: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """``doc_id``, ``text_id``, ``start``, ``key`` and ``words`` of each shared run."""
    schema = pa.schema([("doc_id", pa.int64()), ("text_id", pa.int64()), ("start", pa.int32()), ("key", pa.int64()), ("words", pa.binary())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        from xxhash import xxh3_64_intdigest

        for batch in batches:
            for doc_id, text_id, text, runs in zip(*batch.columns):
                doc_id, text_id, words = doc_id.as_py(), text_id.as_py(), text.as_py().split()
                for key, start, count, common in zip(*[column.to_pylist() for column in runs.values.flatten()]):
                    if common:
                        for at in range(start, start + count):
                            alone = b" ".join(words[at : at + window])
                            yield doc_id, text_id, at, xxh3_64_intdigest(alone) >> (64 - KEY_BITS), alone
                    else:
                        yield doc_id, text_id, start, key, b" ".join(words[start : start + count + window - 1])

    joined = texts.join(runs, ["doc_id", "text_id"]).select("doc_id", "text_id", F.col("text").cast("binary"), "runs")
    ddl = "doc_id bigint, text_id bigint, start int, key bigint, words binary"
    return joined.mapInArrow(lambda batches: _batches(rows(batches), schema, 20_000), ddl)


def merged_runs(runs: DataFrame) -> DataFrame:
    """``shard``, ``key``, ``words`` and the smallest ``doc_id``, merged within each batch before the shuffle.

    So a passage that very many documents share reaches its shard a few times only.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = pa.Table.from_batches([batch]).group_by(["shard", "key", "words"]).aggregate([("doc_id", "min")])
            yield from merged.rename_columns(["shard", "key", "words", "doc_id"]).to_batches()

    return runs.select("shard", "key", "words", "doc_id").mapInArrow(merge, "shard bigint, key bigint, words binary, doc_id bigint")


def earliest_documents(runs: DataFrame, window: int) -> DataFrame:
    """``run_id`` and ``earliest``, for each of its windows the smallest document that has it."""

    def search(table: pa.Table) -> pa.Table:
        words = [run.split(b" ") for run in table["words"].to_pylist()]
        index = FMIndex(words)
        windows = index.lengths - window + 1
        ends = np.cumsum(index.lengths + 1) - 1  # of the runs, in the index's text
        first = np.repeat(ends - windows + 1 - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
        length, low, high = index.matching_statistics(first, window)
        assert (length == window).all()
        owner = index.smallest_owner(table["doc_id"].to_numpy(), low, high)
        offsets = pa.array(np.concatenate([[0], np.cumsum(windows)]).astype("i4"))
        return pa.table({"run_id": table["run_id"], "earliest": pa.ListArray.from_arrays(offsets, pa.array(owner))})

    shards = SHARDS_PER_PARTITION * int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = merged_runs(runs.withColumn("shard", F.pmod("key", F.lit(shards)).cast("bigint"))).repartition("shard")
    once = dealt.groupBy("shard", "key", "words").agg(F.min("doc_id").alias("doc_id"))
    searched = once.select("shard", F.xxhash64("key", "words").alias("run_id"), "words", "doc_id")
    return searched.groupBy("shard").applyInArrow(search, "run_id bigint, earliest array<bigint>")


def later_copies(texts: DataFrame) -> DataFrame:
    """``doc_id`` and ``text_id`` of documents whose whole text a smaller document has."""
    known = texts.select("doc_id", "text_id")
    first = known.groupBy("text_id").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return known.join(first, "text_id").where("doc_id > first").select("doc_id", "text_id").distinct()


def repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """``doc_id``, ``text_id`` and ``windows``: the starts of all windows that a smaller document has.

    For a copy of a whole text, ``windows`` is NULL and ``copied`` true.
    """
    copies = later_copies(texts)
    shared = shared_runs(texts, window).join(copies, ["doc_id", "text_id"], "left_anti")
    runs = run_words(texts, shared, window)
    uses = runs.select("doc_id", "text_id", "start", F.xxhash64("key", "words").alias("run_id"))
    earlier = F.transform("earliest", lambda doc, i: F.when(doc < F.col("doc_id"), F.col("start") + i))
    found = (
        uses.join(earliest_documents(runs, window), "run_id")
        .withColumn("windows", F.array_compact(earlier))
        .where(F.size("windows") > 0)
        .groupBy("doc_id", "text_id")
        .agg(F.flatten(F.collect_list("windows")).alias("windows"))
        .withColumn("copied", F.lit(False))
    )
    return found.unionByName(copies.withColumns({"windows": F.lit(None).cast("array<int>"), "copied": F.lit(True)}))


def without_windows(text: str, starts: np.ndarray, window: int) -> tuple[str, int]:
    """A text without the words that windows at these starts cover, and how many these are."""
    spans = [m.span() for m in _WORD.finditer(text)]
    change = np.zeros(len(spans) + 1, "i8")
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    covered = np.cumsum(change)[:-1] > 0
    ends = [start for start, _ in spans[1:]] + [spans[-1][1]]
    kept = "".join(text[span[0] : end] for span, end, gone in zip(spans, ends, covered) if not gone)
    return kept.rstrip(" \t\n\v\f\r"), int(covered.sum())


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """Cut every word from ``text`` that a window which a smaller ``doc_id`` also has covers.

    ``docs`` has ``doc_id`` (a bigint) and ``text``. Returns its columns with
    the shortened text, and ``n_removed``, the number of words cut; an input
    column of that name is replaced. What is kept keeps its white space, and a
    text without repeats is unchanged. Windows are judged on the texts as
    given. NULL texts stay NULL. Rows with a NULL ``doc_id`` stay as they are
    and are no source for others; neither are rows of the same id.
    """
    marked = set_aside(docs, "doc_id", "text").withColumn("text_id", F.xxhash64("text", F.length("text")))
    texts = marked.where(F.col("doc_id").isNotNull())
    found = repeated_windows(texts.select("doc_id", "text", "text_id"), window)

    def cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, windows, copied in batches:
            rows = []
            for text, starts, copy in zip(texts.to_pylist(), windows, copied.to_pylist()):
                if text is not None and copy:
                    starts = np.arange(len(words_of(text.encode())) - window + 1)
                else:
                    starts = starts.values.to_numpy() if starts.is_valid else ()
                rows.append(without_windows(text, starts, window) if len(starts) else (text, 0))
            columns = list(zip(*rows)) or [(), ()]
            yield pa.StructArray.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64())], names=["text", "n_removed"])

    shorten = arrow_udf(cut, "text string, n_removed bigint").asNondeterministic()
    joined = texts.join(found, ["doc_id", "text_id"], "left").withColumn("_cut", shorten("text", "windows", "copied"))
    shortened = joined.select("doc_id", OTHERS, "_cut.text", "_cut.n_removed")
    others = marked.where(F.col("doc_id").isNull()).select("doc_id", OTHERS, "text", F.lit(0).cast("bigint").alias("n_removed"))
    return bring_back(shortened.union(others), docs.columns, "n_removed")
