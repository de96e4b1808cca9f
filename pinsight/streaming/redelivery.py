"""Pass each message of a stream on once, with state that doesn't grow with the stream.

A landed copy of a topic can deliver a message again at any later time. Offsets
are dense, so those seen so far make up a few intervals: one for each topic
partition, and one more for every gap. That is all that is remembered, and it
tells a re-delivery from a new message however old it is and in whatever order
offsets come.

A topic with very many gaps for good, such as a compacted one, would still add
up. Beyond a number of gaps, those that the partition's watermark has passed are
forgotten. A message that turns up in one of these later counts as delivered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState

from pinsight.schema import WATERMARK

#: Gaps that are kept whatever their age, for each part of a topic partition.
OPEN_GAPS = 1000
#: Parts that a topic partition is dealt into, so that a busy one isn't one task's work.
STRIPES = 4
STATE = "starts array<bigint>, ends array<bigint>, newest array<bigint>"
_AS_TEXT = (T.IntegralType, T.DateType, T.DecimalType)


class SeenOffsets:
    """Offsets as sorted, separate intervals, each with the time of its newest message."""

    def __init__(self, starts=(), ends=(), newest=()):
        self.starts, self.ends, self.newest = (np.array(a, "i8") for a in (starts, ends, newest))

    def add(self, offsets: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Take in messages; returns the positions of those that are new, once each."""
        offsets, first = np.unique(offsets, return_index=True)
        times = times[first]
        at = np.searchsorted(self.starts, offsets, "right") - 1
        new = at < 0
        # What is newer than anything in its interval belongs to a forgotten gap.
        new[~new] = (offsets[~new] >= self.ends[at[~new]]) | (times[~new] > self.newest[at[~new]])
        if new.any():
            self._merge(offsets[new], times[new])
        return np.sort(first[new])

    def forget(self, before: int, open_gaps: int) -> None:
        """If there are more than ``open_gaps``, close those with only messages before this time around them."""
        if len(self.starts) > open_gaps + 1:
            old = self.newest < before
            kept = np.flatnonzero(np.r_[True, ~(old[1:] & old[:-1])])
            self._reduce(kept)

    def _merge(self, offsets: np.ndarray, times: np.ndarray) -> None:
        starts = np.r_[self.starts, offsets]
        order = np.argsort(starts, kind="stable")
        self.starts = starts[order]
        self.ends = np.maximum.accumulate(np.r_[self.ends, offsets + 1][order])
        self.newest = np.r_[self.newest, times][order]
        self._reduce(np.flatnonzero(np.r_[True, self.starts[1:] > self.ends[:-1]]))

    def _reduce(self, kept: np.ndarray) -> None:
        """Join every interval to the last one before it that is kept."""
        self.starts, self.ends, self.newest = (
            self.starts[kept], np.maximum.reduceat(self.ends, kept), np.maximum.reduceat(self.newest, kept)
        )


def pass_once(messages: DataFrame, delay: str = WATERMARK, open_gaps: int = OPEN_GAPS) -> DataFrame:
    """Each message of a stream once, whatever is delivered again.

    ``messages`` has one row for each delivered message, with ``topic``,
    ``partition``, ``offset`` and ``timestamp``, none of them NULL. Rows that a
    filter drops before this step leave gaps, so filter behind it. ``delay`` is
    how far the watermark trails the newest message of a partition.
    """
    fields = messages.schema.fields
    wait = pd.Timedelta(delay) // pd.Timedelta(1, "us")

    def plain(field: T.StructField) -> Column:
        """Numbers and times as text or numbers that pandas keeps exactly, NULLs included."""
        column = F.col(field.name)
        if isinstance(field.dataType, T.TimestampType):
            column = F.unix_micros(column)
        return column.cast("string") if isinstance(field.dataType, (*_AS_TEXT, T.TimestampType)) else column

    def restored(field: T.StructField) -> Column:
        if isinstance(field.dataType, T.TimestampType):
            return F.timestamp_micros(F.col(field.name).cast("bigint"))
        return F.col(field.name).cast(field.dataType)

    sent = messages.select(
        *[plain(f).alias(f.name) for f in fields],
        F.floor(F.col("offset") / STRIPES).alias("_offset"),
        F.pmod("offset", F.lit(STRIPES)).cast("int").alias("_stripe"),
        F.unix_micros("timestamp").alias("_time"),
    )

    def new_only(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = SeenOffsets(*state.get) if state.exists else SeenOffsets()
        for frame in frames:
            new = seen.add(frame["_offset"].to_numpy("i8"), frame["_time"].to_numpy("i8"))
            yield frame.iloc[new]
        seen.forget(int(seen.newest.max(initial=0)) - wait, open_gaps)
        state.update((seen.starts.tolist(), seen.ends.tolist(), seen.newest.tolist()))

    groups = sent.groupBy("topic", "partition", "_stripe")
    once = groups.applyInPandasWithState(new_only, sent.schema, STATE, "append", "NoTimeout")
    return once.select(*[restored(f).alias(f.name) for f in fields])
