"""De-duplication of streams. All messages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pinsight.schema import ENVELOPE
from pinsight.sinks.tables import append_batches
from pinsight.sources.topic import envelope_file_stream
from pinsight.streaming.pipelines import start_batches
from pinsight.streaming.redelivery import STRIPES, SeenOffsets, pass_once

ARROW = pa.schema([
    ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
    ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
])
NOON = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)


def message(partition, offset, minutes):
    return {
        "key": None, "value": b"\xff%d" % offset, "topic": "t", "partition": partition, "offset": offset,
        "timestamp": NOON + dt.timedelta(minutes=minutes, microseconds=offset), "timestampType": None if offset % 3 else 0,
    }


def stream_of(spark, folder, batches):
    os.makedirs(folder)
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"batch-{i}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=ARROW), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    return envelope_file_stream(spark, folder, "*.parquet", 1)


def stored_intervals(spark, checkpoint, batch):
    state = spark.read.format("statestore").option("batchId", batch).load(checkpoint)
    return state.agg(F.sum(F.size("value.groupState.starts"))).first()[0]


def test_each_message_passes_once_and_state_stays_small(spark, tmp_path):
    """Partitions lie days apart, batches come in any order, and everything is delivered again at the end."""
    messages = [message(p, o, o * 2 - (600 if o % 50 == 7 else 0) + p * 10_000) for p in range(2) for o in range(240)]
    batches = [messages[i : i + 40] for i in range(0, len(messages), 40)]
    random.Random(1).shuffle(batches)
    batches += [messages[100:300] * 2, messages[::7]]
    table, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    once = pass_once(stream_of(spark, str(tmp_path / "topic"), batches))
    assert once.schema.names == ENVELOPE.names
    start_batches(once, append_batches(table), checkpoint).awaitTermination()
    found = spark.read.parquet(table).select(*ENVELOPE.names).collect()
    plain = lambda r: (r["partition"], r["offset"], bytes(r["value"]), r["timestamp"].timestamp(), r["timestampType"], r["key"])
    expected = [(m["partition"], m["offset"], m["value"], m["timestamp"], m["timestampType"], m["key"]) for m in messages]
    in_zone = [(*e[:3], e[3].timestamp(), *e[4:]) for e in expected]
    assert sorted(map(plain, found), key=str) == sorted(in_zone, key=str)
    # Once the gaps are filled, one interval is left for each part of a partition.
    assert [stored_intervals(spark, checkpoint, b) for b in (11, 12, 13)] == [2 * STRIPES] * 3


def test_seen_offsets_equal_a_set():
    rng = random.Random(2)
    seen, known = SeenOffsets(), set()
    for _ in range(200):
        start = rng.randrange(500)
        offsets = np.array([start + rng.randrange(30) for _ in range(20)])
        new = seen.add(offsets, offsets * 10)
        assert sorted(offsets[new]) == sorted(set(offsets.tolist()) - known)
        known |= set(offsets.tolist())
    covered = {o for s, e in zip(seen.starts, seen.ends) for o in range(s, e)}
    assert covered == known and (seen.starts[1:] > seen.ends[:-1]).all()


def test_old_gaps_are_forgotten_beyond_a_number():
    """Every second offset is missing for good; the watermark trails by 100."""
    seen, sizes = SeenOffsets(), []
    for batch in range(50):
        offsets = np.arange(batch * 200, batch * 200 + 200, 2)
        assert len(seen.add(offsets, offsets)) == 100
        assert len(seen.add(offsets, offsets)) == 0
        seen.forget(int(seen.newest.max()) - 100, open_gaps=60)
        sizes.append(len(seen.starts))
    assert max(sizes) <= 60 and sizes[-1] == sizes[1]
    # A late message in a forgotten gap counts as delivered; one that is newer than all around it is new.
    assert len(seen.add(np.array([51]), np.array([51]))) == 0
    assert len(seen.add(np.array([51]), np.array([10**9]))) == 1
