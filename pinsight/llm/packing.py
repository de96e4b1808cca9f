"""Pack tokenized documents into training sequences by vector bin packing.

Every piece of a document takes up three things of a sequence: tokens,
segments and tokens that bear loss. A sequence has a limit on each. It takes
the waiting piece whose demand has the largest dot product with the room that
is left, both as shares of the limits: pieces that use most of what is
plentiful. Room that no whole piece fits is filled by cutting one.

Each task packs the documents of its own partition, a bounded number at a
time, so nothing is shuffled and padding stays small at any size.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Split pattern of the byte-level BPE vocabulary.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"
RANK_FILE = "byte_bpe_50k.tiktoken"
ID_BYTES = 4
_SPACE_IN_RUN = re.compile(r"\s ")
#: Runs of the characters that the split pattern takes for white space, too long for it to go back over.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


class ByteTokenizer:
    """Byte-level BPE from a rank file, to packed little-endian 32-bit ids.

    A space after another character than white space always starts a new
    piece of the split pattern. So most texts can be cut at their spaces, and
    a word that comes again is not encoded again. The memory of words is
    emptied when it is full.
    """

    def __init__(self, rank_file: str, remembered: int = 250_000):
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bpe = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        self.known: dict[str, bytes] = {}
        self.remembered = remembered

    def encode(self, text: str) -> bytes:
        if len(text) < 10_000:
            return self._encode_part(text)
        parts, begin = [], 0
        for run in _LONG_SPACE.finditer(text):
            # The last character of a run belongs to what follows, if anything does; the others are one piece.
            end = run.end() - (run.end() < len(text))
            ids = self.bpe._encode_single_piece(text[run.start() : end])
            parts += [self._encode_part(text[begin : run.start()]), struct.pack(f"<{len(ids)}I", *ids)]
            begin = end
        return b"".join([*parts, self._encode_part(text[begin:])])

    def _encode_part(self, text: str) -> bytes:
        if _SPACE_IN_RUN.search(text):
            return self._packed(text)
        known = self.known
        first, *words = text.split(" ")
        return b"".join([self._packed(first), *[known.get(word) or self._learn(word) for word in words]])

    def _packed(self, text: str) -> bytes:
        ids = self.bpe.encode(text, allowed_special="all") if END_OF_TEXT in text else self.bpe.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _learn(self, word: str) -> bytes:
        packed = self._packed(f" {word}")
        if len(self.known) >= self.remembered:
            self.known.clear()
        if len(word) < 40:
            self.known[word] = packed
        return packed


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


@dataclass
class Example:
    """A tokenized document, or what is left of it; the first ``prompt`` tokens bear no loss."""

    doc_id: object
    ids: bytes
    prompt: int
    start: int = 0

    @property
    def total(self) -> int:
        return len(self.ids) // ID_BYTES

    @property
    def left(self) -> int:
        return self.total - self.start

    def loss(self, length: int) -> int:
        """Loss-bearing tokens among the next ``length``."""
        return length - min(length, max(0, self.prompt - self.start))


class Packer:
    """Packs a stream of examples into sequences, holding up to ``waiting`` of them back to choose from."""

    def __init__(self, limits: Limits, first_sequence: int, waiting: int = 512):
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens])
        self.waiting: list[Example | None] = [None] * waiting
        self.demand = np.zeros((waiting, 3), "i8")  # of each waiting example; zeros where none is
        self.free = list(range(waiting))
        self.sequence = first_sequence

    def add(self, example: Example) -> Iterator[tuple]:
        """Take in an example; yields the pieces of sequences that are finished for it."""
        while not self.free:
            yield from self._fill(self.limits)
        slot = self.free.pop()
        self.waiting[slot] = example
        self._measure(slot)

    def finish(self) -> Iterator[tuple]:
        """Pack all that waits. What is less than a sequence goes to sequences of power-of-two lengths, which need no padding."""
        while (tokens := int(self.demand[:, 0].sum())) > 0:
            room = self.limits.copy()
            if tokens < room[0]:
                room[0] = 1 << (tokens.bit_length() - 1)
            yield from self._fill(room)

    def _measure(self, slot: int) -> None:
        example = self.waiting[slot]
        if example is None or not example.left:
            self.waiting[slot] = None
            self.demand[slot] = 0
            self.free.append(slot)
        else:
            self.demand[slot] = example.left, 1, example.loss(example.left)

    def _fill(self, room: np.ndarray) -> Iterator[tuple]:
        """Pack one sequence with at most this room."""
        room, offset = room.copy(), 0
        while room[0] and room[1]:
            there = self.demand[:, 1] > 0
            fits = there & (self.demand <= room).all(axis=1)
            # The last segment is cut to the room that is left, if a piece is long enough.
            if room[1] > 1 and fits.any() or not (there & ~fits).any():
                if not fits.any():
                    break
                gain = self.demand @ (room / self.limits / self.limits)
                slot = int(np.argmax(np.where(fits, gain, -1.0)))
                length = int(self.demand[slot, 0])
            else:
                slot = int(np.argmax(np.where(there & ~fits, self.demand[:, 0], 0)))
                example = self.waiting[slot]
                free = max(0, example.prompt - example.start)
                length = int(min(room[0], example.left, free + room[2]))
                if not length:  # there is room for prompts only, and this is none
                    break
            example = self.waiting[slot]
            piece = example.ids[example.start * ID_BYTES : (example.start + length) * ID_BYTES]
            loss = example.loss(length)
            yield example.doc_id, example.start, length, loss, piece, example.total, self.sequence, offset
            example.start += length
            offset += length
            room -= (length, 1, loss)
            self._measure(slot)
        self.sequence += 1


def pack_documents(
    docs: DataFrame,
    rank_file: str | None = None,
    limits: Limits = Limits(),
    end_id: int = 1,
    prompt: str | None = None,
) -> DataFrame:
    """Tokenize documents and pack them into sequences within ``limits``.

    ``docs`` has ``doc_id`` and ``text``; for instruction data, ``prompt``
    names a column whose text comes first and bears no loss. Each document is
    followed by ``end_id``. Returns one row per piece: ``doc_id``, ``start``
    and ``length`` in its document's tokens, ``loss_tokens``, ``token_ids``
    (little-endian 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in
    the sequence. Other columns are ignored. NULL and empty texts are just
    their ``end_id``; repeated rows are packed one by one; an empty table
    gives no pieces. ``rank_file`` defaults to the byte-level BPE ranks in
    the folder that TOKENIZER_DIR names.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    read = docs.select("doc_id", F.coalesce("text", F.lit("")), *([F.coalesce(prompt, F.lit(""))] if prompt else []))
    kind = dict(read.dtypes)["doc_id"]
    schema = f"doc_id {kind}, start bigint, length bigint, loss_tokens bigint, token_ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(rank_file)
        packer = Packer(limits, TaskContext.get().partitionId() << 40)
        end = struct.pack("<I", end_id)
        rows: list[tuple] = []
        held = 0
        fields = None

        def batch() -> pa.RecordBatch:
            nonlocal held
            columns = [pa.array(values, field.type) for values, field in zip(zip(*rows), fields)]
            rows.clear()
            held = 0
            return pa.RecordBatch.from_arrays(columns, schema=pa.schema(fields))

        for examples in batches:
            if fields is None:
                long = pa.int64()
                fields = [pa.field("doc_id", examples.schema.field(0).type)] + [
                    pa.field(name, pa.binary() if name == "token_ids" else long)
                    for name in ("start", "length", "loss_tokens", "token_ids", "doc_tokens", "sequence_id", "offset")
                ]
            for i in range(examples.num_rows):
                doc_id, text, *first = (column[i].as_py() for column in examples.columns)
                asked = tokenizer.encode(first[0]) if first else b""
                example = Example(doc_id, asked + tokenizer.encode(text) + end, len(asked) // ID_BYTES)
                for piece in packer.add(example):
                    rows.append(piece)
                    held += piece[2]
                    if held > 1_000_000:
                        yield batch()
        if fields is not None:
            for piece in packer.finish():
                rows.append(piece)
                held += piece[2]
                if held > 1_000_000:
                    yield batch()
            if rows:
                yield batch()

    return read.mapInArrow(run, schema)
