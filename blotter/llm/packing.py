"""Packing of tokenised documents into fixed windows by the sum-of-squares rule.

Windows are told apart by fill level only. Of all levels that have room, a document goes to
the one after which the counts of partly filled windows have the smallest sum of squares;
that keeps many different levels open, so most later documents complete a window.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import encode, pieces

WINDOW = 4096
END_ID = 2
PIECES = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Packer:
    """Windows of one part of the corpus: a count and a stack of windows for every fill level."""

    def __init__(self, window: int, part: int) -> None:
        self.window, self.next = window, part << 40
        self.counts, self.open = np.zeros(window + 1, np.int64), [[] for _ in range(window)]
        self.room = 0

    def new(self) -> int:
        self.next += 1
        return self.next - 1

    def place(self, size: int) -> tuple[int, int]:
        """The sequence and offset for ``size`` tokens, fewer than a window."""
        counts = self.counts
        # Change of the sum of squares for a window that moves up from each level; a full one no longer counts.
        change = 2 * counts[size:] - 2 * counts[:self.window - size + 1] + 2
        change[-1] = 1 - 2 * counts[self.window - size]
        change[0] = 2 * counts[size] + 1
        change[1:][counts[1:self.window - size + 1] == 0] = np.iinfo(np.int64).max
        level = int(change.argmin())
        if level:
            sequence = self.open[level].pop()
            counts[level] -= 1
        else:
            sequence = self.new()
            self.room += self.window
        if level + size < self.window:
            self.open[level + size].append(sequence)
            counts[level + size] += 1
        self.room -= size
        return sequence, level

    def gaps(self) -> Iterator[tuple[int, int, int]]:
        """Sequence, offset and room of every partly filled window, fullest first."""
        for level in range(self.window - 1, 0, -1):
            for sequence in self.open[level]:
                yield sequence, level, self.window - level


def packed(docs: Iterator[tuple[int, bytes]], window: int, part: int) -> Iterator[tuple]:
    """Pieces (document, start, length, checksum, document's tokens, sequence, offset).

    The latest documents wait until the part ends, as many as all open windows have room for.
    They are then cut to fill those, and what is left over closes with windows that are powers
    of two long.
    """
    packer, waiting, held = Packer(window, part), deque(), 0

    def piece(doc: int, code: bytes, start: int, length: int, sequence: int, offset: int) -> tuple:
        return doc, start, length, zlib.crc32(code[4 * start:4 * (start + length)]), len(code) // 4, sequence, offset

    for doc, code in docs:
        waiting.append((doc, code))
        held += len(code) // 4
        while held - len(waiting[0][1]) // 4 >= packer.room + window:
            doc, code = waiting.popleft()
            size = len(code) // 4
            held -= size
            whole = size - size % window
            for start in range(0, whole, window):
                yield piece(doc, code, start, window, packer.new(), 0)
            if whole < size:
                yield piece(doc, code, whole, size - whole, *packer.place(size - whole))

    def rest(left: int) -> Iterator[tuple[int, int, int]]:
        gaps = list(packer.gaps())
        yield from gaps
        left -= sum(room for _, _, room in gaps)
        while left > 0:
            room = window if left >= window else 1 << left.bit_length() - 1
            yield packer.new(), 0, room
            left -= room

    spaces = rest(held)
    sequence = offset = room = 0
    for doc, code in waiting:
        start, size = 0, len(code) // 4
        while start < size:
            if not room:
                sequence, offset, room = next(spaces)
            length = min(room, size - start)
            yield piece(doc, code, start, length, sequence, offset)
            start, offset, room = start + length, offset + length, room - length


def pack_batches(batches: Iterator[pa.RecordBatch], spec: str, end_id: int, window: int) -> Iterator[pa.RecordBatch]:
    known, end = pieces(spec), np.array([end_id], "<u4").tobytes()

    def docs() -> Iterator[tuple[int, bytes]]:
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                yield doc, encode(known, text.as_py() or "") + end

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    rows = []
    for row in packed(docs(), window, TaskContext.get().partitionId()):
        rows.append(row)
        if len(rows) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)


def pack_documents(docs: DataFrame, spec: str, end_id: int = END_ID, window: int = WINDOW) -> DataFrame:
    """Every token of ``docs`` (doc_id, text) in exactly one piece of one sequence of at most ``window`` tokens.

    ``spec`` is the JSON of a tokenizer; each document ends with ``end_id``, so an empty or
    NULL text is one token. Sequences are full, except for at most a dozen a partition whose
    lengths are powers of two. Each partition of ``docs`` is packed on its own; rows that share
    a doc_id, NULL included, are packed as separate documents.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda batches: pack_batches(batches, spec, end_id, window), "doc_id long, " + PIECES)
