"""Packing token sequences with minimum bin slack.

Documents are tokenized where they are read. Whole windows of a long document become sequences
at once; its rest waits in a pool. The longest waiting piece opens a window, and a subset-sum
search over a bitset, with the number of pieces of each length as limits, finds those that fill it best. Only where no
subset fits exactly is one more document cut. Nothing is shuffled, and a task holds no more than its pool.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from mergeway.llm.tokens import BatchTokenizer

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
NAMES = [c.split()[0] for c in SCHEMA.split(", ")]
TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
#: Pieces that wait before windows are filled, so that there is a choice.
POOL = 2048
#: Pieces handed on at once: at most 2 MB of ids in windows of 1024.
BATCH = 512


def closest_sum(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length to take so that their sum comes closest to ``room`` from below.

    Bit s of the set is on when some choice sums to s. Each step adds a bundle of equal
    lengths; the sets before each step lead back from the best sum to the bundles in it.
    """
    reach, steps, full = 1, [], (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, bundle = min(counts[length], room // length), 1
        while left:
            bundle = min(bundle, left)
            steps.append((reach, length, bundle))
            reach |= (reach << (length * bundle)) & full
            left -= bundle
            bundle *= 2
        if reach >> room:
            break
    best, taken = reach.bit_length() - 1, {}
    for before, length, bundle in reversed(steps):
        if not before >> best & 1:
            taken[length] = taken.get(length, 0) + bundle
            best -= length * bundle
    return taken


class Packer:
    """Fills windows from a pool of pieces ``(doc_id, start, ids, doc_tokens)``."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.pool: dict[int, list[tuple]] = {}
        self.counts: dict[int, int] = {}
        self.waiting = 0
        self.out: list[tuple] = []

    def _put(self, piece: tuple) -> None:
        n = len(piece[2])
        self.pool.setdefault(n, []).append(piece)
        self.counts[n] = self.counts.get(n, 0) + 1
        self.waiting += 1

    def _take(self, length: int) -> tuple:
        piece = self.pool[length].pop()
        self.counts[length] -= 1
        self.waiting -= 1
        if not self.counts[length]:
            del self.counts[length], self.pool[length]
        return piece

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.out.append((doc_id, start, len(ids), ids.tobytes(), total, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.window
        for start in range(0, whole, self.window):
            self._emit([(doc_id, start, ids[start : start + self.window], len(ids))])
        if whole < len(ids):
            self._put((doc_id, whole, ids[whole:].copy(), len(ids)))
        if self.waiting >= POOL:
            while self.waiting > POOL // 2:
                self._fill(self.window)

    def _fill(self, room: int) -> None:
        """One sequence of exactly ``room`` ids; the pool must hold as many."""
        pieces = [self._take(max(self.counts))] if max(self.counts) <= room else []
        room -= sum(len(p[2]) for p in pieces)
        for length, n in closest_sum(self.counts, room).items():
            pieces += [self._take(length) for _ in range(n)]
            room -= length * n
        if room:
            doc_id, start, ids, total = self._take(min(n for n in self.counts if n > room))
            pieces.append((doc_id, start, ids[:room], total))
            self._put((doc_id, start + room, ids[room:], total))
        self._emit(pieces)

    def finish(self) -> None:
        """Empties the pool. The last ids go to sequences of a power of two, which need no padding."""
        left = sum(n * c for n, c in self.counts.items())
        while left:
            room = self.window if left >= self.window else 1 << (left.bit_length() - 1)
            self._fill(room)
            left -= room

    def batches(self, least: int = 1) -> Iterator[pa.RecordBatch]:
        """Hands on what is packed, ``BATCH`` pieces at a time, as long as ``least`` of them are there."""
        while len(self.out) >= least:
            columns = zip(*self.out[:BATCH], strict=True)
            del self.out[:BATCH]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, TYPES, strict=True)], NAMES)


def pack_documents(docs: DataFrame, tokenizer_dir: str, window: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of ``docs`` (``doc_id``, ``text``; others are ignored), laid out in sequences of at most ``window`` ids.

    A document is its text's ids and ``end_id``; a null or empty text is ``end_id`` alone. Each id lies
    in exactly one piece: ``doc_id, start, length, ids`` (little-endian, 32 bits each), ``doc_tokens,
    sequence_id, offset``. Repeated rows are packed as often as they occur. An empty table has no pieces.
    ``tokenizer_dir`` must be readable on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = BatchTokenizer(tokenizer_dir)
        packer = Packer(window, TaskContext.get().partitionId() << 40)
        end = np.array([end_id], np.uint32)
        for batch in batches:
            ids = tokenizer.rows(batch.column("text"))
            for doc_id, own in zip(batch.column("doc_id").to_pylist(), ids, strict=True):
                packer.add(doc_id, np.concatenate((own, end)))
                yield from packer.batches(BATCH)
        packer.finish()
        yield from packer.batches()

    return docs.selectExpr("cast(doc_id AS long) doc_id", "cast(text AS string) text").mapInArrow(run, SCHEMA)
