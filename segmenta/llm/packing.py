"""Packing tokenized documents into training sequences of equal attention cost.

Attention costs a document of n tokens about ``LINEAR * n + QUADRATIC * n**2``. Documents
are taken longest first, and each goes to the cheapest sequence that still has room for
it, so that no sequence is much slower to train on than the others. A document that
fits nowhere is cut and fills the room left.

Every task packs the documents of its own partition, a bounded number of tokens at a
time, so nothing is shuffled and no source or group of copies can overload a task. The
sequences of each such batch hold exactly its tokens: all have ``length`` tokens, but for
a few at its end that hold a power of two. There is no padding.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from segmenta.llm.bpe import read_spec, tokenizer

LINEAR, QUADRATIC = 1.0, 1 / 4096
TOKENS_AT_ONCE = 4_000_000
NONE = (float("inf"), 0, 0)
SEQUENCE_BITS = 32  # room for the sequences of one partition in a sequence_id


def rooms(tokens: int, length: int) -> list[int]:
    """Sequence lengths for that many tokens: full ones, then powers of two."""
    rest = tokens % length
    return [length] * (tokens // length) + [1 << b for b in range(length.bit_length(), -1, -1) if rest >> b & 1]


class OpenSequences:
    """Sequences with room left. A tree over the room finds the cheapest that has enough of it."""

    def __init__(self, length: int):
        self.by_room: list[list[tuple]] = [[] for _ in range(length + 1)]  # heaps of (cost, sequence, room)
        self.leaves = 1 << length.bit_length()
        self.least = [NONE] * (2 * self.leaves)  # the cheapest sequence below each node

    def _changed(self, room: int) -> None:
        at = self.leaves + room
        self.least[at] = self.by_room[room][0] if self.by_room[room] else NONE
        while at > 1:
            at >>= 1
            self.least[at] = min(self.least[2 * at], self.least[2 * at + 1])

    def add(self, room: int, cost: float, seq: int) -> None:
        if room:
            heapq.heappush(self.by_room[room], (cost, seq, room))
            self._changed(room)

    def _take(self, room: int) -> tuple:
        found = heapq.heappop(self.by_room[room])
        self._changed(room)
        return found

    def cheapest(self, size: int) -> tuple | None:
        """Take out the cheapest sequence with room for ``size`` tokens."""
        found, low, high = NONE, self.leaves + size, 2 * self.leaves
        while low < high:
            if low & 1:
                found, low = min(found, self.least[low]), low + 1
            if high & 1:
                high -= 1
                found = min(found, self.least[high])
            low, high = low >> 1, high >> 1
        return None if found == NONE else self._take(found[2])

    def roomiest(self) -> tuple:
        """Take out the sequence with most room."""
        at = 1
        while at < self.leaves:
            at = 2 * at + (self.least[2 * at + 1] != NONE)
        return self._take(at - self.leaves)


def assign(sizes: np.ndarray, length: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` that fill all sequences."""
    room = rooms(int(sizes.sum()), length)
    used, pieces, open_ = [0] * len(room), [], OpenSequences(length)

    def put(doc: int, start: int, size: int, cost: float, seq: int) -> None:
        pieces.append((doc, start, size, seq, used[seq]))
        used[seq] += size
        open_.add(room[seq] - used[seq], cost + LINEAR * size + QUADRATIC * size * size, seq)

    # Whole stretches of long documents fill sequences by themselves.
    full, left = 0, []
    for doc, size in enumerate(sizes.tolist()):
        start = 0
        while size - start >= length:
            put(doc, start, length, 0.0, full)
            full, start = full + 1, start + length
        if size > start:
            left.append((size - start, doc, start))
    for seq in range(full, len(room)):
        open_.add(room[seq], 0.0, seq)
    for size, doc, start in sorted(left, key=lambda x: (-x[0], x[1])):
        found = open_.cheapest(size)
        while size:
            cost, seq, free = found or open_.roomiest()
            part = min(size, free)
            put(doc, start, part, cost, seq)
            found, start, size = None, start + part, size - part
    return pieces


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 4096,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack the texts of ``docs`` into sequences of at most ``length`` tokens (a power of two).

    One row per piece of a document: ``doc_id``; ``start`` and ``length`` in its tokens;
    ``ids``, the piece's token ids as little-endian 32-bit integers; ``doc_tokens``;
    ``sequence_id`` and ``offset``, the piece's place. Each document ends with ``end_id``,
    so a null or empty text is one token. Repeated rows are packed as often as they come.
    Other columns are not used. No rows give no pieces.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer_path))
    end = np.array([end_id], np.int32)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, first = tokenizer(spec.value), TaskContext.get().partitionId() << SEQUENCE_BITS
        keys, ids, held = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal first
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            rows = assign(sizes, length)
            doc, start, size, seq, offset = (np.array(c, np.int64) for c in zip(*rows))
            out = pa.RecordBatch.from_arrays(
                [pa.array([keys[d] for d in doc], pa.int64()), pa.array(start), pa.array(size),
                 pa.array([ids[d][a:a + n].tobytes() for d, a, n in zip(doc, start, size)], pa.binary()),
                 pa.array(sizes[doc]), pa.array(seq + first), pa.array(offset)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            first += int(seq.max()) + 1
            return out

        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for key, text_ids in zip(batch.column(0).to_pylist(), own.encode(texts)):
                keys.append(key)
                ids.append(np.append(text_ids, end))
                held += len(ids[-1])
                if held >= TOKENS_AT_ONCE:
                    yield packed()
                    keys, ids, held = [], [], 0
        if ids:
            yield packed()

    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text")).mapInArrow(
        pieces, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
