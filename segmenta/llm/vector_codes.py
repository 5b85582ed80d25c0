"""Short codes of vectors, by a codebook for each part of the vector (product quantisation).

Components become whole numbers. A vector is cut into equal parts, and each part is replaced by
the index of the nearest entry in the codebook of its position. Codebooks are fitted to all
vectors by rounds of assigning parts and averaging them.

Parts are assigned along a trie of the distinct ones in lexicographic order, where a node is a
prefix of the part's components. A node holds its prefix's distance to every entry, computed once
for all parts below it. The trie is walked depth first; a subtree that is small enough is
finished depth by depth with all its nodes at once. At the leaves, the nearest entry is taken and
the part's components are summed, weighted by how often the part occurs. All arithmetic is on
whole numbers, so the codes do not depend on how the vectors are partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from segmenta.sources.tables import materialize

SCALE = 4096
LARGEST = 1 << 27  # of a component as a whole number: squared distances then fit in 64 bits
LEAVES_AT_ONCE = 1 << 14


def _walk(parts: np.ndarray, first: int, last: int, depth: int, so_far: np.ndarray, book: np.ndarray, out: np.ndarray) -> None:
    """Fill ``out`` with the distances of the sorted parts ``first..last`` to all entries.

    These parts agree in their first ``depth`` components, whose distance is ``so_far``.
    """
    below = parts[first:last]
    if depth == parts.shape[1]:
        out[first:last] = so_far
    elif len(below) > LEAVES_AT_ONCE:
        starts = first + np.flatnonzero(np.r_[True, below[1:, depth] != below[:-1, depth]])
        for start, end in zip(starts, [*starts[1:], last]):
            _walk(parts, start, end, depth + 1, so_far + (parts[start, depth] - book[:, depth]) ** 2, book, out)
    else:
        distance, node = so_far[None], np.zeros(len(below), np.int64)  # of each node, and of which node each part is
        new = np.zeros(len(below), bool)
        new[:1] = True
        for d in range(depth, parts.shape[1]):
            new[1:] |= below[1:, d] != below[:-1, d]
            starts = np.flatnonzero(new)
            distance = distance[node[starts]] + (below[starts, d, None] - book[:, d]) ** 2
            node = np.cumsum(new) - 1
        out[first:last] = distance[node]


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry and squared distance of each part; parts are sorted and distinct.

    Equally near entries: the lowest index."""
    out = np.empty((len(parts), len(book)), np.int64)
    _walk(parts, 0, len(parts), 0, np.zeros(len(book), np.int64), book, out)
    entry = out.argmin(1)
    return entry, out[np.arange(len(parts)), entry]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _distinct_parts(vectors: np.ndarray, parts: int) -> Iterator[tuple]:
    """For each position: its distinct parts in order, which of them each vector has, and their counts."""
    for position, part in enumerate(np.split(vectors, parts, axis=1)):
        order = np.lexsort(part.T[::-1])
        part = part[order]
        new = np.r_[True, (part[1:] != part[:-1]).any(1)]
        which = np.empty(len(part), np.int64)
        which[order] = np.cumsum(new) - 1
        yield position, part[new], which, np.diff(np.r_[np.flatnonzero(new), len(part)])


def _sums(books: np.ndarray):
    """Sums and counts of the parts nearest to each entry, added up within a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for batch in batches:
            if not len(batch):
                continue
            for position, distinct, _, weight in _distinct_parts(_matrix(batch["v"]), len(books)):
                entry, _ = nearest(distinct, books[position])
                np.add.at(total[position], entry, np.c_[distinct, np.ones(len(distinct), np.int64)] * weight[:, None])
        at = np.argwhere(total)
        yield pa.RecordBatch.from_arrays([*map(pa.array, at.T), pa.array(total[tuple(at.T)])], ["part", "entry", "at", "n"])
    return run


def fit(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks ``(parts, entries, components)`` of the vectors ``v``, started from the smallest ``id``s."""
    first = np.array([r.v for r in vectors.orderBy(F.col("id").asc_nulls_last(), "v").limit(entries).collect()], np.int64)
    books = np.stack(np.split(first, parts, axis=1))
    for _ in range(rounds):
        summed = (vectors.select("v").mapInArrow(_sums(books), "part long, entry long, at long, n long")
                  .groupBy("part", "entry", "at").agg(F.sum("n")).toPandas().to_numpy())
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        total[tuple(summed[:, :3].T)] = summed[:, 3]
        count = total[..., -1:]
        books = np.where(count > 0, total[..., :-1] // np.maximum(count, 1), books)
    return books


def codebook_digest(books: np.ndarray) -> str:
    """Digest of all components in decimal, by part, entry and position within the part."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vectors`` with ``code``, two hex digits for each part, and ``error``, the squared distance to the code."""
    digits = np.array([f"{i:02x}" for i in range(books.shape[1])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            codes, error = [], np.zeros(len(batch), np.int64)
            for position, distinct, which, _ in _distinct_parts(_matrix(batch["v"]), len(books)):
                entry, distance = nearest(distinct, books[position])
                codes.append(digits[entry[which]])
                error += distance[which]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], pa.array(map("".join, zip(*codes)), pa.string()), pa.array(error)],
                                             ["id", "label", "code", "error"])

    kinds = dict(vectors.dtypes)
    return vectors.select("id", "label", "v").mapInArrow(run, f"id {kinds['id']}, label {kinds['label']}, code string, error long")


def compress(table: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, id_col: str = "vec_id",
             vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, as rows ``(id, label, code, error, label_error)``, and the codebooks.

    A component ``x`` counts as ``floor(4096 * x)``. Vectors that are null, or hold a null or a
    number that is not finite, are left out, as are those whose length differs from that of the
    first usable vector by id. ``label_error`` sums the error over equal labels; null labels belong
    together. Repeated rows stay and count each. Components beyond 32,767 either way are an
    error, since their distances need more than 64 bits. Fewer vectors than ``entries`` give smaller
    codebooks; a table without usable vectors gives no rows and empty codebooks.
    """
    v = table[vector_col]
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = table.where(v.isNotNull() & finite & (F.size(v) >= parts) & (F.size(v) % parts == 0)).select(
        table[id_col].alias("id"), table[label_col].alias("label"),
        F.transform(v, lambda x: F.floor(x.cast("double") * SCALE)).alias("v"))
    first = rows.orderBy(F.col("id").asc_nulls_last(), "v").select(F.size("v")).first()
    too_large = F.raise_error(F.lit(f"vectors hold components beyond {LARGEST // SCALE}"))
    fits = F.forall("v", lambda x: F.abs(x) <= LARGEST)
    vectors = materialize(rows.where(F.size("v") == (first[0] if first else 0))
                          .withColumn("v", F.when(fits, F.col("v")).otherwise(too_large.cast("array<bigint>"))))
    books = fit(vectors, parts, entries, rounds) if first else np.zeros((parts, 0, 0), np.int64)
    coded = materialize(encode(vectors, books))
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).drop("of"), books
