"""SimHash fingerprints of texts, and the search for all fingerprints near each other.

A text's terms are its pairs of neighbouring words. Every bit of a term's hash votes for
or against that bit of the fingerprint, with a weight that grows slowly with the term's
count. Texts with many terms in common get fingerprints that differ in few bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import BinaryType

from segmenta.llm.components import connected_components
from segmenta.llm.words import shingles, spread, word_hashes
from segmenta.sources.tables import materialize

BITS = 128
TERMS_AT_ONCE = 1 << 14
BROADCAST_KEYS = 1_000_000  # shared keys sent to all executors; beyond, the tables are shuffled
PRINTS_AT_ONCE = 2048  # compared with as many in one step


def simhash(text: str | None) -> bytes:
    terms, counts = np.unique(shingles(word_hashes(text), 2), return_counts=True)
    weights = (1 + np.log(counts)).astype(np.float32)
    votes = np.zeros(BITS)
    for start in range(0, len(terms), TERMS_AT_ONCE):
        part, own = terms[start:start + TERMS_AT_ONCE], weights[start:start + TERMS_AT_ONCE]
        halves = np.stack([part, spread(part ^ np.uint64(1))], 1)
        bits = np.unpackbits(halves.view(np.uint8).reshape(-1, BITS // 8), axis=1)
        votes += 2.0 * (own @ bits.astype(np.float32)) - own.sum()
    return np.packbits(votes > 0).tobytes()


@F.arrow_udf(BinaryType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The text's fingerprint of 16 bytes. Equal texts have equal ones; without words, it is zero."""
    return pa.array([simhash(t.as_py()) for t in texts], pa.binary())


def _half(print_: Column, start: int) -> Column:
    return F.conv(F.substring(F.hex(print_), start, 16), 16, -10).cast("long")


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.bit_count(_half(a, 1).bitwiseXOR(_half(b, 1))) + F.bit_count(_half(a, 17).bitwiseXOR(_half(b, 17)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of two texts' weighted terms, from 0 to 1; 1 for equal fingerprints."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * (math.pi / BITS)))


def _tables(prints: DataFrame, radius: int, blocks: int) -> DataFrame:
    """``prints`` with a row for each choice of blocks of bits, and the bits of those blocks as ``key``.

    The bits are cut into ``blocks``. Two fingerprints that differ in ``radius`` bits at most agree in
    ``blocks - radius`` of them at least, so they share a key."""
    width, text = BITS // 4 // blocks, F.hex("fingerprint")
    keys = [F.xxhash64(F.lit(table), *[F.substring(text, 1 + width * b, width) for b in chosen])
            for table, chosen in enumerate(combinations(range(blocks), blocks - radius))]
    return prints.select("*", F.explode(F.array(*keys)).alias("key"))


def near_pairs(prints: DataFrame, radius: int = 5, blocks: int = 8) -> DataFrame:
    """All pairs ``(a, b, distance)`` of distinct fingerprints that differ in ``radius`` bits at most.

    ``prints`` has a column ``fingerprint``; nulls are left out, and copies count once. A group of
    near copies gives all its pairs; :func:`near_classes` gives one row for each instead."""
    table = _tables(prints.where("fingerprint is not null").select("fingerprint").distinct(), radius, blocks)
    left, right = (table.select("key", F.col("fingerprint").alias(c)) for c in "ab")
    return (left.join(right, "key").where("a < b").withColumn("distance", distance(F.col("a"), F.col("b")))
            .where(F.col("distance") <= radius).select("a", "b", "distance").distinct())


def _joining(x: list[dict], y: list[dict], radius: int) -> Iterator[tuple[int, int]]:
    """Pairs of near fingerprints that connect all near ones of two blocks: fewer than there are rows."""
    rows = x if x == y else x + y
    ids = np.array([r["id"] for r in rows], np.int64)
    halves = np.frombuffer(b"".join(r["fingerprint"] for r in rows), np.uint64).reshape(-1, 2)
    groups = np.arange(len(rows))
    for i in range(len(x)):
        near = np.flatnonzero(np.bitwise_count(halves ^ halves[i]).sum(1) <= radius)
        found, first = np.unique(groups[near], return_index=True)
        if len(found) > 1:
            yield from ((int(ids[i]), int(ids[near[k]])) for g, k in zip(found, first) if g != groups[i])
            groups[np.isin(groups, found)] = groups[i]


def near_classes(prints: DataFrame, radius: int = 6, blocks: int = 8) -> DataFrame:
    """``(fingerprint, class_id)`` of every distinct fingerprint in ``prints(doc_id, fingerprint)``.

    Fingerprints are in one class if steps of ``radius`` bits at most lead from one to the other.
    ``class_id`` is the smallest ``doc_id`` in the class. Fingerprints that share a key are compared
    in blocks of bounded size, and give only the pairs that connect them. Nulls are left out."""
    own = materialize(prints.dropna(subset=["doc_id", "fingerprint"]).groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    table = _tables(own, radius, blocks)
    shared = materialize(table.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1"))
    groups = materialize(table.join(F.broadcast(shared) if shared.count() <= BROADCAST_KEYS else shared, "key")
                         .withColumn("block", F.expr(f"pmod(xxhash64(id), ceil(members / {PRINTS_AT_ONCE}))"))
                         .groupBy("key", "block").agg(F.collect_list(F.struct("id", "fingerprint")).alias("rows")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                pairs = [*_joining(batch.column(0)[i].as_py(), batch.column(1)[i].as_py(), radius)]
                if pairs:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*pairs)], ["a", "b"])

    other = groups.select("key", F.col("block").alias("other"), F.col("rows").alias("other_rows"))
    links = groups.join(other, "key").where("block <= other").select("rows", "other_rows").mapInArrow(compare, "a long, b long")
    found = connected_components(links)
    return own.join(found, "id", "left").select("fingerprint", F.coalesce("component_id", "id").alias("class_id"))
