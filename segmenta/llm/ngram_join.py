"""Exact near-duplicate join of texts by the Jaccard similarity of their word n-grams.

Two sets that are similar enough differ in few n-grams, at most ``errors`` for their
sizes. The hashed n-grams are dealt into segments, more than there can be errors, so
some segments of the two sets are equal. Each set is indexed by its segments' subsets;
in segments chosen for it, also by the subset without each one of its members, which
finds segments with one error. How many of each kind a size band uses is chosen by
cost: keys to shuffle against chance matches to verify.

With ``skip`` segments to spare, every set leaves out the ``skip`` subsets that most
sets share, such as those of a common passage. The equal segment that comes last in that
order has all other equal ones before it, so neither of two similar sets can leave it out.

Sets that are equal count as one. Sets with the same key are first compared with one of
them, the hub. Those of one hub that are not connected by then are compared with each
other in blocks, by sketches that prove most pairs too different, so that a large group
never becomes a row for each pair. What remains is compared by the words of both texts.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from segmenta.llm.components import connected_components
from segmenta.llm.words import shingles, spread, word_hashes, words
from segmenta.sources.tables import materialize

BAND = 1.2  # sizes in one band differ by this factor at most
PEERS = 10_000  # sets of a band that may share a common subset, for the estimate of cost
COMMON = 0.5  # chance that an n-gram of a subset is a common one, likewise
FEW_ERRORS = 4  # above, keys for each missing n-gram would cost more than further segments
BROADCAST_IDS = 1_000_000
BLOCK = 256  # documents compared with as many others at a time
TAG = np.uint64(0xFF)  # these bits of a key tell its band, or are 0 for keys that can't be left out


@functools.cache
def band_starts() -> np.ndarray:
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, int(starts[-1] * BAND)))
    return np.array(starts)


@functools.cache
def allocation(band: int, percent: int) -> tuple[int, int, int]:
    """``(segments, loose, skip)`` of the cheapest index for sets whose larger one lies in ``band``.

    The first ``loose`` segments are found with up to one error, the others if equal.
    """
    low, high = int(band_starts()[band]), int(band_starts()[band + 1]) - 1
    errors = 2 * high * (100 - percent) // (100 + percent)
    if not errors:
        return 0, 0, 0  # only equal sets are similar
    best = None
    for loose in range(errors + 2 if errors <= FEW_ERRORS else 1):
        for skip in sorted({0, 1, 2, errors // 8, errors // 4, errors // 2, errors}):
            segments = errors + 1 + skip - loose
            if segments < max(1, loose) or segments - loose < skip:
                continue
            mean = (low + high) / 2 / segments
            chance, left, gone = 0.0, segments - loose, skip
            for size in range(int(4 * mean) + 8):  # sizes of subsets follow a Poisson law
                share = math.exp(size * math.log(mean) - mean - math.lgamma(size + 1))
                chance += loose * share * COMMON ** max(0, size - 1)
                out = min(gone, left * share)
                gone -= out
                chance += (left * share - out) * COMMON ** size
            cost = loose * (1 + mean) + segments - loose - skip + PEERS * chance
            if best is None or cost < best[0]:
                best = (cost, segments, loose, skip)
    return best[1:]


def index_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set of hashed n-grams: two different similar sets share at least one."""
    size, out = len(grams), []
    starts = band_starts()
    first = int(np.searchsorted(starts, size, "right")) - 1
    last = int(np.searchsorted(starts, size * 100 // percent, "right")) - 1
    weights = spread(grams)
    for band in range(first, last + 1):
        segments, loose, skip = allocation(band, percent)
        if not segments:
            continue
        place = (grams % np.uint64(segments)).astype(np.int64)
        order = np.argsort(place, kind="stable")
        sizes = np.bincount(place, minlength=segments)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weights[order], dtype=np.uint64)])
        ends = np.cumsum(sizes)
        subsets = sums[ends] - sums[ends - sizes]
        tags = spread(np.arange(segments, dtype=np.uint64) + np.uint64(band << 40))
        keys = spread(subsets ^ tags) & ~TAG
        out.append(keys[loose:] | np.uint64(band + 1))
        if loose:
            own = place < loose
            out += [keys[:loose], spread(subsets[place[own]] - weights[own] ^ tags[place[own]]) & ~TAG]
    return np.unique(np.concatenate(out)) if out else np.empty(0, np.uint64)


def indexed(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``(doc_id, n_shingles, digest, keys)`` of every document ``(doc_id, text)``."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, keys = [], [], []
            for text in batch.column(1).to_pylist():
                grams = np.unique(shingles(word_hashes(text), size))
                counts.append(len(grams))
                sums = [int(spread(grams ^ np.uint64(salt)).sum(dtype=np.uint64)) for salt in (1, 2)]
                digests.append(b"".join(s.to_bytes(8, "little") for s in sums) if len(grams) else None)
                keys.append(index_keys(grams, percent).view(np.int64))
            ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(ends, pa.array(np.concatenate(keys)))],
                ["doc_id", "n_shingles", "digest", "keys"])

    return docs.mapInArrow(index, "doc_id long, n_shingles long, digest binary, keys array<long>")


def similar(size: int, percent: int):
    """Column function: whether the n-gram sets of two texts are similar."""
    def grams(text: str) -> set[tuple[bytes, ...]]:
        found = words(text)
        return set(zip(*(found[i:] for i in range(size)))) or {tuple(found)}

    @F.arrow_udf("boolean")
    def check(left: pa.Array, right: pa.Array) -> pa.Array:
        out, last, a = [], None, set()
        for x, y in zip(left.to_pylist(), right.to_pylist()):
            if x != last:
                last, a = x, grams(x)
            b = grams(y)
            both = len(a & b)
            out.append(100 * both >= percent * (len(a) + len(b) - both))
        return pa.array(out, pa.bool_())

    return check


def sketch(grams: np.ndarray, percent: int) -> bytes:
    """One byte for each of a power of two of segments, twice the errors allowed at least.

    Two sets differ in as many n-grams as their sketches in bytes, or more. The sum of a
    sketch's halves is the sketch of half the length.
    """
    length = 64
    while length < 4 * len(grams) * (100 - percent) // percent:
        length *= 2
    place = (grams % np.uint64(length)).astype(np.int64)
    out = np.zeros(length, np.uint8)
    np.add.at(out, place, (spread(grams) >> np.uint64(56)).astype(np.uint8) | np.uint8(1))
    return out.tobytes()


def _folded(rows: list[dict], length: int) -> np.ndarray:
    return np.stack([np.frombuffer(r["sketch"], np.uint8).reshape(-1, length).sum(0, dtype=np.uint8) for r in rows])


def _possible(x: list[dict], y: list[dict], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of a block with another, or with itself, that may be similar and aren't connected."""
    length = min(len(r["sketch"]) for r in x + y)
    left, right = _folded(x, length), _folded(y, length)
    ids, sizes, groups = (np.array([r[k] for r in y], np.int64) for k in ("doc_id", "n_shingles", "component_id"))
    for row, own in zip(x, left):
        both = row["n_shingles"] + sizes
        may = (100 + percent) * (own != right).sum(1) <= (100 - percent) * both
        may &= (groups != row["component_id"]) & (ids != row["doc_id"])
        yield from ((row["doc_id"], b) for b in ids[may].tolist())


def _unconnected(stars: DataFrame, found: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` to compare among the documents of each hub in ``stars(hub, doc_id)``."""
    stars = stars.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id"))
    mixed = stars.groupBy("hub").agg(F.count(F.lit(1)).alias("docs"), F.min("component_id").alias("x"),
                                     F.max("component_id").alias("y")).where("x != y").select("hub", "docs")
    stars = materialize(stars.join(mixed, "hub"))

    @F.arrow_udf("struct<n_shingles: long, sketch: binary>")
    def sketched(texts: pa.Array) -> pa.Array:
        grams = [np.unique(shingles(word_hashes(t), size)) for t in texts.to_pylist()]
        return pa.array([{"n_shingles": len(g), "sketch": sketch(g, percent)} for g in grams],
                        pa.struct([("n_shingles", pa.int64()), ("sketch", pa.binary())]))

    sketches = with_ids(docs, stars.select("doc_id").distinct()).select("doc_id", sketched("text").alias("s"))
    blocks = (stars.join(sketches, "doc_id")
              .withColumn("block", F.expr(f"pmod(xxhash64(doc_id), ceil(docs / {BLOCK}))"))
              .groupBy("hub", "block").agg(F.collect_list(F.struct(
                  "doc_id", "component_id", "s.n_shingles", "s.sketch")).alias("rows")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                pairs = [*_possible(batch.column(0)[i].as_py(), batch.column(1)[i].as_py(), percent)]
                a, b = (pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1))
                yield pa.RecordBatch.from_arrays([a, b], ["a", "b"])

    other = blocks.select("hub", F.col("block").alias("other_block"), F.col("rows").alias("other_rows"))
    pairs = blocks.join(other, "hub").where("block <= other_block").select("rows", "other_rows")
    return pairs.mapInArrow(compare, "a long, b long").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def with_ids(docs: DataFrame, ids: DataFrame, keep: bool = True) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is in ``ids``, or is not; few enough ids are sent to all executors."""
    ids = materialize(ids)
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id",
                     "left_semi" if keep else "left_anti")


def _links(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` whose texts are similar."""
    pairs = materialize(pairs)
    texts = with_ids(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("right"))
    both = pairs.join(right, "b").join(left, "a")
    return both.where(similar(size, percent)("left", "right")).select("a", "b")


def near_duplicate_components(docs: DataFrame, size: int = 5, percent: int = 80,
                              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group all documents that similar texts connect: ``(doc_id, n_shingles, component_id)``.

    Texts are similar if their sets of distinct ``size``-word n-grams share at least
    ``percent`` of their union. A text with fewer words is one n-gram. A text without words,
    or null, has none (``n_shingles`` 0) and is connected with nothing. ``component_id`` is
    the smallest id in the group. Ids are unique whole numbers. Other columns are not used.
    """
    docs = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    index = materialize(indexed(docs, size, percent))
    alike = index.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    classes = materialize(alike)
    # One of each class of equal texts stands for all. The ids of the others are sent to the keys, not the keys to the ids.
    copies = index.select("doc_id", "digest").join(classes, "digest").where("doc_id != class_id").select("doc_id")
    entries = (with_ids(index.where("digest is not null"), copies, keep=False)
               .select("doc_id", "n_shingles", F.explode("keys").alias("key")))
    # Most keys have one member. A key has a document once, so even one that all documents share is a small part of
    # the entries, and these are shuffled once, without a join.
    shared = entries.withColumn("members", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("members > 1")
    spare = docs.sparkSession.createDataFrame(
        [(band + 1, allocation(band, percent)[2]) for band in range(len(band_starts()) - 1)], "tag int, skip long")
    tag = F.col("key").bitwiseAND(int(TAG)).cast("int")
    commonest = Window.partitionBy("doc_id", "tag").orderBy(F.desc("members"), "key")
    members = materialize(
        shared.withColumn("tag", tag).withColumn("rank", F.row_number().over(commonest))
        .join(F.broadcast(spare), "tag", "left").where("rank > coalesce(skip, 0)")
        .select("key", "doc_id", "n_shingles"))
    hubs = members.groupBy("key").agg(F.max_by("doc_id", F.struct("n_shingles", -F.col("doc_id"))).alias("hub"))
    members = members.join(hubs, "key")
    tried = members.where("doc_id != hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = materialize(_links(tried, docs, size, percent))
    found = connected_components(links)

    stars = members.where("doc_id != hub").select("hub", "doc_id").distinct()
    more = _links(_unconnected(stars, found, docs, size, percent), docs, size, percent)
    components = connected_components(links.union(more))

    whole = classes.join(components.withColumnRenamed("id", "class_id"), "class_id", "left").select(
        "digest", F.coalesce("component_id", "class_id").alias("component_id"))
    return index.select("doc_id", "n_shingles", "digest").join(whole, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
