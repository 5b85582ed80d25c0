"""Class-based n-gram language model: word classes by exchange clustering.

The probability of a word is that of its class after the class before, times that of the
word within its class. The most frequent words are exchanged one by one, all others by
their last letters at first, so that this table of neighbours has a fixed size. Then every
word that occurs often enough chooses its own class, in rounds: Spark counts the classes
that it stands before and after, and it moves to where those are likeliest. Counts cover
the whole training corpus.

Words are known by their 64-bit hashes. Executors hold the hashes, classes and counts of
all words that chose a class, 20 bytes each. The counts of all other words are joined in Spark.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from segmenta.llm.words import words
from segmenta.sources.tables import materialize

FREQUENT_WORDS = 600  # exchanged one by one
LEAST_COUNT = 10  # from which a word has a class of its own choice
CHOICES = 3  # rounds in which those words choose
ENDINGS = 400  # kinds of other words, by their last letters
SENT_WORDS = 60_000  # a vocabulary up to this size is sent to executors as a whole
CLASSES = 48
ROUNDS = 8
SMOOTHING = 0.1
WORDS_AT_ONCE = 500_000
TEXTS_AT_ONCE = 1000
CACHED_WORDS = 500_000
NEIGHBOURS_AT_ONCE = 4_000_000
END = b"\n"  # the token at the end of each text; no word can hold it
END_HASH = np.uint64(xxhash.xxh3_64_intdigest(END)).astype(np.int64)


def ending(word: bytes) -> int:
    """What a rare word is clustered by: its last three bytes, without closing punctuation, as a number."""
    return int.from_bytes(b"\1" + word.rstrip(b".,;:!?")[-3:], "big")


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, tail, n)`` over all texts, with the end token: a word's hash, what it is clustered
    by while it is rare, and its count, summed up in each task first."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(words(text.as_py()))
                counts[END] += 1
                if len(counts) > WORDS_AT_ONCE:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    def rows(counts: Counter) -> pa.RecordBatch:
        found = np.fromiter(map(xxhash.xxh3_64_intdigest, counts), np.uint64, len(counts)).view(np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(found), pa.array(map(ending, counts), pa.int64()), pa.array(counts.values(), pa.int64())], ["word", "tail", "n"])

    return (docs.select("text").mapInArrow(tally, "word long, tail long, n long").groupBy("word")
            .agg(F.min("tail").alias("tail"), F.sum("n").alias("n")))


def cluster(pairs: np.ndarray, classes: int = CLASSES, rounds: int = ROUNDS) -> np.ndarray:
    """The class of each kind of word, given how often kind j follows kind i.

    Each kind in turn moves to the class that gains most mutual information between
    neighbouring classes, until a round moves none.
    """
    size = len(pairs)
    order = np.argsort(-pairs.sum(1) - pairs.sum(0), kind="stable")
    own = np.empty(size, np.int64)
    own[order] = np.arange(size) % classes
    pairs = pairs.astype(np.float64)
    member = np.eye(classes)[own]
    after, before = pairs @ member, pairs.T @ member  # of each kind, by the neighbour's class
    table = member.T @ after
    f = lambda x: x * np.log(np.maximum(x, 1))
    for _ in range(rounds):
        moved = 0
        for w in order:
            old, self_pairs = own[w], pairs[w, w]
            out, into = after[w].copy(), before[w].copy()
            out[old] -= self_pairs
            into[old] -= self_pairs
            table[old] -= out
            table[:, old] -= into
            table[old, old] -= self_pairs
            left, right = table.sum(1), table.sum(0)
            gain = (f(table + out) - f(table)).sum(1) + (f(table + into[:, None]) - f(table)).sum(0)
            both = np.diag(table)
            gain += f(both + out + into + self_pairs) - f(both + out) - f(both + into) + f(both)
            gain -= f(left + out.sum() + self_pairs) - f(left) + f(right + into.sum() + self_pairs) - f(right)
            new = int(gain.argmax())
            table[new] += out
            table[:, new] += into
            table[new, new] += self_pairs
            if new != old:
                own[w], moved = new, moved + 1
                after[:, old] -= pairs[:, w]
                after[:, new] += pairs[:, w]
                before[:, old] -= pairs[w]
                before[:, new] += pairs[w]
        if not moved:
            break
    return own


class Lexicon(NamedTuple):
    """The kind of every word: its own, or that of its ending."""
    words: np.ndarray  # sorted hashes of the words that executors hold
    kinds: np.ndarray
    counts: np.ndarray
    endings: dict[int, int]  # kind of the other words
    other: int  # kind of unknown endings; those after it are single words

    def look_up(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes, kinds and counts of words; the count is 0 if executors don't hold it."""
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found)).view(np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        held = self.words[at] == hashes
        kinds = self.kinds[at]
        for i in np.flatnonzero(~held).tolist():
            kinds[i] = self.endings.get(ending(found[i]), self.other)
        return hashes, kinds, np.where(held, self.counts[at], 0)


class Reader:
    """Looks up the words of texts, each word once while it is in a bounded cache."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon, self.places, self.known = lexicon, defaultdict(count().__next__), lexicon.look_up([])

    def __call__(self, texts: pa.Array) -> Iterator[list[np.ndarray]]:
        """Per text the hashes, kinds and counts of its words in order, and of the end token."""
        if len(self.places) > CACHED_WORDS:
            self.__init__(self.lexicon)
        # A word's place is the number of words met before it.
        at = [np.fromiter(map(self.places.__getitem__, [*words(t.as_py()), END]), np.int32) for t in texts]
        new = self.lexicon.look_up([*islice(self.places, len(self.known[0]), None)])
        self.known = [np.concatenate(x) for x in zip(self.known, new)]
        return ([x[own] for x in self.known] for own in at)


class ClassModel(NamedTuple):
    counts: DataFrame  # (word, tail, n) of the whole training corpus
    lexicon: Lexicon
    classes: np.ndarray  # of each kind
    moves: np.ndarray  # log10 probability of a class after another; the last row is for a text's start
    kinds: np.ndarray  # log10 of each kind's share in its class, less that of its words' smoothed total
    tokens: int
    distinct: int


def _columns(rows: DataFrame) -> list[np.ndarray]:
    """A table of whole numbers as arrays, without a Python object for each row."""
    return [c.to_numpy() for c in rows.toArrow().columns]


def _steps(batches: Iterator[pa.RecordBatch], end: int, start: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The kinds of encoded texts, and of the words before them: ``start`` at a text's begin."""
    for batch in batches:
        for at in range(0, len(batch), TEXTS_AT_ONCE):
            kinds = np.frombuffer(b"".join(batch.column(0).slice(at, TEXTS_AT_ONCE).to_pylist()), np.int32).astype(np.int64)
            before = np.concatenate([[end], kinds[:-1]])
            yield kinds, np.where(before == end, start, before)


def _table(texts: DataFrame, groups: np.ndarray, size: int, end: int) -> np.ndarray:
    """How often each group of kinds follows each other; the last row is for a text's start."""
    shared = texts.sparkSession.sparkContext.broadcast(np.append(groups, size))

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, table = shared.value, np.zeros((size + 1) * size, np.int64)
        for kinds, before in _steps(batches, end, len(own) - 1):
            table += np.bincount(own[before] * size + own[kinds], minlength=len(table))
        at = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(table[at])], ["pair", "n"])

    pair, n = _columns(texts.mapInArrow(tally, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")))
    table = np.zeros((size + 1) * size)
    table[pair] = n
    return table.reshape(size + 1, size)


def _choose(texts: DataFrame, classes: np.ndarray, first: int, end: int) -> np.ndarray:
    """The classes after each kind from ``first`` on has moved to where its neighbours are likeliest."""
    table = _table(texts, classes, CLASSES, end) + SMOOTHING
    # A row for each class before a word, one for a text's start, and one for each class after it.
    fits = np.concatenate([np.log(table / table.sum(0)), np.log(table[:-1] / table[:-1].sum(1, keepdims=True)).T])
    shared = texts.sparkSession.sparkContext.broadcast((np.append(classes, CLASSES), fits))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, kinds, sides, size = shared.value[0], [], [], 0
        for kind, before in _steps(batches, end, len(own) - 1):
            left, right = np.flatnonzero(kind >= first), np.flatnonzero((before >= first) & (before < len(own) - 1))
            kinds += [kind[left].astype(np.int32), before[right].astype(np.int32)]
            sides += [own[before[left]].astype(np.uint8), (CLASSES + 1 + own[kind[right]]).astype(np.uint8)]
            size += len(left) + len(right)
            if size > NEIGHBOURS_AT_ONCE:
                yield rows(np.concatenate(kinds), np.concatenate(sides))
                kinds, sides, size = [], [], 0
        if size:
            yield rows(np.concatenate(kinds), np.concatenate(sides))

    def rows(kinds: np.ndarray, sides: np.ndarray) -> pa.RecordBatch:
        """One row per kind, with a byte for each of its neighbours."""
        order = np.argsort(kinds, kind="stable")
        found, starts = np.unique(kinds[order], return_index=True)
        ends = np.append(starts, len(kinds)).astype(np.int32)
        near = pa.BinaryArray.from_buffers(pa.binary(), len(found), [None, pa.py_buffer(ends), pa.py_buffer(sides[order])])
        return pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), near], ["kind", "sides"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fits, parts = shared.value[1], list(batches)
        if parts:
            found = np.unique(np.concatenate([part.column(0).to_numpy() for part in parts]))
            sums = np.zeros(len(found) * len(fits), np.int64)
            for part in parts:
                at = np.searchsorted(found, part.column(0).to_numpy())
                near = part.column(1).to_pylist()
                own = np.repeat(at * len(fits), np.fromiter(map(len, near), np.int64, len(near)))
                sums += np.bincount(own + np.frombuffer(b"".join(near), np.uint8), minlength=len(sums))
            chosen = (sums.reshape(-1, len(fits)) @ fits).argmax(1)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(chosen, pa.int32())], ["kind", "class"])

    kinds, chosen = _columns(texts.mapInArrow(gather, "kind int, sides binary").repartition("kind")
                             .mapInArrow(choose, "kind int, class int"))
    classes = classes.copy()
    classes[kinds] = chosen
    return classes


def fit(docs: DataFrame) -> ClassModel:
    """Learn from the column ``text`` of all rows. A null text counts as an empty one."""
    spark = docs.sparkSession
    counts = materialize(word_counts(docs))
    tokens, distinct = counts.agg(F.sum("n"), F.count(F.lit(1))).first()
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).select("word").collect()
    frequent = list(dict.fromkeys([*(r.word for r in top), int(END_HASH)]))
    others = counts.where(~F.col("word").isin(frequent))
    tails = others.groupBy("tail").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "tail").limit(ENDINGS).collect()
    endings = {r.tail: len(frequent) + i for i, r in enumerate(tails)}
    other = len(frequent) + len(endings)
    known = spark.createDataFrame(list(endings.items()), "tail long, kind int")
    others = others.join(F.broadcast(known), "tail", "left").select("word", "n", F.coalesce("kind", F.lit(other)).alias("kind"))

    # Frequent words come first, then all others that are sent, each with the kind of its ending.
    least = 1 if distinct <= SENT_WORDS else LEAST_COUNT
    first = dict(zip(*(c.tolist() for c in _columns(counts.where(F.col("word").isin(frequent)).select("word", "n")))))
    word, n, kind = _columns(others.where(F.col("n") >= least))
    own = n >= LEAST_COUNT
    coarse = np.concatenate([np.arange(other + 1), kind[own]])  # each kind's among those that are exchanged first
    kind = kind.copy()
    kind[own] = np.arange(other + 1, len(coarse))
    word = np.concatenate([np.array(frequent, np.int64), word])
    kind = np.concatenate([np.arange(len(frequent)), kind]).astype(np.int32)
    n = np.concatenate([np.array([first.get(w, 0) for w in frequent], np.int64), n])
    order = np.argsort(word)
    lexicon = Lexicon(word[order], kind[order], n[order], endings, other)
    shared, end = spark.sparkContext.broadcast(lexicon), frequent.index(END_HASH)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = Reader(shared.value)
        for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, len(b), TEXTS_AT_ONCE)):
            kinds = [kinds.tobytes() for _, kinds, _ in read(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.binary())], ["kinds"])

    texts = materialize(docs.select("text").mapInArrow(encode, "kinds binary"))
    classes = cluster(_table(texts, coarse, other + 1, end)[:-1])[coarse]
    for _ in range(CHOICES if own.any() else 0):
        classes = _choose(texts, classes, other + 1, end)
    between = _table(texts, classes, CLASSES, end) + SMOOTHING
    moves = np.log10(between / between.sum(1, keepdims=True))
    # A word's share in its kind is (count + s) / (total + s * (words + 1)): one word more for all unknown ones.
    totals, types = np.zeros(len(coarse)), np.zeros(len(coarse))
    single = (kind < len(frequent)) | (kind > other)
    totals[kind[single]] = n[single]
    rare = others.where(F.col("n") < LEAST_COUNT).groupBy("kind").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words"))
    at, sums, found = _columns(rare)
    totals[at], types[at] = sums, found
    smoothed = totals + SMOOTHING * (types + 1)
    kinds = np.log10(smoothed / np.bincount(classes, smoothed, CLASSES)[classes]) - np.log10(smoothed)
    return ClassModel(counts, lexicon, classes, moves, kinds, int(tokens or 0), int(distinct))


def score(model: ClassModel, docs: DataFrame) -> DataFrame:
    """``(doc_id, n_tokens, n_known, base_score, score)`` of the texts of ``docs(doc_id, text)``.

    Scores are log10 probabilities of a whole text with its end token: ``score`` by the
    class model, ``base_score`` by smoothed word counts alone. ``n_known`` tokens occur in the
    training corpus. A null text counts as an empty one. Ids may be null or repeated: each row
    is scored by itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.lexicon, model.classes, model.moves, model.kinds))

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, classes, moves, shares = shared.value
        read = Reader(lexicon)
        types = (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
        for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, len(b), TEXTS_AT_ONCE)):
            out, rare, times, ends = [], [], [], [0]
            for key, (hashes, kinds, counts) in zip(batch.column(0).to_pylist(), read(batch.column(1))):
                own, held = classes[kinds], counts > 0
                path = moves[np.concatenate([[CLASSES], own[:-1]]), own].sum() + shares[kinds].sum()
                out.append((key, len(hashes), int(held.sum()), float(path), float(np.log10(counts[held] + SMOOTHING).sum())))
                others, n = np.unique(hashes[~held], return_counts=True)
                rare.append(others)
                times.append(n)
                ends.append(ends[-1] + len(others))
            if out:
                entries = pa.StructArray.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in (rare, times)], ["word", "times"])
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, zip(*out), types), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), entries)],
                    ["doc_id", "n_tokens", "n_held", "path", "mass", "rare"])

    first = docs.select("doc_id", "text").mapInArrow(
        local, "doc_id long, n_tokens long, n_held long, path double, mass double, rare array<struct<word: long, times: long>>")
    first = materialize(first.withColumn("row", F.monotonically_increasing_id()))
    rare = first.select("row", F.inline("rare")).join(model.counts, "word", "left").groupBy("row").agg(
        F.sum(F.expr("if(n is null, 0, times)")).alias("n_rare"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + F.lit(SMOOTHING))).alias("rare_mass"))
    log_total = math.log10(model.tokens + SMOOTHING * (model.distinct + 1))
    mass = F.col("mass") + F.coalesce("rare_mass", F.lit(0.0))
    return first.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_held") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (mass - F.col("n_tokens") * log_total).alias("base_score"), (F.col("path") + mass).alias("score"))
