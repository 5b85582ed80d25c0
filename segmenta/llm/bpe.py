"""Byte-pair encoding and decoding of text columns with a public tokenizer file.

A word's adjacent pairs sit in the leaves of a segment tree, each as its merge rank
and position. The root is the leftmost pair of the lowest rank. A merge changes three
leaves, which the tree takes in logarithmic time, until no pair can be merged. Numpy
grows the trees of thousands of words side by side. Words met before come from a
bounded cache.

The tokenizer file is in the JSON format of the ``tokenizers`` library. Two kinds are
read: byte-level vocabularies, and lower-case vocabularies with word ends.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession, functions as F

# White space by the Unicode property, which leaves out the separators U+001C to U+001F.
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"


LATIN = 256


def word_pattern(lower_case: bool, letter: str, number: str) -> str:
    """The pattern of the words that each kind of vocabulary was made from."""
    if lower_case:
        return f"'s|'t|'re|'ve|'m|'ll|'d|[{letter}]+|[{number}]|[^{WHITE}{letter}{number}]+"
    return (f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{WHITE}{letter}{number}]+"
            f"|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")


def latin(kind: str) -> str:
    """The characters of one byte that are letters (L) or numbers (N)."""
    return "".join(chr(c) for c in range(LATIN) if unicodedata.category(chr(c))[0] == kind)


CACHED_WORDS = 600_000
CHARS_AT_ONCE = 1_000_000
WIDEST_BATCH = 64
WORDS_AT_ONCE = 4096
NO_TOKEN = (1 << 20) - 1


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Tokenizer:
    """Encodes texts to token ids and back, as the vocabulary in ``spec`` (JSON text) says."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        model = parsed["model"]
        vocab, end = model["vocab"], model.get("end_of_word_suffix") or ""
        self.lower_case = parsed.get("normalizer") is not None
        self.words = regex.compile(word_pattern(self.lower_case, r"\p{L}", r"\p{N}")).findall
        self.latin_words = re.compile(word_pattern(self.lower_case, latin("L"), latin("N"))).findall
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.special_text = re.compile(
            "(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        letters = byte_letters()
        self.first = np.array([vocab[c] for c in letters], np.int64)
        self.last = np.array([vocab[c + end] for c in letters], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] << 20 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.pair_ranks = np.append(order, len(pairs))
        merged = [vocab[a.removesuffix(end) + b] if end else vocab[a + b] for a, b in pairs]
        self.pair_tokens = np.append(np.array(merged, np.int64)[order], NO_TOKEN)
        self.no_rank = len(pairs)
        byte_of = {c: b for b, c in enumerate(letters)}
        self.token_bytes = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for text, i in vocab.items():
            self.token_bytes[i] = bytes(byte_of[c] for c in text.removesuffix(end))
        for text, i in self.special.items():
            self.token_bytes[i] = text.encode()
        self.cache: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text. Strings of special tokens become those tokens."""
        out, start = [], 0
        while start < len(texts):
            end, chars = start, 0
            while end < len(texts) and (end == start or chars < CHARS_AT_ONCE):
                chars += len(texts[end])
                end += 1
            out += self._encode_some(texts[start:end])
            start = end
        return out

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")

    def _split(self, text: str) -> list[str]:
        if self.special and any(s in text for s in self.special):
            parts = self.special_text.split(text)
            return [w for p in parts for w in ([p] if p in self.special else self._split(p))]
        if self.lower_case:
            # Letter by letter: a capital sigma is lowered alike anywhere in a word.
            text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self.words(text)
        return self.latin_words(text)  # the same words, found several times faster

    def _encode_some(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        if not self.cache:
            self.cache.update((s, np.int32(i).tobytes()) for s, i in self.special.items())
        texts = [self._split(text) for text in texts]
        new = list(set().union(*(set(words).difference(self.cache) for words in texts)))
        self.cache.update(zip(new, self.merge([w.encode("utf-8", "replace") for w in new])))
        find = self.cache.__getitem__
        return [np.frombuffer(b"".join(map(find, words)), np.int32) for words in texts]

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The token ids of each word, as little-endian 32-bit integers."""
        out: list[bytes] = [b""] * len(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        for i in np.flatnonzero(sizes > WIDEST_BATCH):
            out[i] = self._merge_long(words[i])
        width = 1
        while width <= WIDEST_BATCH:
            own = np.flatnonzero((sizes > width // 2) & (sizes <= width))
            for start in range(0, len(own), WORDS_AT_ONCE):
                some = own[start:start + WORDS_AT_ONCE]
                for i, ids in zip(some.tolist(), self._merge_batch([words[i] for i in some], sizes[some], width)):
                    out[i] = ids
            width *= 2
        return out

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair of tokens, and the token that it merges to."""
        keys = left << 20 | right
        at = np.searchsorted(self.pair_keys, keys)
        known = self.pair_keys[at] == keys
        return np.where(known, self.pair_ranks[at], self.no_rank), self.pair_tokens[at]

    def _merge_batch(self, words: list[bytes], sizes: np.ndarray, n: int) -> list[bytes]:
        count = len(words)
        text = np.frombuffer(b"".join(w.ljust(n, b"\0") for w in words), np.uint8).reshape(count, n)
        place = np.arange(n)
        tokens = np.full((count, n + 1), NO_TOKEN, np.int64)
        tokens[:, :n] = np.where(place < sizes[:, None], self.first[text], NO_TOKEN)
        rows = np.arange(count)
        tokens[rows, sizes - 1] = self.last[text[rows, sizes - 1]]
        after = np.tile(np.arange(1, n + 2), (count, 1))
        before = np.tile(np.arange(-1, n), (count, 1))
        nothing = self.no_rank * n
        tree = np.full((count, 2 * n), nothing, np.int32)
        ranks, merged = self._pairs(tokens[:, :-1], tokens[:, 1:])
        tree[:, n:] = np.where(ranks < self.no_rank, ranks * n + place, nothing)
        level = n // 2
        while level:
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
            level //= 2
        flat = tree.reshape(-1)
        rows = rows[tree[:, 1] < nothing] if n > 1 else rows[:0]
        while len(rows):
            at = tree[rows, 1] % n
            gone = after[rows, at]
            following = after[rows, gone]
            inside = np.minimum(following, n)
            tokens[rows, at] = merged[rows, at]
            tokens[rows, gone] = NO_TOKEN
            after[rows, at] = following
            before[rows, inside] = at
            previous = before[rows, at]
            has = np.flatnonzero(previous >= 0)
            # The pairs that start at the merged token and at the one before it are new.
            row, left = np.concatenate([rows, rows[has]]), np.concatenate([at, previous[has]])
            right = np.concatenate([inside, at[has]])
            ranks, merged[row, left] = self._pairs(tokens[row, left], tokens[row, right])
            flat[rows * (2 * n) + n + gone] = nothing
            flat[row * (2 * n) + n + left] = np.where(ranks < self.no_rank, ranks * n + left, nothing)
            base, node = np.concatenate([rows, row]) * (2 * n), np.concatenate([gone, left]) + n
            for _ in range(n.bit_length() - 1):
                node >>= 1
                child = base + 2 * node
                flat[base + node] = np.minimum(flat[child], flat[child + 1])
            rows = rows[flat[rows * (2 * n) + 1] < nothing]
        kept = tokens[:, :n] != NO_TOKEN
        ids = tokens[:, :n][kept].astype("<i4").tobytes()
        ends = np.cumsum(kept.sum(1)).tolist()
        return [ids[4 * a:4 * b] for a, b in zip([0, *ends[:-1]], ends)]

    @functools.cached_property
    def _pair_dict(self) -> dict[int, tuple[int, int]]:
        return dict(zip(self.pair_keys.tolist(), zip(self.pair_ranks.tolist(), self.pair_tokens.tolist())))

    def _merge_long(self, word: bytes) -> bytes:
        """The same merges for one long word, whose tree is a plain list."""
        tokens = [*self.first[np.frombuffer(word, np.uint8)].tolist()]
        tokens[-1] = int(self.last[word[-1]])
        size, pairs = len(tokens), self._pair_dict
        n = 1 << (size - 1).bit_length()
        nothing = (self.no_rank, n)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        leaf = lambda i: (pairs[k][0], i) if after[i] < size and (
            k := tokens[i] << 20 | tokens[after[i]]) in pairs else nothing
        tree = [nothing] * n + [leaf(i) for i in range(size)] + [nothing] * (n - size)
        for node in range(n - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def put(i, value):
            node = i + n
            tree[node] = value
            while node > 1:
                node >>= 1
                tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] != nothing:
            i = tree[1][1]
            gone = after[i]
            tokens[i] = pairs[tokens[i] << 20 | tokens[gone]][1]
            tokens[gone] = NO_TOKEN
            after[i] = after[gone]
            if after[i] < size:
                before[after[i]] = i
            put(gone, nothing)
            put(i, leaf(i))
            if before[i] >= 0:
                put(before[i], leaf(before[i]))
        return np.array([t for t in tokens if t != NO_TOKEN], "<i4").tobytes()


@functools.lru_cache(maxsize=2)
def tokenizer(spec: str) -> Tokenizer:
    """One tokenizer per worker process, so that its cache serves all of the worker's tasks."""
    return Tokenizer(spec)


def read_spec(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def codec(spark: SparkSession, path: str):
    """Column functions ``(encode, decode)`` for the tokenizer file at ``path``.

    ``encode`` turns a text into its array of ids: a null or empty text gives an empty
    array. ``decode`` turns ids into text: null gives an empty text. Both take whole
    texts of any length and leave all other columns alone. The file is read here and
    sent to the executors; its size is that of a vocabulary.
    """
    spec = spark.sparkContext.broadcast(read_spec(path))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids = tokenizer(spec.value).encode([t or "" for t in texts.to_pylist()])
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*ids, np.empty(0, np.int32)])))

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        own = tokenizer(spec.value)
        values, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
        missing = ids.is_null().to_pylist()
        return pa.array(["" if gone else own.decode(values[a:b])
                         for a, b, gone in zip(ends[:-1], ends[1:], missing)], pa.string())

    return encode, decode


def ids_text(ids: Column) -> Column:
    """The ids in decimal, joined by commas."""
    return F.array_join(ids.cast("array<string>"), ",")
