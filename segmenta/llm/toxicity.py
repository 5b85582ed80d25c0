"""Toxic spans and document scores by a linear-chain conditional random field.

Documents are labelled, words are not. Word forms and beginnings that many toxic
documents hold and clean ones hardly ever do mark the toxic words of toxic documents; the
field learns from sentences with words so labelled. Its forward-backward marginals give
each word's probability to be part of a toxic span. A document's score is fitted to its
largest and summed marginals.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from segmenta.llm.regression import logistic, sigmoid
from segmenta.llm.samples import documents_of, per_label

DOCS_PER_LABEL = 2000
FEATURES = 1 << 18
PREFIXES = range(4, 8)
STEPS, RATE, PENALTY = 40, 0.5, 1e-4
LEAST_DOCS, LEAST_PRECISION = 4, 0.9
CACHED_WORDS = 500_000
CHARS_AT_ONCE = 4_000_000
TRAINED_CHAIN = 64  # longer sentences are cut for training only
PLAIN_CHAINS = 16  # of the sentences without a suspicious word, one in so many is trained on
SPAN = 0.5  # marginal from which a word belongs to a toxic span
EDGE = ".,;:!?\"'()[]|*#&$%"
FALLBACK = np.array([-3.0, 0.0, 0.0, 0.0])


class ToxicityModel(NamedTuple):
    weights: np.ndarray  # of the hashed word features
    edges: np.ndarray  # (2, 2): score of a word's state after its predecessor's
    scale: np.ndarray  # intercept and weights of a document's marginals


def features(word: str) -> list[str]:
    """A word's form and its beginnings, without case and punctuation."""
    form = word.lower().strip(EDGE)
    return [f"={form}", *(form[:n] for n in PREFIXES if n <= len(form))] if form else []


class Words:
    """Numbers the words met, with the hashed features and sentence ends of each."""

    def __init__(self, weights: np.ndarray | None = None):
        self.weights = weights
        self.clear()

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        self.scores, self.ends = array("f"), array("b")
        self.hashed: list[list[int]] = []

    def trim(self) -> None:
        """Forget the words, and with them their numbers, once there are many."""
        if len(self.index) > CACHED_WORDS:
            self.clear()

    def __call__(self, text: str | None) -> np.ndarray:
        found = (text or "").split()
        for w in set(found).difference(self.index):
            self.index[w] = len(self.index)
            hashed = [xxhash.xxh32_intdigest(f) % FEATURES for f in features(w)]
            self.ends.append(w[-1] in ".!?")
            if self.weights is None:
                self.hashed.append(hashed)
            else:
                self.scores.append(float(self.weights[hashed].sum()))
        return np.fromiter(map(self.index.__getitem__, found), np.int64, len(found))


def chains(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the sentences, longest first."""
    stops = np.flatnonzero(ends) + 1
    if not len(stops) or stops[-1] < len(ends):
        stops = np.append(stops, len(ends))
    starts = np.concatenate([[0], stops[:-1]])
    order = np.argsort(starts - stops, kind="stable")
    return starts[order], (stops - starts)[order]


def forward_backward(scores: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
                     edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of the toxic state for each word, from the words up to it and from those after it.

    All sentences advance by one word at a time.
    """
    e = np.exp(edges)
    ahead, behind = scores.astype(np.float64), np.zeros(len(scores))
    counts = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), "right") if len(sizes) else []
    for t in range(1, len(counts)):
        at = starts[:counts[t]] + t
        odds = np.exp(np.clip(ahead[at - 1], -30, 30))
        ahead[at] += np.log((e[0, 1] + e[1, 1] * odds) / (e[0, 0] + e[1, 0] * odds))
    for t in range(len(counts) - 1, 0, -1):
        at = starts[:counts[t]] + t
        odds = np.exp(np.clip(scores[at] + behind[at], -30, 30))
        behind[at - 1] = np.log((e[1, 0] + e[1, 1] * odds) / (e[0, 0] + e[0, 1] * odds))
    return ahead, behind


def summary(marginals: np.ndarray) -> np.ndarray:
    """What a document's score is made of: the likeliest word, all words, and their share."""
    if not len(marginals):
        return np.array([1.0, 0.0, 0.0, 0.0])
    likely = marginals[marginals > 0.05].sum()
    return np.array([1.0, marginals.max(), np.log1p(likely), 100 * likely / (len(marginals) + 20)])


def toxic_features(texts: list[str], toxic: np.ndarray) -> set[str]:
    """Features that only toxic documents hold, but for rare exceptions."""
    counts: tuple[Counter, Counter] = Counter(), Counter()
    for text, label in zip(texts, toxic):
        counts[label].update({f for w in set(text.split()) for f in features(w)})
    scale = max(1, len(toxic) - toxic.sum()) / max(1, toxic.sum())
    return {f for f, n in counts[1].items()
            if n >= LEAST_DOCS and n * scale >= LEAST_PRECISION * (n * scale + counts[0][f] + 0.5)}


def train(texts: list[str], toxic: np.ndarray, counts: np.ndarray | None = None) -> ToxicityModel:
    """Fit the field to weakly labelled words, then the document scale to ``toxic`` (0 or 1).

    Each text counts in proportion to ``counts``, all alike by default.
    """
    counts = np.ones(len(texts)) if counts is None or not len(counts) else counts / counts.mean()
    words, signs = Words(), toxic_features(texts, toxic)
    ids = [words(t) for t in texts]
    lengths = np.fromiter(map(len, ids), np.int64, len(ids))
    flat = np.concatenate([*ids, np.empty(0, np.int64)])
    if not len(flat) or not signs:
        return ToxicityModel(np.zeros(FEATURES, np.float32), np.zeros((2, 2)), FALLBACK)
    marked = np.fromiter((not signs.isdisjoint(features(w)) for w in words.index), bool, len(words.index))
    truth = marked[flat] & np.repeat(toxic.astype(bool), lengths)
    ends = np.frombuffer(words.ends, np.int8)[flat].astype(bool)
    ends[np.cumsum(lengths[lengths > 0]) - 1] = True
    ends[::TRAINED_CHAIN] = True
    weights, edges = _train_chains(words, flat, truth, ends, marked, np.repeat(counts, lengths))
    scores = np.array([weights[h].sum() for h in words.hashed])[flat]
    ahead, behind = forward_backward(scores, *chains(ends), edges)
    marginals = np.split(sigmoid(ahead + behind), np.cumsum(lengths)[:-1])
    return ToxicityModel(weights.astype(np.float32), edges, logistic(np.stack([summary(m) for m in marginals]), toxic, counts))


def _train_chains(words: Words, flat: np.ndarray, truth: np.ndarray, ends: np.ndarray,
                  marked: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and edges of largest likelihood, by gradient steps over the sentences."""
    chain = np.cumsum(ends) - ends
    suspicious = np.bincount(chain, marked[flat]) > 0
    kept = suspicious[chain] | (chain % PLAIN_CHAINS == 0)
    used, flat = np.unique(flat[kept], return_inverse=True)
    truth, counts, (starts, sizes) = truth[kept], counts[kept], chains(ends[kept])
    first = np.zeros(len(flat), bool)
    first[starts] = True
    follows = np.flatnonzero(~first)
    seen = np.bincount(2 * truth[follows - 1] + truth[follows], counts[follows], 4).reshape(2, 2)
    owner = np.repeat(np.arange(len(used)), [len(words.hashed[w]) for w in used])
    hashed = np.array([f for w in used for f in words.hashed[w]], np.int64)
    positive = np.bincount(flat, truth * counts, len(used))
    squares, edge_squares, edges = np.full(FEATURES, 1e-2), np.full((2, 2), 1e-2), np.zeros((2, 2))
    weights = np.full(FEATURES, -1.0 / (1 + len(PREFIXES)))
    for _ in range(STEPS):
        scores = np.bincount(owner, weights[hashed], len(used))[flat]
        ahead, behind = forward_backward(scores, starts, sizes, edges)
        missed = positive - np.bincount(flat, sigmoid(ahead + behind) * counts, len(used))
        gradient = np.bincount(hashed, missed[owner], FEATURES) - PENALTY * len(flat) / 1000 * weights
        odds, onward = ahead[follows - 1], scores[follows] + behind[follows]
        pairs = np.stack([edges[a, b] + a * odds + b * onward for a in (0, 1) for b in (0, 1)])
        pairs = np.exp(pairs - pairs.max(0))
        edge_gradient = seen - (pairs / pairs.sum(0) @ counts[follows]).reshape(2, 2)
        squares += gradient ** 2
        edge_squares += edge_gradient ** 2
        weights += RATE * gradient / np.sqrt(squares)
        edges += RATE * edge_gradient / np.sqrt(edge_squares)
    return weights, edges


def fit(docs: DataFrame, labels: DataFrame, most: int = DOCS_PER_LABEL) -> ToxicityModel:
    """Learn from about ``most`` documents of each label (0 or 1).

    ``labels`` has ``doc_id`` and ``toxic``. Null labels and texts are left out."""
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    rows = documents_of(docs.select("doc_id", "text"), per_label(docs.select("doc_id").join(known, "doc_id"), "toxic", "doc_id", most))
    sample = rows.where("text is not null").select("doc_id", "text", "toxic", "weight").toPandas().sort_values("doc_id")
    return train(sample.text.tolist(), sample.toxic.to_numpy(np.int64), sample.weight.to_numpy(np.float64))


def score(model: ToxicityModel, docs: DataFrame):
    """Column function: ``struct<score, spans>`` of a text.

    ``score`` is the probability that the document is toxic, from 0 to 1; ``spans`` are the
    ``start`` and ``end`` of its toxic words in characters. A null or empty text has no
    spans and the score of a text without any toxic word.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("score", pa.float64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
    state: dict[str, Words] = {}

    def marginals(words: Words, ids: list[np.ndarray]) -> list[np.ndarray]:
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.concatenate(ids)
        if not len(flat):
            return ids
        ends = np.frombuffer(words.ends, np.int8)[flat].astype(bool)
        ends[np.cumsum(lengths[lengths > 0]) - 1] = True
        ahead, behind = forward_backward(np.frombuffer(words.scores, np.float32)[flat], *chains(ends), sent.value.edges)
        return np.split(sigmoid(ahead + behind), np.cumsum(lengths)[:-1])

    @F.arrow_udf("struct<score: double, spans: array<struct<start: int, end: int>>>")
    def predict(texts: pa.Array) -> pa.Array:
        own, out = sent.value, []
        words = state.setdefault("words", Words(own.weights))
        texts, start = [t or "" for t in texts.to_pylist()], 0
        while start < len(texts):
            end = start
            chars = 0
            while end < len(texts) and chars < CHARS_AT_ONCE:
                chars += len(texts[end])
                end += 1
            words.trim()
            for text, p in zip(texts[start:end], marginals(words, [words(t) for t in texts[start:end]])):
                found = np.flatnonzero(p >= SPAN)
                places = [m.span() for m in re.finditer(r"\S+", text)] if len(found) else []
                out.append({"score": float(sigmoid(summary(p) @ own.scale)),
                            "spans": [{"start": places[i][0], "end": places[i][1]} for i in found.tolist()]})
            start = end
        return pa.array(out, kind)

    return predict
