"""Quality classifier by co-training on two views of a document.

One classifier sees only the text (how characters and words follow each other), the other
only the metadata (source, language and size). Both start from the labelled documents. In
each round, each labels those documents of an unlabelled pool that it is sure of for the
other to learn from. A last regression on the labelled documents calibrates and combines
the two, so that a view that tells little counts for little.
"""

from __future__ import annotations

from operator import eq
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType

from segmenta.llm.regression import logistic, sigmoid
from segmenta.llm.samples import documents_of, per_label

DOCS_PER_LABEL = 5000
POOL = 10_000  # unlabelled documents to exchange labels on
ROUNDS = 2
SURE = 0.97
KEEP = 0.3  # documents less likely to be good than this are rejected
BYTE_CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r", ".,;:'\"?()-")
METADATA_BUCKETS = 64
TEXT_FEATURES = 68


class QualityModel(NamedTuple):
    """Weights, each with an intercept first; those of ``both`` are for the two views' log-odds."""

    text: np.ndarray
    metadata: np.ndarray
    both: np.ndarray


def byte_classes() -> np.ndarray:
    """A class for each byte: six named ones, other ASCII, and parts of other letters."""
    table = np.full(256, 7)
    table[:128] = 6
    for i, members in enumerate(BYTE_CLASSES):
        table[[*members.encode()]] = i
    return table


CLASS_OF = byte_classes()


def describe(text: str | None) -> list[float]:
    """How often each class of bytes follows each other, and how words repeat and look."""
    data = CLASS_OF[np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)]
    steps = np.bincount(data[:-1] * 8 + data[1:], minlength=64) / max(1, len(data) - 1)
    found = (text or "").split()
    n = max(1, len(found))
    return [*np.sqrt(steps).tolist(), sum(map(eq, found, found[1:])) / n, len(set(found)) / n ** 0.9,
            min(3.0, len(text or "") / n / 10), sum(map(str.isupper, found)) / n]


@F.arrow_udf(ArrayType(DoubleType()))
def text_view(texts: pa.Array) -> pa.Array:
    return pa.array([describe(t.as_py()) for t in texts], pa.list_(pa.float64()))


def metadata_view(docs: DataFrame) -> Column:
    """Buckets of the source, the language and the order of size; nulls are a value of their own."""
    size = F.floor(F.log2(F.greatest(F.coalesce(docs["n_chars"], F.lit(0)), F.lit(0)) + F.lit(1)))
    values = [F.coalesce(c.cast("string"), F.lit("")) for c in (docs["source"], docs["lang"], size)]
    return F.array(*[F.pmod(F.xxhash64(F.lit(i), v), F.lit(METADATA_BUCKETS)).cast("int") for i, v in enumerate(values)])


def _views(found: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Both views of sampled rows, with intercepts, their labels and their weights."""
    text, metadata = np.ones((len(found), 1 + TEXT_FEATURES)), np.zeros((len(found), 1 + METADATA_BUCKETS))
    metadata[:, 0] = 1
    if len(found):
        text[:, 1:] = np.stack(found.text)
        np.add.at(metadata, (np.arange(len(found))[:, None], 1 + np.stack(found.buckets)), 1)
    return text, metadata, found.part.to_numpy(np.float64), found.weight.to_numpy(np.float64)


def fit(docs: DataFrame, labels: DataFrame, most: int = DOCS_PER_LABEL, pool: int = POOL) -> QualityModel | None:
    """Learn from about ``most`` labelled documents of each quality (0 or 1) and ``pool`` others.

    ``labels`` has ``doc_id`` and ``quality``; rows with a null are left out. Without
    documents of both qualities there is no model (None), and :func:`score` keeps all.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("part"))
    ids = docs.select("doc_id").join(known, "doc_id", "left").fillna(-1, ["part"])
    rows = documents_of(docs.select("doc_id", "text", "source", "lang", "n_chars"),
                        per_label(ids.where("part >= 0"), "part", "doc_id", most), per_label(ids.where("part < 0"), "part", "doc_id", pool))
    found = rows.select("part", "weight", text_view("text").alias("text"), metadata_view(rows).alias("buckets")).toPandas()
    *labelled, quality, counts = _views(found[found.part >= 0])
    if len(set(quality)) < 2:
        return None
    *others, _, other_counts = _views(found[found.part < 0])
    learned = [(view, quality, counts) for view in labelled]
    for step in range(ROUNDS + 1):
        weights = [logistic(*rows) for rows in learned]
        if step == ROUNDS:
            break
        for teacher, learner in ((0, 1), (1, 0)):
            good = sigmoid(others[teacher] @ weights[teacher])
            sure = (good >= SURE) | (good <= 1 - SURE)
            learned[learner] = (np.concatenate([labelled[learner], others[learner][sure]]),
                                np.concatenate([quality, good[sure].round()]),
                                np.concatenate([counts, other_counts[sure]]))
    odds = np.stack([np.ones(len(quality)), *(x @ w for x, w in zip(labelled, weights))], 1)
    return QualityModel(*weights, logistic(odds, quality, counts))


def _odds(model: QualityModel, docs: DataFrame) -> tuple[Column, Column]:
    """Log-odds of good quality by the text and by the metadata."""
    first, weights = float(model.text[0]), model.text[1:]

    @F.arrow_udf(DoubleType())
    def text_odds(texts: pa.Array) -> pa.Array:
        return pa.array([first + float(weights @ describe(t.as_py())) for t in texts], pa.float64())

    known = F.array(*map(F.lit, model.metadata[1:].tolist()))
    return text_odds(docs["text"]), F.aggregate(metadata_view(docs), F.lit(float(model.metadata[0])), lambda s, i: s + F.get(known, i))


def _good(odds: Column) -> Column:
    return 1 / (1 + F.exp(-odds))


def _combined(model: QualityModel, text: Column, metadata: Column) -> Column:
    start, of_text, of_metadata = map(float, model.both)
    return _good(F.lit(start) + F.lit(of_text) * text + F.lit(of_metadata) * metadata)


def accepted(model: QualityModel | None, docs: DataFrame) -> Column:
    """Whether to keep a row of ``docs``; all, without a model."""
    return F.lit(True) if model is None else _combined(model, *_odds(model, docs)) >= KEEP


def score(model: QualityModel | None, docs: DataFrame) -> DataFrame:
    """``(doc_id, text_score, metadata_score, score, keep)`` of every row.

    Scores are probabilities of good quality. A null text is scored as an empty one; a null
    source, language or size as a value of its own.
    """
    if model is None:
        certain = [F.lit(1.0).alias(name) for name in ("text_score", "metadata_score", "score")]
        return docs.select("doc_id", *certain, F.lit(True).alias("keep"))
    text, metadata = _odds(model, docs)
    scored = docs.select("doc_id", text.alias("text_odds"), metadata.alias("metadata_odds"))
    both = _combined(model, F.col("text_odds"), F.col("metadata_odds"))
    return scored.select("doc_id", _good(F.col("text_odds")).alias("text_score"), _good(F.col("metadata_odds")).alias("metadata_score"),
                         both.alias("score"), (both >= KEEP).alias("keep"))


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on the labelled documents, then score all."""
    return score(fit(docs, labels), docs)
