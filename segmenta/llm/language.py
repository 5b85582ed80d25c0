"""Language identification: multinomial naive Bayes over hashed character n-grams.

The model is a matrix of log-probabilities, one row for each n-gram bucket and one
column for each language, which is sent to the executors. A text is scored by its
n-gram counts in numpy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from segmenta.llm.samples import per_label

BUCKETS = 1 << 15
SMOOTHING = 0.5
DOCS_PER_LANGUAGE = 10_000
EVIDENCE = 50  # n-grams that count as independent evidence at most
CHARS_AT_ONCE = 1 << 20
UNKNOWN = "und"
DOUBTFUL = -2.0  # likeness from which a text is measured again by its words alone
WORD = re.compile(r"(?<!\w)[^\W\d_]+(?!\w)")


class LanguageModel(NamedTuple):
    languages: list[str]
    log_prob: np.ndarray  # (BUCKETS, languages), float32
    usual: np.ndarray  # mean log-probability of an n-gram in each language's own texts


def gram_counts(text: str) -> np.ndarray:
    """How often the text's pairs and triples of characters fall in each bucket."""
    out = np.zeros(BUCKETS, np.int64)
    for start in range(0, max(1, len(text)), CHARS_AT_ONCE):
        part = f" {text[start:start + CHARS_AT_ONCE + 2].lower()} "
        c = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32)
        pairs = c[:-1] * np.uint32(0x9E3779B1) ^ c[1:] * np.uint32(0x85EBCA77)
        triples = pairs[:-1] * np.uint32(0xC2B2AE3D) ^ c[2:] * np.uint32(0x27D4EB2F)
        for h in (pairs, triples):
            out += np.bincount((h * np.uint32(0x165667B1)) >> np.uint32(17), minlength=BUCKETS)
    return out


def fit(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id",
        most: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Learn from about ``most`` documents of each language; null languages and texts are left out."""
    docs = docs.select(docs[id_col].alias("id"), docs[lang_col].alias("lang"), docs[text_col].alias("text"))
    sample = per_label(docs.where("text is not null"), "lang", "id", most).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                totals[lang] = totals.get(lang, 0) + gram_counts(text)
        for lang, counts in totals.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int64()),
                                              pa.array(counts[at])], ["lang", "bucket", "n"])

    counts = (sample.mapInArrow(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts.lang.unique())
    seen = np.zeros((BUCKETS, len(languages)))
    for i, lang in enumerate(languages):
        own = counts[counts.lang == lang]
        seen[own.bucket, i] = own.n
    table = seen + SMOOTHING
    log_prob = np.log(table / table.sum(0))
    return LanguageModel(languages, log_prob.astype(np.float32), (seen * log_prob).sum(0) / seen.sum(0))


def _word_likeness(model: LanguageModel, text: str) -> float:
    """Likeness of the text's words alone, without numbers, codes and signs."""
    counts = gram_counts(" ".join(WORD.findall(text)))
    at = np.flatnonzero(counts)
    total = counts[at]
    return float((total @ model.log_prob[at].astype(np.float64) / max(1, total.sum()) - model.usual).max())


def identify(model: LanguageModel, docs: DataFrame):
    """Column function: ``struct<lang, score, likeness>`` of a text.

    ``score`` is the language's posterior probability among the learned ones, near 1 also for a
    text in none of them. ``likeness`` tells these apart: it is the mean log-probability of the
    text's n-grams less that of the language's own texts, about 0 for a text like them. A text
    that is null or has no letter is ``und`` with score 0 and no likeness, as is any text if no
    language was learned.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("likeness", pa.float64())])

    @F.arrow_udf("struct<lang: string, score: double, likeness: double>")
    def predict(texts: pa.Array) -> pa.Array:
        own, out = sent.value, []
        for text in texts:
            text = text.as_py()
            if not text or not own.languages or not any(map(str.isalpha, text)):
                out.append({"lang": UNKNOWN, "score": 0.0, "likeness": None})
                continue
            counts = gram_counts(text)
            at = np.flatnonzero(counts)
            total = counts[at]
            mean = total @ own.log_prob[at].astype(np.float64) / total.sum()
            odds = np.exp((mean - mean.max()) * min(EVIDENCE, total.sum()))
            best = int(mean.argmax())
            likeness = float(mean[best] - own.usual[best])
            if likeness < DOUBTFUL and WORD.search(text):
                likeness = max(likeness, _word_likeness(own, text))
            out.append({"lang": own.languages[best], "score": float(odds[best] / odds.sum()), "likeness": likeness})
        return pa.array(out, kind)

    return predict
