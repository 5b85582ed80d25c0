"""Exact BM25 search with an inverted index and block-max pruning.

Documents are indexed in shards. A shard's postings are grouped in cells, one for each
term and block of documents, with the largest impact in the cell. For a query, the cells'
maxima bound the score of every block. The blocks with the highest bounds are scored
first. Of the others, only those are scored whose bound exceeds the k-th best score so
far. Document frequencies and lengths are counted over the whole corpus, so scores agree
between shards, and the best of all shards' best are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from segmenta.llm.words import word_hashes
from segmenta.sources.tables import materialize

K1, B = 1.2, 0.75
BLOCK = 64  # documents
SHARD_WORDS = 2_000_000
QUERIES_AT_ONCE = 4000  # sent to all executors together
TERMS_AT_ONCE = 1_000_000


def _frequencies(docs: DataFrame) -> DataFrame:
    """``(term, docs)``, and the number of all words as that of the null term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total, size = [], 0, 0

        def rows() -> pa.RecordBatch:
            terms, n = np.unique(np.concatenate([*held, np.empty(0, np.uint64)]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(n)], ["term", "docs"])

        for batch in batches:
            for text in batch.column(0):
                found = word_hashes(text.as_py())
                held.append(np.unique(found))
                total, size = total + len(found), size + len(held[-1])
                if size > 4 * TERMS_AT_ONCE:
                    yield rows()
                    held, size = [], 0
        yield rows()
        yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([total], pa.int64())], ["term", "docs"])

    return docs.select("text").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))


SHARD = ("doc_ids array<long>, terms array<long>, term_ends array<int>, blocks array<int>, maxima array<float>, "
         "cell_ends array<int>, places array<int>, impacts array<float>")


def _shards(docs: DataFrame, mean_words: float) -> DataFrame:
    """One row per shard: its terms, their cells in order of blocks, and the cells' postings."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, held, size = [], [], 0

        def shard() -> pa.RecordBatch:
            lengths = np.fromiter(map(len, held), np.int64, len(held))
            parts = [np.unique(h, return_counts=True) for h in held]
            place = np.repeat(np.arange(len(held)), [len(t) for t, _ in parts])
            term, times = (np.concatenate(c) for c in zip(*parts))
            impact = (times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[place] / mean_words))).astype(np.float32)
            order = np.argsort(term.view(np.int64), kind="stable")
            term, place, impact = term.view(np.int64)[order], place[order].astype(np.int32), impact[order]
            block = place // BLOCK
            cells = np.flatnonzero(np.concatenate([[True], (term[1:] != term[:-1]) | (block[1:] != block[:-1])])[:len(term)])
            of_cell = term[cells]
            terms = np.flatnonzero(np.concatenate([[True], of_cell[1:] != of_cell[:-1]])[:len(cells)])
            columns = (np.array(keys, np.int64), of_cell[terms], np.append(terms[1:], len(cells)).astype(np.int32),
                       block[cells], np.maximum.reduceat(impact, cells), np.append(cells[1:], len(term)).astype(np.int32),
                       place, impact)
            return pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(np.array([0, len(c)], np.int32), pa.array(c)) for c in columns],
                [c.split()[0] for c in SHARD.split(", ")])

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = word_hashes(text.as_py())
                if len(found):
                    keys.append(key)
                    held.append(found)
                    size += len(found)
                if size > SHARD_WORDS:
                    yield shard()
                    keys, held, size = [], [], 0
        if held:
            yield shard()

    return docs.select("doc_id", "text").mapInArrow(index, SHARD)


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers of all half-open ranges, one after another."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _best(shard: dict[str, np.ndarray], terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the query's ``k`` best documents in the shard."""
    at = np.searchsorted(shard["terms"], terms)
    known = shard["terms"][np.minimum(at, len(shard["terms"]) - 1)] == terms
    at, weights = at[known], weights[known]
    cells = _ranges(shard["term_starts"][at], shard["term_ends"][at])
    weight = np.repeat(weights, shard["term_ends"][at] - shard["term_starts"][at])
    blocks, count = shard["blocks"][cells], len(shard["doc_ids"])
    bounds = np.bincount(blocks, weight * shard["maxima"][cells], -(-count // BLOCK))
    scores = np.zeros(count)

    def evaluate(wanted: np.ndarray) -> None:
        own = wanted[blocks]
        starts, ends = shard["cell_starts"][cells[own]], shard["cell_ends"][cells[own]]
        posts = _ranges(starts, ends)
        scores[:] += np.bincount(shard["places"][posts], np.repeat(weight[own], ends - starts) * shard["impacts"][posts], count)

    first = np.zeros(len(bounds), bool)
    first[np.argsort(-bounds, kind="stable")[:max(1, len(bounds) // 8)]] = True
    evaluate(first)
    least = np.partition(scores, -k)[-k] if count > k else 0.0
    evaluate(~first & (bounds * (1 + 1e-9) >= least) & (bounds > 0))
    cut = np.partition(scores, -k)[-k] if count > k else 0.0
    found = np.flatnonzero((scores >= cut) & (scores > 0))
    return found, scores[found]


def top_k(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, doc_id, score)``: the ``k`` best matches of each query's whole text.

    Both tables have ``doc_id`` and ``text``. A query's distinct words count once each. A
    query doesn't find the document of its own id. Equal scores rank by smaller id.
    Null and empty texts find nothing and aren't found.
    """
    spark = docs.sparkSession
    frequencies = materialize(_frequencies(docs))
    total = docs.count()
    words = frequencies.where("term is null").agg(F.sum("docs")).first()[0] or 0
    shards = materialize(_shards(docs, max(1.0, words / max(1, total))))

    @F.arrow_udf("array<long>")
    def terms(texts: pa.Array) -> pa.Array:
        return pa.array([np.unique(word_hashes(t.as_py())).view(np.int64) for t in texts], pa.list_(pa.int64()))

    idf = F.log(1 + (total - F.col("docs") + 0.5) / (F.col("docs") + 0.5))
    asked = materialize(
        queries.select(F.col("doc_id").alias("query_id"), F.explode(terms("text")).alias("term")).join(frequencies, "term")
        .groupBy("query_id").agg(F.collect_list(F.struct("term", idf.alias("weight"))).alias("terms"))
        .select("query_id", "terms.term", "terms.weight"))
    parts = math.ceil(asked.count() / QUERIES_AT_ONCE)
    found = None
    for part in range(parts):
        own = spark.sparkContext.broadcast(asked.where(F.pmod(F.xxhash64("query_id"), F.lit(parts)) == part).toArrow())
        some = materialize(_search(shards, own, k))
        own.destroy()  # executors hold one part of the queries at a time, however many there are
        found = some if found is None else found.union(some)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, doc_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "doc_id", "score")


def _search(shards: DataFrame, asked, k: int) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = asked.value
        ids = own.column("query_id").to_pylist()
        terms, weights = (own.column(c).combine_chunks() for c in ("term", "weight"))
        ends = terms.offsets.to_numpy()
        terms, weights = terms.values.to_numpy(), weights.values.to_numpy()
        for batch in batches:
            for row in range(len(batch)):
                shard = {name: batch.column(i)[row].values.to_numpy() for i, name in enumerate(batch.schema.names)}
                for name in ("term", "cell"):
                    shard[f"{name}_starts"] = np.concatenate([[0], shard[f"{name}_ends"][:-1]])
                out = []
                for i, query in enumerate(ids):
                    span = slice(ends[i], ends[i + 1])
                    found, scores = _best(shard, terms[span], weights[span], k + 1)
                    docs = shard["doc_ids"][found]
                    others = docs != query
                    order = np.lexsort((docs[others], -scores[others]))[:k]
                    out.append((np.full(len(order), query), docs[others][order], scores[others][order]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)],
                                                 ["query_id", "doc_id", "score"])

    return shards.mapInArrow(search, "query_id long, doc_id long, score double")
