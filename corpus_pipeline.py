"""From raw documents to packed training sequences, one written stage after another.

Each stage takes ``(spark, docs, base_dir)`` and works on all that the one before it kept.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from segmenta.llm import language, ngram_join, packing, quality
from segmenta.llm.queries import END_OF_DOCUMENT, tokenizer_file
from segmenta.sources.tables import materialize, read_table

LEAST_CERTAIN = 0.5  # language score below which a text is taken for no language
LEAST_LIKE = -3.5  # likeness to its nearest language below which a text is taken for none of them


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return docs.where(quality.accepted(quality.fit(docs, read_table(spark, base_dir, "labels")), docs))


def keep_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without letters, and those that resemble no language of the corpus."""
    found = language.identify(language.fit(docs), docs)("text")
    return docs.where((found["lang"] != language.UNKNOWN) & (found["score"] >= LEAST_CERTAIN) & (found["likeness"] >= LEAST_LIKE))


def keep_distinct(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id.

    Where ids are missing or occur more than once, rows are numbered instead, so that different
    texts with the same id both stay."""
    columns = docs.columns
    if not docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        docs = materialize(docs.withColumnRenamed("doc_id", "own_id").withColumn("doc_id", F.monotonically_increasing_id()))
    groups = ngram_join.near_duplicate_components(docs)
    kept = ngram_join.with_ids(docs, groups.where("doc_id != component_id").select("doc_id"), keep=False)
    return kept.drop("doc_id").withColumnRenamed("own_id", "doc_id").select(columns) if "own_id" in kept.columns else kept.select(columns)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT)


STAGES = [("quality", keep_good), ("language", keep_language), ("near duplicates", keep_distinct), ("packing", pack)]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each is written before the next reads it."""
    docs = read_table(spark, base_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir))
    return docs
