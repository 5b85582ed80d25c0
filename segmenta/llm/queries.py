"""The corpus jobs: each applies one operator to a whole table under ``base_dir``.

``base_dir`` holds the Parquet tables ``documents``, ``labels``, ``pages`` and ``embeddings``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from segmenta.llm import (
    bpe, class_model, language, main_text, ngram_join, packing, quality, search, source_terms, toxicity, urls, vector_codes,
)
from segmenta.sources.tables import read_table

URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
TOXIC = 0.7
END_OF_DOCUMENT = 2


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")


def fold(doc_id: Column, folds: int) -> Column:
    """A fixed split of the documents, by their id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    encode, decode = bpe.codec(spark, tokenizer_file("byte_bpe_50k.json"))
    ids = documents(spark, base_dir).select("doc_id", encode("text").alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(bpe.ids_text(F.col("ids")), 256).alias("ids_sha256"),
                      F.sha2(decode("ids"), 256).alias("decoded_sha256"))


def classify_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document from its text and its metadata."""
    docs = documents(spark, base_dir)
    return quality.classify(docs, read_table(spark, base_dir, "labels"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 90% of their three-word sequences."""
    return ngram_join.near_duplicate_components(documents(spark, base_dir), size=3, percent=90)


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places of all documents' pieces in training sequences of 4096 tokens."""
    pieces = packing.pack(documents(spark, base_dir), tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of those that name theirs."""
    docs = documents(spark, base_dir).withColumn("held_out", fold(F.col("doc_id"), 3) == 1)
    model = language.fit(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", language.identify(model, docs)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def judge_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether to keep each page, by its url, the listed rules and its host's standing."""
    return urls.judge(read_table(spark, base_dir, "pages"), URL_RULES)


def search_similar(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best matches for every twentieth document among all others."""
    docs = documents(spark, base_dir)
    return search.top_k(docs, docs.where("doc_id % 20 = 0"))


def score_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = documents(spark, base_dir).select("doc_id", "text").withColumn("held_out", fold(F.col("doc_id"), 3) == 1)
    model = toxicity.fit(docs.where("not held_out"), read_table(spark, base_dir, "labels"))
    found = docs.select("doc_id", "held_out", toxicity.score(model, docs)("text").alias("found"))
    return found.select("doc_id", "held_out", "found.score", (F.col("found.score") >= TOXIC).cast("int").alias("predicted"),
                        "found.spans")


def score_language_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of every document under a class model learned from nine tenths of them."""
    docs = documents(spark, base_dir).select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 10) == 0
    model = class_model.fit(docs.where(~held_out))
    return class_model.score(model, docs).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def audit_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each source's use of words lies from the others in its language, and its own words."""
    return source_terms.divergence(documents(spark, base_dir))


def extract_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", main_text.extract("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def compress_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """An eight-byte code for every usable embedding, with its error."""
    coded, books = vector_codes.compress(read_table(spark, base_dir, "embeddings"))
    return coded.select(F.col("id").alias("vec_id"), "code", "error", "label_error",
                        F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256"))
