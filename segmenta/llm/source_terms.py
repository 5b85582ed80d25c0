"""How the sources of a language differ in the words that they use.

A term is a run of letters: A-Z in lower case, and every character beyond ASCII. Each document
becomes a sparse vector of term counts. The vocabulary of a language is every term in at least
``min_docs`` of its documents, without a limit of size. It stays a table, since it grows with
the corpus: a term is its own index, so no vocabulary is sent to the driver or the executors.

The vectors are summed for each group, that is each source within a language. A group gives a
term ``share = 1 + floor(10^9 * (count + 1) / (N + V))``, with its ``N`` occurrences of the ``V``
terms. Two shares differ by ``floor((p - q)^2 / q)``. All of this is whole-number arithmetic, so
results are exact and do not depend on the order of rows.

A pair of groups is compared over the whole vocabulary without listing the terms that one of
them lacks. All these have the same share there, so only the number of terms with each count
matters for them; terms of both groups correct the sum one by one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from segmenta.sources.tables import materialize

TERMS_AT_ONCE = 500_000  # distinct terms that a task counts before it hands them on
SCALE = 1_000_000_000
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The text's terms in order, as UTF-8."""
    return (text or b"").translate(LETTERS).split(b" ")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: dict[tuple, Counter] = defaultdict(Counter)
    in_docs: dict[tuple, Counter] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for group, counts in seen.items():
            held = in_docs[group]
            for name in (counts, held):
                name.pop(b"", None)
            yield pa.RecordBatch.from_arrays(
                [pa.array([value] * len(counts), pa.string()) for value in group]
                + [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64()),
                   pa.array([held[term] for term in counts], pa.int64())], ["lang", "source", "term", "n", "docs"])
        seen.clear()
        in_docs.clear()

    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            found = terms_of(text)
            seen[lang, source].update(found)
            in_docs[lang, source].update(set(found))
            if sum(map(len, seen.values())) > TERMS_AT_ONCE:
                yield from counted()
    yield from counted()


def vocabulary(docs: DataFrame, min_docs: int) -> DataFrame:
    """One row per term kept of a language: ``n`` occurrences, and those of each source that has any."""
    counts = docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        _count, "lang string, source string, term binary, n long, docs long")
    # Tasks hand on each term of a group about once, so one shuffle by term serves both sums.
    by_source = (counts.repartition("lang", "term").groupBy("lang", "term", "source")
                 .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    return (by_source.groupBy("lang", "term")
            .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("sources"))
            .where(F.col("docs") >= min_docs).drop("docs"))


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _share(count: Column, total: Column, size: Column) -> Column:
    return _div((count + 1).cast("decimal(20,0)") * SCALE, total + size) + 1


def _gap(p: Column, q: Column) -> Column:
    return _div((p - q) * (p - q), q)


def divergence(docs: DataFrame, min_docs: int = 3, top: int = 200, lang_col: str = "lang", source_col: str = "source",
               text_col: str = "text") -> DataFrame:
    """Rows ``(lang, source, part, item, value, rank)`` for every group of ``docs``.

    In part ``pair``, ``item`` is each other source of the language and ``value`` how far the
    group's shares lie from those of that source, over the whole vocabulary. In part ``term``,
    ``item`` is each of the ``top`` terms that the group uses more than the language as a whole,
    and ``value`` by how much. ``rank`` starts at 1 for each group and part; equal values
    are ranked by item.

    Null languages, sources and texts count as empty ones. A group without terms is compared
    like any other. A language without a vocabulary has pairs of value 0; one with a single source
    has none. An empty table gives no rows. Repeated rows are documents of their own; other columns are
    not read.
    """
    docs = docs.select(*[F.coalesce(docs[name], F.lit("")).alias(to)
                         for name, to in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    terms = materialize(vocabulary(docs, min_docs))
    counts = terms.select("lang", "term", F.col("n").alias("lang_n"), F.inline("sources"))
    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("size"), F.sum("n").alias("lang_total"))
    groups = materialize(
        docs.select("lang", "source").distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("known")), ["lang", "source"], "left")
        .join(langs, "lang", "left").na.fill(0, ["total", "known", "size", "lang_total"])
        .withColumn("absent", F.when(F.col("size") > 0, _share(F.lit(0), F.col("total"), F.col("size")))))
    shares = (counts.join(groups, ["lang", "source"])
              .withColumn("share", _share(F.col("n"), F.col("total"), F.col("size"))))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    # Ranked apart, so that each task drops terms beyond the limit before they are shuffled.
    return (_pairs(shares, groups).withColumn("rank", rank)
            .unionByName(_terms(shares).withColumn("rank", rank).where(F.col("rank") <= top)))


def _terms(shares: DataFrame) -> DataFrame:
    usual = _share(F.col("lang_n"), F.col("lang_total"), F.col("size"))
    return (shares.withColumn("usual", usual).where(F.col("share") > F.col("usual"))
            .select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"),
                    _gap(F.col("share"), F.col("usual")).alias("value")))


def _pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    ends = {side: groups.select("lang", *[F.col(c).alias(f"{side}_{c}") for c in ("source", "absent", "known")]) for side in "ab"}
    key = ["lang", "a_source", "b_source"]

    # Terms of both sources: their own gap replaces the two that the sums below assume.
    held = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "share", "absent")).alias("held"))
    both = held.select("lang", F.explode("held").alias("a"), "held").select("lang", "a", F.explode("held").alias("b"))
    p, q = F.col("a.share"), F.col("b.share")
    shared = (both.where("a.source != b.source")
              .groupBy("lang", F.col("a.source").alias("a_source"), F.col("b.source").alias("b_source"))
              .agg(F.sum(_gap(p, q) - _gap(p, F.col("b.absent")) - _gap(F.col("a.absent"), q)).alias("correction"),
                   F.count(F.lit(1)).alias("common")))

    # Terms of one source against the share of an absent term in the other, by their number.
    alike = shares.groupBy("lang", "source", "share").agg(F.count(F.lit(1)).alias("n"))
    known = {side: alike.select("lang", F.col("source").alias(f"{side}_source"), "share", "n") for side in "ab"}
    first = (known["a"].join(ends["b"], "lang").groupBy(*key)
             .agg(F.sum(F.col("n") * _gap(F.col("share"), F.col("b_absent"))).alias("first")))
    second = (known["b"].join(ends["a"], "lang").groupBy(*key)
              .agg(F.sum(F.col("n") * _gap(F.col("a_absent"), F.col("share"))).alias("second")))

    sizes = groups.groupBy("lang").agg(F.max("size").alias("size"))
    pairs = ends["a"].join(ends["b"], "lang").where("a_source != b_source").join(sizes, "lang")
    for part in (shared, first, second):
        pairs = pairs.join(part, key, "left")
    pairs = pairs.na.fill(0, ["correction", "common", "first", "second"])
    neither = F.col("size") - F.col("a_known") - F.col("b_known") + F.col("common")
    value = F.col("first") + F.col("second") + F.col("correction") + neither * _gap(F.col("a_absent"), F.col("b_absent"))
    return pairs.select("lang", F.col("a_source").alias("source"), F.lit("pair").alias("part"), F.col("b_source").alias("item"),
                        F.coalesce(value, F.lit(0)).alias("value"))
