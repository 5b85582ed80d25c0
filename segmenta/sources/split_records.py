"""Uploaded records whose quoted values contain line breaks, put together again.

An upload is given line by line, so a quoted note with a line break arrives as several
lines. A line is open if it holds an odd number of double quotes: it starts or ends such a
note. A record runs from one open line to the next, if their joined text then has as many
fields as the header. An open line that ends one record does not start another.

No text is joined to find that out. Each line is split as if a quote were open before it, and
only the numbers of fields are added up, so a stray quote that is closed a million lines
later, or never, costs one counter. Files are read in blocks of lines, with one row per
block handed on to the next, so one very long file is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from segmenta.sources.delimited import detect_file_layout, malformed_lines, parsed_lines, split_line, well_formed_lines
from segmenta.sources.tables import materialize

LINES_AT_ONCE = 10_000


def _sum(a: Column, b: Column) -> Column:
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


def _over_earlier_lines(rows: DataFrame, name: str, value: Column, total: Callable, add: Callable) -> DataFrame:
    """``rows`` with ``total`` of ``value`` over all earlier lines of the same file."""
    block = F.floor(F.col("line_no") / LINES_AT_ONCE)
    rows = rows.withColumn("_block", block).withColumn("_value", value)
    before = (Window.unboundedPreceding, -1)
    blocks = (rows.groupBy("file_name", "_block").agg(total("_value").alias("_sum"))
              .select("file_name", "_block", total("_sum").over(
                  Window.partitionBy("file_name").orderBy("_block").rowsBetween(*before)).alias("_carried")))
    within = total("_value").over(Window.partitionBy("file_name", "_block").orderBy("line_no").rowsBetween(*before))
    return (rows.withColumn("_within", within).join(blocks, ["file_name", "_block"])
            .withColumn(name, add(F.col("_within"), F.col("_carried")))
            .drop("_block", "_value", "_within", "_carried"))


def _spans(lines: DataFrame) -> DataFrame:
    """Per open line: the next open line, and whether the text from one to the other is a record."""
    continued = (lines.withColumn("_text", F.col("line")).withColumn("line", F.concat(F.lit('"'), "line"))
                 .withColumn("_rest", F.when(F.col("opened").isNotNull(), split_line(F.col("line"), F.col("delimiter"))))
                 .withColumn("line", F.col("_text")))
    expected = F.when(F.col("open"), "ok").otherwise("unclosed_quote")
    own, rest = F.col("_s"), F.col("_rest")
    start = F.struct(F.col("line_no").alias("first"), F.lit(None).cast("bigint").alias("last"),
                     (own["status"] == "unclosed_quote").alias("fits"), own["n_fields"].alias("n"))
    middle = F.struct(F.col("opened").alias("first"), F.when(F.col("open"), F.col("line_no")).alias("last"),
                      (rest["status"] == expected).alias("fits"), rest["n_fields"].alias("n"))
    parts = continued.select("file_name", "n_columns", F.inline(F.array_compact(F.array(
        F.when(F.col("open"), start), F.when(F.col("opened").isNotNull(), middle)))))
    fits = F.bool_and("fits") & F.max("last").isNotNull() & (F.sum(F.col("n") - 1) + 1 == F.max("n_columns"))
    return (parts.groupBy("file_name", "first").agg(F.max("last").alias("last"), fits.alias("fits"))
            .select("file_name", F.col("first").alias("line_no"), "last", F.coalesce("fits", F.lit(False)).alias("fits")))


def _records(spans: DataFrame) -> DataFrame:
    """The spans that are read as records: of successive ones that share a line, every other."""
    numbered = _over_earlier_lines(spans, "number", F.lit(1), F.sum, _sum)
    chained = _over_earlier_lines(numbered, "broken", F.when(~F.col("fits"), F.col("number") + 1), F.max, F.greatest)
    place = F.col("number") - F.coalesce("broken", F.lit(0))
    return chained.where(F.col("fits") & (place % 2 == 0)).select("file_name", F.col("line_no").alias("first_line"), "last")


def rejoin(lines: DataFrame) -> dict[str, DataFrame]:
    """``records`` (file_name, first_line, last_line, fields) of all files, and the lines that
    belong to none as ``malformed``.

    Fields are in header order and unquoted; an empty one is ''. A record is one row, so its
    text has to fit in memory. Files without a first line have no records."""
    parsed = parsed_lines(lines, detect_file_layout(lines))
    quotes = F.length("line") - F.length(F.replace(F.col("line"), F.lit('"'), F.lit("")))
    parsed = parsed.withColumn("open", quotes % 2 == 1)
    parsed = _over_earlier_lines(parsed, "opened", F.when(F.col("open"), F.col("line_no")), F.max, F.greatest)
    joined = _records(materialize(_spans(parsed)))
    # A record takes its two open lines, and all lines between them, which follow the first.
    keys = joined.select("file_name", "first_line", F.inline(F.array(
        F.struct(F.col("first_line").alias("key"), F.lit(True).alias("open")),
        F.struct(F.col("first_line").alias("key"), F.lit(False).alias("open")),
        F.struct(F.col("last").alias("key"), F.lit(True).alias("open")))))
    placed = (parsed.withColumn("key", F.when(F.col("open"), F.col("line_no")).otherwise(F.col("opened")))
              .join(keys, ["file_name", "key", "open"], "left"))
    alone, split = placed.where("first_line is null"), placed.where("first_line is not null")
    whole = (split.groupBy("file_name", "first_line", "delimiter", "_re_line", "_re_open", "_re_field")
             .agg(F.max("line_no").alias("last_line"), F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_lines"))
             .withColumn("line", F.array_join("_lines.line", "\n"))
             .withColumn("_s", split_line(F.col("line"), F.col("delimiter"))))
    single = well_formed_lines(alone).withColumn("first_line", F.col("line_no")).withColumn("last_line", F.col("line_no"))
    columns = ["file_name", "first_line", "last_line", F.transform("_s.fields", _plain).alias("fields")]
    return {"records": single.select(*columns).unionByName(whole.select(*columns)), "malformed": malformed_lines(alone)}


def _plain(value: Column) -> Column:
    """A field without its wrapping quotes, otherwise unchanged."""
    inner = F.replace(F.substring(value, F.lit(2), F.length(value) - 2), F.lit('""'), F.lit('"'))
    return F.when(value.startswith('"') & value.endswith('"') & (F.length(value) >= 2), inner).otherwise(value)
