"""Uploaded delimited case files, given line by line (file_name, line_no, line).

Files differ in delimiter (comma, semicolon, pipe, tab), column order and
column set, so everything is driven by each file's own header line:

* the delimiter is the candidate that splits the header into most fields
  (ties in the order above), after removing a leading byte-order mark;
* header names are trimmed and lose one pair of outer double quotes;
* data lines are split outside double quotes; inside quotes the delimiter is
  literal and a doubled quote stands for one quote;
* values bind to wanted columns by header name (first occurrence), never by
  position.

Splitting is done with Java regular expressions through Spark's built-in
``regexp_extract_all`` and ``rlike``: one literal pattern per delimiter, chosen
per row with ``CASE``, so the work stays in the JVM and scales with the lines.
Possessive quantifiers keep the patterns linear on long quoted values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from segmenta.functions import strip_ws
from segmenta.schema import WANTED_FILE_COLUMNS
from segmenta.sources.files import land_parquet

# Candidate delimiters in tie-breaking order.
DELIMITERS = [",", ";", "|", "\t"]
BOM = "\ufeff"
BROADCAST_CHARS = 16_000_000  # headers and names of all files that are sent to every task; beyond, lines are shuffled


def _esc(d: str) -> str:
    return {"|": r"\|", "\t": r"\t"}.get(d, d)


def _field(d: str) -> str:
    e = _esc(d)
    return f'"(?:[^"]++|"")*+"|[^{e}"]*+'


def _well_formed(d: str) -> str:
    f, e = _field(d), _esc(d)
    return f"^(?:{f})(?:{e}(?:{f}))*+$"


def _unclosed(d: str) -> str:
    f, e = _field(d), _esc(d)
    return f'^((?:(?:{f}){e})*+)"(?:[^"]++|"")*+$'


def _by_delimiter(delim: Column, build) -> Column:
    out = None
    for d in DELIMITERS:
        expr = build(d)
        out = F.when(delim == d, expr) if out is None else out.when(delim == d, expr)
    return out


def pattern_columns(delim: Column) -> list[Column]:
    """The file's splitting patterns as columns, so one expression serves every
    delimiter (Spark keeps the last compiled pattern, and rows of a file arrive
    together)."""
    return [_by_delimiter(delim, lambda d: F.lit(_well_formed(d))).alias("_re_line"),
            _by_delimiter(delim, lambda d: F.lit(_unclosed(d))).alias("_re_open"),
            _by_delimiter(delim, lambda d: F.lit(f"{_esc(d)}({_field(d)})")).alias("_re_field")]


def split_line(line: Column, delim: Column) -> Column:
    """struct(fields array<string>, n_fields int, status string) of a data line.

    ``status`` is ``ok``, ``empty``, ``unclosed_quote`` or ``malformed``. Fields
    keep their quotes; see :func:`unquote`. For an unclosed quote, ``n_fields``
    counts fields up to the line end. Needs the columns of :func:`pattern_columns`."""
    fields = F.regexp_extract_all(F.concat(delim, line), F.col("_re_field"), F.lit(1))
    prefix = F.expr("regexp_extract(line, _re_open, 1)")
    open_fields = F.regexp_extract_all(F.concat(delim, prefix), F.col("_re_field"), F.lit(1))
    return (F.when(line == "", F.struct(F.array().cast("array<string>").alias("fields"),
                                        F.lit(0).alias("n_fields"), F.lit("empty").alias("status")))
             .when(F.expr("line RLIKE _re_line"),
                   F.struct(fields.alias("fields"), F.size(fields).alias("n_fields"),
                            F.lit("ok").alias("status")))
             .when(F.expr("line RLIKE _re_open"),
                   F.struct(F.lit(None).cast("array<string>").alias("fields"),
                            F.size(open_fields).alias("n_fields"),
                            F.lit("unclosed_quote").alias("status")))
             .otherwise(F.struct(fields.alias("fields"), F.size(fields).alias("n_fields"),
                                 F.lit("malformed").alias("status"))))


def unquote(v: Column) -> Column:
    """Field text without its wrapping quotes (doubled quotes undone); empty is NULL."""
    inner = F.regexp_replace(F.regexp_extract(v, r'^"(.*)"$', 1), '""', '"')
    val = F.when(v.startswith('"') & v.endswith('"') & (F.length(v) >= 2), inner).otherwise(v)
    return F.when(val != "", val)


def detect_file_layout(lines: DataFrame) -> DataFrame:
    """Per file: delimiter, header field count, cleaned header names, BOM flag."""
    head = lines.where(F.col("line_no") == 1).select("file_name", "line")
    has_bom = F.col("line").startswith(BOM)
    text = F.when(has_bom, F.expr("substring(line, 2)")).otherwise(F.col("line"))
    counts = [F.struct(F.size(F.split(text, _esc(d), -1)).alias("n"),
                       F.lit(-i).alias("o"), F.lit(d).alias("d"))
              for i, d in enumerate(DELIMITERS)]
    best = F.greatest(*counts)
    h = head.select("file_name", has_bom.alias("has_bom"), text.alias("_h"), best["d"].alias("delimiter"))
    raw = _by_delimiter(F.col("delimiter"), lambda d: F.split(F.col("_h"), _esc(d), -1))
    names = F.transform(raw, lambda x: F.regexp_replace(strip_ws(x), r'^"(.*)"$', "$1"))
    return h.select("file_name", "delimiter", F.size(raw).cast("int").alias("n_columns"),
                    names.alias("header_columns"), "has_bom")


def conform_file_columns(layout: DataFrame, wanted=WANTED_FILE_COLUMNS) -> DataFrame:
    """Per file and wanted column: present, 1-based first position, and how many
    wanted columns the file has."""
    w = F.array(*[F.lit(c) for c in wanted])
    rows = layout.select("file_name", "header_columns", F.explode(w).alias("column_name"))
    pos = F.array_position(F.col("header_columns"), F.col("column_name")).cast("int")
    rows = rows.select("file_name", "column_name", (pos > 0).alias("present"),
                       F.when(pos > 0, pos).alias("position"))
    n = F.count(F.when(F.col("present"), 1)).over(Window.partitionBy("file_name"))
    return rows.select("*", n.cast("int").alias("n_present"))


def parsed_lines(lines: DataFrame, layout: DataFrame) -> DataFrame:
    """Data lines joined to their file's layout (one row per file) and split."""
    data = lines.where(F.col("line_no") > 1)
    files = layout.select("file_name", "delimiter", "n_columns", "header_columns",
                          *pattern_columns(F.col("delimiter")))
    size = layout.agg(F.sum(F.length("file_name") + F.length(F.concat_ws(",", "header_columns")))).first()[0]
    if (size or 0) <= BROADCAST_CHARS:
        files = F.broadcast(files)
    j = data.join(files, "file_name", "inner")
    return j.withColumn("_s", split_line(F.col("line"), F.col("delimiter")))


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Data lines that cannot be parsed against their header, with the reason."""
    s = F.col("_s")
    reason = (F.when(s["status"] == "empty", "empty")
               .when(s["status"] == "unclosed_quote", "unclosed_quote")
               .when((s["status"] != "ok") | (s["n_fields"] != F.col("n_columns")), "field_count"))
    return (parsed.select("file_name", "line_no", s["n_fields"].cast("int").alias("n_fields"),
                          F.col("n_columns").cast("int").alias("expected"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def well_formed_lines(parsed: DataFrame) -> DataFrame:
    s = F.col("_s")
    return parsed.where((s["status"] == "ok") & (s["n_fields"] == F.col("n_columns")))


def ingest(lines: DataFrame, wanted=WANTED_FILE_COLUMNS) -> dict:
    """Parse every file into one table of wanted columns bound by header name.

    Returns frames: ``rows`` (file_name, line_no, one text column per wanted
    column), ``columns`` (the per-file column report), ``malformed`` and
    ``skipped`` (files with none of the wanted columns)."""
    layout = detect_file_layout(lines)
    report = conform_file_columns(layout, wanted)
    usable = report.where(F.col("n_present") > 0).select("file_name").distinct()
    skipped = (report.where(F.col("n_present") == 0).select("file_name").distinct()
               .join(layout, "file_name").select("file_name", "delimiter", "header_columns"))
    parsed = parsed_lines(lines.join(usable, "file_name", "left_semi"), layout)
    good = well_formed_lines(parsed)
    # One array expression pulls every wanted value by its header position.
    positions = F.array(*[F.array_position(F.col("header_columns"), F.lit(c)).cast("int")
                          for c in wanted])
    picked = F.transform(positions, lambda p: F.when(p > 0, F.try_element_at(F.col("_s.fields"), p)))
    rows = (good.select("file_name", "line_no", picked.alias("_vals"))
            .select("file_name", "line_no",
                    *[unquote(F.col("_vals")[i]).alias(c) for i, c in enumerate(wanted)]))
    return {"rows": rows, "columns": report, "malformed": malformed_lines(parsed),
            "skipped": skipped, "layout": layout}


def write_ingest(parts: dict, out_dir: str) -> DataFrame:
    """Write the landing table (replacing the previous one) and the reports;
    return the landing table read back."""
    land_parquet(parts["columns"], f"{out_dir}/column_report", best_effort=False)
    land_parquet(parts["malformed"], f"{out_dir}/quarantine", best_effort=False)
    land_parquet(parts["skipped"], f"{out_dir}/skipped_files", best_effort=False)
    return land_parquet(parts["rows"], f"{out_dir}/landing", best_effort=False)


INT_RE = r"^[+-]?[0-9]+$"
DOUBLE_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Per file and header column (first occurrence of a name): the narrowest
    of int, bigint, double, boolean, string that fits every non-empty value of
    the well-formed lines, and the count of non-empty values."""
    layout = detect_file_layout(lines)
    good = well_formed_lines(parsed_lines(lines, layout))
    cells = good.select("file_name", F.posexplode("_s.fields").alias("pos", "raw"))
    v = unquote(F.col("raw"))
    is_int = v.rlike(INT_RE) & v.try_cast("int").isNotNull()
    is_big = v.rlike(INT_RE) & v.try_cast("bigint").isNotNull()
    is_dbl = v.rlike(DOUBLE_RE)
    is_bool = F.lower(v).isin("true", "false")
    stats = (cells.where(v.isNotNull())
             .groupBy("file_name", "pos")
             .agg(F.count(F.lit(1)).alias("non_empty"), F.bool_and(is_int).alias("i"),
                  F.bool_and(is_big).alias("b"), F.bool_and(is_dbl).alias("d"),
                  F.bool_and(is_bool).alias("t")))
    cols = layout.select("file_name", F.posexplode("header_columns").alias("pos", "column_name"))
    first = cols.groupBy("file_name", "column_name").agg(F.min("pos").alias("pos"))
    t = (F.when(F.col("non_empty").isNull() | (F.col("non_empty") == 0), "string")
          .when(F.col("i"), "int").when(F.col("b"), "bigint").when(F.col("d"), "double")
          .when(F.col("t"), "boolean").otherwise("string"))
    return (first.join(stats, ["file_name", "pos"], "left")
            .select("file_name", "column_name", t.alias("inferred_type"),
                    F.coalesce("non_empty", F.lit(0)).cast("bigint").alias("non_empty")))
