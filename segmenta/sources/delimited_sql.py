"""Independent SQL (DuckDB dialect) stating what the upload-file queries return.

DuckDB's regular expressions (RE2) never backtrack, so the field grammar is
written with plain quantifiers here."""

from segmenta.functions.sql_text import strip
from segmenta.schema import WANTED_FILE_COLUMNS

_DELIMS = [(",", ","), (";", ";"), ("|", "\\|"), ("\t", "\\t")]


def _field(e: str) -> str:
    return f'"(?:[^"]|"")*"|[^{e}"]*'


def _case(build) -> str:
    parts = " ".join(f"WHEN delimiter = {_lit(d)} THEN {build(e)}" for d, e in _DELIMS)
    return f"CASE {parts} END"


def _lit(d: str) -> str:
    return "chr(9)" if d == "\t" else f"'{d}'"


LAYOUT_CTE = f"""
h AS (
  SELECT file_name, starts_with(line, chr(65279)) AS has_bom,
         CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS t
  FROM case_file_lines WHERE line_no = 1
),
c AS (
  SELECT *, len(string_split(t, ',')) AS n1, len(string_split(t, ';')) AS n2,
         len(string_split(t, '|')) AS n3, len(string_split(t, chr(9))) AS n4
  FROM h
),
layout AS (
  SELECT file_name, delimiter, len(string_split(t, delimiter))::INTEGER AS n_columns,
         list_transform(string_split(t, delimiter),
                        lambda x: regexp_replace({strip('x')}, '^"(.*)"$', '\\1')) AS header_columns,
         has_bom
  FROM (SELECT *, CASE WHEN n1 >= greatest(n2, n3, n4) THEN ','
                       WHEN n2 >= greatest(n3, n4) THEN ';'
                       WHEN n3 >= n4 THEN '|' ELSE chr(9) END AS delimiter FROM c)
)"""

DETECT_FILE_LAYOUT_SQL = f"WITH {LAYOUT_CTE}\nSELECT * FROM layout"

_WANTED = ", ".join(f"('{c}')" for c in WANTED_FILE_COLUMNS)

CONFORM_CTE = LAYOUT_CTE + f""",
conform AS (
  SELECT l.file_name, w.column_name,
         COALESCE(list_position(l.header_columns, w.column_name), 0) > 0 AS present,
         CASE WHEN COALESCE(list_position(l.header_columns, w.column_name), 0) > 0
              THEN list_position(l.header_columns, w.column_name)::INTEGER END AS position
  FROM layout l, (VALUES {_WANTED}) w(column_name)
)"""

CONFORM_FILE_COLUMNS_SQL = f"""WITH {CONFORM_CTE}
SELECT *, count(CASE WHEN present THEN 1 END) OVER (PARTITION BY file_name)::INTEGER AS n_present
FROM conform"""

PARSED_CTE = LAYOUT_CTE + f""",
lines AS (
  SELECT d.file_name, d.line_no, d.line, l.delimiter, l.n_columns, l.header_columns,
         {_case(lambda e: f"regexp_full_match(d.line, '(?:{_field(e)})(?:{e}(?:{_field(e)}))*')")} AS ok,
         {_case(lambda e: f"regexp_full_match(d.line, '(?:(?:{_field(e)}){e})*\"(?:[^\"]|\"\")*')")} AS open_,
         {_case(lambda e: f"regexp_extract_all(delimiter || d.line, '{e}({_field(e)})', 1)")} AS fields,
         {_case(lambda e: f"len(regexp_extract_all(delimiter || regexp_extract(d.line, '^((?:(?:{_field(e)}){e})*)\"(?:[^\"]|\"\")*$', 1), '{e}({_field(e)})', 1))")} AS open_fields
  FROM case_file_lines d JOIN layout l USING (file_name)
  WHERE d.line_no > 1
),
classified AS (
  SELECT *, CASE WHEN line = '' THEN 'empty'
                 WHEN ok AND len(fields) = n_columns THEN NULL
                 WHEN NOT ok AND open_ THEN 'unclosed_quote'
                 ELSE 'field_count' END AS reason,
            CASE WHEN line = '' THEN 0 WHEN NOT ok AND open_ THEN open_fields ELSE len(fields) END AS n_fields
  FROM lines
)"""

QUARANTINE_MALFORMED_LINES_SQL = f"""WITH {PARSED_CTE}
SELECT file_name, line_no, n_fields::INTEGER AS n_fields, n_columns AS expected, reason
FROM classified WHERE reason IS NOT NULL"""


def _unquote(v: str) -> str:
    return (f"NULLIF(CASE WHEN starts_with({v}, '\"') AND ends_with({v}, '\"') AND len({v}) >= 2 "
            f"THEN replace(substr({v}, 2, len({v}) - 2), '\"\"', '\"') ELSE {v} END, '')")


_VALUES = ",\n       ".join(
    f"{_unquote(f'CASE WHEN COALESCE(list_position(header_columns, {chr(39)}{c}{chr(39)}), 0) > 0 THEN fields[list_position(header_columns, {chr(39)}{c}{chr(39)})] END')} AS {c}"
    for c in WANTED_FILE_COLUMNS)

INGEST_CASE_FILES_SQL = f"""WITH {PARSED_CTE},
usable AS (
  SELECT file_name FROM layout
  WHERE len(list_filter(header_columns, lambda x: x IN ({', '.join(repr(c) for c in WANTED_FILE_COLUMNS)}))) > 0
)
SELECT file_name, line_no,
       {_VALUES}
FROM classified WHERE reason IS NULL AND file_name IN (SELECT file_name FROM usable)"""

INFER_FILE_COLUMN_TYPES_SQL = f"""WITH {PARSED_CTE},
cols AS (
  SELECT file_name, column_name, min(pos) AS pos
  FROM (SELECT file_name, unnest(header_columns) AS column_name,
               generate_subscripts(header_columns, 1) AS pos FROM layout)
  GROUP BY ALL
),
cells AS (
  SELECT file_name, pos, {_unquote('v')} AS v
  FROM (SELECT file_name, unnest(fields) AS v, generate_subscripts(fields, 1) AS pos
        FROM classified WHERE reason IS NULL)
),
stats AS (
  SELECT file_name, pos, count(*) AS non_empty,
         bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL) AS i,
         bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL) AS b,
         bool_and(regexp_full_match(v, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS d,
         bool_and(lower(v) IN ('true', 'false')) AS t
  FROM cells WHERE v IS NOT NULL GROUP BY ALL
)
SELECT c.file_name, c.column_name,
       CASE WHEN s.non_empty IS NULL THEN 'string' WHEN s.i THEN 'int' WHEN s.b THEN 'bigint'
            WHEN s.d THEN 'double' WHEN s.t THEN 'boolean' ELSE 'string' END AS inferred_type,
       COALESCE(s.non_empty, 0)::BIGINT AS non_empty
FROM cols c LEFT JOIN stats s USING (file_name, pos)"""
