"""Independent SQL (DuckDB dialect) stating what the feed-version queries return."""

from segmenta.functions.sql_text import CURRENT_CASES_CTE, feed_list, key
from segmenta.operators.versions import TRACKED_COLUMNS
from segmenta.schema import CONTENT_COLUMNS, TIE_ORDER

CURRENT_CASES_SQL = f"WITH {CURRENT_CASES_CTE}\nSELECT * FROM current_cases"

_VERSION_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in TIE_ORDER)

CASE_CHANGE_LOG_SQL = f"""
WITH keyed AS (SELECT {key('ID_REGISTRO')} AS case_id, * FROM case_reports),
v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY case_id, FECHA_ACTUALIZACION
                                 ORDER BY loaded_at DESC, {_VERSION_ORDER}) AS rn_
    FROM keyed WHERE case_id IS NOT NULL) WHERE rn_ = 1
),
p AS (
  SELECT v.*, lag(FECHA_ACTUALIZACION) OVER w AS previous_update,
         {', '.join(f"lag({c}) OVER w AS p_{c}" for c in TRACKED_COLUMNS)}
  FROM v WINDOW w AS (PARTITION BY case_id ORDER BY FECHA_ACTUALIZACION)
)
SELECT case_id, FECHA_ACTUALIZACION, previous_update,
       list_filter([{', '.join(f"CASE WHEN {c} IS DISTINCT FROM p_{c} THEN '{c}' END" for c in TRACKED_COLUMNS)}],
                   lambda x: x IS NOT NULL) AS changed_columns
FROM p WHERE previous_update IS NOT NULL
"""

CASE_HISTORY_SQL = f"""
WITH keyed AS (SELECT {key('ID_REGISTRO')} AS case_id, * FROM case_reports),
v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY case_id, FECHA_ACTUALIZACION ORDER BY loaded_at DESC NULLS LAST,
                                 {', '.join(f"{c} DESC NULLS LAST" for c in CONTENT_COLUMNS)}) AS rn_
    FROM keyed WHERE case_id IS NOT NULL) WHERE rn_ = 1
),
p AS (
  SELECT v.*, (row_number() OVER w = 1
               OR {' OR '.join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in CONTENT_COLUMNS)})::INTEGER AS starts
  FROM v WINDOW w AS (PARTITION BY case_id ORDER BY FECHA_ACTUALIZACION)
),
g AS (SELECT *, sum(starts) OVER (PARTITION BY case_id ORDER BY FECHA_ACTUALIZACION) AS period FROM p),
h AS (SELECT case_id, period, min(FECHA_ACTUALIZACION) AS valid_from, count(*)::BIGINT AS versions,
             {', '.join(f"min({c}) AS {c}" for c in CONTENT_COLUMNS)}
      FROM g GROUP BY case_id, period)
SELECT case_id, valid_from, lead(valid_from) OVER (PARTITION BY case_id ORDER BY period) AS valid_to, versions,
       {', '.join(CONTENT_COLUMNS)}
FROM h
"""

LATE_ARRIVALS_SQL = f"""
WITH r AS (
  SELECT DISTINCT {key('ID_REGISTRO')} AS case_id, FECHA_ACTUALIZACION, loaded_at
  FROM case_reports WHERE {key('ID_REGISTRO')} IS NOT NULL
),
late AS (
  SELECT a.case_id, a.FECHA_ACTUALIZACION, a.loaded_at,
         (SELECT max(b.FECHA_ACTUALIZACION) FROM r b
           WHERE b.case_id = a.case_id AND b.loaded_at < a.loaded_at) AS newer_update
  FROM r a
)
SELECT * FROM late WHERE newer_update > FECHA_ACTUALIZACION
"""

DUPLICATE_DELIVERIES_SQL = f"""
SELECT ID_REGISTRO, FECHA_ACTUALIZACION, source_file, loaded_at, count(*)::BIGINT AS copies
FROM case_reports GROUP BY ALL HAVING count(*) > 1
""".replace("GROUP BY ALL", f"GROUP BY {feed_list()}")

CASE_COUNTS_BY_UPDATE_SQL = f"""
WITH k AS (SELECT {key('ID_REGISTRO')} AS case_id, FECHA_ACTUALIZACION FROM case_reports),
first_seen AS (SELECT case_id, min(FECHA_ACTUALIZACION) AS d FROM k WHERE case_id IS NOT NULL GROUP BY 1)
SELECT k.FECHA_ACTUALIZACION, count(*)::BIGINT AS n_rows,
       count(DISTINCT k.case_id)::BIGINT AS distinct_cases,
       COALESCE((SELECT count(*) FROM first_seen f WHERE f.d = k.FECHA_ACTUALIZACION), 0)::BIGINT AS new_cases
FROM k GROUP BY k.FECHA_ACTUALIZACION
"""

STREAM_DAILY_COUNTS_SQL = f"""WITH counts AS ({CASE_COUNTS_BY_UPDATE_SQL})
SELECT FECHA_ACTUALIZACION, n_rows, distinct_cases FROM counts"""

CURRENT_CASE_LINEAGE_SQL = f"""WITH {CURRENT_CASES_CTE},
d AS (SELECT DISTINCT * FROM keyed WHERE case_id IS NOT NULL),
ties AS (SELECT case_id, FECHA_ACTUALIZACION, loaded_at, count(*)::BIGINT AS tied_rows FROM d GROUP BY ALL),
sp AS (SELECT case_id, count(DISTINCT ID_REGISTRO)::BIGINT AS id_spellings FROM keyed
       WHERE case_id IS NOT NULL GROUP BY ALL)
SELECT c.case_id, c.FECHA_ACTUALIZACION, c.source_file, c.loaded_at, t.tied_rows, s.id_spellings
FROM current_cases c
LEFT JOIN ties t ON t.case_id = c.case_id AND t.FECHA_ACTUALIZACION = c.FECHA_ACTUALIZACION
                AND t.loaded_at = c.loaded_at
LEFT JOIN sp s ON s.case_id = c.case_id"""
