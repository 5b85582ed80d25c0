"""The column rules of :mod:`segmenta.functions` written as portable SQL text.

These builders spell the same rules (case keys, strict dates, coded flags,
number scrubbing) in DuckDB's SQL dialect, so that independent SQL statements
of what a query returns can be written next to each query and compared with
the Spark results in tests.
"""

from __future__ import annotations

from segmenta.schema import FEED_COLUMNS, RAW_ID, TIE_ORDER


def strip(x: str) -> str:
    return f"trim({x}, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"


def upper_clean(x: str) -> str:
    return f"upper({strip(x)})"


def key(x: str) -> str:
    return f"NULLIF(lower({strip(x)}), '')"


def number(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({x} AS DOUBLE) END")


def flag(x: str) -> str:
    u = upper_clean(x)
    return (f"(CASE WHEN {u} = 'SI' OR {number(u)} = 1 THEN 1.0::DOUBLE "
            f"WHEN {u} = 'NO' OR {number(u)} = 2 THEN 0.0::DOUBLE END)")


def scrub(x: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_replace({x}, '[^0-9.\\-]', '', 'g'), '') AS DOUBLE)"


def us_date(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN TRY_STRPTIME({x}, '%m/%d/%Y')::DATE END")


def iso_date(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_STRPTIME({x}, '%Y-%m-%d')::DATE END")


def onset_date(x: str) -> str:
    return f"COALESCE({us_date(x)}, {iso_date(x)})"


def death_date(x: str) -> str:
    return f"COALESCE({iso_date(x)}, {us_date(x)})"


def feed_list(prefix: str = "") -> str:
    return ", ".join(f"{prefix}{c}" for c in FEED_COLUMNS)


# The current version of every case: newest update date, then newest load
# time, then the greatest remaining columns (NULL smallest).
_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in TIE_ORDER)

CURRENT_CASES_CTE = f"""
keyed AS (
  SELECT {key(RAW_ID)} AS case_id, * FROM case_reports
),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY case_id ORDER BY FECHA_ACTUALIZACION DESC,
                            loaded_at DESC, {_ORDER}) AS rn_,
         count(DISTINCT FECHA_ACTUALIZACION) OVER (PARTITION BY case_id) AS versions,
         min(FECHA_ACTUALIZACION) OVER (PARTITION BY case_id) AS first_update
  FROM keyed WHERE case_id IS NOT NULL
),
current_cases AS (
  SELECT case_id, {feed_list()}, versions::BIGINT AS versions, first_update
  FROM ranked WHERE rn_ = 1
)"""

CLEAN_CTE = CURRENT_CASES_CTE + f""",
parsed AS (
  SELECT case_id, {onset_date('FECHA_SINTOMAS')} AS onset, {onset_date('FECHA_INGRESO')} AS adm,
         {death_date('FECHA_DEF')} AS death, {scrub('EDAD')} AS age, *
  FROM current_cases
),
clean AS (
  SELECT case_id, onset AS FECHA_SINTOMAS, adm AS FECHA_INGRESO, death AS FECHA_DEF,
         age AS EDAD,
         (adm - onset)::INTEGER AS t_ingreso_desde_sintomas,
         (death - adm)::INTEGER AS t_def_desde_ingreso,
         (death - onset)::INTEGER AS t_def_desde_sintomas,
         ({' + '.join(f"COALESCE({flag(f)}, 0)" for f in ['DIABETES', 'EPOC', 'ASMA', 'INMUSUPR', 'HIPERTENSION', 'CARDIOVASCULAR', 'OBESIDAD', 'RENAL_CRONICA', 'TABAQUISMO'])})::DOUBLE AS score_comorbilidades,
         ({' + '.join(f"COALESCE({flag(f)}, 0)" for f in ['NEUMONIA', 'INTUBADO', 'UCI'])})::DOUBLE AS score_gravedad,
         death IS NOT NULL AS died,
         ENTIDAD_RES, TIPO_PACIENTE
  FROM parsed
  WHERE (age IS NULL OR age BETWEEN 0 AND 120)
    AND (onset IS NULL OR adm IS NULL OR onset <= adm)
),
feature_rows AS (
  SELECT case_id, EDAD,
         CASE WHEN t_ingreso_desde_sintomas BETWEEN -30 AND 400 THEN t_ingreso_desde_sintomas END
           AS t_ingreso_desde_sintomas,
         score_comorbilidades, score_gravedad, died
  FROM clean
),
cohort_rows AS (
  SELECT 'A1' AS cohort, * FROM feature_rows
  UNION ALL
  SELECT 'A2' AS cohort, * FROM feature_rows WHERE died
)"""


def recode(x: str, catalog: str) -> str:
    """Catalog recoding: label or short label match, else numeric code match,
    else the trimmed upper-cased value."""
    u = upper_clean(x)
    return (f"COALESCE("
            f"(SELECT COALESCE(c.short_label, c.code) FROM catalog_codes c WHERE c.catalog = '{catalog}' "
            f"AND ({u} = upper(trim(c.label)) OR {u} = upper(trim(c.short_label))) ORDER BY c.code LIMIT 1), "
            f"(SELECT COALESCE(c.short_label, c.code) FROM catalog_codes c WHERE c.catalog = '{catalog}' "
            f"AND {number(u)} = {number('trim(c.code)')} ORDER BY c.code LIMIT 1), "
            f"{u})")


RECODED_CTE = CURRENT_CASES_CTE + f""",
recoded AS (
  SELECT case_id, {recode('SEXO', 'SEXO')} AS SEXO, {recode('DIABETES', 'SI_NO')} AS DIABETES,
         {recode('HIPERTENSION', 'SI_NO')} AS HIPERTENSION, {recode('OBESIDAD', 'SI_NO')} AS OBESIDAD
  FROM current_cases
)"""
