"""Independent SQL (DuckDB dialect) stating what the cleaning queries return."""

from segmenta.functions.sql_text import (
    CLEAN_CTE, CURRENT_CASES_CTE, death_date, flag, iso_date, onset_date, scrub, us_date,
)
from segmenta.functions.sql_text import key as key_sql
from segmenta.schema import COMORBIDITY_FLAGS, FLAGS, SEVERITY_FLAGS

PARSE_CASE_DATES_SQL = f"""WITH {CURRENT_CASES_CTE}
SELECT case_id, {onset_date('FECHA_SINTOMAS')} AS FECHA_SINTOMAS,
       {onset_date('FECHA_INGRESO')} AS FECHA_INGRESO, {death_date('FECHA_DEF')} AS FECHA_DEF,
       CASE WHEN {us_date('FECHA_SINTOMAS')} IS NOT NULL THEN 'M/d/yyyy'
            WHEN {iso_date('FECHA_SINTOMAS')} IS NOT NULL THEN 'yyyy-MM-dd' END AS onset_format
FROM current_cases"""

SCRUB_AGES_SQL = f"""WITH {CURRENT_CASES_CTE}
SELECT case_id, EDAD AS EDAD_raw, {scrub('EDAD')} AS EDAD,
       {scrub('EDAD')} BETWEEN 0 AND 120 AS in_range
FROM current_cases"""

RECORD_FILTER_AUDIT_SQL = f"""WITH {CURRENT_CASES_CTE},
p AS (SELECT case_id, {scrub('EDAD')} AS age, {onset_date('FECHA_SINTOMAS')} AS onset,
             {onset_date('FECHA_INGRESO')} AS adm FROM current_cases),
r AS (SELECT case_id, CASE WHEN age IS NOT NULL AND NOT (age BETWEEN 0 AND 120) THEN 'age_out_of_range'
                           WHEN onset > adm THEN 'onset_after_admission' END AS reason FROM p)
SELECT case_id, reason IS NULL AS kept, reason FROM r"""

CASE_DAY_INTERVALS_SQL = f"""WITH {CURRENT_CASES_CTE},
p AS (SELECT case_id, {onset_date('FECHA_SINTOMAS')} AS onset, {onset_date('FECHA_INGRESO')} AS adm,
             {death_date('FECHA_DEF')} AS death FROM current_cases)
SELECT case_id, (adm - onset)::INTEGER AS t_ingreso_desde_sintomas,
       (death - adm)::INTEGER AS t_def_desde_ingreso, (death - onset)::INTEGER AS t_def_desde_sintomas
FROM p"""

BINARIZE_FLAGS_SQL = f"""WITH {CURRENT_CASES_CTE}
SELECT case_id, {', '.join(f'{flag(f)} AS {f}' for f in FLAGS)} FROM current_cases"""

COMORBIDITY_SCORES_SQL = f"""WITH {CURRENT_CASES_CTE}
SELECT case_id,
  ({' + '.join(f'COALESCE({flag(f)}, 0)' for f in COMORBIDITY_FLAGS)})::DOUBLE AS score_comorbilidades,
  ({' + '.join(f'COALESCE({flag(f)}, 0)' for f in SEVERITY_FLAGS)})::DOUBLE AS score_gravedad,
  ({' + '.join(f'CASE WHEN {flag(f)} IS NULL THEN 0 ELSE 1 END' for f in COMORBIDITY_FLAGS)})::INTEGER
    AS known_comorbidities
FROM current_cases"""

CLEAN_CASE_RECORDS_SQL = f"""WITH {CLEAN_CTE}
SELECT case_id, FECHA_SINTOMAS, FECHA_INGRESO, FECHA_DEF, EDAD, t_ingreso_desde_sintomas,
       t_def_desde_ingreso, t_def_desde_sintomas, score_comorbilidades, score_gravedad, died
FROM clean"""

ASSIGN_ROW_IDS_SQL = f"""WITH {CLEAN_CTE}
SELECT case_id, row_number() OVER (ORDER BY case_id)::BIGINT AS rid FROM clean"""

NULL_DELAY_OUTLIERS_SQL = f"""WITH {CLEAN_CTE}
SELECT case_id,
       CASE WHEN t_ingreso_desde_sintomas BETWEEN -30 AND 400 THEN t_ingreso_desde_sintomas END
         AS t_ingreso_desde_sintomas,
       COALESCE(NOT (t_ingreso_desde_sintomas BETWEEN -30 AND 400), false) AS was_outlier
FROM clean"""

DEATH_COHORT_SQL = f"""WITH {CLEAN_CTE}
SELECT case_id, EDAD, t_ingreso_desde_sintomas, score_comorbilidades, score_gravedad
FROM feature_rows WHERE died"""


def _sex_member(v: str) -> str:
    from segmenta.functions.sql_text import number, upper_clean
    u = upper_clean(v)
    return (f"({u} IN (SELECT upper(trim(x)) FROM (SELECT code AS x FROM catalog_codes WHERE catalog = 'SEXO' "
            f"UNION ALL SELECT label FROM catalog_codes WHERE catalog = 'SEXO' "
            f"UNION ALL SELECT short_label FROM catalog_codes WHERE catalog = 'SEXO') WHERE x IS NOT NULL) "
            f"OR {number(u)} IN (SELECT {number('trim(code)')} FROM catalog_codes WHERE catalog = 'SEXO'))")


VALIDATE_CASE_REPORTS_SQL = f"""
SELECT ID_REGISTRO, FECHA_ACTUALIZACION, loaded_at,
  list_filter([
    CASE WHEN FECHA_INGRESO IS NOT NULL AND {onset_date('FECHA_INGRESO')} IS NULL THEN 'bad_admission' END,
    CASE WHEN EDAD IS NOT NULL AND ({scrub('EDAD')} IS NULL OR NOT ({scrub('EDAD')} BETWEEN 0 AND 120)) THEN 'bad_age' END,
    CASE WHEN FECHA_DEF IS NOT NULL AND FECHA_DEF <> '9999-99-99' AND {death_date('FECHA_DEF')} IS NULL THEN 'bad_death' END,
    CASE WHEN FECHA_SINTOMAS IS NOT NULL AND {onset_date('FECHA_SINTOMAS')} IS NULL THEN 'bad_onset' END,
    CASE WHEN SEXO IS NOT NULL AND NOT COALESCE({_sex_member('SEXO')}, false) THEN 'bad_sex' END,
    CASE WHEN {key_sql('ID_REGISTRO')} IS NULL THEN 'missing_id' END,
    CASE WHEN {onset_date('FECHA_SINTOMAS')} > {onset_date('FECHA_INGRESO')} THEN 'reversed_dates' END
  ], lambda x: x IS NOT NULL) AS issues
FROM case_reports"""

LAND_CASE_REPORTS_SQL = "SELECT * FROM case_reports"

STREAM_QUARANTINE_INVALID_SQL = f"""WITH v AS ({VALIDATE_CASE_REPORTS_SQL})
SELECT * FROM v WHERE len(issues) > 0"""
