"""Independent SQL (DuckDB dialect) stating what the categorical queries return."""

from segmenta.functions.sql_text import CLEAN_CTE, CURRENT_CASES_CTE, RECODED_CTE, flag, recode, strip
from segmenta.schema import CATEGORICALS, COMORBIDITY_FLAGS, FLAGS

RECODE_CATEGORICALS_SQL = f"WITH {RECODED_CTE}\nSELECT * FROM recoded"

CATEGORICAL_PATTERNS_SQL = f"""WITH {RECODED_CTE}
SELECT SEXO, DIABETES, HIPERTENSION, OBESIDAD, count(*)::BIGINT AS n,
       count(*) / sum(count(*)) OVER () AS share
FROM recoded GROUP BY SEXO, DIABETES, HIPERTENSION, OBESIDAD"""

_PAIRS = [(a, b) for i, a in enumerate(CATEGORICALS) for b in CATEGORICALS[i + 1:]]

CRAMERS_V_MATRIX_SQL = f"""WITH {RECODED_CTE},
cells AS ({' UNION ALL '.join(
    f"SELECT '{a}' AS a, '{b}' AS b, {a} AS la, {b} AS lb FROM recoded WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
    for a, b in _PAIRS)}),
o AS (SELECT a, b, la, lb, count(*) AS o FROM cells GROUP BY ALL),
m AS (SELECT *, sum(o) OVER (PARTITION BY a, b, la) AS R, sum(o) OVER (PARTITION BY a, b, lb) AS C FROM o),
p AS (SELECT a, b, sum(o) AS n, sum(o * o / (R * C)) AS s, count(DISTINCT la) AS r, count(DISTINCT lb) AS c
      FROM m GROUP BY a, b),
allp AS (SELECT * FROM (VALUES {', '.join(f"('{a}', '{b}')" for a, b in _PAIRS)}) t(a, b))
SELECT allp.a, allp.b, COALESCE(n, 0)::BIGINT AS n,
       CASE WHEN n > 0 THEN greatest(0.0, n * (s - 1)) END AS chi2,
       CASE WHEN n > 0 AND least(r, c) >= 2 THEN sqrt(greatest(0.0, n * (s - 1)) / (n * (least(r, c) - 1))) END AS v
FROM allp LEFT JOIN p USING (a, b)"""


PREVALENCE_BY_SEX_SQL = f"""WITH {CURRENT_CASES_CTE},
src AS (SELECT {recode('SEXO', 'SEXO')} AS sx, * EXCLUDE (SEXO) FROM current_cases),
long AS ({' UNION ALL '.join(f"SELECT sx AS g, '{f}' AS flag, {flag(f)} AS v FROM src" for f in FLAGS)})
SELECT g AS SEXO, flag, count(v)::BIGINT AS n_known, count(CASE WHEN v = 1 THEN 1 END)::BIGINT AS n_yes,
       CASE WHEN count(v) > 0 THEN count(CASE WHEN v = 1 THEN 1 END) / count(v) END AS rate
FROM long GROUP BY g, flag"""

PREVALENCE_BY_STATE_SQL = f"""WITH {CURRENT_CASES_CTE},
long AS ({' UNION ALL '.join(f"SELECT {strip('ENTIDAD_RES')} AS g, '{f}' AS flag, {flag(f)} AS v FROM current_cases" for f in FLAGS)})
SELECT g AS ENTIDAD_RES, flag, count(v)::BIGINT AS n_known, count(CASE WHEN v = 1 THEN 1 END)::BIGINT AS n_yes,
       CASE WHEN count(v) > 0 THEN count(CASE WHEN v = 1 THEN 1 END) / count(v) END AS rate
FROM long GROUP BY g, flag"""

PREVALENCE_BY_AGE_BAND_SQL = f"""WITH {CLEAN_CTE},
src AS (SELECT c.EDAD, cc.* EXCLUDE (EDAD) FROM clean c JOIN current_cases cc USING (case_id)),
long AS ({' UNION ALL '.join(f"SELECT (10 * floor(EDAD / 10))::INTEGER AS g, '{f}' AS flag, {flag(f)} AS v FROM src" for f in COMORBIDITY_FLAGS)})
SELECT g AS age_band, flag, count(v)::BIGINT AS n_known, count(CASE WHEN v = 1 THEN 1 END)::BIGINT AS n_yes,
       CASE WHEN count(v) > 0 THEN count(CASE WHEN v = 1 THEN 1 END) / count(v) END AS rate
FROM long GROUP BY g, flag"""


SAMPLE_TO_TARGET_SQL = f"""WITH {RECODED_CTE}
SELECT * FROM recoded
WHERE (SELECT count(*) FROM recoded) <= 100000
   OR ('0x' || substr(md5('2025:' || case_id), 1, 8))::BIGINT / 4294967296.0
      < 100000.0 / (SELECT count(*) FROM recoded)"""

STRATIFIED_CASE_SAMPLE_SQL = f"""WITH {RECODED_CTE},
strata AS (SELECT SEXO, DIABETES, HIPERTENSION, OBESIDAD, count(*)::HUGEINT AS n FROM recoded GROUP BY ALL),
size AS (SELECT least(100000, sum(n))::HUGEINT AS s, sum(n)::HUGEINT AS total FROM strata),
shares AS (SELECT strata.*, s, s * n // total AS base, s * n % total AS lost FROM strata, size),
quotas AS (
  SELECT *, base + (row_number() OVER (ORDER BY lost DESC, SEXO NULLS FIRST, DIABETES NULLS FIRST, HIPERTENSION NULLS FIRST,
                                       OBESIDAD NULLS FIRST) <= s - sum(base) OVER ())::INT AS quota
  FROM shares),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY SEXO, DIABETES, HIPERTENSION, OBESIDAD ORDER BY md5('2025:' || case_id)) AS place
  FROM recoded)
SELECT case_id, r.SEXO, r.DIABETES, r.HIPERTENSION, r.OBESIDAD
FROM placed r JOIN quotas q ON r.SEXO IS NOT DISTINCT FROM q.SEXO AND r.DIABETES IS NOT DISTINCT FROM q.DIABETES
  AND r.HIPERTENSION IS NOT DISTINCT FROM q.HIPERTENSION AND r.OBESIDAD IS NOT DISTINCT FROM q.OBESIDAD
WHERE place <= quota"""
