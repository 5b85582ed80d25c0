"""Independent SQL (DuckDB dialect) stating what the per-cohort feature queries return."""

from segmenta.functions.sql_text import CLEAN_CTE
from segmenta.schema import FEATURES, NUMERIC_ATTRIBUTES

_COHORTS = "(SELECT * FROM (VALUES ('A1'), ('A2')) t(cohort))"
_FEATS = ", ".join(f"('{f}', {i})" for i, f in enumerate(FEATURES))
_LONG = " UNION ALL ".join(
    f"SELECT cohort, case_id, '{f}' AS feature, {f}::DOUBLE AS x FROM cohort_rows" for f in FEATURES)

FEATURE_COVERAGE_SQL = f"""WITH {CLEAN_CTE},
long AS ({_LONG}),
cf AS (SELECT c.cohort, f.feature FROM {_COHORTS} c, (VALUES {_FEATS}) f(feature, pos)),
s AS (
  SELECT cf.cohort, cf.feature,
         (SELECT count(*) FROM cohort_rows r WHERE r.cohort = cf.cohort)::BIGINT AS n_rows,
         (SELECT count(x) FROM long l WHERE l.cohort = cf.cohort AND l.feature = cf.feature)::BIGINT AS non_null
  FROM cf
)
SELECT cohort, feature, n_rows, non_null, non_null > 0 AS kept,
       sum(CASE WHEN non_null > 0 THEN 1 ELSE 0 END) OVER (PARTITION BY cohort) >= 2 AS usable
FROM s"""

FEATURE_DIAGNOSTICS_SQL = f"""WITH {CLEAN_CTE},
long AS ({_LONG}),
cf AS (SELECT c.cohort, f.feature FROM {_COHORTS} c, (VALUES {_FEATS}) f(feature, pos))
SELECT cf.cohort, cf.feature,
       (SELECT count(*) FROM cohort_rows r WHERE r.cohort = cf.cohort)::BIGINT AS n,
       (SELECT count(x) FROM long l WHERE l.cohort = cf.cohort AND l.feature = cf.feature)::BIGINT AS non_null,
       (SELECT avg(x) FROM long l WHERE l.cohort = cf.cohort AND l.feature = cf.feature) AS mean
FROM cf"""

_MEDIANS = ", ".join(f"quantile_disc({f}::DOUBLE, 0.5) AS m_{f}" for f in FEATURES)

IMPUTED_CTE = CLEAN_CTE + f""",
medians AS (SELECT cohort, {_MEDIANS} FROM cohort_rows GROUP BY cohort),
imputed AS (
  SELECT r.cohort, r.case_id,
         {', '.join(f'COALESCE(r.{f}::DOUBLE, m.m_{f}) AS {f}' for f in FEATURES)},
         ({' + '.join(f'CASE WHEN r.{f} IS NULL AND m.m_{f} IS NOT NULL THEN 1 ELSE 0 END' for f in FEATURES)})::INTEGER
           AS n_imputed
  FROM cohort_rows r JOIN medians m USING (cohort)
)"""

IMPUTE_FEATURE_MEDIANS_SQL = f"WITH {IMPUTED_CTE}\nSELECT * FROM imputed"

STANDARDIZED_CTE = IMPUTED_CTE + f""",
mom AS (SELECT cohort, {', '.join(f'avg({f}) AS a_{f}, stddev_samp({f}) AS s_{f}' for f in FEATURES)}
        FROM imputed GROUP BY cohort),
standardized AS (
  SELECT i.cohort, i.case_id,
         {', '.join(f'CASE WHEN m.s_{f} IS NULL OR m.s_{f} = 0 OR isnan(m.s_{f}) THEN 0.0 ELSE (i.{f} - m.a_{f}) / m.s_{f} END AS z_{f}' for f in FEATURES)}
  FROM imputed i JOIN mom m USING (cohort)
)"""

STANDARDIZE_FEATURES_SQL = f"WITH {STANDARDIZED_CTE}\nSELECT * FROM standardized"

SAMPLE_CASES_HASHED_SQL = f"""WITH {STANDARDIZED_CTE}
SELECT case_id, {', '.join(f'z_{f}' for f in FEATURES)}
FROM standardized
WHERE cohort = 'A1'
  AND ('0x' || substr(md5('777:' || case_id), 1, 8))::BIGINT / 4294967296.0 < 0.08"""

_PAIRS = [(a, b) for i, a in enumerate(NUMERIC_ATTRIBUTES) for b in NUMERIC_ATTRIBUTES[i + 1:]]
_CLEAN_COHORTS = """clean_cohorts AS (
  SELECT 'A1' AS cohort, * FROM clean UNION ALL SELECT 'A2' AS cohort, * FROM clean WHERE died
)"""

FEATURE_CORRELATIONS_SQL = f"""WITH {CLEAN_CTE}, {_CLEAN_COHORTS},
pairs AS ({' UNION ALL '.join(
    f"SELECT c.cohort, '{a}' AS a, '{b}' AS b, "
    f"(SELECT count(*) FROM clean_cohorts r WHERE r.cohort = c.cohort AND r.{a} IS NOT NULL AND r.{b} IS NOT NULL)::BIGINT AS n, "
    f"(SELECT CASE WHEN count(*) >= 2 AND stddev_samp(r.{a}::DOUBLE) > 0 AND stddev_samp(r.{b}::DOUBLE) > 0 "
    f"THEN covar_samp(r.{a}::DOUBLE, r.{b}::DOUBLE) / (stddev_samp(r.{a}::DOUBLE) * stddev_samp(r.{b}::DOUBLE)) END "
    f"FROM clean_cohorts r WHERE r.cohort = c.cohort AND r.{a} IS NOT NULL AND r.{b} IS NOT NULL) AS r "
    f"FROM {_COHORTS} c" for a, b in _PAIRS)})
SELECT * FROM pairs"""
