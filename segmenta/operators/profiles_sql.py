"""Independent SQL (DuckDB dialect) stating what the saved-model queries return."""

from segmenta.functions.sql_text import (
    CLEAN_CTE, CURRENT_CASES_CTE, RECODED_CTE, death_date, flag, iso_date, key, onset_date, recode, strip,
)
from segmenta.operators.cleaning_sql import VALIDATE_CASE_REPORTS_SQL
from segmenta.schema import CATEGORICALS, COMORBIDITY_FLAGS
from segmenta.sources.delimited_sql import INGEST_CASE_FILES_SQL

_MISMATCH = " + ".join(f"CASE WHEN r.{a} IS NOT DISTINCT FROM m.{a} THEN 0 ELSE 1 END"
                       for a in CATEGORICALS)

# Every current case against every cluster of every saved categorical model;
# the fewest mismatches win, ties to the lowest cluster id.
SCORED_KMODES_CTE = RECODED_CTE + f""",
cand AS (
  SELECT m.model_id, r.case_id, m.cluster, ({_MISMATCH}) AS d
  FROM recoded r, kmodes_models m
),
scored_kmodes AS (
  SELECT model_id, case_id, arg_min(cluster, d * 1000000 + cluster)::INTEGER AS cluster,
         min(d)::INTEGER AS distance
  FROM cand GROUP BY model_id, case_id
),
scored_attrs AS (
  SELECT s.*, r.SEXO, r.DIABETES, r.HIPERTENSION, r.OBESIDAD
  FROM scored_kmodes s JOIN recoded r USING (case_id)
)"""

SCORE_SAVED_KMODES_SQL = f"WITH {SCORED_KMODES_CTE}\nSELECT * FROM scored_kmodes"

KMODES_COST_PER_CLUSTER_SQL = f"""WITH {SCORED_KMODES_CTE},
agg AS (SELECT model_id, cluster, count(*) AS size, sum(distance) AS withindiff
        FROM scored_kmodes GROUP BY ALL),
full_ AS (
  SELECT m.model_id, m.cluster, COALESCE(a.size, 0)::BIGINT AS size,
         COALESCE(a.withindiff, 0)::BIGINT AS withindiff
  FROM kmodes_models m LEFT JOIN agg a USING (model_id, cluster)
)
SELECT *, sum(withindiff) OVER (PARTITION BY model_id)::BIGINT AS model_cost,
       sum(withindiff) OVER (PARTITION BY model_id) / ((SELECT count(*) FROM current_cases) * 4.0)
         AS avg_dissim_per_feature
FROM full_"""

_CELLS = " UNION ALL ".join(
    f"SELECT model_id, cluster, '{a}' AS variable, {a} AS level FROM scored_attrs" for a in CATEGORICALS)

CLUSTER_MODES_TABLE_SQL = f"""WITH {SCORED_KMODES_CTE},
cells AS ({_CELLS}),
counts AS (SELECT model_id, cluster, variable, level, count(*) AS w FROM cells GROUP BY ALL),
mode_rank AS (
  SELECT *, row_number() OVER (PARTITION BY model_id, cluster, variable
                               ORDER BY w DESC, level ASC NULLS FIRST) AS rn
  FROM counts
),
n AS (SELECT model_id, cluster, count(*)::BIGINT AS n FROM scored_kmodes GROUP BY ALL)
SELECT n.model_id, n.cluster, n.n,
       {', '.join(f"(SELECT level FROM mode_rank r WHERE r.model_id = n.model_id AND r.cluster = n.cluster AND r.variable = '{a}' AND rn = 1) AS {a}" for a in CATEGORICALS)}
FROM n"""

_ALL_CELLS = " UNION ALL ".join(
    f"SELECT '{a}' AS variable, {a} AS level FROM recoded" for a in CATEGORICALS)

CATEGORICAL_PROFILE_CTE = SCORED_KMODES_CTE + f""",
cells AS ({_CELLS}),
counts AS (SELECT model_id, cluster, variable, level, count(*) AS n FROM cells
           WHERE level IS NOT NULL GROUP BY ALL),
levels AS (SELECT DISTINCT variable, level FROM ({_ALL_CELLS}) WHERE level IS NOT NULL),
grid AS (SELECT m.model_id, m.cluster, l.variable, l.level FROM kmodes_models m, levels l),
prof AS (
  SELECT g.model_id, g.cluster, g.variable, g.level, COALESCE(c.n, 0)::BIGINT AS n
  FROM grid g LEFT JOIN counts c USING (model_id, cluster, variable, level)
),
categorical_profile AS (
  SELECT *, CASE WHEN sum(n) OVER w > 0 THEN n / sum(n) OVER w END AS prop
  FROM prof WINDOW w AS (PARTITION BY model_id, cluster, variable)
)"""

CATEGORICAL_PROFILE_SQL = f"WITH {CATEGORICAL_PROFILE_CTE}\nSELECT * FROM categorical_profile"

_LEVEL_ORDER_CTE = f"""{CATEGORICAL_PROFILE_CTE},
best AS (SELECT model_id, variable, level, max(prop) AS max_prop FROM categorical_profile GROUP BY ALL),
level_order AS (
  SELECT *, row_number() OVER (PARTITION BY model_id, variable
                               ORDER BY max_prop DESC NULLS LAST, level ASC)::INTEGER AS level_rank
  FROM best
)"""

TOP_LEVELS_PER_VARIABLE_SQL = f"""WITH {_LEVEL_ORDER_CTE}
SELECT model_id, variable, level, level_rank, max_prop FROM level_order WHERE level_rank <= 10"""

STACKED_LEVEL_SHARES_SQL = f"""WITH {_LEVEL_ORDER_CTE}
SELECT model_id, cluster, variable, level, level_rank, prop
FROM categorical_profile JOIN level_order USING (model_id, variable, level) WHERE level_rank <= 10"""

PREVALENCE_BY_CLUSTER_SQL = f"""WITH {SCORED_KMODES_CTE},
src AS (SELECT s.model_id, s.cluster, c.* EXCLUDE (case_id)
        FROM scored_kmodes s JOIN current_cases c USING (case_id)),
long AS ({' UNION ALL '.join(f"SELECT model_id, cluster, '{f}' AS flag, {flag(f)} AS v FROM src" for f in COMORBIDITY_FLAGS)})
SELECT model_id, cluster, flag, count(v)::BIGINT AS n_known,
       count(CASE WHEN v = 1 THEN 1 END)::BIGINT AS n_yes,
       CASE WHEN count(v) > 0 THEN count(CASE WHEN v = 1 THEN 1 END) / count(v) END AS rate
FROM long GROUP BY model_id, cluster, flag"""

CLUSTER_STATE_MIX_SQL = f"""WITH {SCORED_KMODES_CTE},
src AS (SELECT s.model_id, s.cluster, {strip('c.ENTIDAD_RES')} AS ENTIDAD_RES
        FROM scored_kmodes s JOIN current_cases c USING (case_id)),
c AS (SELECT model_id, cluster, ENTIDAD_RES, count(*)::BIGINT AS n FROM src GROUP BY ALL)
SELECT *, n / sum(n) OVER (PARTITION BY model_id, cluster) AS share_of_cluster,
       n / sum(n) OVER (PARTITION BY model_id, ENTIDAD_RES) AS share_of_state
FROM c"""

CLUSTER_SHARE_BY_MONTH_SQL = f"""WITH {SCORED_KMODES_CTE},
src AS (SELECT s.cluster, date_trunc('month', {onset_date('c.FECHA_SINTOMAS')})::DATE AS month_start
        FROM scored_kmodes s JOIN current_cases c USING (case_id) WHERE s.model_id = 7004),
m AS (SELECT month_start, cluster, count(*)::BIGINT AS n FROM src WHERE month_start IS NOT NULL GROUP BY ALL)
SELECT month_start, cluster, n, n / sum(n) OVER (PARTITION BY month_start) AS share FROM m"""

WEEKLY_ONSET_COUNTS_SQL = f"""WITH {CLEAN_CTE}
SELECT date_trunc('week', FECHA_SINTOMAS)::DATE AS week_start, {strip('ENTIDAD_RES')} AS ENTIDAD_RES,
       count(*)::BIGINT AS cases,
       count(CASE WHEN {strip('TIPO_PACIENTE')} = '2' THEN 1 END)::BIGINT AS hospitalised,
       count(CASE WHEN died THEN 1 END)::BIGINT AS deaths
FROM clean WHERE FECHA_SINTOMAS IS NOT NULL GROUP BY ALL"""

TOP_MUNICIPALITIES_BY_STATE_SQL = f"""WITH {RECODED_CTE},
r AS (SELECT {strip('ENTIDAD_RES')} AS ENTIDAD_RES, {strip('MUNICIPIO_RES')} AS MUNICIPIO_RES
      FROM current_cases),
c AS (SELECT ENTIDAD_RES, MUNICIPIO_RES, count(*)::BIGINT AS cases FROM r
      WHERE MUNICIPIO_RES IS NOT NULL AND MUNICIPIO_RES <> '' GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY ENTIDAD_RES ORDER BY cases DESC, MUNICIPIO_RES)::INTEGER AS muni_rank,
             cases / sum(cases) OVER (PARTITION BY ENTIDAD_RES) AS share_of_state FROM c)
SELECT * FROM k WHERE muni_rank <= 10"""

_FEATURE_VALUE = ("CASE m.features[i] WHEN 'EDAD' THEN f.EDAD "
                  "WHEN 't_ingreso_desde_sintomas' THEN f.t_ingreso_desde_sintomas::DOUBLE "
                  "WHEN 'score_comorbilidades' THEN f.score_comorbilidades "
                  "WHEN 'score_gravedad' THEN f.score_gravedad END")

# Every cleaned case against every centre of every saved numeric model: the
# model's features, NULL replaced by its median, standardised with its means and
# standard deviations; squared Euclidean distance, ties to the lowest cluster id.
SCORED_KMEANS_CTE = CLEAN_CTE + f""",
zc AS (
  SELECT f.case_id, m.model_id, m.cluster, m.center, m.features,
         list_transform(range(1, len(m.features) + 1),
                        lambda i: (COALESCE({_FEATURE_VALUE}, m.medians[i]) - m.means[i]) / m.stds[i]) AS z
  FROM feature_rows f, kmeans_models m
),
dc AS (
  SELECT case_id, model_id, cluster, z, features,
         list_sum(list_transform(range(1, len(z) + 1), lambda i: (z[i] - center[i]) * (z[i] - center[i])))
           AS d
  FROM zc
),
scored_kmeans AS (
  SELECT model_id, case_id, arg_min(cluster, (d, cluster))::INTEGER AS cluster, min(d) AS distance,
         arg_min(z, (d, cluster)) AS z, any_value(features) AS features
  FROM dc GROUP BY model_id, case_id
)"""

SCORE_SAVED_KMEANS_SQL = f"""WITH {SCORED_KMEANS_CTE}
SELECT model_id, case_id, cluster, distance FROM scored_kmeans"""

NUMERIC_CLUSTER_PROFILE_SQL = f"""WITH {SCORED_KMEANS_CTE},
p AS (
  SELECT s.model_id, s.cluster, count(*)::BIGINT AS n, avg(c.EDAD) AS edad_mean,
         avg(c.t_ingreso_desde_sintomas) AS t_ingreso_mean, avg(c.t_def_desde_ingreso) AS t_def_ing_mean,
         avg(c.t_def_desde_sintomas) AS t_def_sint_mean, avg(c.score_comorbilidades) AS comorb_mean,
         avg(c.score_gravedad) AS gravedad_mean
  FROM scored_kmeans s JOIN clean c USING (case_id) GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY n DESC, cluster)::INTEGER AS size_rank FROM p"""

FATALITY_BY_CLUSTER_SQL = f"""WITH {SCORED_KMEANS_CTE}
SELECT s.model_id, s.cluster, count(*)::BIGINT AS cases,
       count(CASE WHEN c.died THEN 1 END)::BIGINT AS deaths,
       count(CASE WHEN c.died THEN 1 END) / count(*) AS fatality,
       quantile_disc(c.EDAD, 0.5) AS median_age
FROM scored_kmeans s JOIN clean c USING (case_id) GROUP BY ALL"""

STANDARDIZED_CENTROIDS_SQL = f"""WITH {SCORED_KMEANS_CTE},
cells AS (SELECT model_id, cluster, unnest(features) AS feature, unnest(z) AS zv FROM scored_kmeans)
SELECT model_id, cluster, feature, count(*)::BIGINT AS n, avg(zv) AS z FROM cells GROUP BY ALL"""

EXPORT_NUMERIC_PREDICTIONS_SQL = f"""WITH {SCORED_KMEANS_CTE}
SELECT f.case_id, f.EDAD, f.t_ingreso_desde_sintomas, f.score_comorbilidades, f.score_gravedad, s.cluster
FROM feature_rows f JOIN scored_kmeans s ON s.case_id = f.case_id AND s.model_id = 8001"""

STREAM_SCORE_KMODES_SQL = f"""WITH rows_ AS (
  SELECT DISTINCT {key('ID_REGISTRO')} AS case_id, FECHA_ACTUALIZACION, loaded_at,
         {recode('SEXO', 'SEXO')} AS SEXO, {recode('DIABETES', 'SI_NO')} AS DIABETES,
         {recode('HIPERTENSION', 'SI_NO')} AS HIPERTENSION, {recode('OBESIDAD', 'SI_NO')} AS OBESIDAD
  FROM case_reports WHERE {key('ID_REGISTRO')} IS NOT NULL
),
cand AS (
  SELECT r.case_id, r.FECHA_ACTUALIZACION, r.loaded_at, m.cluster, ({_MISMATCH}) AS d
  FROM rows_ r, kmodes_models m WHERE m.model_id = 7004
)
SELECT case_id, FECHA_ACTUALIZACION, loaded_at,
       arg_min(cluster, d * 1000000 + cluster)::INTEGER AS cluster, min(d)::INTEGER AS distance
FROM cand GROUP BY case_id, FECHA_ACTUALIZACION, loaded_at"""

SEGMENT_STABILITY_SQL = f"""WITH {SCORED_KMEANS_CTE},
cells AS (
  SELECT a.model_id AS model_a, b.model_id AS model_b, a.cluster AS ca, b.cluster AS cb
  FROM scored_kmeans a JOIN scored_kmeans b ON a.case_id = b.case_id AND a.model_id < b.model_id
),
t AS (SELECT model_a, model_b, ca, cb, count(*) AS n FROM cells GROUP BY ALL),
r AS (SELECT model_a, model_b, sum(a * (a - 1) / 2.0) AS sa
      FROM (SELECT model_a, model_b, ca, sum(n) AS a FROM t GROUP BY ALL) GROUP BY ALL),
c AS (SELECT model_a, model_b, sum(b * (b - 1) / 2.0) AS sb
      FROM (SELECT model_a, model_b, cb, sum(n) AS b FROM t GROUP BY ALL) GROUP BY ALL),
s AS (SELECT model_a, model_b, sum(n * (n - 1) / 2.0) AS sn, sum(n) AS n FROM t GROUP BY ALL)
SELECT s.model_a, s.model_b, s.n::BIGINT AS n,
       CASE WHEN n * (n - 1) / 2.0 > 0 AND (sa + sb) / 2.0 <> sa * sb / (n * (n - 1) / 2.0)
            THEN (sn - sa * sb / (n * (n - 1) / 2.0)) / ((sa + sb) / 2.0 - sa * sb / (n * (n - 1) / 2.0))
       END AS ari
FROM s JOIN r USING (model_a, model_b) JOIN c USING (model_a, model_b)"""

DEATH_REPORTING_DELAY_SQL = f"""
WITH r AS (SELECT {key('ID_REGISTRO')} AS case_id, {iso_date('FECHA_ACTUALIZACION')} AS reported,
                  {death_date('FECHA_DEF')} AS died FROM case_reports),
known AS (SELECT * FROM r WHERE case_id IS NOT NULL AND reported IS NOT NULL AND died IS NOT NULL),
firsts AS (SELECT case_id, min(reported) AS reported FROM known GROUP BY case_id),
c AS (SELECT case_id, reported, min(died) AS died FROM known JOIN firsts USING (case_id, reported) GROUP BY ALL),
w AS (SELECT date_trunc('week', died)::DATE AS death_week, floor((reported - died) / 7.0)::INTEGER AS delay_weeks,
             count(*)::BIGINT AS deaths FROM c GROUP BY ALL)
SELECT *, sum(deaths) OVER (PARTITION BY death_week ORDER BY delay_weeks) / sum(deaths) OVER (PARTITION BY death_week)
          AS share_reported
FROM w"""

# Current cases of the feed rows without an issue, with their clusters in one model of each kind.
_VALID_ROWS = VALIDATE_CASE_REPORTS_SQL.replace("SELECT ID_REGISTRO, FECHA_ACTUALIZACION, loaded_at,", "SELECT *,")
_OF_VALID = {name: cte.replace("FROM case_reports", "FROM valid") for name, cte in
             {"kmeans": SCORED_KMEANS_CTE, "kmodes": SCORED_KMODES_CTE}.items()}

CASE_SEGMENTS_SQL = f"""WITH valid AS (SELECT * EXCLUDE issues FROM ({_VALID_ROWS}) WHERE len(issues) = 0),
numeric_ AS (WITH {_OF_VALID['kmeans']}
  SELECT case_id, s.cluster, c.died FROM scored_kmeans s JOIN clean c USING (case_id) WHERE model_id = 8001),
categorical_ AS (WITH {_OF_VALID['kmodes']}
  SELECT case_id, s.cluster, c.FECHA_ACTUALIZACION FROM scored_kmodes s JOIN current_cases c USING (case_id) WHERE model_id = 7004)
SELECT case_id, k.FECHA_ACTUALIZACION, n.died, n.cluster AS numeric_cluster, k.cluster AS categorical_cluster
FROM numeric_ n JOIN categorical_ k USING (case_id)"""

# Mean distances between weighted patterns, compared pair by pair.
SILHOUETTE_SAVED_KMODES_SQL = f"""WITH {SCORED_KMODES_CTE},
p AS (SELECT model_id, cluster, SEXO, DIABETES, HIPERTENSION, OBESIDAD, count(*) AS w FROM scored_attrs GROUP BY ALL),
numbered AS (SELECT *, row_number() OVER () AS id FROM p),
sums AS (
  SELECT r.model_id, r.id, r.cluster, r.w, m.cluster AS other, sum(m.w) AS size, sum(m.w * ({_MISMATCH})) AS total
  FROM numbered r JOIN numbered m ON r.model_id = m.model_id GROUP BY ALL),
ab AS (
  SELECT model_id, cluster, id, w, max(CASE WHEN other = cluster AND size > 1 THEN total / (size - 1) END) AS a,
         min(CASE WHEN other <> cluster THEN total / size END) AS b
  FROM sums GROUP BY ALL),
s AS (SELECT *, CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR greatest(a, b) = 0 THEN 0 ELSE (b - a) / greatest(a, b) END AS s FROM ab)
SELECT model_id, cluster, sum(w)::BIGINT AS n, sum(s * w) / sum(w) AS silhouette,
       sum(sum(s * w)) OVER (PARTITION BY model_id) / sum(sum(w)) OVER (PARTITION BY model_id) AS model_silhouette
FROM s GROUP BY model_id, cluster"""

# The feed as known at every month's end, each month with case ids of its own.
SEGMENT_HISTORY_SQL = f"""WITH dated AS (
  SELECT * FROM case_reports WHERE {iso_date('FECHA_ACTUALIZACION')} IS NOT NULL
),
months AS (SELECT DISTINCT last_day(FECHA_ACTUALIZACION::DATE) AS month_end FROM dated WHERE {key('ID_REGISTRO')} IS NOT NULL),
as_known AS (
  SELECT d.* REPLACE ({key('ID_REGISTRO')} || '@' || month_end AS ID_REGISTRO)
  FROM dated d JOIN months ON FECHA_ACTUALIZACION::DATE <= month_end
),
one_model AS (SELECT * FROM kmeans_models WHERE model_id = 8001),
{SCORED_KMEANS_CTE.replace("FROM case_reports", "FROM as_known").replace("kmeans_models m", "one_model m")},
labels AS (
  SELECT split_part(case_id, '@', 1) AS id, split_part(case_id, '@', 2)::DATE AS month_end, cluster, died
  FROM scored_kmeans JOIN feature_rows USING (case_id)
),
steps AS (SELECT month_end, lag(month_end) OVER (ORDER BY month_end) AS before FROM months)
SELECT l.month_end, l.cluster, count(*)::BIGINT AS cases, count(*) FILTER (l.died)::BIGINT AS deaths,
       count(*) FILTER (p.cluster <> l.cluster)::BIGINT AS moved_in
FROM labels l JOIN steps s USING (month_end) LEFT JOIN labels p ON p.id = l.id AND p.month_end = s.before
GROUP BY l.month_end, l.cluster"""

LABEL_CASE_FILES_SQL = f"""WITH current_cases AS (
  SELECT file_name || '@' || line_no AS case_id, *, NULL AS ENTIDAD_RES, NULL AS TIPO_PACIENTE
  FROM ({INGEST_CASE_FILES_SQL})
){SCORED_KMEANS_CTE.removeprefix(CURRENT_CASES_CTE)}
SELECT c.file_name, c.line_no, f.EDAD, f.t_ingreso_desde_sintomas, f.score_comorbilidades, f.score_gravedad, s.cluster
FROM current_cases c JOIN feature_rows f USING (case_id) JOIN scored_kmeans s ON s.case_id = c.case_id AND s.model_id = 8001"""

_PAIR_COUNTS = " UNION ALL ".join(f"""
SELECT '{f}' AS flag, count(*) FILTER (a_{f} IS NOT NULL AND b_{f} IS NOT NULL) AS pairs,
       count(*) FILTER (a_{f} = 1 AND b_{f} = 1) AS both, count(*) FILTER (a_{f} = 1 AND b_{f} = 0) AS only_deceased,
       count(*) FILTER (a_{f} = 0 AND b_{f} = 1) AS only_survivor FROM pairs""" for f in COMORBIDITY_FLAGS)

MATCHED_DEATH_COMPARISON_SQL = f"""WITH {CLEAN_CTE},
cases AS (
  SELECT c.case_id, c.died, c.EDAD, c.FECHA_SINTOMAS, {strip('r.ENTIDAD_RES')} AS state, {recode('r.SEXO', 'SEXO')} AS sex,
         {', '.join(f"{flag(f'r.{f}')} AS {f}" for f in COMORBIDITY_FLAGS)}
  FROM clean c JOIN current_cases r USING (case_id)
),
pairs AS (
  SELECT {', '.join(f"a.{f} AS a_{f}, b.{f} AS b_{f}" for f in COMORBIDITY_FLAGS)}
  FROM cases a JOIN cases b ON a.state = b.state AND a.sex = b.sex AND a.died AND NOT b.died
  WHERE a.EDAD IS NOT NULL AND b.EDAD IS NOT NULL AND a.FECHA_SINTOMAS IS NOT NULL AND b.FECHA_SINTOMAS IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY a.case_id ORDER BY abs(a.EDAD - b.EDAD),
                             abs(a.FECHA_SINTOMAS - b.FECHA_SINTOMAS), b.case_id) = 1
)
SELECT *, only_deceased / NULLIF(only_survivor, 0) AS odds_ratio FROM ({_PAIR_COUNTS})"""
