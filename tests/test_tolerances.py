"""Queries whose answers are approximate or random by design, checked against
their stated tolerances with exact values computed in DuckDB."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmenta import jobs
from segmenta.functions.sql_text import CLEAN_CTE, key, strip
from tests.frames import duck


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_distinct_cases_within_five_percent(spark, request, data):
    base = request.getfixturevalue(data)
    got = {r["ENTIDAD_RES"]: (r["approx_cases"], r["n_rows"])
           for r in jobs.approx_distinct_cases_by_state(spark, base).collect()}
    exact = duck(base).execute(
        f"SELECT ENTIDAD_RES, count(DISTINCT {key('ID_REGISTRO')}), count(*) FROM case_reports "
        f"WHERE {key('ID_REGISTRO')} IS NOT NULL GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for state, n_cases, n_rows in exact:
        approx, rows = got[state]
        assert rows == n_rows
        assert abs(approx - n_cases) <= 0.05 * n_cases


def _rank_ok(values, v, target_rank, tol):
    """Some position of ``v`` among the sorted values lies within tol of target_rank."""
    lo = int(np.searchsorted(values, v, side="left")) + 1
    hi = int(np.searchsorted(values, v, side="right"))
    return lo <= hi and (lo - tol <= target_rank <= hi + tol)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_approx_medians_within_rank_error(spark, request, data):
    base = request.getfixturevalue(data)
    con = duck(base)
    for r in jobs.approx_feature_medians(spark, base).collect():
        where = "" if r["cohort"] == "A1" else "WHERE died"
        vals = np.sort(np.array([x[0] for x in con.execute(
            f"WITH {CLEAN_CTE} SELECT {r['feature']}::DOUBLE FROM feature_rows {where}").fetchall()
            if x[0] is not None]))
        assert r["non_null"] == len(vals)
        if len(vals) == 0:
            assert r["median"] is None
            continue
        n = len(vals)
        target = int(np.searchsorted(vals, vals[math.ceil(n / 2) - 1], side="left")) + 1
        assert _rank_ok(vals, r["median"], target, 0.001 * n + 1)


def test_delay_quantiles_within_rank_error(spark, sf001):
    con = duck(sf001)
    rows = con.execute(
        f"WITH {CLEAN_CTE} SELECT {strip('ENTIDAD_RES')}, t_ingreso_desde_sintomas FROM clean "
        f"WHERE t_ingreso_desde_sintomas IS NOT NULL").fetchall()
    by_state = {}
    for s, v in rows:
        by_state.setdefault(s, []).append(v)
    got = jobs.approx_delay_quantiles(spark, sf001).collect()
    assert len(got) == len(by_state)
    for r in got:
        vals = np.sort(np.array(by_state[r["ENTIDAD_RES"]]))
        n = len(vals)
        assert r["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, r[name], math.ceil(q * n), 0.01 * n + 1)


def test_scatter_sample_size_and_values(spark, sf001):
    full = jobs.pca_projection(spark, sf001)
    sample = jobs.scatter_sample(spark, sf001)
    n = full.count()
    k = sample.count()
    assert abs(k - 0.2 * n) <= 5 * math.sqrt(0.16 * n)
    joined = sample.join(full.withColumnRenamed("pc1", "f1").withColumnRenamed("pc2", "f2"), "case_id")
    assert joined.where((F.abs(F.col("pc1") - F.col("f1")) > 1e-9) |
                        (F.abs(F.col("pc2") - F.col("f2")) > 1e-9)).count() == 0
    assert sample.select("case_id").distinct().count() == k


def test_pca_laws(spark, sf001):
    p = np.array([[r["pc1"], r["pc2"]] for r in jobs.pca_projection(spark, sf001).collect()])
    assert abs(p[:, 0].mean()) < 1e-9 and abs(p[:, 1].mean()) < 1e-9
    assert abs(np.corrcoef(p.T)[0, 1]) < 1e-6
    assert p[:, 0].var() >= p[:, 1].var()


def test_silhouette_sweep_marks_best_k(spark, sf0001):
    curve = jobs.kmeans_silhouette_sweep(spark, sf0001).toPandas()
    assert sorted(curve["k"]) == list(range(2, 11))
    scored = curve.dropna(subset=["silhouette"])
    best = scored.sort_values(["silhouette", "k"], ascending=[False, True]).iloc[0]["k"]
    assert curve.loc[curve["chosen"], "k"].tolist() == [best]
