"""Fits around prototypes against plain versions of them and the laws of a right answer."""

import numpy as np
import pytest

from segmenta import jobs
from segmenta.operators import kmeans
from segmenta.schema import CATEGORICALS


def plain_refit(x, centers, rounds=100):
    """k-means from given centres over all rows."""
    centers, before = np.array(centers), None
    for left in range(rounds, -1, -1):
        near = ((x[:, None] - centers[None]) ** 2).sum(2).argmin(1)
        if left == 0 or before is not None and (near == before).all():
            return centers, np.bincount(near, minlength=len(centers))
        centers = np.array([x[near == c].mean(0) if (near == c).any() else old for c, old in enumerate(centers)])
        before = near


def test_refitted_models_equal_a_plain_refit(spark, sf0001, tmp_path):
    fitted = jobs.refit_saved_kmeans(spark, sf0001, out_dir=str(tmp_path / "models"))
    found = {(r.model_id, r.cluster): r for r in fitted.collect()}
    models = jobs._numeric_models(spark, sf0001)
    rows = jobs._feature_rows(spark, sf0001)
    for m in models:
        x = np.array(rows.select(*m.z_columns()).collect(), float)
        centers, sizes = plain_refit(x, [m.centers[c] for c in sorted(m.centers)])
        for c, center, n in zip(sorted(m.centers), centers, sizes):
            row = found.pop((m.model_id, c))
            assert row.n == n and np.allclose(row.center, center, atol=1e-9)
            assert np.isclose(row["shift"], np.linalg.norm(center - m.centers[c]), atol=1e-9)
    assert not found
    saved = kmeans.load_numeric_models(spark.read.parquet(str(tmp_path / "models")))
    scored = kmeans.score_numeric_models(rows, saved).groupBy("model_id", "cluster").count().collect()
    assert {(r.model_id, r.cluster): r["count"] for r in scored} == {(r.model_id, r.cluster): r.n for r in fitted.collect() if r.n}
