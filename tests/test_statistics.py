"""Medians, period summaries, projections and silhouettes against plain versions of them."""

import datetime as dt
from math import ceil

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmenta import jobs
from segmenta.functions import parse_admission, parse_onset
from segmenta.operators import categorical, kmodes, versions
from segmenta.schema import CATEGORICALS
from segmenta.sources.tables import read_feed


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_periods_follow_from_daily_summaries(spark, request, data, tmp_path):
    base = request.getfixturevalue(data)
    feed = versions.keyed_rows(read_feed(spark, base)).select(
        F.expr("try_to_date(FECHA_ACTUALIZACION, 'yyyy-MM-dd')").alias("day"), "case_id",
        F.datediff(parse_admission("FECHA_INGRESO"), parse_onset("FECHA_SINTOMAS")).alias("delay")).where("day IS NOT NULL").toPandas()
    found = jobs.moving_case_summary(spark, base, out_dir=str(tmp_path)).collect()
    assert sorted(r.day for r in found) == sorted(feed.day.unique())
    for r in found:
        rows = feed[(feed.day <= r.day) & (feed.day > r.day - dt.timedelta(days=28))]
        delays, exact = np.sort(rows.delay.dropna()), rows.case_id.nunique()
        assert r.n_rows == len(rows) and r.n_delays == len(delays)
        assert abs(r.approx_cases - exact) <= max(1, 0.05 * exact)
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            assert value is None if not len(delays) else delays[ceil(round(q * len(delays), 6)) - 1] == value


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_projection_equals_a_decomposition(spark, request, data, tmp_path):
    base = request.getfixturevalue(data)
    pdf = jobs.categorical_projection(spark, base, out_dir=str(tmp_path)).join(jobs.recode_categoricals(spark, base), "case_id").toPandas()
    columns, levels = [], []
    for a in CATEGORICALS:
        values = pdf[a].fillna("none")
        for level in sorted(values.unique()):
            columns.append((values == level).to_numpy(float))
            levels.append((a, None if level == "none" else level))
    z = np.array(columns).T
    sizes = z.sum(0)
    _, _, axes = np.linalg.svd((z - sizes / len(z)) / np.sqrt(sizes), full_matrices=False)
    numbers = axes[:2] / np.sqrt(sizes) * np.sqrt(sizes.sum())
    written = {(r.variable, r.level): (r.dim1, r.dim2) for r in spark.read.parquet(str(tmp_path)).collect()}
    for d, own in enumerate(numbers):
        own = own * np.sign(own[np.abs(own).argmax()])
        assert np.allclose([written[level][d] for level in levels], own, atol=1e-6)
        assert np.allclose(pdf[f"dim{d + 1}"], z @ own / 4, atol=1e-6)
    assert abs(pdf.dim1.mean()) < 1e-9 and abs(pdf.dim1.cov(pdf.dim2)) < 1e-9
    assert categorical.level_axes(spark.createDataFrame([], "SEXO string, DIABETES string, HIPERTENSION string, OBESIDAD string, n long")) == {}


def test_silhouette_of_a_worked_example(spark):
    rows = [(1, c, *v, n) for c, v, n in ((0, "FNNN", 2), (0, "FSNN", 1), (1, "MSSN", 1), (1, "MSSS", 1), (2, "MNNN", 1))] + [(2, 0, *"FNNN", 3)]
    scored = spark.createDataFrame(rows, "model_id int, cluster int, SEXO string, DIABETES string, HIPERTENSION string, OBESIDAD string, n int")
    found = {(r.model_id, r.cluster): (r.n, r.silhouette and round(r.silhouette, 6), r.model_silhouette and round(r.model_silhouette, 6))
             for r in kmodes.silhouette(scored).collect()}
    assert found == {(1, 0): (3, 0.5, 0.444444), (1, 1): (2, 0.583333, 0.444444), (1, 2): (1, 0.0, 0.444444), (2, 0): (3, None, None)}
