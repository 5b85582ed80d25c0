"""Fitted clusterings satisfy the laws that define a right answer."""

import pandas as pd
import pytest

from segmenta import jobs
from segmenta.schema import CASE_ID, CATEGORICALS
from tests.laws import assert_modes


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_fit_kmodes_k_modes_are_consistent(spark, request, data):
    base = request.getfixturevalue(data)
    labels = jobs.fit_kmodes_k(spark, base)
    pdf = jobs._recoded(spark, base).join(labels, CASE_ID).toPandas()
    assert pdf["cluster"].nunique() <= 6
    assert len(pdf) == jobs._current(spark, base).count()
    assert_modes(pdf, CATEGORICALS)


def test_kmodes_by_state_modes_are_consistent(spark, sf001):
    labels = jobs.kmodes_by_state(spark, sf001)
    pdf = jobs._recoded(spark, sf001).join(labels.drop("ENTIDAD_RES"), CASE_ID) \
        .join(labels.select(CASE_ID, "ENTIDAD_RES"), CASE_ID).toPandas()
    assert pdf.groupby("ENTIDAD_RES", dropna=False)["cluster"].nunique().max() <= 4
    assert_modes(pdf, CATEGORICALS, ["ENTIDAD_RES"])


def test_segment_categorical_picks_lowest_cost(spark, sf0001):
    labels = jobs.segment_categorical(spark, sf0001)
    sweep = jobs.kmodes_cost_sweep(spark, sf0001).toPandas()
    k = labels.select("k").distinct().collect()
    assert len(k) == 1
    best = sweep.sort_values(["cost", "k"]).iloc[0]["k"]
    assert k[0][0] == best
    pdf = jobs._recoded(spark, sf0001).join(labels, CASE_ID).toPandas()
    assert_modes(pdf, CATEGORICALS)
