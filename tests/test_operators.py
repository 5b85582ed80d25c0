"""Operators on small frames built here, with known answers and odd rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmenta.functions import binary_flag, case_key, parse_death, parse_onset, scrub_number
from segmenta.operators import categorical, kmeans, kmodes, row_ids


def test_scrub_number_examples(spark):
    texts = ["45 años", " 45 ", "45.0", "45,0", "-3", "1.0E7", "1-2", "n/a", "-", "", None]
    want = [45.0, 45.0, 45.0, 450.0, -3.0, 1.07, None, None, None, None, None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(scrub_number("t")).collect()]
    assert got == want


def test_strict_dates(spark):
    texts = ["3/5/2020", "2020-3-5", "3/5/21", "13/5/2020", "2/30/2020", "05/03/2021",
             "9999-99-99", "", None, "2020-03-05", " 2020-03-05"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    onset = [str(r[0]) if r[0] else None for r in df.select(parse_onset("t")).collect()]
    assert onset == ["2020-03-05", None, None, None, None, "2021-05-03", None, None, None,
                     "2020-03-05", None]
    death = [str(r[0]) if r[0] else None for r in df.select(parse_death("t")).collect()]
    assert death[9] == "2020-03-05" and death[6] is None


def test_binary_flags(spark):
    texts = ["1", "1.0", " si", "SI", "2", "No", "97", "98", "99", "NO APLICA", "", None, "2.0", "1d"]
    want = [1.0, 1.0, 1.0, 1.0, 0.0, 0.0, None, None, None, None, None, None, 0.0, None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(binary_flag("t")).collect()] == want


def test_case_key(spark):
    df = spark.createDataFrame([(" ABC ",), ("abc",), ("  ",), (None,)], "t string")
    assert [r[0] for r in df.select(case_key("t")).collect()] == ["abc", "abc", None, None]


def test_silhouette_known_value_and_mllib_agreement(spark):
    pts = [((0, 0), 0), ((0, 1), 0), ((1, 0), 0), ((5, 5), 1), ((6, 5), 1), ((20, 20), 2)]
    df = spark.createDataFrame([(7, c, [float(a), float(b)]) for (a, b), c in pts],
                               "model_id int, cluster int, z array<double>")
    r = kmeans.silhouette_by_group(df, ["model_id"], 2).first()
    assert r["n_clusters"] == 3
    assert abs(r["silhouette"] - 0.812604) < 1e-6
    from pyspark.ml.evaluation import ClusteringEvaluator
    from pyspark.ml.functions import array_to_vector
    v = df.select(array_to_vector("z").alias("f"), F.col("cluster").cast("double").alias("p"))
    ml = ClusteringEvaluator(featuresCol="f", predictionCol="p",
                             distanceMeasure="squaredEuclidean").evaluate(v)
    assert abs(ml - r["silhouette"]) < 1e-9


def test_silhouette_single_cluster_is_null(spark):
    df = spark.createDataFrame([(1, 0, [0.0]), (1, 0, [1.0])], "model_id int, cluster int, z array<double>")
    assert kmeans.silhouette_by_group(df, ["model_id"], 1).first()["silhouette"] is None


def test_cramers_v_two_by_two(spark):
    # Made-up counts for the test: 30, 10 / 10, 30.
    rows = [("x", "p")] * 30 + [("x", "q")] * 10 + [("y", "p")] * 10 + [("y", "q")] * 30
    df = spark.createDataFrame(rows, "a string, b string")
    r = categorical.cramers_v(df, ["a", "b"]).first()
    assert r["n"] == 80 and abs(r["chi2"] - 20.0) < 1e-9 and abs(r["v"] - 0.5) < 1e-9


def test_cramers_v_single_level_is_null(spark):
    df = spark.createDataFrame([("x", "p"), ("x", "q"), (None, "q")], "a string, b string")
    r = categorical.cramers_v(df, ["a", "b"]).first()
    assert r["n"] == 2 and r["v"] is None


def _patterns(spark):
    # Made-up attribute patterns for the test, with known exhaustive-search costs.
    rows = ([("a", "x", "p")] * 5 + [("a", "x", "q")] * 2 + [("a", "y", "p")]
            + [("b", "y", "q")] * 4 + [("b", "y", "p"), ("b", "x", "q")])
    return spark.createDataFrame([(str(i), *r) for i, r in enumerate(rows)],
                                 "case_id string, u string, v string, w string")


@pytest.mark.parametrize("k,cost", [(1, 19), (2, 5), (3, 3), (6, 0)])
def test_kmodes_reaches_best_costs(spark, k, cost):
    df = _patterns(spark)
    m = kmodes.KModes(["u", "v", "w"], k=k, max_iter=20).fit(df)
    assert list(m.costs.values())[0][0] == cost
    if k == 2:
        assert sorted(m.modes[((), 2)]) == [("a", "x", "p"), ("b", "y", "q")]


def test_kmodes_sweep_matches_single_fits_and_skips_large_k(spark):
    df = _patterns(spark)
    sweep = kmodes.KModes(["u", "v", "w"], ks=[1, 2, 3, 7], max_iter=20).fit(df)
    assert {k: c for (_, k), (c, _) in sweep.costs.items()} == {1: 19, 2: 5, 3: 3}
    assert ((), 7) in sweep.skipped


def test_kmodes_null_is_a_level(spark):
    df = spark.createDataFrame([("1", None, "x"), ("2", None, "x"), ("3", "a", "y"), ("4", "a", "y")],
                               "case_id string, u string, v string")
    m = kmodes.KModes(["u", "v"], k=2).fit(df)
    out = {r["case_id"]: (r["cluster"], r["distance"], r["mode_u"]) for r in m.transform(df).collect()}
    assert out["1"] == out["2"] and out["3"] == out["4"]
    assert out["1"][0] != out["3"][0]
    assert out["1"][1] == 0 and out["3"][1] == 0
    assert out["1"][2] is None and out["3"][2] == "a"


def test_saved_modes_assignment_ties_to_lowest_cluster(spark):
    # Made-up modes and cases for the test.
    modes = {0: ("NO", "NO", "NO", "M"), 1: ("SI", "NO", "NO", "M"), 2: ("NO", "SI", "NO", "F"),
             3: ("NO", "SI", "NO", "M"), 4: ("NO", "NO", "SI", "F"), 5: ("NO", "NO", "NO", "F")}
    attrs = ["DIABETES", "HIPERTENSION", "OBESIDAD", "SEXO"]
    model = kmodes.CategoricalModel(1, attrs, modes)
    cases = [("a", "NO", "NO", "SI", "M"), ("b", "SI", "SI", "SI", "F"), ("c", "SI", "NO", "NO", "F")]
    df = spark.createDataFrame(cases, "case_id string, " + ", ".join(f"{a} string" for a in attrs))
    got = {r["case_id"]: (r["cluster"], r["distance"])
           for r in kmodes.score_categorical_models(df, [model]).collect()}
    assert got == {"a": (0, 1), "b": (2, 2), "c": (1, 1)}


def test_row_ids_are_gap_free_in_key_order(spark):
    keys = [f"k{i:04d}" for i in range(0, 500, 3)] + ["A", "a", "Z"]
    df = spark.createDataFrame([(k,) for k in keys], "case_id string").repartition(7)
    got = row_ids.with_row_id(df, "case_id").orderBy("rid").collect()
    assert [r["rid"] for r in got] == list(range(1, len(keys) + 1))
    assert [r["case_id"] for r in got] == sorted(keys)
