"""End-to-end segmentations, and what they write."""

import csv
import glob
import os

from pyspark.sql import functions as F

from segmenta import jobs
from segmenta.operators import kmodes
from segmenta.sources.tables import work_dir


def _rows(folder):
    for name in glob.glob(os.path.join(folder.removeprefix("file:"), "**", "*.csv"), recursive=True):
        with open(name, encoding="utf-8", newline="") as f:
            yield from csv.DictReader(f)


def test_numeric_segmentation_profiles_reported_delays(spark, sf0001):
    labels = jobs.segment_numeric_all(spark, sf0001)
    clean = jobs.clean_case_records(spark, sf0001)
    expected = {str(r.cluster): r for r in labels.join(clean, "case_id").groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), F.avg("t_ingreso_desde_sintomas").alias("delay")).collect()}
    written = [*_rows(work_dir(spark, sf0001, "numeric_segmentation") + "/profile_A1")]
    assert len(written) == len(expected) >= 2
    for r in written:
        assert int(r["n"]) == expected[r["cluster"]].n
        assert abs(float(r["t_ingreso_mean"]) - expected[r["cluster"]].delay) < 1e-6


def test_categorical_assignments_name_their_case(spark, sf0001):
    labels = {r.case_id: r.cluster for r in jobs.segment_categorical(spark, sf0001).collect()}
    written = {r["case_id"]: int(r["cluster"]) for r in _rows(work_dir(spark, sf0001, "categorical_segmentation") + "/assignments")}
    assert written == labels


def test_fewer_patterns_than_clusters_are_fitted(spark):
    # Made-up cases with two distinct patterns.
    rows = spark.createDataFrame([(str(i), "F" if i % 2 else "M", "SI") for i in range(10)], "case_id string, a string, b string")
    model = kmodes.KModes(["a", "b"], k=6, fewer_ok=True).fit(rows)
    assert model.transform(rows).select("cluster").distinct().count() == 2
