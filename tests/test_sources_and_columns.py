"""Delimited readers and writers, saved models, and the column operators, on
small files and frames made up for the tests."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from segmenta.operators import columns, kmodes
from segmenta.sources import delimited


def _write(text: str) -> str:
    d = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    path = os.path.join(d, "cases.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_saved_kmodes_model_scores_identically(spark):
    # Made-up modes and cases for the test.
    attrs = ["SEXO", "DIABETES", "HIPERTENSION", "OBESIDAD"]
    model = kmodes.CategoricalModel(5, attrs, {0: ("F", "SI", "NO", "NO"), 1: ("M", None, "SI", "98")})
    path = os.path.join(tempfile.mkdtemp(prefix="model-", dir="/tmp"), "m")
    kmodes.save_categorical_model(model, spark, path)
    loaded = kmodes.load_categorical_models(spark.read.parquet(path), attrs)
    assert loaded[0].modes == model.modes
    cases = spark.createDataFrame([("a", "F", "SI", "SI", "NO"), ("b", "M", None, "SI", None)],
                                  "case_id string, " + ", ".join(f"{a} string" for a in attrs))
    one = sorted(map(tuple, kmodes.score_categorical_models(cases, [model]).collect()))
    two = sorted(map(tuple, kmodes.score_categorical_models(cases, loaded).collect()))
    assert one == two


def test_column_operators(spark):
    df = spark.createDataFrame([("a", "1", None), ("b", "x", None), ("c", None, None)],
                               "k string, v string, w string")
    with pytest.raises(ValueError):
        columns.project(df, ["k", "missing"])
    assert columns.project(df, ["w", "missing", "k"], strict=False).columns == ["w", "k"]
    assert columns.drop_empty_rows(df, ["v", "w"]).count() == 2
    assert [r[0] for r in columns.as_numeric(df, ["v"]).orderBy("k").select("v").collect()] == [1.0, None, None]
    assert columns.preview(df, 2, ["k"]).collect()[1]["k"] == "b"
    attrs = spark.createDataFrame([("a", 10)], "k string, age int")
    assert columns.attach_attributes(df.select("k"), attrs, "k").where("age = 10").count() == 1


def test_split_vector(spark):
    from pyspark.ml.feature import VectorAssembler
    df = spark.createDataFrame([(1.0, 2.0)], "a double, b double")
    v = VectorAssembler(inputCols=["a", "b"], outputCol="f").transform(df)
    r = columns.split_vector(v, "f", ["pc1", "pc2"]).first()
    assert (r["pc1"], r["pc2"]) == (1.0, 2.0)


def test_lines_with_very_many_fields_are_ordinary_rows(spark):
    # Made-up upload: 50,000 delimiters in one line, a long quoted value in another.
    lines = spark.createDataFrame(
        [("f.csv", 1, "A,B"), ("f.csv", 2, "," * 50_000), ("f.csv", 3, '"' + "x,y;" * 20_000 + '",2'), ("f.csv", 4, "1,2")],
        "file_name string, line_no long, line string")
    bad = delimited.malformed_lines(delimited.parsed_lines(lines, delimited.detect_file_layout(lines))).collect()
    assert [(r.line_no, r.reason) for r in bad] == [(2, "field_count")]
