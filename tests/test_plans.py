"""Physical plans: scans read only the columns a job needs, filters reach the
scan, and saved-model scoring adds no shuffle."""

import contextlib
import io
import re

import pytest

from segmenta import jobs


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def _read_schemas(text: str) -> list[str]:
    return [line.split("ReadSchema:", 1)[1].strip() for line in text.splitlines() if "ReadSchema:" in line]


def test_distinct_cases_reads_two_columns(spark, sf001):
    schemas = _read_schemas(plan_text(jobs.approx_distinct_cases_by_state(spark, sf001)))
    assert schemas == ["struct<ID_REGISTRO:string,ENTIDAD_RES:string>"]


def test_counts_by_update_read_two_columns(spark, sf001):
    schemas = _read_schemas(plan_text(jobs.case_counts_by_update(spark, sf001)))
    assert schemas
    for s in schemas:
        assert s in ("struct<FECHA_ACTUALIZACION:string,ID_REGISTRO:string>",
                     "struct<FECHA_ACTUALIZACION:string>")


def test_layout_pushes_the_header_filter_to_the_scan(spark, sf001):
    text = plan_text(jobs.detect_file_layout(spark, sf001))
    assert "PushedFilters: [IsNotNull(line_no), EqualTo(line_no,1)]" in text
    assert _read_schemas(text) == ["struct<file_name:string,line_no:bigint,line:string>"]


def test_saved_model_scoring_adds_no_shuffle(spark, sf001):
    text = plan_text(jobs.score_saved_kmodes(spark, sf001))
    # The only exchange is the one that gathers each case's versions.
    assert text.count("Exchange") <= 2
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def _longest_method(spark, job, base) -> int:
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # generated code is shown for fixed plans only
    buf = io.StringIO()
    try:
        with contextlib.redirect_stdout(buf):
            job(spark, base).explain(mode="codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    return max(map(int, re.findall(r"maxMethodCodeSize:([0-9]+)", buf.getvalue())))


@pytest.mark.parametrize("job", [jobs.clean_case_records, jobs.score_saved_kmeans, jobs.standardized_centroids])
def test_numeric_scoring_is_compiled(spark, sf0001, job):
    # The JVM only interprets methods of more than 8000 bytes, which takes many times as long.
    assert _longest_method(spark, job, sf0001) < 8000


@pytest.mark.parametrize("job", [jobs.score_saved_kmodes, jobs.kmodes_cost_per_cluster, jobs.prevalence_by_cluster])
def test_categorical_scoring_is_compiled(spark, sf0001, job):
    assert _longest_method(spark, job, sf0001) < 8000


def test_filters_of_cleaning_compute_nothing_twice(spark, sf0001):
    conditions = re.findall(r"Condition : (.*)", plan_text(jobs.clean_case_records(spark, sf0001)))
    assert conditions and not any("split(" in c or "RLIKE" in c for c in conditions[1:])  # the first one looks for case ids
