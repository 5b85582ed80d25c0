"""Upload-file, validation and landing queries against independent SQL in DuckDB."""

import pytest

from segmenta import jobs
from segmenta.operators import categorical_sql, cleaning_sql
from segmenta.sources import delimited_sql
from tests.frames import assert_same, duck

CASES = {
    "detect_file_layout": delimited_sql.DETECT_FILE_LAYOUT_SQL,
    "conform_file_columns": delimited_sql.CONFORM_FILE_COLUMNS_SQL,
    "quarantine_malformed_lines": delimited_sql.QUARANTINE_MALFORMED_LINES_SQL,
    "ingest_case_files": delimited_sql.INGEST_CASE_FILES_SQL,
    "infer_file_column_types": delimited_sql.INFER_FILE_COLUMN_TYPES_SQL,
    "validate_case_reports": cleaning_sql.VALIDATE_CASE_REPORTS_SQL,
    "land_case_reports": cleaning_sql.LAND_CASE_REPORTS_SQL,
    "sample_to_target": categorical_sql.SAMPLE_TO_TARGET_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_query_matches_its_sql_statement(spark, request, name, data):
    base = request.getfixturevalue(data)
    df = getattr(jobs, name)(spark, base)
    assert_same(df, duck(base), CASES[name])


@pytest.mark.parametrize("name", ["detect_file_layout", "quarantine_malformed_lines",
                                  "ingest_case_files", "infer_file_column_types"])
def test_file_queries_at_larger_scale(spark, name):
    # sf0.1 holds byte-order marks, truncated lines and unclosed quotes.
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    df = getattr(jobs, name)(spark, base)
    assert_same(df, duck(base), CASES[name])
