"""Each query against an independent SQL statement of its result, run in DuckDB."""

import pytest

from segmenta import jobs
from segmenta.operators import categorical_sql, cleaning_sql, features_sql, versions_sql
from tests.frames import assert_same, duck

CASES = {
    "current_cases": versions_sql.CURRENT_CASES_SQL,
    "case_change_log": versions_sql.CASE_CHANGE_LOG_SQL,
    "case_history": versions_sql.CASE_HISTORY_SQL,
    "current_case_lineage": versions_sql.CURRENT_CASE_LINEAGE_SQL,
    "late_arrivals": versions_sql.LATE_ARRIVALS_SQL,
    "duplicate_deliveries": versions_sql.DUPLICATE_DELIVERIES_SQL,
    "case_counts_by_update": versions_sql.CASE_COUNTS_BY_UPDATE_SQL,
    "parse_case_dates": cleaning_sql.PARSE_CASE_DATES_SQL,
    "scrub_ages": cleaning_sql.SCRUB_AGES_SQL,
    "record_filter_audit": cleaning_sql.RECORD_FILTER_AUDIT_SQL,
    "case_day_intervals": cleaning_sql.CASE_DAY_INTERVALS_SQL,
    "binarize_flags": cleaning_sql.BINARIZE_FLAGS_SQL,
    "comorbidity_scores": cleaning_sql.COMORBIDITY_SCORES_SQL,
    "clean_case_records": cleaning_sql.CLEAN_CASE_RECORDS_SQL,
    "assign_row_ids": cleaning_sql.ASSIGN_ROW_IDS_SQL,
    "null_delay_outliers": cleaning_sql.NULL_DELAY_OUTLIERS_SQL,
    "death_cohort": cleaning_sql.DEATH_COHORT_SQL,
    "feature_coverage": features_sql.FEATURE_COVERAGE_SQL,
    "feature_diagnostics": features_sql.FEATURE_DIAGNOSTICS_SQL,
    "impute_feature_medians": features_sql.IMPUTE_FEATURE_MEDIANS_SQL,
    "standardize_features": features_sql.STANDARDIZE_FEATURES_SQL,
    "sample_cases_hashed": features_sql.SAMPLE_CASES_HASHED_SQL,
    "feature_correlations": features_sql.FEATURE_CORRELATIONS_SQL,
    "recode_categoricals": categorical_sql.RECODE_CATEGORICALS_SQL,
    "categorical_patterns": categorical_sql.CATEGORICAL_PATTERNS_SQL,
    "stratified_case_sample": categorical_sql.STRATIFIED_CASE_SAMPLE_SQL,
    "cramers_v_matrix": categorical_sql.CRAMERS_V_MATRIX_SQL,
    "prevalence_by_sex": categorical_sql.PREVALENCE_BY_SEX_SQL,
    "prevalence_by_state": categorical_sql.PREVALENCE_BY_STATE_SQL,
    "prevalence_by_age_band": categorical_sql.PREVALENCE_BY_AGE_BAND_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_query_matches_its_sql_statement(spark, request, name, data):
    base = request.getfixturevalue(data)
    df = getattr(jobs, name)(spark, base)
    assert_same(df, duck(base), CASES[name])
