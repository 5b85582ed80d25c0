"""Saved-model and report queries against independent SQL statements in DuckDB."""

import pytest

from segmenta import jobs
from segmenta.operators import profiles_sql
from tests.frames import assert_same, duck

CASES = {
    "score_saved_kmodes": profiles_sql.SCORE_SAVED_KMODES_SQL,
    "kmodes_cost_per_cluster": profiles_sql.KMODES_COST_PER_CLUSTER_SQL,
    "silhouette_saved_kmodes": profiles_sql.SILHOUETTE_SAVED_KMODES_SQL,
    "cluster_modes_table": profiles_sql.CLUSTER_MODES_TABLE_SQL,
    "categorical_profile": profiles_sql.CATEGORICAL_PROFILE_SQL,
    "top_levels_per_variable": profiles_sql.TOP_LEVELS_PER_VARIABLE_SQL,
    "stacked_level_shares": profiles_sql.STACKED_LEVEL_SHARES_SQL,
    "prevalence_by_cluster": profiles_sql.PREVALENCE_BY_CLUSTER_SQL,
    "cluster_state_mix": profiles_sql.CLUSTER_STATE_MIX_SQL,
    "cluster_share_by_month": profiles_sql.CLUSTER_SHARE_BY_MONTH_SQL,
    "weekly_onset_counts": profiles_sql.WEEKLY_ONSET_COUNTS_SQL,
    "death_reporting_delay": profiles_sql.DEATH_REPORTING_DELAY_SQL,
    "top_municipalities_by_state": profiles_sql.TOP_MUNICIPALITIES_BY_STATE_SQL,
    "score_saved_kmeans": profiles_sql.SCORE_SAVED_KMEANS_SQL,
    "numeric_cluster_profile": profiles_sql.NUMERIC_CLUSTER_PROFILE_SQL,
    "fatality_by_cluster": profiles_sql.FATALITY_BY_CLUSTER_SQL,
    "standardized_centroids": profiles_sql.STANDARDIZED_CENTROIDS_SQL,
    "export_numeric_predictions": profiles_sql.EXPORT_NUMERIC_PREDICTIONS_SQL,
    "segment_history": profiles_sql.SEGMENT_HISTORY_SQL,
    "label_case_files": profiles_sql.LABEL_CASE_FILES_SQL,
    "matched_death_comparison": profiles_sql.MATCHED_DEATH_COMPARISON_SQL,
    "segment_stability": profiles_sql.SEGMENT_STABILITY_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_query_matches_its_sql_statement(spark, request, name, data):
    base = request.getfixturevalue(data)
    df = getattr(jobs, name)(spark, base)
    assert_same(df, duck(base), CASES[name])
