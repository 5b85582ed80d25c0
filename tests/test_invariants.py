"""Laws the queries promise about their own results, on the small and odd tables."""

import pytest
from pyspark.sql import functions as F

from segmenta import jobs


@pytest.fixture(params=["sf0001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_audit_keeps_exactly_the_cleaned_cases(spark, base):
    kept = jobs.record_filter_audit(spark, base).where("kept").select("case_id")
    clean = jobs.clean_case_records(spark, base).select("case_id")
    assert kept.exceptAll(clean).count() == 0 and clean.exceptAll(kept).count() == 0


def test_new_cases_sum_to_current_cases(spark, base):
    total = jobs.case_counts_by_update(spark, base).agg(F.sum("new_cases")).first()[0]
    assert total == jobs.current_cases(spark, base).count()


def test_pattern_shares_sum_to_one(spark, base):
    r = jobs.categorical_patterns(spark, base).agg(F.sum("n"), F.sum("share")).first()
    assert r[0] == jobs.current_cases(spark, base).count() and abs(r[1] - 1.0) < 1e-9


def test_saved_kmodes_sizes_cover_every_case(spark, base):
    n = jobs.current_cases(spark, base).count()
    per_model = jobs.kmodes_cost_per_cluster(spark, base).groupBy("model_id") \
        .agg(F.sum("size").alias("s"), F.sum("withindiff").alias("w"), F.first("model_cost").alias("c"))
    for r in per_model.collect():
        assert r["s"] == n and r["w"] == r["c"]


def test_categorical_profile_shares_sum_to_one(spark, base):
    sums = jobs.categorical_profile(spark, base).groupBy("model_id", "cluster", "variable") \
        .agg(F.sum("prop").alias("p"), F.count("prop").alias("k"))
    bad = sums.where((F.col("k") > 0) & (F.abs(F.col("p") - 1.0) > 1e-9)).count()
    assert bad == 0


def test_numeric_profile_sizes_sum_to_cleaned_cases(spark, base):
    n = jobs.clean_case_records(spark, base).count()
    for r in jobs.numeric_cluster_profile(spark, base).groupBy("model_id").agg(F.sum("n")).collect():
        assert r[1] == n


def test_death_cohort_is_the_died_cases(spark, base):
    died = jobs.clean_case_records(spark, base).where("died").count()
    assert jobs.death_cohort(spark, base).count() == died


def test_duplicate_copies_account_for_repeated_rows(spark, base):
    from segmenta.sources.tables import read_feed
    feed = read_feed(spark, base)
    dups = jobs.duplicate_deliveries(spark, base).agg(F.sum("copies"), F.count(F.lit(1))).first()
    extra = (dups[0] or 0) - dups[1]
    assert extra == feed.count() - feed.distinct().count()
