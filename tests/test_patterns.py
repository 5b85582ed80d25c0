"""Queries that count distinct patterns of attributes in place of cases."""

from pyspark.sql import functions as F

from segmenta import jobs
from segmenta.operators import categorical as cat
from tests.test_plans import plan_text


def test_modes_are_sought_once_per_pattern(spark, sf0001):
    scored = jobs._scored_patterns(spark, sf0001)[1]
    assert scored.groupBy("model_id", *jobs.CATEGORICALS).count().where("count > 1").isEmpty()
    n = jobs.recode_categoricals(spark, sf0001).count()
    assert {r.n for r in scored.groupBy("model_id").agg(F.sum("n").alias("n")).collect()} == {n}


def test_patterns_are_counted_once(spark, sf0001):
    # The result reads the counted patterns, not the feed.
    assert not any("case_reports" in file for file in jobs.categorical_patterns(spark, sf0001).inputFiles())


def test_cases_with_equal_features_are_scored_once(spark, sf0001):
    scored = jobs._scored_features(spark, sf0001, {"deaths": F.count_if("died")}).where("model_id = 8001")
    clean = jobs.clean_case_records(spark, sf0001)
    rows, n, deaths = scored.agg(F.count("*"), F.sum("n"), F.sum("deaths")).first()
    assert (n, deaths) == clean.agg(F.count("*"), F.count_if("died")).first() and rows < n


def test_flags_are_counted_before_clusters_are_sought(spark, sf0001):
    tree = plan_text(jobs.prevalence_by_cluster(spark, sf0001)).split("\n\n")[0]
    assert "HashAggregate" in tree.split("ArrowEvalPython")[1]
    counted = cat.count_patterns(jobs._current(spark, sf0001), jobs._catalog(spark, sf0001), cat.flag_counts(["ASMA"]))
    known = jobs.prevalence_by_sex(spark, sf0001).where("flag = 'ASMA'").agg(F.sum("n_known"), F.sum("n_yes")).first()
    assert counted.agg(F.sum("ASMA__known"), F.sum("ASMA__yes")).first() == known
