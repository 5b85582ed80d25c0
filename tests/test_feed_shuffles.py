"""How often rows of the feed are sorted, shuffled and parsed, by the plans of the jobs."""

import datetime
import re

import pytest

from segmenta import jobs
from segmenta.functions.codes import scrub_number
from segmenta.schema import FEED_COLUMNS, LOADED_AT
from tests.test_plans import plan_text


def _names(df) -> list[str]:
    """The plan's steps, the last one first."""
    return re.findall(r"^[ :+*-]*(\w+) \(\d+\)", plan_text(df).split("\n\n")[0], re.M)


def _row(**values) -> tuple:
    # Made up for the test.
    row = dict.fromkeys(FEED_COLUMNS, "2") | {LOADED_AT: datetime.datetime(2021, 1, 1), "FECHA_ACTUALIZACION": "2021-01-01"} | values
    return tuple(row[c] for c in FEED_COLUMNS)


FEED_SCHEMA = ", ".join(f"{c} {'timestamp' if c == LOADED_AT else 'string'}" for c in FEED_COLUMNS)


def test_case_history_shuffles_versions_once(spark, sf0001):
    assert _names(jobs.case_history(spark, sf0001)).count("Exchange") == 1


def test_segment_history_shuffles_versions_once_and_labels_once(spark, sf0001):
    text = plan_text(jobs.segment_history(spark, sf0001))
    assert len(re.findall(r"Arguments: hashpartitioning\(case_id", text)) == 2


@pytest.mark.parametrize("job", [jobs.score_saved_kmeans, jobs.scrub_ages, jobs.duplicate_deliveries])
def test_files_are_not_sorted_or_grouped_before_the_shuffle(spark, sf0001, job):
    names = _names(job(spark, sf0001))
    before = names[names.index("Exchange"):]
    assert not any(n == "Sort" or n.endswith("Aggregate") for n in before)


def test_numbers_with_and_without_other_characters(spark):
    texts = ["45", " 45 ", "45 años", "45.0", "1-2", "", "45\n", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(scrub_number("t")).collect()
    assert [r[0] for r in rows] == [45, 45, 45, 45, None, None, 45, None]
