"""Streaming and incremental jobs end equal to their batch counterparts, whatever
the batch size, and resume after a stop with more input arriving."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from segmenta import jobs
from segmenta.operators import cleaning_sql, profiles_sql, versions, versions_sql
from segmenta.sources.tables import read_feed
from tests.frames import assert_same, duck, rows_of_spark


def _inbox(spark, base, scratch, first_half: bool):
    """Deliver the feed's publication dates in two halves into one inbox folder."""
    feed = read_feed(spark, base)
    dates = sorted(r[0] for r in feed.select("FECHA_ACTUALIZACION").distinct().collect())
    cut = dates[len(dates) // 2]
    part = feed.where(F.col("FECHA_ACTUALIZACION") < cut) if first_half else \
        feed.where(F.col("FECHA_ACTUALIZACION") >= cut)
    inbox = os.path.join(scratch, "inbox")
    part.coalesce(1).write.mode("append").partitionBy("FECHA_ACTUALIZACION").parquet(inbox)
    return inbox


def _same(a, b):
    assert a.columns == b.columns
    assert rows_of_spark(a) == rows_of_spark(b)


STREAMED = {
    "incremental_merge_by_file": versions_sql.CURRENT_CASES_SQL,
    "refresh_case_segments": profiles_sql.CASE_SEGMENTS_SQL,
    "stream_current_cases": versions_sql.CURRENT_CASES_SQL,
    "stream_daily_counts": versions_sql.STREAM_DAILY_COUNTS_SQL,
    "stream_late_rows": versions_sql.LATE_ARRIVALS_SQL,
    "stream_quarantine_invalid": cleaning_sql.STREAM_QUARANTINE_INVALID_SQL,
    "stream_score_kmodes": profiles_sql.STREAM_SCORE_KMODES_SQL,
}


@pytest.mark.parametrize("name", sorted(STREAMED))
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_job_matches_its_sql_statement_twice(spark, request, name, data):
    base = request.getfixturevalue(data)
    for _ in range(2):  # the second call resumes and finds nothing new
        assert_same(getattr(jobs, name)(spark, base), duck(base), STREAMED[name])


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="stream-", dir="/tmp")


def test_stream_prevalence_matches_batch(spark, sf0001, scratch):
    got = jobs.stream_prevalence_by_sex(spark, sf0001, out_dir=os.path.join(scratch, "p"))
    _same(got, jobs.prevalence_by_sex(spark, sf0001))


def _deliver(rows, scratch, mode="append"):
    rows.coalesce(1).write.mode(mode).parquet(os.path.join(scratch, "case_reports.parquet"))


def test_rows_added_under_a_known_file_name_are_merged(spark, sf0001, scratch):
    feed = read_feed(spark, sf0001)
    second = F.crc32("ID_REGISTRO") % 4 == 0
    _deliver(feed.where(~second | F.col("ID_REGISTRO").isNull()), scratch)
    for job in (jobs.current_cases, jobs.incremental_merge_by_file):
        job(spark, scratch)
    _deliver(feed.where(second), scratch)
    assert feed.where(second).join(feed.where(~second), "source_file", "left_semi").count() > 0
    for job in (jobs.current_cases, jobs.incremental_merge_by_file):
        _same(job(spark, scratch), versions.current_cases(feed))
