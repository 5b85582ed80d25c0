"""Packed rows, and the queries over feed versions that sort and shuffle them."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from segmenta import jobs
from segmenta.functions.packed import pack, packed_values, value_at

# Control characters are made up for the test; the feed should hold none.
TEXTS = [None, "", "\x00", "\x00\x00", "\x00\x01", "\x01", "\x02", "a", "a\x00", "a\x00b", "a\x01", "ab", "é", "97"]


def test_packed_texts_keep_values_and_order(spark):
    rows = spark.createDataFrame([(a, b) for a in TEXTS for b in TEXTS], "a string, b string").withColumn("p", pack(["a", "b"]))
    values = rows.select("a", "b", "p", packed_values("p").alias("v"))
    back = values.select("a", "b", *[value_at(F.col("v"), i).alias(f"v{i}") for i in range(2)]).collect()
    assert len(back) == len(TEXTS) ** 2 and all((r.a, r.b) == (r.v0, r.v1) for r in back)
    plain, packed = (rows.coalesce(1).orderBy(*o).select("a", "b").collect() for o in (["a", "b"], ["p"]))
    assert plain == packed


def test_packed_columns_take_one_character_more(spark):
    row = spark.createDataFrame([("97", None, "", "2.0")], "a string, b string, c string, d string")
    assert row.select(F.length(pack(["a", "b", "c", "d"]))).first()[0] == 2 + 1 + 0 + 3 + 4


@pytest.mark.parametrize("job", [jobs.scrub_ages, jobs.current_case_lineage, jobs.case_change_log,
                                 jobs.case_history, jobs.duplicate_deliveries])
def test_feed_rows_are_sorted_and_shuffled_packed(spark, sf0001, job):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        job(spark, sf0001).explain(mode="formatted")
    moved = re.findall(r"\) (?:Exchange|Sort)\nInput \[(\d+)\]", buf.getvalue())
    assert moved and max(map(int, moved)) <= 10  # the feed has 38 columns
