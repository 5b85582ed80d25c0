"""Sizes of a saved model's segments at the end of every month, as known then.

A case keeps its segment over many months, so nothing is repeated per month: each validity
period of a case adds one at the month end that first sees it, and takes it back at the one that
sees the next period. Running sums over that small table give the sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from segmenta.functions.dates import ISO_FORMAT, parse_as
from segmenta.operators import cleaning, kmeans, versions
from segmenta.schema import CASE_ID, UPDATE_DATE


def segment_history(feed: DataFrame, model: kmeans.NumericModel) -> DataFrame:
    """``(month_end, cluster, cases, deaths, moved_in)`` for every month with publications.

    ``moved_in`` counts cases that were in another cluster at the month end before. Rows
    without a real publication date take no part."""
    dated = feed.where(parse_as(F.col(UPDATE_DATE), ISO_FORMAT).isNotNull())
    month = lambda day: F.last_day(F.to_date(day, ISO_FORMAT))
    periods = (versions.case_history(dated).withColumn("since", month("valid_from")).withColumn("until", month("valid_to"))
               .where("until is null or since < until"))
    rows = cleaning.feature_rows(cleaning.clean_case_records(periods, keep=("since", "until")))
    labelled = kmeans.score_numeric_models(rows, [model], keep=(CASE_ID, "died", "since", "until"))
    by_time = Window.partitionBy(CASE_ID).orderBy("since")
    moved = (F.lag("until").over(by_time) == F.col("since")) & (F.lag("cluster").over(by_time) != F.col("cluster"))
    died, moved = F.col("died").cast("int"), F.coalesce(moved.cast("int"), F.lit(0))
    change = lambda day, *counts: F.struct(F.col(day).alias("month_end"), *[
        n.alias(name) for n, name in zip(counts, ("cases", "deaths", "moved_in"))])
    changes = labelled.withColumn("moved", moved).select("cluster", F.inline(F.array(
        change("since", F.lit(1), died, F.col("moved")), change("until", F.lit(-1), -died, F.lit(0))))).where("month_end is not null")
    sums = changes.groupBy("month_end", "cluster").agg(*[F.sum(c).alias(c) for c in ("cases", "deaths", "moved_in")])
    clusters = F.explode(F.array(*[F.lit(c) for c in sorted(model.centers)])).alias("cluster")
    months = versions.keyed_rows(dated).select(month(UPDATE_DATE).alias("month_end")).distinct().select("month_end", clusters)
    so_far = Window.partitionBy("cluster").orderBy("month_end")
    return (months.join(sums, ["month_end", "cluster"], "left")
            .select("month_end", "cluster", F.sum("cases").over(so_far).alias("cases"), F.sum("deaths").over(so_far).alias("deaths"),
                    F.coalesce("moved_in", F.lit(0)).cast("bigint").alias("moved_in"))
            .where("cases > 0"))
