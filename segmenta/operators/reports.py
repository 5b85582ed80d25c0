"""Epidemiological reports over current and cleaned cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from segmenta.functions import parse_admission, parse_death, parse_first, parse_onset, strip_ws
from segmenta.functions.dates import ISO_FORMAT
from segmenta.schema import ADMISSION, CASE_ID, DEATH, DELAY, ONSET, UPDATE_DATE


def weekly_onset_counts(clean: DataFrame) -> DataFrame:
    """Cases, hospitalisations and deaths per onset week (Monday start) and state.

    ``clean`` must carry ``ENTIDAD_RES`` (trimmed) and ``TIPO_PACIENTE``."""
    return (clean.where(F.col(ONSET).isNotNull())
            .groupBy(F.date_trunc("week", F.col(ONSET)).cast("date").alias("week_start"),
                     "ENTIDAD_RES")
            .agg(F.count(F.lit(1)).alias("cases"),
                 F.count(F.when(strip_ws("TIPO_PACIENTE") == "2", 1)).alias("hospitalised"),
                 F.count(F.when(F.col("died"), 1)).alias("deaths")))


def death_reporting_delay(keyed_feed: DataFrame) -> DataFrame:
    """Per week of death (Monday start) and weeks until the death appeared in the feed: deaths,
    and the share of the week's deaths reported by then.

    A death counts once, with the earliest date given when it was first reported. Later
    corrections don't count, nor do rows without a real publication date."""
    report = parse_first(UPDATE_DATE, [ISO_FORMAT])
    deaths = (keyed_feed.select(CASE_ID, report.alias("reported"), parse_death(DEATH).alias("died"))
              .where("reported is not null and died is not null")
              .groupBy(CASE_ID).agg(F.min(F.struct("reported", "died")).alias("first")).select("first.*"))
    weeks = deaths.groupBy(F.date_trunc("week", F.col("died")).cast("date").alias("death_week"),
                           F.floor(F.date_diff("reported", "died") / 7).cast("int").alias("delay_weeks")).agg(
        F.count(F.lit(1)).alias("deaths"))
    week = Window.partitionBy("death_week")
    return weeks.withColumn("share_reported", F.sum("deaths").over(week.orderBy("delay_weeks"))
                            / F.sum("deaths").over(week))


def top_municipalities(current: DataFrame, n: int = 10) -> DataFrame:
    """Per state, the n municipalities with the most current cases (ties by
    municipality) and their share of the state's cases with a municipality."""
    rows = (current.select(strip_ws("ENTIDAD_RES").alias("ENTIDAD_RES"),
                           strip_ws("MUNICIPIO_RES").alias("MUNICIPIO_RES"))
            .where(F.col("MUNICIPIO_RES").isNotNull() & (F.col("MUNICIPIO_RES") != "")))
    counts = rows.groupBy("ENTIDAD_RES", "MUNICIPIO_RES").agg(F.count(F.lit(1)).alias("cases"))
    rank = F.row_number().over(Window.partitionBy("ENTIDAD_RES")
                               .orderBy(F.desc("cases"), F.asc("MUNICIPIO_RES")))
    total = F.sum("cases").over(Window.partitionBy("ENTIDAD_RES"))
    return (counts.select("*", rank.cast("int").alias("muni_rank"),
                          (F.col("cases") / total).alias("share_of_state"))
            .where(F.col("muni_rank") <= n))


def approx_delay_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per state: exact count and approximate p50, p90, p99 of the onset-to-
    admission delay (rank error about 1/accuracy of the count)."""
    d = F.col(DELAY)
    q = F.percentile_approx(d, [0.5, 0.9, 0.99], accuracy)
    return (clean.where(d.isNotNull())
            .groupBy("ENTIDAD_RES")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("ENTIDAD_RES", "n", *[F.col("_q")[i].cast("int").alias(name)
                                          for i, name in enumerate(["p50", "p90", "p99"])]))


def approx_distinct_cases(keyed_feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per raw state of residence: estimated distinct cases (HyperLogLog++,
    relative standard deviation ``rsd``) and exact row count."""
    return (keyed_feed.where(F.col(CASE_ID).isNotNull())
            .groupBy("ENTIDAD_RES")
            .agg(F.approx_count_distinct(CASE_ID, rsd).cast("double").alias("approx_cases"),
                 F.count(F.lit(1)).alias("n_rows")))


SKETCH_SIZE = 14  # binary logarithm of a case sketch's registers: estimates are off by about 0.7%


def daily_summaries(keyed_feed: DataFrame) -> DataFrame:
    """One row per publication date: ``n_rows``, a sketch of its distinct ``cases``, and how many
    rows have each onset-to-admission delay. Summaries of several dates add up to that of the period."""
    rows = keyed_feed.select(parse_first(UPDATE_DATE, [ISO_FORMAT]).alias("day"), CASE_ID,
                             F.datediff(parse_admission(ADMISSION), parse_onset(ONSET)).alias("delay")).where("day IS NOT NULL")
    # By delay first, so that a date with very many rows is counted by all tasks.
    counts = rows.groupBy("day", "delay").agg(F.count(F.lit(1)).alias("n"), F.hll_sketch_agg(CASE_ID, SKETCH_SIZE).alias("cases"))
    delays = F.collect_list(F.when(F.col("delay").isNotNull(), F.struct("delay", "n")))
    return counts.groupBy("day").agg(F.sum("n").alias("n_rows"), F.hll_union_agg("cases").alias("cases"), delays.alias("delays"))


def moving_summary(summaries: DataFrame, days: int = 28) -> DataFrame:
    """For every date with a summary, the period of ``days`` days that ends on it: rows, estimated
    distinct cases, rows with a delay, and the delay's median and ninth decile."""
    periods = summaries.select(F.col("day").alias("last"))
    parts = (summaries.withColumn("last", F.explode(F.sequence("day", F.date_add("day", days - 1))))
             .join(periods, "last", "left_semi"))
    totals = parts.groupBy("last").agg(F.sum("n_rows").alias("n_rows"), F.hll_sketch_estimate(F.hll_union_agg("cases")).cast("double").alias("approx_cases"))
    delays = parts.select("last", F.inline("delays")).groupBy("last", "delay").agg(F.sum("n").alias("n"))
    period = Window.partitionBy("last")
    ranked = delays.withColumns({"upto": F.sum("n").over(period.orderBy("delay")), "total": F.sum("n").over(period)})
    quantiles = ranked.groupBy("last").agg(F.max("total").alias("n_delays"), *[
        F.min(F.when(F.col("upto") >= F.ceil(F.col("total") * q / 10), F.col("delay"))).alias(name) for q, name in ((5, "p50"), (9, "p90"))])
    return (totals.join(quantiles, "last", "left")
            .select(F.col("last").alias("day"), "n_rows", "approx_cases", F.coalesce("n_delays", F.lit(0)).alias("n_delays"), "p50", "p90"))
