"""Cleaning of current cases into the working table.

Every step is a column expression, so the whole cleaning of a case runs inside
one whole-stage-codegen span next to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from segmenta.functions import binary_flag, parse_admission, parse_death, parse_onset, scrub_number
from segmenta.functions.codes import flag_of_clean
from segmenta.functions.dates import ONSET_FORMATS, format_used
from segmenta.functions.text import upper_clean
from segmenta.schema import (
    ADMISSION, AGE, AGE_RANGE, CASE_ID, COMORBIDITY_FLAGS, COMORBIDITY_SCORE, DEATH,
    DEATH_FROM_ADMISSION, DEATH_FROM_ONSET, DELAY, DELAY_RANGE, FLAGS, ONSET,
    SEVERITY_FLAGS, SEVERITY_SCORE,
)

CLEAN_COLUMNS = [CASE_ID, ONSET, ADMISSION, DEATH, AGE, DELAY, DEATH_FROM_ADMISSION,
                 DEATH_FROM_ONSET, COMORBIDITY_SCORE, SEVERITY_SCORE, "died"]


def parse_case_dates(cases: DataFrame) -> DataFrame:
    """The three date texts parsed, plus the format that parsed the onset."""
    return cases.select(CASE_ID,
                        parse_onset(ONSET).alias(ONSET),
                        parse_admission(ADMISSION).alias(ADMISSION),
                        parse_death(DEATH).alias(DEATH),
                        format_used(ONSET, ONSET_FORMATS).alias("onset_format"))


def in_range(c: Column, bounds) -> Column:
    lo, hi = bounds
    return c.between(lo, hi)


def scrub_ages(cases: DataFrame) -> DataFrame:
    age = scrub_number(AGE)
    return cases.select(CASE_ID, F.col(AGE).alias("EDAD_raw"), age.alias(AGE),
                        in_range(age, AGE_RANGE).alias("in_range"))


def binarize_flags(cases: DataFrame, flags=FLAGS) -> DataFrame:
    return cases.select(CASE_ID, *[binary_flag(f).alias(f) for f in flags])


def _count_yes(flags) -> Column:
    """How many of the flags are set.

    One expression is applied to each in turn: written out for twelve flags, the generated method
    would be too long for the JVM to compile."""
    clean = F.transform(F.array(*flags), upper_clean)
    return F.size(F.filter(clean, lambda f: flag_of_clean(f) == 1.0)).cast("double")


def comorbidity_scores(cases: DataFrame) -> DataFrame:
    known = sum((F.when(binary_flag(f).isNotNull(), 1).otherwise(0) for f in COMORBIDITY_FLAGS),
                F.lit(0))
    return cases.select(CASE_ID,
                        _count_yes(COMORBIDITY_FLAGS).alias(COMORBIDITY_SCORE),
                        _count_yes(SEVERITY_FLAGS).alias(SEVERITY_SCORE),
                        known.cast("int").alias("known_comorbidities"))


def case_day_intervals(cases: DataFrame) -> DataFrame:
    onset, adm, death = parse_onset(ONSET), parse_admission(ADMISSION), parse_death(DEATH)
    return cases.select(CASE_ID,
                        F.datediff(adm, onset).alias(DELAY),
                        F.datediff(death, adm).alias(DEATH_FROM_ADMISSION),
                        F.datediff(death, onset).alias(DEATH_FROM_ONSET))


def _parsed(cases: DataFrame) -> DataFrame:
    """The cases with what the filters look at, as ``_age``, ``_onset`` and ``_adm``."""
    parsed = F.struct(scrub_number(AGE).alias("_age"), parse_onset(ONSET).alias("_onset"), parse_admission(ADMISSION).alias("_adm"))
    # As plain columns, Spark would compute them, and all they are made from, once for the filter and once more after it.
    return cases.select("*", F.inline(F.array(parsed)))


def _kept(age: Column, onset: Column, adm: Column) -> Column:
    age_ok = age.isNull() | in_range(age, AGE_RANGE)
    order_ok = onset.isNull() | adm.isNull() | (onset <= adm)
    return age_ok & order_ok


def record_filter_audit(cases: DataFrame) -> DataFrame:
    """Whether the plausibility filters keep each case, and the first reason if not."""
    p = _parsed(cases)
    age, onset, adm = F.col("_age"), F.col("_onset"), F.col("_adm")
    reason = (F.when(age.isNotNull() & ~in_range(age, AGE_RANGE), F.lit("age_out_of_range"))
               .when(onset.isNotNull() & adm.isNotNull() & (onset > adm),
                     F.lit("onset_after_admission")))
    return p.select(CASE_ID, reason.isNull().alias("kept"), reason.alias("reason"))


def clean_case_records(cases: DataFrame, keep=()) -> DataFrame:
    """The working table: parsed dates, scrubbed age, the plausibility filters
    (age NULL or 0..120; onset or admission NULL, or onset <= admission), day
    intervals, comorbidity and severity scores, and ``died``.

    ``keep`` names extra current-case columns to carry along (for example the
    state of residence), so later steps need no join back to the cases.
    """
    onset, adm, age = F.col("_onset"), F.col("_adm"), F.col("_age")
    kept = _parsed(cases).where(_kept(age, onset, adm)).withColumn("_death", parse_death(DEATH))
    death = F.col("_death")
    return (kept
            .select(CASE_ID,
                    onset.alias(ONSET), adm.alias(ADMISSION), death.alias(DEATH),
                    age.alias(AGE),
                    F.datediff(adm, onset).alias(DELAY),
                    F.datediff(death, adm).alias(DEATH_FROM_ADMISSION),
                    F.datediff(death, onset).alias(DEATH_FROM_ONSET),
                    _count_yes(COMORBIDITY_FLAGS).alias(COMORBIDITY_SCORE),
                    _count_yes(SEVERITY_FLAGS).alias(SEVERITY_SCORE),
                    death.isNotNull().alias("died"),
                    *keep))


def null_outliers(c: Column, bounds) -> Column:
    """The value inside the inclusive bounds, else NULL (never clamped)."""
    return F.when(in_range(c, bounds), c)


def null_delay_outliers(clean: DataFrame) -> DataFrame:
    d = F.col(DELAY)
    return clean.select(CASE_ID, null_outliers(d, DELAY_RANGE).alias(DELAY),
                        (d.isNotNull() & ~in_range(d, DELAY_RANGE)).alias("was_outlier"))


def feature_rows(clean: DataFrame) -> DataFrame:
    """Cleaned cases with implausible delays blanked, ready for the feature steps."""
    return clean.withColumn(DELAY, null_outliers(F.col(DELAY), DELAY_RANGE))
