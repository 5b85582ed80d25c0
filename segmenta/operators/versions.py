"""Versioned feed handling: the current row per case and the history around it.

A case (``ID_REGISTRO``, trimmed and lower-cased into ``case_id``) is
re-published on later update dates. The current version of a case is its row
with the greatest ``FECHA_ACTUALIZACION``, then the greatest ``loaded_at``, then the greatest content.
Taking the maximum of one struct that starts with those two fields and carries
every other column makes the choice independent of read order and of repeated
rows. Spark sorts all rows for these maxima, so the other columns are packed into one
short text first, and each case's rows are brought together before they are sorted: most
cases have one or two rows in a file, so sorting every file first would combine few of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from segmenta.functions import case_key
from segmenta.functions.packed import pack, packed_parts, packed_values, value_at
from segmenta.schema import (
    ANALYSIS_COLUMNS, CASE_ID, CONTENT_COLUMNS, FEED_COLUMNS, LOADED_AT, RAW_ID, SOURCE_FILE, TIE_ORDER, UPDATE_DATE,
)

# Columns compared between versions of a case.
TRACKED_COLUMNS = sorted(CONTENT_COLUMNS)

CURRENT_COLUMNS = [CASE_ID] + FEED_COLUMNS + ["versions", "first_update"]


def with_case_key(feed: DataFrame) -> DataFrame:
    return feed.withColumn(CASE_ID, case_key(RAW_ID))


def keyed_rows(feed: DataFrame) -> DataFrame:
    """Feed rows that carry a case key."""
    return with_case_key(feed).where(F.col(CASE_ID).isNotNull())


def unkeyed_rows(feed: DataFrame) -> DataFrame:
    """Feed rows without a usable case id; they belong in quarantine."""
    return with_case_key(feed).where(F.col(CASE_ID).isNull()).drop(CASE_ID)


def _packed(rows: DataFrame, columns, keep=(), within: str = "") -> DataFrame:
    """``keep`` and the texts ``columns`` (fields of the struct ``within``, if named) as ``packed``."""
    row = F.struct(*keep, pack([within + c for c in columns]).alias("packed"))
    # As a plain column, Spark would compute it after sorting the rows for an aggregate.
    return rows.select(F.inline(F.array(row)))


def _packed_by_case(rows: DataFrame, columns, keep=(), within: str = "") -> DataFrame:
    """:func:`_packed` with each case's rows in one partition, so that grouping by case, with or
    without further columns, and windows over cases take no other shuffle."""
    return _packed(rows, columns, keep, within).repartition(CASE_ID)


def _unpacked(rows: DataFrame, packed: str, columns, wanted, keep=()) -> DataFrame:
    """``keep`` and those of the packed ``columns`` that are wanted."""
    values = rows.select(*keep, packed_values(packed).alias("_values"))
    kept = values.columns[:-1]
    return values.select(*kept, *[value_at(F.col("_values"), columns.index(c)).alias(c) for c in wanted])


def _newest() -> Column:
    """Of packed rows, the one with the greatest update date, then load time, then other columns."""
    return F.max(F.struct(UPDATE_DATE, LOADED_AT, "packed")).alias("_v")


def _states(newest: DataFrame) -> DataFrame:
    """Case states with the newest version as a struct of all its columns."""
    rows = _unpacked(newest, "_v.packed", TIE_ORDER, TIE_ORDER, keep=(CASE_ID, f"_v.{UPDATE_DATE}", f"_v.{LOADED_AT}", "_dates"))
    return rows.select(CASE_ID, F.struct(UPDATE_DATE, LOADED_AT, *TIE_ORDER).alias("_v"), "_dates")


def case_state(feed: DataFrame) -> DataFrame:
    """Per case: ``_v`` the newest version struct and ``_dates`` the sorted set of
    its update dates. One aggregation: the set is bounded by the number of
    publication dates, and both parts merge map-side. Merging two states is
    order-free (see :func:`combine_states`), which is what makes incremental and
    streaming maintenance agree with a full recomputation."""
    rows = _packed_by_case(keyed_rows(feed), TIE_ORDER, keep=(CASE_ID, UPDATE_DATE, LOADED_AT))
    return _states(rows.groupBy(CASE_ID).agg(_newest(), F.array_sort(F.collect_set(UPDATE_DATE)).alias("_dates")))


def state_to_current(state: DataFrame) -> DataFrame:
    return state.select(CASE_ID, *[F.col(f"_v.{c}").alias(c) for c in FEED_COLUMNS],
                        F.size("_dates").cast("bigint").alias("versions"),
                        F.array_min("_dates").alias("first_update"))


def combine_states(states: DataFrame) -> DataFrame:
    """One state per case out of several: the greatest version wins and date sets unite.
    Order-free, and the same state twice changes nothing."""
    rows = _packed_by_case(states, TIE_ORDER, keep=(CASE_ID, f"_v.{UPDATE_DATE}", f"_v.{LOADED_AT}", "_dates"), within="_v.")
    dates = F.array_sort(F.array_distinct(F.flatten(F.collect_list("_dates")))).alias("_dates")
    return _states(rows.groupBy(CASE_ID).agg(_newest(), dates))


def current_cases(feed: DataFrame) -> DataFrame:
    """One current row per case: every feed column of the newest version,
    ``versions`` (distinct update dates) and ``first_update`` (least update date)."""
    return state_to_current(case_state(feed))


def analysis_cases(feed: DataFrame) -> DataFrame:
    """One current row per case with the columns that analyses use.

    It holds the same rows as :func:`current_cases`, also where rows tie: all content decides then,
    so all of it is compared, but no raw ids, source files or update dates are gathered."""
    rows = _packed_by_case(keyed_rows(feed), CONTENT_COLUMNS, keep=(CASE_ID, UPDATE_DATE, LOADED_AT))
    return _unpacked(rows.groupBy(CASE_ID).agg(_newest()), "_v.packed", CONTENT_COLUMNS, ANALYSIS_COLUMNS, keep=(CASE_ID,))


def case_versions(feed: DataFrame) -> DataFrame:
    """One row per (case, update date) with the packed content of the row loaded last, and
    the greatest content where rows tie."""
    rows = _packed_by_case(keyed_rows(feed), CONTENT_COLUMNS, keep=(CASE_ID, UPDATE_DATE, LOADED_AT))
    newest = rows.groupBy(CASE_ID, UPDATE_DATE).agg(F.max(F.struct(LOADED_AT, "packed")).alias("_v"))
    return newest.select(CASE_ID, UPDATE_DATE, F.col("_v.packed").alias("content"))


def case_change_log(feed: DataFrame) -> DataFrame:
    """For every version but a case's first: the previous update date and the
    sorted names of tracked columns whose text changed (NULL equals NULL).

    The window runs per case over its versions only, which number at most the
    distinct update dates, so no case can grow a window beyond that.
    """
    w = Window.partitionBy(CASE_ID).orderBy(UPDATE_DATE)
    versions = case_versions(feed).select(CASE_ID, UPDATE_DATE, F.lag(UPDATE_DATE).over(w).alias("previous_update"),
                                          "content", F.lag("content").over(w).alias("before"))
    values = versions.where(F.col("previous_update").isNotNull()).select(
        CASE_ID, UPDATE_DATE, "previous_update", packed_parts("content").alias("_new"), packed_parts("before").alias("_old"))
    places = [(c, CONTENT_COLUMNS.index(c)) for c in TRACKED_COLUMNS]
    changed = F.array_compact(F.array(*[F.when(F.col("_new")[i] != F.col("_old")[i], F.lit(c)) for c, i in places]))
    return values.select(CASE_ID, UPDATE_DATE, "previous_update", changed.alias("changed_columns"))


def case_history(feed: DataFrame) -> DataFrame:
    """Validity periods of every case: successive versions with equal content are one row.

    ``valid_from`` is the update date of the period's first version and ``valid_to`` that of
    the next period's (NULL for the newest), so the rows valid on a day are the current
    cases of that day. ``versions`` counts the versions joined. Of rows tied in load time,
    the greatest content counts. The windows run over a case's versions, which number at
    most the distinct update dates.
    """
    case = Window.partitionBy(CASE_ID)
    by_date = case.orderBy(UPDATE_DATE)
    numbered = case_versions(feed).select("*", F.row_number().over(by_date).alias("number"), F.count(F.lit(1)).over(case).alias("last"),
                             F.lag("content").over(by_date).alias("before"))
    starts = numbered.where(~F.col("content").eqNullSafe(F.col("before")))
    following = F.coalesce(F.lead("number").over(by_date), F.col("last") + 1)
    periods = starts.select(CASE_ID, F.col(UPDATE_DATE).alias("valid_from"), F.lead(UPDATE_DATE).over(by_date).alias("valid_to"),
                            (following - F.col("number")).cast("bigint").alias("versions"), "content")
    return _unpacked(periods, "content", CONTENT_COLUMNS, CONTENT_COLUMNS, keep=periods.columns[:-1])


def late_arrivals(feed: DataFrame) -> DataFrame:
    """Feed rows loaded after a newer version of the same case (see :func:`late_rows`)."""
    return late_rows(keyed_rows(feed).select(CASE_ID, UPDATE_DATE, LOADED_AT))


def late_rows(arrivals: DataFrame) -> DataFrame:
    """Distinct (case, update date, load time) rows loaded after a newer version
    of the same case; ``newer_update`` is the greatest update date loaded strictly
    earlier.

    Only distinct (case, date, load time) triples enter the per-case window,
    whose range frame ends one microsecond before the row's own load time.
    """
    rows = (arrivals.distinct()
            .withColumn("_t", F.unix_micros(F.col(LOADED_AT))))
    w = (Window.partitionBy(CASE_ID).orderBy("_t")
         .rangeBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("newer_update", F.max(UPDATE_DATE).over(w))
            .where(F.col("newer_update") > F.col(UPDATE_DATE))
            .select(CASE_ID, UPDATE_DATE, LOADED_AT, "newer_update"))


def duplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Groups of exact copies (every column equal, NULL equal to NULL) with more
    than one row, and how many copies each group has."""
    names = [RAW_ID, UPDATE_DATE, SOURCE_FILE, LOADED_AT]
    # Hardly any row has a copy in its own file, so rows are not grouped before they are brought together.
    rows = feed.select(*names, _digest(CONTENT_COLUMNS)).repartition("digest")
    return (rows.groupBy(*names, "digest").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1).select(*names, "copies"))


def _digest(columns) -> Column:
    """128 bits of the SHA-256 of the columns' values: equal for equal ones, and much smaller to group by."""
    return F.unhex(F.left(F.sha2(pack(columns), 256), F.lit(32))).alias("digest")


def case_counts_by_update(feed: DataFrame) -> DataFrame:
    """Per update date: all rows, distinct cases, and cases first seen that date."""
    keyed = with_case_key(feed)
    n_rows = keyed.groupBy(UPDATE_DATE).agg(F.count(F.lit(1)).alias("n_rows"))
    pairs = keyed.where(F.col(CASE_ID).isNotNull()).select(CASE_ID, UPDATE_DATE).distinct()
    distinct_cases = pairs.groupBy(UPDATE_DATE).agg(F.count(F.lit(1)).alias("distinct_cases"))
    new_cases = (pairs.groupBy(CASE_ID).agg(F.min(UPDATE_DATE).alias(UPDATE_DATE))
                 .groupBy(UPDATE_DATE).agg(F.count(F.lit(1)).alias("new_cases")))
    return (n_rows.join(distinct_cases, UPDATE_DATE, "left")
            .join(new_cases, UPDATE_DATE, "left")
            .select(UPDATE_DATE, "n_rows",
                    F.coalesce("distinct_cases", F.lit(0)).cast("bigint").alias("distinct_cases"),
                    F.coalesce("new_cases", F.lit(0)).cast("bigint").alias("new_cases")))


def current_case_lineage(feed: DataFrame) -> DataFrame:
    """Audit of the merge: per current case, the update date, source file and
    load time of the version kept, ``tied_rows`` (distinct feed rows sharing
    that case, date and load time, so 1 unless conflicting re-deliveries
    exist) and ``id_spellings`` (distinct raw spellings of the case id)."""
    keyed = keyed_rows(feed)
    rows = _packed_by_case(keyed, TIE_ORDER, keep=(CASE_ID, UPDATE_DATE, LOADED_AT, RAW_ID))
    newest = rows.groupBy(CASE_ID).agg(_newest(), F.size(F.collect_set(RAW_ID)).cast("bigint").alias("id_spellings"))
    current = _unpacked(newest, "_v.packed", TIE_ORDER, [SOURCE_FILE], keep=(CASE_ID, f"_v.{UPDATE_DATE}", f"_v.{LOADED_AT}", "id_spellings"))
    ties = (keyed.select(CASE_ID, UPDATE_DATE, LOADED_AT, _digest(TIE_ORDER)).distinct()
            .groupBy(CASE_ID, UPDATE_DATE, LOADED_AT).agg(F.count(F.lit(1)).alias("tied_rows")))
    return (current.join(ties, [CASE_ID, UPDATE_DATE, LOADED_AT], "left")
            .select(CASE_ID, UPDATE_DATE, SOURCE_FILE, LOADED_AT, "tied_rows", "id_spellings"))
