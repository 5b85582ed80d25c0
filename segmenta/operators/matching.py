"""Deceased cases compared with similar survivors.

Every deceased case is paired with the survivor of the same group (state and sex) that is
nearest in age, then in onset date. Cases are first counted per group, age and date, so
the search runs over distinct ages and dates, however many cases a state holds, and
never forms the pairs of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from segmenta.schema import AGE, CASE_ID, ONSET


def _nearest(below: Column, above: Column, distance) -> Column:
    """Those of two candidates that are nearest: none, one, or both if they tie."""
    near = F.array_distinct(F.array_compact(F.array(below, above)))
    return F.filter(near, lambda c: distance(c) == F.array_min(F.transform(near, distance)))


def match_survivors(cases: DataFrame, group: list[str], flags: list[str]) -> DataFrame:
    """Per group, age and onset of deceased cases: how many have each flag known (``known_``)
    and set (``set_``), and the flags of their survivor.

    ``cases`` has ``died`` and flags of 1, 0 or NULL. Cases with a NULL in the group, age or
    onset take no part. Ties go to the lowest case id. Without a candidate there is no row."""
    place = [*group, AGE, ONSET]
    usable = cases.dropna(subset=place)
    survivors = usable.where(~F.col("died")).groupBy(*place).agg(F.min(F.struct(CASE_ID, *flags)).alias("survivor"))
    counts = [F.count(F.lit(1)).alias("cases")]
    for f in flags:
        counts += [F.count(f).alias(f"known_{f}"), F.count(F.when(F.col(f) == 1, 1)).alias(f"set_{f}")]
    deceased = usable.where("died").groupBy(*place).agg(*counts)

    by_age = Window.partitionBy(*group).orderBy(AGE)
    ages = (survivors.select(*group, AGE, F.col(AGE).alias("taken")).distinct()
            .unionByName(deceased.select(*group, AGE).distinct(), allowMissingColumns=True))
    below = F.max("taken").over(by_age.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    above = F.min("taken").over(by_age.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    ages = ages.select(*group, AGE, "taken", below.alias("below"), above.alias("above")).where("taken is null")
    near_ages = ages.select(*group, AGE, F.explode(_nearest(
        F.col("below"), F.col("above"), lambda age: F.abs(age - F.col(AGE)))).alias("near_age"))

    wanted = deceased.join(near_ages, [*group, AGE])
    by_date = Window.partitionBy(*group, "near_age").orderBy(ONSET)
    dates = (survivors.withColumnRenamed(AGE, "near_age").withColumn("taken", F.struct(ONSET, "survivor"))
             .drop("survivor").unionByName(wanted, allowMissingColumns=True))
    before = F.max("taken").over(by_date.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.min("taken").over(by_date.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    found = dates.withColumn("before", before).withColumn("after", after).where("taken is null")
    ranked = F.transform(F.array_compact(F.array("before", "after")), lambda c: F.struct(
        F.abs(F.datediff(c[ONSET], F.col(ONSET))).alias("days"), c["survivor"].alias("survivor")))
    own = [c for c in deceased.columns if c not in place]
    return (found.withColumn("match", F.array_min(ranked)).groupBy(*place)
            .agg(F.min("match")["survivor"].alias("survivor"), *[F.max(c).alias(c) for c in own]))


def compare_flags(matched: DataFrame, flags: list[str]) -> DataFrame:
    """Per flag: pairs with both values known, in how many both, only the deceased or only the
    survivor have it set, and the odds ratio of the matched pairs (NULL without the last)."""
    sums, rows = [], []
    for f in flags:
        known, has, other = F.col(f"known_{f}"), F.col(f"set_{f}"), F.col(f"survivor.{f}")
        sums += [F.sum(F.when(when, n).otherwise(0)).alias(f"{name}_{f}") for name, when, n in [
            ("pairs", other.isNotNull(), known), ("both", other == 1, has),
            ("only_deceased", other == 0, has), ("only_survivor", other == 1, known - has)]]
        rows.append(F.struct(F.lit(f).alias("flag"), *[F.coalesce(f"{name}_{f}", F.lit(0)).cast("bigint").alias(name)
                                                       for name in ("pairs", "both", "only_deceased", "only_survivor")]))
    ratio = F.try_divide(F.col("only_deceased").cast("double"), F.col("only_survivor"))
    return matched.agg(*sums).select(F.inline(F.array(*rows))).withColumn("odds_ratio", ratio)
