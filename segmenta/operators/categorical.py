"""Categorical attributes: catalog recoding, weighted patterns, prevalence and
Cramér's V."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F

from segmenta.functions import binary_flag, catalog_recoder, strip_ws
from segmenta.schema import CASE_ID, CATEGORICAL_CATALOGS, CATEGORICALS
from segmenta.sources.tables import bounded_collect, materialize


def recode_categoricals(cases: DataFrame, catalog: DataFrame, keep=(),
                        catalogs=CATEGORICAL_CATALOGS) -> DataFrame:
    """Recode each attribute to its catalog's short label (or code); unmatched
    values pass through trimmed and upper-cased; NULL stays NULL."""
    recoders = {name: catalog_recoder(catalog, name) for name in set(catalogs.values())}
    return cases.select(CASE_ID, *[recoders[catalogs[a]](a).alias(a) for a in catalogs], *keep)


def recoded_columns(catalog: DataFrame, prefix: str, catalogs=CATEGORICAL_CATALOGS) -> list[Column]:
    """The recoded attributes under prefixed names, to carry along with the raw ones."""
    return [catalog_recoder(catalog, name)(a).alias(prefix + a) for a, name in catalogs.items()]


def count_patterns(cases: DataFrame, catalog: DataFrame, counts: dict | None = None) -> DataFrame:
    """The distinct patterns of the recoded attributes with their number of cases ``n`` and further ``counts``.

    Attributes are recoded once for each distinct spelling of them, not for every case."""
    counts = {"n": F.count(F.lit(1)), **(counts or {})}
    spelled = cases.groupBy(*CATEGORICALS).agg(*[count.alias(name) for name, count in counts.items()])
    return (spelled.select(*recoded_columns(catalog, ""), *counts)
            .groupBy(*CATEGORICALS).agg(*[F.sum(name).alias(name) for name in counts]))


def categorical_patterns(recoded: DataFrame, attributes=CATEGORICALS) -> DataFrame:
    """Weighted distinct patterns (NULL is a value of its own) with their share."""
    # Written once, since both the total and the result read them.
    counts = materialize(recoded.groupBy(*attributes).agg(F.count(F.lit(1)).alias("n")))
    # The total is one number; taking it from a separate aggregate keeps the
    # pattern table partitioned instead of gathering it into one window.
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.select(*attributes, "n",
                         (F.col("n") / F.lit(float(total)) if total else F.lit(None).cast("double"))
                         .alias("share"))


def prevalence(rows: DataFrame, group_cols, flags, value_of=binary_flag) -> DataFrame:
    """Per group and flag: cases with the flag known, with it set, and their rate.

    One wide aggregation per group (two counters per flag) is unpivoted after
    the shuffle, so rows are never multiplied by the number of flags.
    """
    counts = flag_counts(flags, value_of)
    return rates(rows.groupBy(*group_cols).agg(*[count.alias(name) for name, count in counts.items()]), group_cols, flags)


def flag_counts(flags, value_of=binary_flag) -> dict[str, Column]:
    """Two counts per flag: cases with the flag known, and with it set."""
    counts = {}
    for f in flags:
        v = value_of(f)
        counts |= {f"{f}__known": F.count(v), f"{f}__yes": F.count(F.when(v == 1.0, 1))}
    return counts


def rates(counted: DataFrame, group_cols, flags) -> DataFrame:
    """Rows with the columns of :func:`flag_counts` as one row per flag, with its rate."""
    out = F.array(*[F.struct(F.lit(f).alias("flag"), F.col(f"{f}__known").alias("n_known"),
                             F.col(f"{f}__yes").alias("n_yes")) for f in flags])
    return (counted.select(*group_cols, F.inline(out))
            .withColumn("rate", F.try_divide(F.col("n_yes").cast("double"), F.col("n_known"))))


def trimmed_state(col: str = "ENTIDAD_RES"):
    return strip_ws(col).alias(col)


def cramers_v(recoded: DataFrame, attributes=CATEGORICALS) -> DataFrame:
    """Cramér's V (uncorrected) for each attribute pair over rows where both are
    present: chi2 = n * (sum o^2 / (R * C) - 1), floored at 0, and
    v = sqrt(chi2 / (n * (min(r, c) - 1))); NULL when min(r, c) < 2 or n is 0.

    Each row emits one (pair, level, level) cell per pair; cell counts aggregate
    map-side, and the marginals are windows over the small cell table.
    """
    pairs = [(a, b) for i, a in enumerate(attributes) for b in attributes[i + 1:]]
    cells = F.array(*[F.when(F.col(a).isNotNull() & F.col(b).isNotNull(),
                             F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                                      F.col(a).alias("la"), F.col(b).alias("lb")))
                      for a, b in pairs])
    obs = (recoded.select(F.explode(F.array_compact(cells)).alias("c")).select("c.*")
           .groupBy("a", "b", "la", "lb").agg(F.count(F.lit(1)).alias("o")))
    obs = (obs.withColumn("R", F.sum("o").over(Window.partitionBy("a", "b", "la")))
              .withColumn("C", F.sum("o").over(Window.partitionBy("a", "b", "lb"))))
    per_pair = obs.groupBy("a", "b").agg(
        F.sum("o").alias("n"),
        F.sum(F.col("o") * F.col("o") / (F.col("R") * F.col("C"))).alias("s"),
        F.count_distinct("la").alias("r"), F.count_distinct("lb").alias("c"))
    all_pairs = recoded.sparkSession.createDataFrame(pairs, "a string, b string")
    res = all_pairs.join(per_pair, ["a", "b"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    chi2 = F.when(n > 0, F.greatest(F.lit(0.0), n * (F.col("s") - 1.0)))
    m = F.least(F.col("r"), F.col("c"))
    v = F.when((n > 0) & (m >= 2), F.sqrt(chi2 / (n * (m - 1))))
    return res.select("a", "b", n.alias("n"), chi2.alias("chi2"), v.alias("v"))


MOST_LEVELS = 5_000


def level_axes(patterns: DataFrame, attributes=CATEGORICALS, weight: str = "n") -> dict[tuple[str, str | None], tuple[float, float]]:
    """A number on each of two axes for every level of every attribute (multiple correspondence analysis).

    Over all cases and attributes, an axis's numbers have mean 0 and mean square 1, and the two are
    uncorrelated. The means of a case's numbers then spread as far as they can on the first axis, and
    next on the second. They follow from how often each two levels occur together: an aggregation
    whose result has the size of the levels, not of the cases."""
    cells = F.array(*[F.struct(F.lit(i).alias("i"), F.col(a).alias("level")) for i, a in enumerate(attributes)])
    pairs = bounded_collect(
        patterns.select(weight, F.explode(cells).alias("a"), cells.alias("cells")).select(weight, "a", F.explode("cells").alias("b"))
        .groupBy("a", "b").agg(F.sum(weight).alias("n")), MOST_LEVELS ** 2, "pairs of levels")
    levels = sorted({tuple(p.a) for p in pairs}, key=lambda level: (level[0], level[1] is not None, level[1]))
    if not levels:
        return {}
    if len(levels) > MOST_LEVELS:
        raise ValueError(f"attributes have more than {MOST_LEVELS} levels")
    at = {level: i for i, level in enumerate(levels)}
    together = np.zeros((len(levels), len(levels)))
    for p in pairs:
        together[at[tuple(p.a)], at[tuple(p.b)]] = p.n
    sizes = np.diag(together)
    root = np.sqrt(sizes)
    trivial = root / np.linalg.norm(root)  # the axis on which all levels are equal, moved to the end
    _, vectors = np.linalg.eigh(together / np.outer(root, root) - (len(attributes) + 1) * np.outer(trivial, trivial))
    axes = vectors[:, ::-1][:, :2] / root[:, None] * np.sqrt(sizes.sum())
    axes *= np.sign(axes[np.abs(axes).round(9).argmax(0), range(2)])
    return {(attributes[i], level): tuple(axes[at[i, level]].tolist()) for i, level in levels}


def place_on_axes(rows: DataFrame, axes: dict, keep=(CASE_ID,), attributes=CATEGORICALS) -> DataFrame:
    """Each case's mean over the numbers of its levels: ``dim1`` and ``dim2``."""
    def number(attribute: str, axis: int) -> Column:
        known = {level: place[axis] for (a, level), place in axes.items() if a == attribute}
        found = F.lit(known.pop(None, None)).cast("double")
        if known:
            levels = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
            found = F.when(F.col(attribute).isNull(), found).otherwise(F.try_element_at(levels, F.col(attribute)))
        return found

    return rows.select(*keep, *[(sum((number(a, d) for a in attributes), F.lit(0.0)) / len(attributes)).alias(f"dim{d + 1}") for d in (0, 1)])
