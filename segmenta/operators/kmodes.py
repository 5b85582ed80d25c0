"""Categorical segmentation with k-modes (Huang, 1998), distributed.

Cases are first compressed into weighted distinct patterns
(``groupBy(attributes).count()``); batch k-modes on the patterns is exact, and
the pattern table is tiny next to the cases, yet it stays a DataFrame in case
it is not. Every round attaches the current modes of each run (one array per
run, broadcast), assigns batches of patterns to their nearest modes, and recomputes modes with one aggregation of weights per
(run, cluster, attribute, value). Only modes reach the driver.

A *run* is one fit: a k of a sweep, or a group such as a state. All runs
advance together, so an 11-value sweep or a 33-state fit costs one pass per
round, not one per run.

Distance is the number of attributes whose values differ, NULL equal to NULL
and unequal to any text. Ties go to the lowest cluster id. New modes take the
heaviest value, ties to the smallest (NULL smallest). An empty cluster keeps
its mode. Starts follow Cao, Liang and Bai (2009) in spirit: the most frequent
pattern, then repeatedly the pattern with the largest weight x distance to its
nearest start, ties to the smallest pattern. Starts are nested, so one
sequence serves every k of a sweep.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, functions as F

from segmenta.functions.nearest import nearest_mode_of, nearest_modes
from segmenta.schema import CASE_ID, CATEGORICALS
from segmenta.sources.tables import bounded_collect

MAX_MODES = 1_000_000


@dataclass
class CategoricalModel:
    """A k-modes model: one mode (tuple of attribute values) per cluster id."""
    model_id: int
    attributes: list
    modes: dict = field(default_factory=dict)     # cluster id -> tuple of values

    def rows(self):
        return [(self.model_id, len(self.modes), c, *m) for c, m in sorted(self.modes.items())]


def load_categorical_models(models: DataFrame, attributes=CATEGORICALS) -> list[CategoricalModel]:
    rows = bounded_collect(models, MAX_MODES, "k-modes model table")
    out: dict[int, CategoricalModel] = {}
    for r in sorted(rows, key=lambda r: (r["model_id"], r["cluster"])):
        m = out.setdefault(int(r["model_id"]), CategoricalModel(int(r["model_id"]), list(attributes)))
        m.modes[int(r["cluster"])] = tuple(r[a] for a in attributes)
    return [out[k] for k in sorted(out)]


def score_categorical_models(rows: DataFrame, models: list[CategoricalModel], keep=(CASE_ID,)) -> DataFrame:
    """One row per (model, row): ``model_id``, ``cluster`` and ``distance`` (0..attributes).

    Batches of rows are compared with the modes of all models before they become one
    row per model.
    """
    if not models:
        raise ValueError("no categorical models to score with")
    values = [f"_v{i}" for i in range(len(models[0].attributes))]
    prepared = rows.select(*keep, *[F.col(a).alias(v) for a, v in zip(models[0].attributes, values)])
    kept = prepared.columns[:-len(values)]
    found = prepared.select(*kept, nearest_modes([F.col(v) for v in values], [m.modes for m in models]).alias("_found"))
    return found.select(*kept, F.inline(F.array(*[
        F.struct(F.lit(m.model_id).cast("bigint").alias("model_id"), F.col("_found")[i]["cluster"].alias("cluster"),
                 F.col("_found")[i]["distance"].alias("distance")) for i, m in enumerate(models)])))


def silhouette(scored: DataFrame, attributes=CATEGORICALS, weight: str = "n") -> DataFrame:
    """Silhouette of every non-empty cluster and of each model, with mismatches as the distance.

    ``scored`` has one row per model and pattern of attributes. The mean distance from a case to a
    cluster follows from how many members share each of its levels, so only patterns, clusters and
    level counts are joined, never pairs of cases."""
    pattern = F.struct(*attributes)
    rows = scored.select("model_id", "cluster", F.col(weight).alias("w"), pattern.alias("pattern"))
    cells = F.inline(F.array(*[F.struct(F.lit(i).alias("i"), F.struct(F.col("pattern")[a].alias("value")).alias("level")) for i, a in enumerate(attributes)]))
    sizes = rows.groupBy("model_id", "cluster").agg(F.sum("w").alias("n"))
    levels = (rows.select("model_id", F.col("cluster").alias("other"), "w", cells)
              .groupBy("model_id", "other", "i", "level").agg(F.sum("w").alias("shared")))
    shared = (rows.select("model_id", "pattern", cells).join(levels, ["model_id", "i", "level"])
              .groupBy("model_id", "pattern", "other").agg(F.sum("shared").alias("shared")))
    others = sizes.select("model_id", F.col("cluster").alias("other"), F.col("n").alias("size"))
    total = len(attributes) * F.col("size") - F.coalesce("shared", F.lit(0))
    own = F.col("other") == F.col("cluster")
    means = (rows.join(others, "model_id").join(shared, ["model_id", "pattern", "other"], "left")
             .groupBy("model_id", "cluster", "pattern", "w")
             .agg(F.max(F.when(own, F.try_divide(total, F.col("size") - 1))).alias("a"), F.min(F.when(~own, total / F.col("size"))).alias("b")))
    widest = F.greatest("a", "b")
    score = F.when(F.col("a").isNull() | (widest == 0), 0.0).otherwise((F.col("b") - F.col("a")) / widest)
    found = (means.withColumn("s", F.when(F.col("b").isNotNull(), score))
             .groupBy("model_id", "cluster").agg(F.sum("w").alias("n"), F.sum(F.col("s") * F.col("w")).alias("s")))
    model = found.groupBy("model_id").agg((F.sum("s") / F.sum("n")).alias("model_silhouette"))
    return found.join(model, "model_id").select("model_id", "cluster", "n", (F.col("s") / F.col("n")).alias("silhouette"), "model_silhouette")


def save_categorical_model(model: CategoricalModel, spark, path: str) -> None:
    """Save the modes as a Parquet table in the saved-model layout."""
    schema = "model_id bigint, k int, cluster int, " + ", ".join(f"`{a}` string" for a in model.attributes)
    spark.createDataFrame(model.rows(), schema).coalesce(1).write.mode("overwrite").parquet(path)


class KModes:
    """Distributed k-modes over weighted patterns; see the module notes.

    ``group_cols`` fit one model per group; ``ks`` fits one model per k (a
    sweep). The fitted result is ``self.modes``: {(group key, k): [mode, ...]}.
    """

    def __init__(self, attributes=CATEGORICALS, k: int = 6, max_iter: int = 100,
                 group_cols=(), ks=None, fewer_ok: bool = False):
        self.attributes = list(attributes)
        self.ks = sorted(ks) if ks else [k]
        self.max_iter, self.group_cols = max_iter, list(group_cols)
        # With fewer_ok, a group with fewer distinct patterns than k is fitted
        # with one mode per pattern; otherwise that (group, k) run is skipped.
        self.fewer_ok = fewer_ok
        self.modes: dict[tuple, list] = {}
        self.iterations = 0
        self.skipped: list[tuple] = []

    # -- keys ---------------------------------------------------------------
    def _group_key(self) -> Column:
        return F.struct(*[F.col(g).cast("string").alias(g) for g in self.group_cols]
                        or [F.lit("").alias("_all")])

    def _gfields(self) -> str:
        return ", ".join(f"`{g}`: string" for g in self.group_cols) or "_all: string"

    def _gkey(self, r) -> tuple:
        return tuple(r["_g"][g] for g in self.group_cols) if self.group_cols else ()

    def _gval(self, g: tuple) -> tuple:
        return tuple(g) if self.group_cols else ("",)

    def _value_struct(self) -> Column:
        return F.struct(*[F.col(a).cast("string").alias(a) for a in self.attributes])

    def _modes_df(self, spark, modes: dict) -> DataFrame:
        vfields = ", ".join(f"`{a}`: string" for a in self.attributes)
        rows = [(self._gval(g), k, run, [(i, tuple(m)) for i, m in enumerate(ms)])
                for run, ((g, k), ms) in enumerate(modes.items())]
        return spark.createDataFrame(
            rows, f"_g struct<{self._gfields()}>, _k int, _run int, "
                  f"_m array<struct<id:int, v:struct<{vfields}>>>")

    def _nearest(self, modes: dict) -> Column:
        """struct(d, id) of the nearest mode of the row's ``_run``; ties to the lowest id."""
        return nearest_mode_of(F.col("_run"), [F.col("_v")[a] for a in self.attributes], list(modes.values()))

    # -- fitting ------------------------------------------------------------
    def patterns(self, df: DataFrame) -> DataFrame:
        return (df.groupBy(self._group_key().alias("_g"), self._value_struct().alias("_v"))
                .agg(F.count(F.lit(1)).alias("_w")))

    def _starts(self, pats: DataFrame, spark) -> dict:
        """Nested starts per group, up to the largest k."""
        starts: dict[tuple, list] = {}
        order = F.col("_v")
        for step in range(max(self.ks)):
            if not starts:
                pick = pats.groupBy("_g").agg(
                    F.min_by("_v", F.struct((-F.col("_w")).alias("a"), order.alias("b"))).alias("_p"))
            else:
                runs = {(g, 0): s for g, s in starts.items()}
                score = F.col("_w") * F.col("_near.d")
                pick = (pats.join(F.broadcast(self._modes_df(spark, runs).select("_g", "_run")), "_g", "inner")
                        .withColumn("_near", self._nearest(runs)).where("_near.d > 0")
                        .groupBy("_g")
                        .agg(F.min_by("_v", F.struct((-score).alias("a"), order.alias("b"))).alias("_p")))
            got = bounded_collect(pick, MAX_MODES, "k-modes starts")
            if not got:
                break
            for r in got:
                starts.setdefault(self._gkey(r), []).append(tuple(r["_p"]))
        return starts

    def fit(self, df: DataFrame) -> "KModes":
        spark = df.sparkSession
        pats = self.patterns(df).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            starts = self._starts(pats, spark)
            modes = {}
            for g, s in starts.items():
                for k in self.ks:
                    if len(s) >= k or self.fewer_ok:
                        modes[(g, k)] = list(s[:k])
                    else:
                        self.skipped.append((g, k))
            if not modes:
                raise ValueError("no k-modes run can start: fewer distinct patterns than k")
            # One copy of the (small) pattern table per swept k, so every run of a
            # round is assigned and updated in the same pass.
            pk = pats.withColumn("_k", F.explode(F.array(*[F.lit(k) for k in self.ks])))
            pk = pk.join(F.broadcast(self._modes_df(spark, modes).select("_g", "_k")), ["_g", "_k"],
                         "left_semi")
            for it in range(self.max_iter):
                self.iterations = it + 1
                new = self._update(pk, modes, spark)
                if new == modes:
                    break
                modes = new
            self.costs, used = self._costs(pk, modes, spark)
            # Keep the modes of non-empty clusters only, in id order. No pattern is
            # nearest to an empty cluster's mode, so assignments are unchanged.
            self.modes = {key: [ms[i] for i in sorted(used.get(key, []))] for key, ms in modes.items()}
            return self
        finally:
            pats.unpersist()

    def _assigned(self, pk: DataFrame, modes: dict, spark) -> DataFrame:
        runs = self._modes_df(spark, modes).drop("_m")
        return pk.join(F.broadcast(runs), ["_g", "_k"], "inner").withColumn("_a", self._nearest(modes))

    def _update(self, pk: DataFrame, modes: dict, spark) -> dict:
        a = self._assigned(pk, modes, spark)
        cells = F.array(*[F.struct(F.lit(i).alias("i"), F.col("_v")[c].alias("x"))
                          for i, c in enumerate(self.attributes)])
        weights = (a.select("_g", "_k", F.col("_a.id").alias("_id"), "_w", F.inline(cells))
                   .groupBy("_g", "_k", "_id", "i", "x").agg(F.sum("_w").alias("w")))
        best = (weights.groupBy("_g", "_k", "_id", "i")
                .agg(F.min_by("x", F.struct((-F.col("w")).alias("a"), F.col("x").alias("b"))).alias("x")))
        rows = bounded_collect(best, MAX_MODES, "k-modes mode values")
        new = {key: [list(m) for m in ms] for key, ms in modes.items()}
        for r in rows:
            new[(self._gkey(r), r["_k"])][r["_id"]][r["i"]] = r["x"]
        return {key: [tuple(m) for m in ms] for key, ms in new.items()}

    def _costs(self, pk: DataFrame, modes: dict, spark):
        a = self._assigned(pk, modes, spark)
        rows = bounded_collect(
            a.groupBy("_g", "_k", F.col("_a.id").alias("_id"))
             .agg(F.sum(F.col("_w") * F.col("_a.d")).alias("cost"), F.sum("_w").alias("n")),
            MAX_MODES, "k-modes costs")
        costs: dict[tuple, list] = {}
        used: dict[tuple, list] = {}
        for r in rows:
            key = (self._gkey(r), r["_k"])
            c = costs.setdefault(key, [0, 0])
            c[0] += int(r["cost"])
            c[1] += int(r["n"])
            used.setdefault(key, []).append(r["_id"])
        return {key: tuple(v) for key, v in costs.items()}, used

    # -- labelling ----------------------------------------------------------
    def transform(self, df: DataFrame, k: int | None = None) -> DataFrame:
        """Adds ``cluster``, ``distance`` and ``mode_<attribute>`` for the run of
        the given k (ids run 0.. over the non-empty clusters of the fit)."""
        spark = df.sparkSession
        k = k or self.ks[0]
        modes = {key: ms for key, ms in self.modes.items() if key[1] == k}
        mdf = self._modes_df(spark, modes).drop("_k")
        rows = (df.withColumn("_g", self._group_key()).withColumn("_v", self._value_struct())
                .join(F.broadcast(mdf), "_g", "left")
                .withColumn("_a", self._nearest(modes)))
        # Modes of a run are stored in id order, so a mode sits at position id + 1.
        mode = F.try_element_at(F.col("_m"), F.col("_a.id") + 1)["v"]
        out = rows.select(*[c for c in df.columns],
                          F.col("_a.id").cast("int").alias("cluster"),
                          F.col("_a.d").cast("int").alias("distance"),
                          *[mode[a].alias(f"mode_{a}") for a in self.attributes])
        return out

    def models(self, k: int | None = None, model_id: int = 0) -> dict:
        """Fitted modes per group for one k, as CategoricalModel objects."""
        k = k or self.ks[0]
        return {g: CategoricalModel(model_id, self.attributes, dict(enumerate(ms)))
                for (g, kk), ms in self.modes.items() if kk == k}
