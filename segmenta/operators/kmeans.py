"""Numeric segmentation with k-means.

* Saved models (one row per cluster with feature names, medians, means, stds and
  the centre in z units) are small by construction; they are collected once
  (size-checked) and sent along with the scoring function, so scoring every case
  against every model is a single pass with no join and no shuffle.
* Fitting on one table uses MLlib ``KMeans`` with ``tol=0``: it stops only when
  no centre moves, so final centres are the means of their members and every
  case sits with its nearest centre.
* Fitting many groups at once (for example one model per state) uses
  :class:`GroupedKMeans`, a Lloyd iteration written as DataFrame aggregations:
  every group advances in the same pass, partial sums combine map-side, so a
  state holding a third of all rows is still spread over all tasks.
* Silhouette uses the squared-Euclidean closed form: the mean squared distance
  from x to a cluster C is |x|^2 + mean|y|^2 - 2 x . mean(y), so only per-cluster
  sums are needed and no pairs of rows are ever formed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from segmenta.functions.nearest import matrix, nearest_centers
from segmenta.schema import CASE_ID
from segmenta.sources.tables import bounded_collect

MAX_MODEL_ROWS = 10_000


@dataclass
class NumericModel:
    """A numeric segmentation model: preparation statistics and centres (z units)."""
    model_id: int
    features: list
    medians: list
    means: list
    stds: list
    centers: dict = field(default_factory=dict)   # cluster id -> list of z values

    def z_columns(self, inputs: dict | None = None) -> list[Column]:
        inputs = inputs or {}
        out = []
        for f, med, mu, sd in zip(self.features, self.medians, self.means, self.stds):
            x = inputs.get(f, F.col(f)).cast("double")
            if med is not None:
                x = F.coalesce(x, F.lit(float(med)))
            out.append(F.try_divide(x - F.lit(float(mu)), F.lit(float(sd))))
        return out


def load_numeric_models(models: DataFrame) -> list[NumericModel]:
    rows = bounded_collect(models, MAX_MODEL_ROWS, "kmeans model table")
    by_id: dict[int, NumericModel] = {}
    for r in sorted(rows, key=lambda r: (r["model_id"], r["cluster"])):
        m = by_id.get(r["model_id"])
        if m is None:
            m = by_id[r["model_id"]] = NumericModel(
                int(r["model_id"]), list(r["features"]), list(r["medians"]),
                list(r["means"]), list(r["stds"]))
        m.centers[int(r["cluster"])] = list(r["center"])
    return [by_id[k] for k in sorted(by_id)]


def score_numeric_models(rows: DataFrame, models: list[NumericModel], inputs: dict | None = None,
                         keep=(CASE_ID,), with_z: bool = False) -> DataFrame:
    """One row per (model, row): ``model_id``, ``cluster``, ``distance`` (squared)
    and, when asked, the z vector ``z`` and the model's ``features``.

    Batches of rows are compared with the centres of all models before they become
    one row per model.
    """
    vectors = [f"_z{i}" for i in range(len(models))]
    prepared = rows.select(*keep, *[F.array(*m.z_columns(inputs)).alias(v) for m, v in zip(models, vectors)])
    kept = prepared.columns[:-len(models)]
    found = prepared.withColumn("_found", nearest_centers([F.col(v) for v in vectors], [m.centers for m in models]))
    per_model = [F.struct(F.lit(m.model_id).cast("bigint").alias("model_id"),
                          F.col("_found")[i]["cluster"].alias("cluster"), F.col("_found")[i]["distance"].alias("distance"),
                          *([F.col(v).alias("z"), F.array(*[F.lit(f) for f in m.features]).alias("features")] if with_z else []))
                 for i, (m, v) in enumerate(zip(models, vectors))]
    return found.select(*kept, F.inline(F.array(*per_model)))


# ---------------------------------------------------------------- silhouette

def cluster_sums(scored: DataFrame, group_cols, dims: int, weight: Column) -> DataFrame:
    """Per group and cluster: size, per-dimension sums and the sum of |z|^2."""
    sq = F.aggregate(F.col("z"), F.lit(0.0), lambda acc, v: acc + v * v)
    return scored.groupBy(*group_cols, "cluster").agg(
        F.sum(weight).alias("n"),
        F.sum(sq * weight).alias("s2"),
        *[F.sum(F.try_element_at("z", F.lit(i + 1)) * weight).alias(f"s1_{i}") for i in range(dims)])


def _silhouette_scores(groups: list[list[tuple]], dims: int):
    """A function of a row's group, cluster and vector. Each group lists its clusters as
    (id, size, sum of |z|^2, sums by dimension)."""
    stats = [[np.array(c, float) for c in zip(*clusters)] for clusters in groups]

    @F.arrow_udf("double")
    def score(group: pa.Array, cluster: pa.Array, z: pa.Array) -> pa.Array:
        group, cluster, z = group.to_numpy(zero_copy_only=False), cluster.to_numpy(zero_copy_only=False), matrix(z, dims)
        out = np.zeros(len(group))
        for g in np.unique(group):
            rows = np.flatnonzero(group == g)
            ids, sizes, squares, sums = stats[g]
            x, at = z[rows], np.arange(len(rows))
            means = (x * x).sum(1)[:, None] + squares / sizes - 2.0 * (x @ sums.T) / sizes
            own = np.searchsorted(ids, cluster[rows])
            size = sizes[own]
            a = means[at, own] * size / np.maximum(size - 1, 1)
            means[at, own] = np.inf
            b = means.min(1)
            widest = np.maximum(a, b)
            scored = (size > 1) & (widest > 0) & (len(ids) > 1)
            out[rows[scored]] = (b[scored] - a[scored]) / widest[scored]
        return pa.array(out)

    return score


def silhouette_by_group(scored: DataFrame, group_cols, dims: int, weight: Column | None = None) -> DataFrame:
    """Mean silhouette per group (squared Euclidean, as Spark's ClusteringEvaluator).

    ``scored`` has ``cluster`` and a ``z`` array of length ``dims``. A case alone
    in its cluster scores 0; a group with fewer than two non-empty clusters gets
    NULL. Per-cluster sums are collected (bounded by groups x clusters) and sent
    along with the function that scores batches of rows. A row stands for ``weight``
    cases, or for one.
    """
    weight = F.lit(1) if weight is None else weight
    group_cols = list(group_cols)
    if not group_cols:
        scored, group_cols = scored.withColumn("_all", F.lit(0)), ["_all"]
    stats = bounded_collect(cluster_sums(scored, group_cols, dims, weight), MAX_MODEL_ROWS,
                            "per-cluster silhouette statistics")
    groups: dict[tuple, list] = {}
    for r in stats:
        groups.setdefault(tuple(r[c] for c in group_cols), []).append(r)
    for rs in groups.values():
        rs.sort(key=lambda r: r["cluster"])
    group_schema = ", ".join(f"`{c}` {scored.schema[c].dataType.simpleString()}" for c in group_cols)
    places = scored.sparkSession.createDataFrame([(*g, i, len(rs)) for i, (g, rs) in enumerate(groups.items())],
                                                 f"{group_schema}, _group int, n_clusters int")
    score = _silhouette_scores([[(r["cluster"], r["n"], r["s2"], [r[f"s1_{j}"] or 0.0 for j in range(dims)]) for r in rs]
                                for rs in groups.values()], dims)
    # One row per group: bounded by the collected statistics above.
    joined = scored.select(*group_cols, "cluster", "z", weight.alias("_weight")).join(F.broadcast(places), group_cols, "inner")
    per_row = joined.select(*group_cols, "n_clusters", "_weight", score("_group", "cluster", "z").alias("_s"))
    return (per_row.groupBy(*group_cols).agg(F.first("n_clusters").alias("n_clusters"),
                                             (F.sum(F.col("_s") * F.col("_weight")) / F.sum("_weight")).alias("silhouette"))
            .withColumn("silhouette", F.when(F.col("n_clusters") >= 2, F.col("silhouette"))))


# ---------------------------------------------------------------- fitting

def assemble(df: DataFrame, cols, out: str = "features") -> DataFrame:
    from pyspark.ml.feature import VectorAssembler
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep").transform(df)


def fit_kmeans(df: DataFrame, cols, k: int, seed: int = 42, max_iter: int = 100,
               tol: float = 1e-9):
    """MLlib k-means on the given columns. A tiny ``tol`` runs Lloyd steps until
    centres stop moving (or ``max_iter``), so centres are the means of their
    members and every row sits with its nearest centre."""
    from pyspark.ml.clustering import KMeans
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="_features",
                predictionCol="_raw_cluster")
    return km.fit(assemble(df, cols, "_features"))


def label_with_centers(df: DataFrame, cols, centers: list) -> DataFrame:
    """Nearest centre as ``cluster`` (ties to the lowest id), relabelled so that
    ids of non-empty clusters run 0.. in centre order; adds squared ``distance``."""
    cands = []
    for i, c in enumerate(centers):
        d = sum(((F.col(x) - F.lit(float(v))) * (F.col(x) - F.lit(float(v)))
                 for x, v in zip(cols, c)), F.lit(0.0))
        cands.append(F.struct(d.alias("distance"), F.lit(i).alias("cluster")))
    best = cands[0] if len(cands) == 1 else F.least(*cands)
    labelled = df.withColumn("_best", best)
    used = sorted(r[0] for r in labelled.select("_best.cluster").distinct().collect())
    remap = F.create_map(*[x for i, c in enumerate(used) for x in (F.lit(c), F.lit(i))])
    return (labelled.withColumn("cluster", F.element_at(remap, F.col("_best.cluster")).cast("int"))
            .withColumn("distance", F.col("_best.distance")).drop("_best"))


class GroupedKMeans:
    """Lloyd's k-means fitted independently in every group, all groups at once.

    Starts are chosen k-means++ style without sampling randomness on the
    driver: each next start is the row minimising -ln(u) / D^2, where u is a
    per-row hash uniform and D the distance to the nearest chosen start. This
    draws rows with probability proportional to D^2 (exponential clocks) using
    one ``min_by`` aggregation per start. Groups with fewer distinct points
    than k get fewer starts. Each Lloyd round assigns rows to the nearest centre
    and aggregates per-cluster sums; it stops when no row changes cluster.

    Centres travel as one wide row per group (a column per centre coordinate),
    broadcast-joined on the group key, so distances are plain arithmetic on
    columns inside generated code. The centre table has groups x k x features
    values, collected each round by design.
    """

    def __init__(self, k: int, cols, group_cols, key: str = CASE_ID, max_iter: int = 100,
                 seed: int = 42):
        self.k, self.cols, self.group_cols = k, list(cols), list(group_cols)
        self.key, self.max_iter, self.seed = key, max_iter, seed
        self.centers: dict[tuple, list] = {}
        self.iterations = 0

    def _group_key(self) -> Column:
        """Struct of the group values as text; struct keys join NULL groups too."""
        return F.struct(*[F.col(g).cast("string").alias(g) for g in self.group_cols]
                        or [F.lit("").alias("_all")])

    def _gfields(self) -> str:
        return ", ".join(f"`{g}`: string" for g in self.group_cols) or "_all: string"

    def _key_of(self, r) -> tuple:
        return tuple(r["_g"][g] for g in self.group_cols)

    def _gval(self, g: tuple) -> tuple:
        return tuple(g) if self.group_cols else ("",)

    def _centers_df(self, spark, centers: dict, prefix: str = "_c") -> DataFrame:
        """One row per group: ``{prefix}{i}_{j}`` centre coordinates, NULL for
        missing centres."""
        d = len(self.cols)
        names = [f"{prefix}{i}_{j}" for i in range(self.k) for j in range(d)]
        rows = []
        for g, cs in centers.items():
            vals = []
            for i in range(self.k):
                vals += [float(v) for v in cs[i]] if i < len(cs) else [None] * d
            rows.append((self._gval(g), *vals))
        schema = f"_g struct<{self._gfields()}>, " + ", ".join(f"{n} double" for n in names)
        return spark.createDataFrame(rows, schema)

    def _nearest(self, prefix: str = "_c") -> Column:
        """struct(d, id) of the nearest centre among the ``prefix`` columns."""
        cands = []
        for i in range(self.k):
            d = sum(((F.col(f"_x{j}") - F.col(f"{prefix}{i}_{j}")) ** 2 for j in range(len(self.cols))),
                    F.lit(0.0))
            cands.append(F.when(F.col(f"{prefix}{i}_0").isNotNull(),
                                F.struct(d.alias("d"), F.lit(i).alias("id"))))
        return cands[0] if len(cands) == 1 else F.least(*cands)

    def _data(self, df: DataFrame) -> DataFrame:
        from segmenta.operators.sampling import hash_uniform
        return df.select(self._group_key().alias("_g"),
                         *[F.col(c).cast("double").alias(f"_x{j}") for j, c in enumerate(self.cols)],
                         hash_uniform(F.col(self.key), self.seed).alias("_u"))

    def fit(self, df: DataFrame) -> "GroupedKMeans":
        from pyspark import StorageLevel
        spark = df.sparkSession
        d = len(self.cols)
        point = F.struct(*[F.col(f"_x{j}").alias(f"x{j}") for j in range(d)])
        data = self._data(df).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            centers: dict[tuple, list] = {}
            for step in range(self.k):
                if not centers:
                    pick = data.groupBy("_g").agg(F.min_by(point, F.struct("_u", point)).alias("_p"))
                else:
                    near = self._nearest()["d"]
                    score = -F.log(F.greatest(F.col("_u"), F.lit(1e-300))) / near
                    pick = (data.join(F.broadcast(self._centers_df(spark, centers)), "_g", "inner")
                            .where(near > 0)
                            .groupBy("_g").agg(F.min_by(point, F.struct(score, point)).alias("_p")))
                got = bounded_collect(pick, 1_000_000, "k-means starts")
                if not got:
                    break
                for r in got:
                    centers.setdefault(self._key_of(r), []).append(list(r["_p"]))
            prev = None
            for it in range(self.max_iter):
                j = data.join(F.broadcast(self._centers_df(spark, centers)), "_g", "inner")
                cur = self._nearest()["id"]
                aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(f"_x{i}").alias(f"s{i}") for i in range(d)]
                if prev is not None:
                    j = j.join(F.broadcast(self._centers_df(spark, prev, "_p")), "_g", "inner")
                    aggs.append(F.sum((self._nearest("_p")["id"] != cur).cast("int")).alias("moved"))
                stats = bounded_collect(j.groupBy("_g", cur.alias("_id")).agg(*aggs), 1_000_000,
                                        "k-means cluster sums")
                self.iterations = it + 1
                new = {g: [list(c) for c in cs] for g, cs in centers.items()}
                moved_total = 0
                for r in stats:
                    new[self._key_of(r)][r["_id"]] = [r[f"s{i}"] / r["n"] for i in range(d)]
                    moved_total += r["moved"] if prev is not None else 1
                if prev is not None and moved_total == 0:
                    break
                prev, centers = centers, new
            self.centers = centers
            return self
        finally:
            data.unpersist()

    def transform(self, df: DataFrame) -> DataFrame:
        """Adds ``cluster``: the nearest centre, ids compacted per group to the
        non-empty clusters in start order."""
        spark = df.sparkSession
        x = [F.col(c).cast("double").alias(f"_x{j}") for j, c in enumerate(self.cols)]
        labelled = (df.select("*", self._group_key().alias("_g"), *x)
                    .join(F.broadcast(self._centers_df(spark, self.centers)), "_g", "left")
                    .withColumn("_id", self._nearest()["id"]))
        labelled = labelled.drop(*[c for c in labelled.columns if c.startswith("_c") or c.startswith("_x")])
        used = bounded_collect(labelled.select("_g", "_id").distinct(), 1_000_000,
                               "non-empty clusters")
        ids: dict[tuple, list] = {}
        for r in used:
            ids.setdefault(self._key_of(r), []).append(r["_id"])
        mapping = [(self._gval(g), old, new)
                   for g, olds in ids.items() for new, old in enumerate(sorted(olds))]
        mdf = spark.createDataFrame(mapping, f"_g struct<{self._gfields()}>, _id int, cluster int")
        return labelled.join(F.broadcast(mdf), ["_g", "_id"], "left").drop("_g", "_id")


def label_pairs(rows: DataFrame, models: list[NumericModel], inputs: dict | None = None) -> DataFrame:
    """One cell per case and pair of models: (model_a, model_b, cluster_a,
    cluster_b). Every model scores the case in the same projection, so pairs
    of models never need a join or a shuffle of the cases."""
    vectors = [F.array(*m.z_columns(inputs)) for m in models]
    found = rows.select(nearest_centers(vectors, [m.centers for m in models]).alias("_found"))
    labelled = found.select(*[F.col("_found")[i]["cluster"].alias(f"_l{i}") for i in range(len(models))])
    # Each label is computed once above; the pairs only reference the columns.
    cells = [F.struct(F.lit(a.model_id).cast("bigint").alias("model_a"),
                      F.lit(b.model_id).cast("bigint").alias("model_b"),
                      F.col(f"_l{i}").alias("cluster_a"), F.col(f"_l{j}").alias("cluster_b"))
             for i, a in enumerate(models) for j, b in enumerate(models) if i < j]
    return labelled.select(F.inline(F.array(*cells)))


def adjusted_rand_index(cells: DataFrame) -> DataFrame:
    """Adjusted Rand index per model pair from (pair, cluster_a, cluster_b) cells:
    contingency counts aggregate map-side; marginals come from the small table."""
    pair = ["model_a", "model_b"]
    table = cells.groupBy(*pair, "cluster_a", "cluster_b").agg(F.count(F.lit(1)).alias("n"))

    def c2(x):
        return x * (x - 1) / 2.0

    rows = table.groupBy(*pair, "cluster_a").agg(F.sum("n").alias("a")) \
        .groupBy(*pair).agg(F.sum(c2(F.col("a"))).alias("sa"))
    cols = table.groupBy(*pair, "cluster_b").agg(F.sum("n").alias("b")) \
        .groupBy(*pair).agg(F.sum(c2(F.col("b"))).alias("sb"))
    cells_sum = table.groupBy(*pair).agg(F.sum(c2(F.col("n"))).alias("sn"), F.sum("n").alias("n"))
    j = cells_sum.join(rows, pair).join(cols, pair)
    expected = F.col("sa") * F.col("sb") / c2(F.col("n"))
    top = (F.col("sa") + F.col("sb")) / 2.0
    ari = F.when((c2(F.col("n")) > 0) & (top != expected), (F.col("sn") - expected) / (top - expected))
    return j.select(*pair, F.col("n").cast("bigint").alias("n"), ari.alias("ari"))
