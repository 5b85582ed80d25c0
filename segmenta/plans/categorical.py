"""Categorical segmentation, end to end.

recoded attributes -> k-modes cost curve for every k at once -> lowest-cost k
(ties to the smaller k; a k above the number of distinct patterns is skipped)
-> final fit -> labels -> cost curve, summary, modes, per-attribute profiles,
saved model and exported assignments.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from segmenta.operators import kmodes, profiles
from segmenta.plans.selection import best_k, elbow_k
from segmenta.schema import CASE_ID, CATEGORICALS
from segmenta.sources.files import export_csv


@dataclass
class CategoricalSegmentation:
    labels: DataFrame     # case_id, cluster, distance, mode_*, k
    curve: list           # [(k, cost, avg_dissim_per_feature)]
    k: int
    elbow: int | None
    model: kmodes.CategoricalModel


def cost_curve(recoded: DataFrame, ks=range(2, 13), max_iter: int = 50,
               attributes=CATEGORICALS) -> list[tuple]:
    """(k, cost, avg_dissim_per_feature) for each k that can start; all k run together."""
    sweep = kmodes.KModes(attributes, ks=list(ks), max_iter=max_iter).fit(recoded)
    out = []
    for (g, k), (cost, n) in sorted(sweep.costs.items(), key=lambda kv: kv[0][1]):
        out.append((k, float(cost), cost / (n * len(attributes)) if n else None))
    return out


def segment_categorical(recoded: DataFrame, ks=range(2, 13), sweep_iter: int = 50,
                        max_iter: int = 100, model_id: int = 0, out_dir: str | None = None,
                        attributes=CATEGORICALS) -> CategoricalSegmentation:
    curve = cost_curve(recoded, ks, sweep_iter, attributes)
    k = best_k([(kk, c) for kk, c, _ in curve], maximize=False)
    final = kmodes.KModes(attributes, k=k, max_iter=max_iter).fit(recoded)
    model = final.models(k, model_id)[()]
    labels = final.transform(recoded, k).select(
        CASE_ID, "cluster", "distance", *[f"mode_{a}" for a in attributes], F.lit(k).alias("k"))
    result = CategoricalSegmentation(labels, curve, k, elbow_k([(kk, c) for kk, c, _ in curve]),
                                     model)
    if out_dir:
        write_outputs(result, recoded, out_dir, attributes)
    return result


def write_outputs(result: CategoricalSegmentation, recoded: DataFrame, out_dir: str,
                  attributes) -> None:
    spark = recoded.sparkSession
    spark.createDataFrame(result.curve, "k int, cost double, avg_dissim_per_feature double") \
        .coalesce(1).write.mode("overwrite").option("header", True).csv(f"{out_dir}/costs")
    min_cost = min(c for _, c, _ in result.curve)
    spark.createDataFrame([(result.k, min_cost)], "k int, min_cost double").coalesce(1) \
        .write.mode("overwrite").option("header", True).csv(f"{out_dir}/summary")
    modes = spark.createDataFrame(
        [(c, *m) for c, m in sorted(result.model.modes.items())],
        "cluster int, " + ", ".join(f"`{a}` string" for a in attributes))
    modes.coalesce(1).write.mode("overwrite").option("header", True).csv(f"{out_dir}/modes")
    scored = result.labels.join(recoded.select(CASE_ID, *attributes), CASE_ID) \
        .withColumn("model_id", F.lit(result.model.model_id).cast("bigint"))
    prof = profiles.categorical_profile(scored, recoded, [result.model], attributes)
    export_csv(prof.repartition("variable"), f"{out_dir}/profiles", partition_by=["variable"])
    kmodes.save_categorical_model(result.model, spark, f"{out_dir}/model")
    export_csv(scored.select(CASE_ID, *attributes, "cluster"), f"{out_dir}/assignments")
