"""Segmentation on numeric and categorical features together (k-prototypes).

z-scores and recoded attributes of every case -> prototypes fitted to the distinct patterns ->
labels -> profile and a saved model that labels later cases the same way.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from segmenta.operators.features import FeatureScaler
from segmenta.operators.prototypes import Prototypes, Run, weigh
from segmenta.schema import CASE_ID
from segmenta.sources.tables import materialize


@dataclass
class MixedModel:
    """How to prepare a case's features, and the prototype of every cluster as (numbers, attribute values)."""
    features: list[str]
    medians: dict
    means: dict
    stds: dict
    attributes: list[str]
    gamma: float
    prototypes: list

    def label(self, rows: DataFrame, keep=(CASE_ID,)) -> DataFrame:
        """``keep``, the nearest prototype as ``cluster``, the ``distance`` to it and its attribute values."""
        z = FeatureScaler(self.features, self.medians, self.means, self.stds).transform(rows, keep=(*keep, *self.attributes))
        fit = Run([(tuple(x), tuple(v)) for x, v in self.prototypes])
        near = Prototypes(z.withColumn("_one", F.lit(1)), [f"z_{f}" for f in self.features], self.attributes, self.gamma, "_one")
        modes = [F.element_at(F.array(*[F.lit(v[i]).cast("string") for _, v in fit.prototypes]), F.col("cluster") + 1).alias(f"mode_{a}")
                 for i, a in enumerate(self.attributes)]
        return near.assign({0: fit}, keep=keep).select(*keep, F.col("cluster").cast("int").alias("cluster"), "distance", *modes)

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(json.dumps(asdict(self)),)], "model string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MixedModel":
        return cls(**json.loads(spark.read.text(path).first()[0]))


def segment_mixed(rows: DataFrame, features, attributes, k: int, gamma: float, out_dir: str, seed: int = 42) -> DataFrame:
    """Label every row, and write the cluster profile and the model under ``out_dir``.

    ``gamma`` weighs an attribute that differs against the squared distance of z-scores."""
    spark, rows = rows.sparkSession, materialize(rows)
    scaler = FeatureScaler.fit(rows, features)
    z_cols = [f"z_{f}" for f in features]
    clusters = Prototypes(weigh(scaler.transform(rows, keep=attributes), [*z_cols, *attributes]), z_cols, attributes, gamma)
    starts = clusters.start(k, seed)
    if not starts:
        return spark.createDataFrame([], f"{CASE_ID} string, cluster int, distance double, " + ", ".join(f"mode_{a} string" for a in attributes))
    fit = clusters.settle({0: Run(starts)}, refill=True)[0]
    model = MixedModel(list(features), scaler.medians, scaler.means, scaler.stds, list(attributes), gamma, fit.prototypes)
    model.save(spark, f"{out_dir}/model")
    labels = model.label(rows, keep=(CASE_ID, *features))
    modes = [f"mode_{a}" for a in attributes]
    (labels.groupBy("cluster", *modes).agg(F.count(F.lit(1)).alias("size"), *[F.avg(f).alias(f"mean_{f}") for f in features])
     .coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/profile"))
    return labels.select(CASE_ID, "cluster", "distance", *modes)
