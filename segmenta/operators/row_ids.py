"""Gap-free sequential row ids without a global window.

Rows are range-partitioned and sorted by the key, the sorted table is
checkpointed so that recomputation after a lost executor cannot reshuffle it,
and each row's id is its partition's offset (from one small count per
partition) plus its position inside the partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from segmenta.sources.tables import materialize


def with_row_id(df: DataFrame, order_by: str, name: str = "rid") -> DataFrame:
    """Add ``name`` = 1..N in ascending order of ``order_by`` (binary text order)."""
    spark = df.sparkSession
    sorted_rows = (df.orderBy(F.col(order_by).asc_nulls_first())
                   .withColumn("_pid", F.spark_partition_id())
                   .withColumn("_mid", F.monotonically_increasing_id()))
    sorted_rows = materialize(sorted_rows, spark)
    per_part = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"),
                                              F.min("_mid").alias("_first"))
    offsets = per_part.select(
        "_pid", "_first",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    # One row per partition: small by construction.
    offsets = F.broadcast(offsets)
    return (sorted_rows.join(offsets, "_pid")
            .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_mid")
                               - F.col("_first") + 1).cast("bigint"))
            .drop("_pid", "_mid", "_first", "_off"))
