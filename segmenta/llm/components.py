"""Connected components of a graph given by its edges, as Spark joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from segmenta.sources.tables import materialize


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component_id)`` of every node in ``edges(a, b)``: the smallest id it is connected with.

    In each round, every node passes its smallest neighbour on to its larger neighbours,
    then to its smaller ones, until all point at the smallest node of their component.
    No node's neighbours are ever gathered in one row. Nulls, loops and repeated edges
    are left out; no edges give no rows.
    """
    edges = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a != b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b"))
                                                 .alias("a"), F.col("least").alias("b"))
        edges = materialize(smaller.where("a != b").distinct())
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("id")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
        roots.select("id", F.col("id").alias("component_id")))
