"""Nearest centres and modes of many rows at once.

Spark hands the rows to these functions in batches, and numpy compares a whole batch with one
cluster after another. The time per row grows with the number of clusters and dimensions only;
the same arithmetic as generated code soon fills methods that the JVM no longer compiles.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, functions as F


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; missing values and those past a vector's end are 0."""
    flat = pc.fill_null(vectors.flatten(), 0.0).to_numpy(zero_copy_only=False)
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    if len(flat) == width * len(vectors) and (sizes == width).all():
        return flat.reshape(-1, width)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    row, inside = np.repeat(np.arange(len(vectors)), sizes), place < width
    out = np.zeros((len(vectors), width))
    out[row[inside], place[inside]] = flat[inside]
    return out


def _closest(distances: np.ndarray, ids: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Id and distance of each column's least distance; ties to the first, NaN last."""
    best = np.where(np.isnan(distances), np.inf, distances).argmin(0)
    return np.asarray(ids, np.int32)[best], distances[best, np.arange(distances.shape[1])]


def _per_model(found: list[tuple[np.ndarray, np.ndarray]], kind: pa.DataType) -> pa.Array:
    """One list per row with a (cluster, distance) struct for each model."""
    clusters, distances = (np.stack(c, 1) for c in zip(*found))
    structs = pa.StructArray.from_arrays([pa.array(clusters.ravel(), pa.int32()), pa.array(distances.ravel(), kind)], ["cluster", "distance"])
    return pa.ListArray.from_arrays(np.arange(len(clusters) + 1, dtype=np.int32) * len(found), structs)


def nearest_centers(vectors: Sequence[Column], centers: Sequence[dict[int, Sequence[float]]]) -> Column:
    """array<struct<cluster, distance>>: for each model, the centre with the least squared distance
    from that model's vector; ties to the lowest id. ``centers`` has one dict of ids and centres
    for each vector."""
    width = max(len(c) for model in centers for c in model.values())
    ids = [sorted(model) for model in centers]
    points = [np.array([[*model[i], *[0.0] * (width - len(model[i]))] for i in sorted(model)], float) for model in centers]

    @F.arrow_udf("array<struct<cluster: int, distance: double>>")
    def nearest(*batch: pa.Array) -> pa.Array:
        found = []
        for vector, own_ids, own in zip(batch, ids, points):
            x = matrix(vector, width)
            distances = np.zeros((len(own), len(x)))
            for j in range(width):
                distances += (x[:, j] - own[:, j, None]) ** 2
            found.append(_closest(distances, own_ids))
        return _per_model(found, pa.float64())

    return nearest(*vectors)


class _Modes:
    """Modes of several models as codes, to be compared with batches of values."""

    def __init__(self, models: Sequence[dict[int, tuple]], width: int):
        self.ids = [sorted(model) for model in models]
        self.levels = [list(dict.fromkeys(mode[a] for model in models for mode in model.values())) for a in range(width)]
        places = [{level: i for i, level in enumerate(levels)} for levels in self.levels]
        self.codes = [np.array([[places[a][model[i][a]] for a in range(width)] for i in ids], np.int64).reshape(-1, width)
                      for model, ids in zip(models, self.ids)]

    def encode(self, values: Sequence[pa.Array]) -> np.ndarray:
        """A row of codes per attribute; -1 for values that no mode has."""
        return np.stack([pc.fill_null(pc.index_in(v, pa.array(levels, v.type)), -1).to_numpy(zero_copy_only=False)
                         for v, levels in zip(values, self.levels)])

    def nearest(self, model: int, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = np.zeros((len(self.ids[model]), codes.shape[1]), np.int32)
        for a, own in enumerate(self.codes[model].T):
            distances += codes[a] != own[:, None]
        return _closest(distances, self.ids[model])


def nearest_modes(values: Sequence[Column], models: Sequence[dict[int, tuple]]) -> Column:
    """array<struct<cluster, distance>>: for each model, the mode with the fewest attributes that
    differ from ``values``, NULL equal to NULL; ties to the lowest id."""
    modes = _Modes(models, len(values))

    @F.arrow_udf("array<struct<cluster: int, distance: int>>")
    def nearest(*batch: pa.Array) -> pa.Array:
        codes = modes.encode(batch)
        return _per_model([modes.nearest(m, codes) for m in range(len(models))], pa.int32())

    return nearest(*[v.cast("string") for v in values])


def nearest_mode_of(run: Column, values: Sequence[Column], runs: Sequence[Sequence[tuple]]) -> Column:
    """struct<d, id>: the nearest mode as in :func:`nearest_modes`, among those of the row's own
    ``run`` (a place in ``runs``); NULL fields where ``run`` is NULL."""
    modes = _Modes([dict(enumerate(r)) for r in runs], len(values))

    @F.arrow_udf("struct<d: int, id: int>")
    def nearest(run: pa.Array, *batch: pa.Array) -> pa.Array:
        own, codes = pc.fill_null(run, -1).to_numpy(zero_copy_only=False), modes.encode(batch)
        ids, distances = np.zeros(len(own), np.int32), np.zeros(len(own), np.int32)
        order = np.argsort(own, kind="stable")
        found, starts = np.unique(own[order], return_index=True)
        for r, rows in zip(found, np.split(order, starts[1:])):
            if r >= 0:
                ids[rows], distances[rows] = modes.nearest(r, codes[:, rows])
        return pa.StructArray.from_arrays([pa.array(c, pa.int32(), mask=own < 0) for c in (distances, ids)], ["d", "id"])

    return nearest(run.cast("int"), *[v.cast("string") for v in values])
