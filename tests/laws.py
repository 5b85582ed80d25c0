"""Checks of the laws that identify a right clustering, on pandas frames."""

from __future__ import annotations

import numpy as np
import pandas as pd


def assert_nearest_mean(df: pd.DataFrame, z_cols, group_cols=(), rel_tol: float = 1e-4):
    """Every row is at least as close to its own cluster's member mean as to any
    other cluster's mean (within its group); ids run from 0 and are all used."""
    groups = [((), df)] if not group_cols else df.groupby(list(group_cols), dropna=False)
    for _, g in groups:
        ids = sorted(g["cluster"].unique())
        assert ids == list(range(len(ids))), f"cluster ids not compact: {ids}"
        means = g.groupby("cluster")[list(z_cols)].mean()
        x = g[list(z_cols)].to_numpy()
        m = means.to_numpy()
        d = ((x[:, None, :] - m[None, :, :]) ** 2).sum(axis=2)
        own = d[np.arange(len(g)), g["cluster"].map({c: i for i, c in enumerate(means.index)}).to_numpy()]
        best = d.min(axis=1)
        assert np.all(own <= best * (1 + rel_tol) + 1e-9), "a row is nearer to another cluster's mean"


def assert_modes(df: pd.DataFrame, attrs, group_cols=()):
    """distance is the mismatch count to the row's mode, no other mode is nearer,
    each mode value is a most frequent value among members, modes differ."""
    groups = [((), df)] if not group_cols else df.groupby(list(group_cols), dropna=False)
    for _, g in groups:
        modes = g.groupby("cluster")[[f"mode_{a}" for a in attrs]].first()
        assert not modes.duplicated().any(), "two clusters share a mode"
        vals = g[list(attrs)].astype(object).where(g[list(attrs)].notna(), None).to_numpy()
        mm = modes.astype(object).where(modes.notna(), None).to_numpy()
        mism = np.array([[sum(1 for a, b in zip(row, mode) if a != b) for mode in mm] for row in vals])
        pos = g["cluster"].map({c: i for i, c in enumerate(modes.index)}).to_numpy()
        own = mism[np.arange(len(g)), pos]
        assert np.array_equal(own, g["distance"].to_numpy()), "distance is not the mismatch count"
        assert np.all(own <= mism.min(axis=1)), "another mode has fewer mismatches"
        for c, members in g.groupby("cluster"):
            for a in attrs:
                counts = members[a].fillna("\0NULL").value_counts()
                mode_val = modes.loc[c, f"mode_{a}"]
                key = "\0NULL" if mode_val is None or (isinstance(mode_val, float) and pd.isna(mode_val)) else mode_val
                assert counts.get(key, 0) == counts.max(), f"mode of {a} in cluster {c} is not most frequent"
