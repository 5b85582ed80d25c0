"""Small column-level operators: projections, casts, empty rows, previews,
attaching attributes and splitting vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def project(df: DataFrame, cols, strict: bool = True, min_cols: int = 0) -> DataFrame:
    """Select ``cols`` in the given order. Strict: every column must exist.
    Otherwise keep the ones that exist. Fails when fewer than ``min_cols`` remain."""
    present = [c for c in cols if c in df.columns]
    missing = [c for c in cols if c not in df.columns]
    if strict and missing:
        raise ValueError(f"missing columns: {missing}")
    if len(present) < min_cols:
        raise ValueError(f"only {len(present)} of the columns {list(cols)} exist; need {min_cols}")
    return df.select(*present)


def drop_empty_rows(df: DataFrame, cols) -> DataFrame:
    """Keep rows with at least one non-NULL value among ``cols``."""
    return df.dropna(how="all", subset=list(cols))


def as_numeric(df: DataFrame, cols) -> DataFrame:
    """Cast ``cols`` to double; values that are no number become NULL."""
    return df.withColumns({c: F.col(c).try_cast("double") for c in cols})


def as_categorical(df: DataFrame, cols) -> DataFrame:
    """Cast ``cols`` to text, so every code (97, 98 and 99 included) is a level."""
    return df.withColumns({c: F.col(c).cast("string") for c in cols})


def attach_attributes(labels: DataFrame, records: DataFrame, on: str) -> DataFrame:
    """Bring the records' attributes to each labelled row (left join on ``on``)."""
    if on not in labels.columns or on not in records.columns:
        raise ValueError(f"key {on} is missing from the labels or the records")
    return labels.join(records, on, "left")


def preview(df: DataFrame, n: int = 5, order_by=None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given (a repeatable peek)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def split_vector(df: DataFrame, col: str, into) -> DataFrame:
    """Expand an ML vector column into scalar double columns."""
    from pyspark.ml.functions import vector_to_array
    arr = vector_to_array(F.col(col))
    return df.withColumns({name: arr[i] for i, name in enumerate(into)})
