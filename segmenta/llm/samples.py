"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from segmenta.sources.tables import bounded_collect, materialize

MOST_LABELS = 1000


def per_label(rows: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows of each label (all, if it has no more), chosen by a hash of ``key``.

    The labels are counted first, over their own column alone. Rows without a label go. The
    column ``weight`` is added: how many rows of the table each row stands for, so that fits
    can follow the table's ratio of labels, not the sample's.
    """
    labelled = rows.where(F.col(label).isNotNull())
    counts = bounded_collect(labelled.groupBy(label).count(), MOST_LABELS, f"labels in {label}")
    share = F.lit(0.0)
    for value, count in counts:
        share = F.when(F.col(label) == value, min(1.0, most / count)).otherwise(share)
    sample = labelled.where(F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 30)) < share * (1 << 30))
    return sample.withColumn("weight", F.try_divide(F.lit(1.0), share))


def documents_of(docs: DataFrame, *samples: DataFrame) -> DataFrame:
    """``docs`` rows of bounded samples of ids, with the samples' columns.

    The samples are chosen beforehand from ids and labels alone, so that no text is shuffled."""
    chosen = samples[0]
    for more in samples[1:]:
        chosen = chosen.union(more)
    return docs.join(F.broadcast(materialize(chosen)), "doc_id")
