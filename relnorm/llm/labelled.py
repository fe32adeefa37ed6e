"""Labelled rows to learn from: a fixed part of the ids stays unseen, and the rest is bounded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled rows that a classifier is fitted on at most.
MOST_ROWS = 20_000


def fold(doc_id: str | Column, folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def training_rows(labels: DataFrame, label: str, keep: Column, most: int = MOST_ROWS) -> DataFrame:
    """(doc_id, label as double) of at most `most` labelled rows for which `keep` holds.

    If there are more, those with the smallest hashes of their ids are taken. Rows without an
    id or a label are left out.
    """
    known = labels.where(keep & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    rows = known.select("doc_id", F.col(label).cast("double").alias("label"))
    return rows.orderBy(F.xxhash64("doc_id"), "label").limit(most)
