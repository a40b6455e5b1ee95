"""Labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled rows a classifier is fitted on at most.
FIT_ROWS = 6_000


def fold(key: str | Column, folds: int) -> Column:
    """The fold of a key: crc32 of its text, modulo ``folds``; a null key is in fold 0."""
    text = F.coalesce((F.col(key) if isinstance(key, str) else key).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int = FIT_ROWS) -> list[tuple[str, int]]:
    """At most ``rows`` texts with their 0/1 label, the same ones for the same labels.

    They are chosen by a hash of ``doc_id``. Labels other than 0 and 1 and labels
    without a document are left out; of several for one ``doc_id`` the least counts.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.min(label).alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text")
    return [(row.text or "", row.label) for row in found.select("text", "label").limit(rows).collect()]
