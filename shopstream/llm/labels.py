"""Labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents a classifier is fitted on at most.
FIT_ROWS = 20_000


def labelled_sample(documents: DataFrame, labels: DataFrame, column: str, limit: int = FIT_ROWS) -> DataFrame:
    """At most ``limit`` documents with a non-null label, as (text, label).

    The choice follows a hash of doc_id, so it is the same in each run. The
    labels are small and bounded, so they are broadcast and no text is shuffled.
    """
    chosen = (
        labels.where(F.col(column).isNotNull())
        .select("doc_id", F.col(column).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(limit)
    )
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
