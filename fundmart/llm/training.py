"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, rows_per_label: int, *,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``label, text`` of at most ``rows_per_label`` documents for each of the labels 0 and 1.

    The rows are chosen by a hash of their id. Null labels and ids that have no document are
    left out."""
    chosen = None
    for label in (0, 1):
        rows = (labels.where(F.col(label_col) == label)
                .select(F.col(id_col).alias("__id"), F.lit(label).alias("label"))
                .orderBy(F.xxhash64("__id"), "__id").limit(rows_per_label))
        chosen = rows if chosen is None else chosen.unionByName(rows)
    # The limit bounds what is broadcast.
    return (docs.select(F.col(id_col).alias("__id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .join(F.broadcast(chosen.distinct()), "__id").select("label", "text"))
