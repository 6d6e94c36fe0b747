"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(id_column: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its id's text, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def labelled_sample(rows: DataFrame, labels: DataFrame, label: str, size: int, id_column: str = "doc_id") -> DataFrame:
    """Texts (binary) and labels of at most ``size`` labelled rows, chosen by a hash of their id.

    Only this choice is bounded: it fits a model, which is then applied to every row.
    """
    chosen = labels.where(F.col(label).isNotNull() & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(label).alias("label")
    ).orderBy(F.xxhash64("id"), "id", "label").limit(size)
    return rows.select(F.col(id_column).alias("id"), F.col("text").cast("binary").alias("text")) \
        .join(F.broadcast(chosen), "id").where("text is not null").select("id", "text", "label")
