"""Bounded, reproducible samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, rows_per_class: int) -> DataFrame:
    """(doc_id, text, label) of up to ``rows_per_class`` documents of each class.

    ``learn`` says of a label row (by its doc_id) whether it may be learned from.  Rows
    are chosen by a hash of the id, so the sample does not depend on their order, and it
    is small enough to broadcast, so texts are never shuffled.
    """
    usable = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(
        learn & F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    chosen = reduce(DataFrame.union, [
        usable.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class) for c in (0, 1)])
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def class_counts(labels: DataFrame, label: str, learn: Column) -> tuple[int, int]:
    """How many label rows of each class (0, 1) may be learned from."""
    row = labels.where(learn).agg(*[F.count_if(F.col(label) == c) for c in (0, 1)]).first()
    return row[0], row[1]
