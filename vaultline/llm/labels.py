"""Bounded, repeatable samples of labelled documents for training small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int,
                    held_out: tuple[int, int] | None = None) -> DataFrame:
    """(doc_id, text, label) for about ``rows`` labelled documents, chosen by a hash of the id.

    ``held_out`` = (folds, fold) keeps one fold out of the sample.  Rows
    without a label or an id are left out.  The chosen ids are few by
    ``rows``, so they are broadcast and the texts are not shuffled.
    """
    known = labels.select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label")).where(
        "labelled_id is not null and label is not null")
    if held_out:
        known = known.where(fold(F.col("labelled_id"), held_out[0]) != held_out[1])
    known = known.groupBy("labelled_id").agg(F.max("label").alias("label"))
    total = known.count()
    if total > rows:
        # A hash of the id is uniform over the 64-bit integers.
        known = known.where(F.xxhash64("labelled_id") < F.lit(int(rows / total * 2**64) - 2**63))
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).join(
        F.broadcast(known), F.col("doc_id") == F.col("labelled_id")).select("doc_id", "text", "label")
