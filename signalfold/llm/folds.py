"""Splits of documents into rows to learn from and held-out rows, and the labels of the former."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(parts: int, part: int) -> Column:
    """True for documents whose ``doc_id`` falls in the held-out part; a null id counts as an empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts == part


def labelled(labels: DataFrame, column: str) -> DataFrame:
    """One ``label`` (0 or 1) for each labelled ``doc_id``: the commoner one, or 1 in a tie; nulls don't count."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(column).isNotNull())
    return known.groupBy("doc_id").agg((F.avg(F.col(column).cast("double")) >= 0.5).cast("double").alias("label"))
