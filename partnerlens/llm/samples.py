"""Which documents train a model, and how many."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def balanced_sample(docs: DataFrame, kind: str, count: int) -> DataFrame:
    """About ``count`` documents of each value of ``kind``, or all if there are fewer.

    A hash of the doc_id chooses them, so the same table gives the same sample.
    """
    sizes = docs.groupBy(kind).count().collect()
    share = F.lit(0)
    for row in sizes:
        share = F.when(F.col(kind) == F.lit(row[kind]), F.lit(min(1 << 30, count * (1 << 30) // row["count"]))).otherwise(share)
    return docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share)
