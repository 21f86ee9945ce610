"""Looking up rows by a key, while most of the other rows stay out of the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter that keeps most other rows out of a shuffle; it takes 4 MB at most.
FILTER_BITS = 1 << 24


def with_maybe(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``_maybe``: false only if the row's ``key`` is surely not among those of ``keys``.

    Every key sets one bit by its hash, and the bits are sent to all tasks.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    words = keys.select(bit.alias("_bit")).groupBy(F.floor(F.col("_bit") / 64).alias("_word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(_bit % 64 as int))")).alias("_bits"))
    found = rows.withColumn("_bit", bit).join(F.broadcast(words), F.floor(F.col("_bit") / 64) == F.col("_word"), "left")
    return found.withColumn("_maybe", F.expr("coalesce(getbit(_bits, cast(_bit % 64 as int)) = 1, false)")).drop("_bit", "_word", "_bits")


def rows_without_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``rows`` whose ``key`` is not among those of ``keys``; most of them are not shuffled.

    Both tables are read more than once, so they should be stored ones.
    """
    known = with_maybe(rows, keys, key)
    others = known.where("_maybe").join(keys.select(key), key, "left_anti")
    return known.where("not _maybe").unionByName(others).drop("_maybe")
