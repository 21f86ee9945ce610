"""Gapless numbers for the rows of each group, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_group_number(rows: DataFrame, group: str, task: str, place: str, name: str) -> DataFrame:
    """``rows`` with ``name``: a number from 0 for each row of its ``group``.

    ``task`` and ``place`` are stored columns: the task that wrote the row, and
    the row's number among those of its group in that task. Only the counts of
    each task and group are summed up, not the rows.
    """
    counts = rows.groupBy(group, task).agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy(group).orderBy(task)) - F.col("_rows")
    return rows.join(counts.select(group, task, before.alias("_before")), [group, task]).withColumn(name, F.col("_before") + F.col(place)).drop("_before")
