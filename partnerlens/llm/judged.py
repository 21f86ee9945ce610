"""Keeping rows by a judgement of their text, without looking them up by an id."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def rows_without(docs: DataFrame, judge: Callable, column: str, value: object) -> DataFrame:
    """The rows of ``docs`` whose judgement in ``column`` is not ``value``; columns and their order stay.

    ``judge`` turns an iterator of record batches into one judged batch for
    each, with the rows in the same order. Each row is thus judged for itself,
    whether its doc_id is null, repeated or shared with another text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: deque = deque()

        def noted() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                waiting.append(batch)
                yield batch

        for judged in judge(noted()):
            yield waiting.popleft().filter(pc.not_equal(judged.column(column), value))

    return docs.mapInArrow(run, docs.schema)
