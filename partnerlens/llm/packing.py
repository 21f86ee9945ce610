"""Packing documents into training sequences of fixed length, by harmonic classes.

A piece longer than capacity/(k+1) and at most capacity/k belongs to class k,
and every sequence of class k takes exactly k pieces. Each task can therefore
number its own pieces and fill sequences without knowing the others' pieces.
Documents are cut where the cut makes a piece fill its share of a sequence, so
that hardly any padding is left.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partnerlens.llm.components import saved
from partnerlens.llm.numbering import with_group_number

#: The pieces between which byte-level merges never reach.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A document's last tokens are cut this often at most.
CUTS = 2
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, pieces int, task int, place long"


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte sequences and their ranks from a rank file: base64 and rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def cuts(tokens: int, capacity: int) -> list[int]:
    """Lengths of the pieces that a document of so many tokens is cut into."""
    lengths = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    for _ in range(CUTS):
        if rest:
            share = capacity // -(-capacity // rest)
            lengths.append(share)
            rest -= share
    return [*lengths, rest] if rest else lengths


def _cutter(ranks: dict[bytes, int], capacity: int, end_id: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        task, places, plans = TaskContext.get().partitionId(), {}, {}
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = encoding.encode_ordinary(text.as_py() or "")
                ids.append(end_id)
                total, start, ids = len(ids), 0, np.array(ids, dtype="<u4").tobytes()
                if total not in plans:
                    plans[total] = cuts(total, capacity)
                for length in plans[total]:
                    pieces = capacity // length
                    place = places[pieces] = places.get(pieces, -1) + 1
                    rows.append((doc_id, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), total, pieces, task, place))
                    start += length
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64())
            columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "pieces", "task", "place"]
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], names=names)

    return run


def _fill(capacity: int) -> Callable:
    """First fit, longest piece first: for the few pieces that no class can fill a sequence with."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending"), ("task", "ascending"), ("place", "ascending")])
        filled, sequences, offsets = [], [], []
        for length in rows["length"].to_pylist():
            place = next((i for i, used in enumerate(filled) if used + length <= capacity), len(filled))
            if place == len(filled):
                filled.append(0)
            sequences.append(place)
            offsets.append(filled[place])
            filled[place] += length
        out = rows.select(["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
        return out.append_column("sequence_id", pa.array(sequences, pa.int64())).append_column("offset", pa.array(offsets, pa.int64()))

    return run


def pack_documents(docs: DataFrame, ranks: dict[bytes, int], capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Where every token of every document goes: one row for each piece of a document.

    A document is its whole text's token ids and ``end_id``. Columns: doc_id,
    start and length (the piece's place in the document), ids_crc32 (of its ids
    as 4 little-endian bytes each), doc_tokens, sequence_id and offset (the
    piece's place in the packed sequence). Sequences have no gaps. Null and
    empty texts consist of ``end_id`` alone; repeated rows are packed each.
    Only doc_id and text are read.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    shared = spark.sparkContext.broadcast(ranks)  # a vocabulary, of fixed size
    pieces = saved(rows.mapInArrow(_broadcast_cutter(shared, capacity, end_id), PIECES), "pieces")
    totals = {row.pieces: row.n for row in pieces.groupBy("pieces").agg(F.count("*").alias("n")).collect()}
    first, base, whole = 0, F.lit(0), F.lit(0)
    for kind, count in sorted(totals.items()):
        base = F.when(F.col("pieces") == kind, F.lit(first)).otherwise(base)
        whole = F.when(F.col("pieces") == kind, F.lit(count // kind * kind)).otherwise(whole)
        first += count // kind
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    numbered = with_group_number(pieces, "pieces", "task", "place", "number")
    placed = numbered.where(F.col("number") < whole).withColumn("sequence_id", (base + F.floor(F.col("number") / F.col("pieces"))).cast("long"))
    alone = placed.where("pieces = 1").select(*columns, "sequence_id", F.lit(0).cast("long").alias("offset"))
    before = Window.partitionBy("sequence_id").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    shared_rows = placed.where("pieces > 1").select(*columns, "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long").alias("offset"))
    # Each class leaves over fewer pieces than fill a sequence, however many documents there are.
    left = numbered.where(F.col("number") >= whole).withColumn("all", F.lit(0)).groupBy("all").applyInArrow(
        _fill(capacity), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    )
    return alone.unionByName(shared_rows).unionByName(left.withColumn("sequence_id", F.col("sequence_id") + first))


def _broadcast_cutter(shared, capacity: int, end_id: int) -> Callable:
    return lambda batches: _cutter(shared.value, capacity, end_id)(batches)
