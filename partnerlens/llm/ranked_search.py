"""Ranked search for the words of given items, over an index in strata of equal length normalisers.

A document's score for a term depends on how often it holds the term and on a
whole number, the normaliser, that grows with the document's length. Documents
of the same normaliser are one stratum, so within it a term's impact is the
same for all documents that hold it equally often, and is computed once.

Each task indexes the documents it reads, segment by segment. For an item, the
largest impacts of its terms in a stratum add up to a bound for all documents
there. Strata are visited from the highest bound down, until no bound reaches
the score of the last document still among the best. What a task has found
counts for its later segments too, and the tasks' best are merged at the end.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partnerlens.llm.components import saved
from partnerlens.llm.words import WordScanner

#: Items, and bytes of their texts, that are searched for together; more items take further passes.
ITEMS, ITEM_BYTES = 2048, 1 << 23
#: Postings and documents that a task indexes at a time.
SEGMENT_POSTINGS, SEGMENT_DOCUMENTS = 1 << 22, 1 << 16
#: Share of the normaliser, in percent, that follows the document's length.
LENGTH_SHARE = 90

#: ASCII characters other than letters and digits stand between terms.
_BETWEEN = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])


class Items(NamedTuple):
    """Items and their distinct terms: item ``i`` has ``terms[bounds[i]:bounds[i + 1]]``, places in the sorted ``hashes``."""

    ids: list[int | None]
    hashes: np.ndarray
    terms: np.ndarray
    bounds: np.ndarray


class Index(NamedTuple):
    """A segment's documents in strata, and its postings in the order of ``keys`` (stratum, then term)."""

    doc_ids: np.ndarray
    normalisers: np.ndarray
    keys: np.ndarray
    starts: np.ndarray
    docs: np.ndarray
    impacts: np.ndarray
    highest: np.ndarray


def read_items(rows: pa.Table) -> Items:
    """The items of (item_id, text) rows; rows of the same item_id are one item."""
    found: dict[int | None, set[int]] = {}
    ids = rows["item_id"].to_pylist()
    for first, last, words in WordScanner(_BETWEEN).scan(rows["text"].combine_chunks()) if ids else ():
        for row in range(first, last):
            found.setdefault(ids[row], set())
        for row, value in zip(words.row.tolist(), words.hash.tolist(), strict=True):
            found[ids[first + row]].add(value)
    hashes = np.array(sorted(set().union(*found.values())), dtype=np.uint64)
    terms = [np.searchsorted(hashes, np.array(sorted(x), dtype=np.uint64)) for x in found.values()]
    return Items(list(found), hashes, np.concatenate([np.zeros(0, dtype=np.int64), *terms]), np.cumsum([0, *map(len, terms)]))


def _count_terms(hashes: np.ndarray) -> Callable:
    """Each document's number of terms, and how often it holds those that are searched for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = WordScanner(_BETWEEN)
        for batch in batches:
            lengths, terms, counts = [], [], []
            for first, last, words in scanner.scan(batch.column("text")):
                lengths.append(np.bincount(words.row, minlength=last - first))
                place = np.minimum(np.searchsorted(hashes, words.hash), max(len(hashes) - 1, 0))
                known = hashes[place] == words.hash if len(hashes) else np.zeros(len(place), dtype=bool)
                keys, times = np.unique(words.row[known] * len(hashes) + place[known], return_counts=True)
                cuts = np.searchsorted(keys, np.arange(last - first + 1) * len(hashes))
                numbers, times = (keys % max(len(hashes), 1)).astype(np.int32), times.astype(np.int32)
                for low, high in zip(cuts[:-1], cuts[1:], strict=True):
                    terms.append(numbers[low:high].tobytes())
                    counts.append(times[low:high].tobytes())
            lengths = np.concatenate([np.zeros(0, dtype=np.int64), *lengths])
            columns = [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(terms, pa.binary()), pa.array(counts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "length", "terms", "counts"])

    return run


def _count_holders(size: int) -> Callable:
    """How many of a task's documents hold each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(size, dtype=np.int64)
        for batch in batches:
            holders += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.int32), minlength=size)
        held = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int64()), pa.array(holders[held])], names=["term", "holders"])

    return run


def build_index(rows: list[pa.RecordBatch], weights: np.ndarray, documents: int, length: int) -> Index:
    """The index of documents with terms; ``documents`` and ``length`` count those of the whole table and their terms."""
    table = pa.Table.from_batches(rows)
    sizes, owner = np.unique(table["length"].to_numpy(), return_inverse=True)
    # In Python's integers, as the product can pass 64 bits.
    by_size = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * documents // length for n in sizes.tolist()], dtype=np.int64)
    terms = [np.frombuffer(x.as_py(), np.int32) for x in table["terms"]]
    counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.int32).astype(np.int64)
    normalisers, stratum = np.unique(by_size[owner], return_inverse=True)
    docs = np.repeat(np.arange(len(terms)), [len(x) for x in terms])
    keys = stratum[docs] * len(weights) + np.concatenate(terms)
    order = np.lexsort((counts, keys))
    keys, counts, docs = keys[order], counts[order], docs[order]
    # One impact for all postings of the same stratum, term and count.
    new = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (counts[1:] != counts[:-1])]) if len(keys) else np.zeros(0, dtype=np.int64)
    once = weights[keys[new] % len(weights)] * (1_000_000_000 * counts[new] // (1000 * counts[new] + 8 * normalisers[keys[new] // len(weights)]))
    impacts = np.repeat(once, np.diff(np.r_[new, len(keys)]))
    keys, starts = np.unique(keys, return_index=True)
    starts = np.r_[starts, len(impacts)]
    return Index(table["doc_id"].to_numpy(), normalisers, keys, starts, docs, impacts, impacts[starts[1:] - 1])


class Best:
    """The best documents of an item so far, highest score first, equal scores by doc_id."""

    def __init__(self, count: int) -> None:
        self.count, self.docs, self.scores = count, np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def least(self) -> int:
        """The score that a further document must reach."""
        return int(self.scores[-1]) if len(self.scores) == self.count else 1

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        docs, scores = np.concatenate([self.docs, docs]), np.concatenate([self.scores, scores])
        order = np.lexsort((docs, -scores))[: self.count]
        self.docs, self.scores = docs[order], scores[order]


def search(index: Index, terms: np.ndarray, size: int, best: Best) -> None:
    """Adds the index's best documents for ``terms``, of ``size`` terms that it may hold, to ``best``."""
    strata = len(index.normalisers)
    wanted = (np.arange(strata)[:, None] * size + terms).ravel()
    place = np.minimum(np.searchsorted(index.keys, wanted), max(len(index.keys) - 1, 0))
    place = place[index.keys[place] == wanted] if len(index.keys) else place[:0]
    stratum = index.keys[place] // size
    bounds = np.zeros(strata, dtype=np.int64)
    np.add.at(bounds, stratum, index.highest[place])
    cuts = np.searchsorted(stratum, np.arange(strata + 1))
    order = np.argsort(-bounds, kind="stable")
    first, step = 0, 1
    while first < strata and bounds[order[first]] >= best.least():
        visited = order[first : first + step]
        lists = place[np.concatenate([np.arange(cuts[x], cuts[x + 1]) for x in visited.tolist()])]
        starts, counts = index.starts[lists], index.starts[lists + 1] - index.starts[lists]
        postings = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        docs, owner = np.unique(index.docs[postings], return_inverse=True)
        scores = np.zeros(len(docs), dtype=np.int64)
        np.add.at(scores, owner, index.impacts[postings])
        found = scores >= best.least()
        best.add(index.doc_ids[docs[found]], scores[found])
        first, step = first + step, 2 * step


def _search_all(items: Items, weights: np.ndarray, documents: int, length: int, count: int) -> Callable:
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
        waiting, postings, rows = [], 0, 0
        for batch in batches:
            waiting.append(batch)
            postings, rows = postings + batch.column("terms").nbytes // 4, rows + batch.num_rows
            if postings >= SEGMENT_POSTINGS or rows >= SEGMENT_DOCUMENTS:
                yield waiting
                waiting, postings, rows = [], 0, 0
        if rows:
            yield waiting

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(count) for _ in items.ids]
        for segment in segments(batches):
            index = build_index(segment, weights, documents, length)
            for item, found in enumerate(best):
                search(index, items.terms[items.bounds[item] : items.bounds[item + 1]], len(weights), found)
        ids = [items.ids[item] for item, found in enumerate(best) for _ in found.docs]
        docs, scores = (np.concatenate([np.zeros(0, dtype=np.int64), *x]) for x in ([x.docs for x in best], [x.scores for x in best]))
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(docs), pa.array(scores)], names=["item_id", "doc_id", "score"])

    return run


def _best_of_tasks(docs: DataFrame, items: Items, count: int) -> DataFrame:
    counted = saved(docs.mapInArrow(_count_terms(items.hashes), "doc_id long, length long, terms binary, counts binary").where("length > 0"), "terms")
    documents, length = counted.agg(F.count("*"), F.sum("length")).first()
    weights = np.full(len(items.hashes), math.floor(1000 * math.log(2 * documents + 2)), dtype=np.int64)
    holders = counted.select("terms").mapInArrow(_count_holders(len(items.hashes)), "term long, holders long")
    for row in holders.groupBy("term").agg(F.sum("holders").alias("holders")).collect():  # at most the items' terms
        weights[row.term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * row.holders + 1)))
    return counted.mapInArrow(_search_all(items, weights, documents, length or 1, count), "item_id long, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, count: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``count`` documents that score highest for each item's terms.

    Terms are runs of letters, digits and non-ASCII characters; A-Z count as
    a-z. Only scores above 0 are returned, equal scores by ascending doc_id.
    Items of the same item_id are one item; a null text has no terms, and an
    item without terms no results. Repeated documents are ranked each; rows
    without doc_id count for nothing. Only doc_id, item_id and text are read.
    """
    text = F.col("text").cast("string").alias("text")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text).where("doc_id is not null")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), text)
    rows, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    passes = max(math.ceil(rows / ITEMS), math.ceil(size / ITEM_BYTES), 1)
    found = None
    for part in range(passes):
        chosen = read_items(items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == part).toArrow())
        best = _best_of_tasks(docs, chosen, count)
        found = best if found is None else found.unionByName(best)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("item_id", "rank", "doc_id", "score")
