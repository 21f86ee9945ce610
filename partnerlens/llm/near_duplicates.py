"""Near-duplicate documents by bottom-k sketches of their word shingles.

A document is the set of its distinct word shingles, each a 64-bit hash. One
hash function orders all shingles, and a document's sketch is its smallest
hashes. The steps:

1. Documents with equal sets are one class, told apart by a fingerprint.
2. Inverted lists: every sketch value names the classes that retain it. A
   class looks only in the lists of its rarest values. Two similar sketches
   share so many values that these lists must hold both, while a passage that
   many otherwise different documents share is among the commonest values.
3. Each class is compared with the first and the smallest and largest classes
   of its lists, so that a list of many copies gives no more pairs than classes.
   The sketch of their union estimates the similarity, and the full shingle
   sets confirm the best estimate of each class.
4. Lists that still hold several components are compared block by block on the
   full shingle sets. A block returns only the links that join components, so
   fewer than it has documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partnerlens.llm.components import connected_components, saved
from partnerlens.llm.lookup import with_maybe
from partnerlens.llm.words import WordScanner, mixed

SKETCH = 32
#: Sketch values that two documents at the threshold share at the very least. If one contains the other,
#: they share 25.6 of 32 with a standard deviation of 2.3; fewer than this in 7 of a million such pairs.
SHARED_AT_LEAST = 15
#: Classes of one list, and their shingles, that are compared in one piece.
BLOCK, BLOCK_SHINGLES = 512, 1 << 21
#: Shingles that so many documents of a block share are counted pair by pair.
FEW = 8
_NONE = np.uint64(2**64 - 1)
_FACTORS = np.random.default_rng(11).integers(1, 2**62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(width: int, scanner: WordScanner, texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, ascending; fewer words than ``width`` make one shingle."""
    for first, last, words in scanner.scan(texts):
        bounds = np.searchsorted(words.row, np.arange(last - first + 1))
        count = max(len(words.hash) - width + 1, 0)
        runs = np.zeros(count, dtype=np.uint64)
        for step in range(width):
            runs += words.hash[step : step + count] * _FACTORS[step]
        runs = mixed(runs)
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            if high - low >= width:
                yield np.unique(runs[low : high - width + 1])
            elif high > low:
                short = words.hash[low:high] * _FACTORS[: high - low]
                yield mixed(np.array([short.sum() + np.uint64(high - low)], dtype=np.uint64))
            else:
                yield np.zeros(0, dtype=np.uint64)


def _sketcher(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = WordScanner()
        for batch in batches:
            sizes, prints, sketches = [], [], []
            for found in shingle_sets(width, scanner, batch.column("text")):
                sizes.append(len(found))
                prints.append(int(mixed(found ^ np.uint64(0x5BD1E995)).sum().view(np.int64)) if len(found) else None)
                sketches.append(found[:SKETCH].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()), pa.array(sketches, pa.binary())],
                names=["doc_id", "n_shingles", "fingerprint", "sketch"],
            )

    return run


def sketches(docs: DataFrame, width: int = 5) -> DataFrame:
    """(doc_id, n_shingles, fingerprint, sketch): set size, hash of the whole set, its smallest hashes."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _sketcher(width), "doc_id long, n_shingles long, fingerprint long, sketch binary"
    )


def _setter(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = WordScanner()
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                found = [x.tobytes() for x in shingle_sets(width, scanner, part.column("text"))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.binary())], names=["doc_id", "shingles"])

    return run


def estimated(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Similarity of sets by the smallest hashes of their union; sketches in rows of SKETCH, ended by the largest value if shorter."""
    both = np.sort(np.concatenate([left, right], axis=1), axis=1)
    # Past the end of a full sketch nothing is known of its set; a shorter one is the whole set.
    known = both <= np.minimum(left[:, -1], right[:, -1])[:, None]
    known &= both != _NONE
    shared = np.zeros(both.shape, dtype=bool)
    shared[:, 1:] = both[:, 1:] == both[:, :-1]
    known &= np.cumsum(~shared, axis=1) <= SKETCH
    return (known & shared).sum(1) / np.maximum((known & ~shared).sum(1), 1)


def _rows(sketches: pa.Array) -> np.ndarray:
    """Sketches of any length as rows of SKETCH values."""
    return np.frombuffer(b"".join(x.ljust(8 * SKETCH, b"\xff") for x in sketches.to_pylist()), np.uint64).reshape(-1, SKETCH)


def _maybe(similarity: float) -> float:
    """Estimates from here on are confirmed: over four standard deviations below the threshold."""
    return similarity - 4.5 * math.sqrt(similarity * (1 - similarity) / SKETCH)


def _filter_pairs(similarity: float) -> Callable:
    least = _maybe(similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = estimated(_rows(batch.column("sketch_a")), _rows(batch.column("sketch_b")))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(found)], names=["a", "b", "estimate"]).filter(pa.array(found >= least))

    return run


def _confirm(percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("left"), batch.column("right"), strict=True):
                left, right = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                both = len(left) + len(right) - len(np.union1d(left, right))
                keep.append(100 * both >= percent * (len(left) + len(right) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """The size of every two sets' common part."""
    count = len(sets)
    values, owner = np.concatenate(sets), np.repeat(np.arange(count), [len(x) for x in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    firsts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    holders = np.diff(np.r_[firsts, len(values)])
    held = np.repeat(holders, holders)
    common = np.zeros(count * count, dtype=np.float32)
    # Values of few sets: the pairs themselves. Values of many: products of membership tables.
    few = np.flatnonzero((held > 1) & (held <= FEW))
    for step in range(1, FEW):
        pairs = few[few + step < len(values)]
        pairs = pairs[values[pairs] == values[pairs + step]]
        if not len(pairs):
            break
        common += np.bincount(owner[pairs] * count + owner[pairs + step], minlength=count * count)
    common = common.reshape(count, count)
    common += common.T
    many = np.flatnonzero(held > FEW)
    column = np.cumsum(np.r_[True, values[many][1:] != values[many][:-1]]) - 1 if len(many) else many
    for start in range(0, int(column[-1]) + 1 if len(many) else 0, 4096):
        part = slice(*np.searchsorted(column, [start, start + 4096]))
        table = np.zeros((count, 4096), dtype=np.float32)
        table[owner[many[part]], column[part] - start] = 1
        common += table @ table.T
    return common


def _link_block(percent: int) -> Callable:
    """Links between a block's documents; one for each two components that they join."""

    def run(rows: pa.Table) -> pa.Table:
        doc, component = rows["doc_id"].to_numpy(), rows["component"].to_numpy()
        out: list[tuple[int, int]] = []
        if len(doc) > 1 and component.min() != component.max():
            sets = [np.frombuffer(x.as_py(), np.uint64) for x in rows["shingles"]]
            size, common = np.array([len(x) for x in sets]), _common(sets).astype(np.int64)
            both = size[:, None] + size[None, :]
            linked = (component[:, None] > component[None, :]) & (100 * common >= percent * (both - common))
            parent = {int(x): int(x) for x in component}

            def top(x: int) -> int:
                while parent[x] != x:
                    x = parent[x]
                return x

            for i, j in zip(*np.nonzero(linked), strict=True):
                x, y = top(int(component[i])), top(int(component[j]))
                if x != y:
                    parent[max(x, y)] = min(x, y)
                    out.append((int(doc[i]), int(doc[j])))
        pairs = np.array(out, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return run


def _lists(classes: DataFrame, similarity: float) -> DataFrame:
    """(value, doc_id): each class in the inverted lists of its rarest sketch values."""
    values = classes.select(
        "doc_id",
        "n_shingles",
        F.explode(F.expr("transform(sequence(1, cast(length(sketch) / 8 as int)), i -> hex(substring(sketch, i * 8 - 7, 8)))")).alias("text"),
    ).select("doc_id", "n_shingles", F.conv("text", 16, -10).cast("long").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("rows")).where("rows > 1")
    # Of the sketch's values, two similar documents differ in so few that one of this many rarest is shared.
    kept = F.least(F.col("n_shingles"), F.lit(SKETCH))
    shared = F.when(F.col("n_shingles") <= SKETCH, F.ceil(kept * similarity - 1e-9)).otherwise(SHARED_AT_LEAST)
    shared = F.least(shared, F.lit(SHARED_AT_LEAST))
    rarest = F.row_number().over(Window.partitionBy("doc_id").orderBy("rows", "value"))
    listed = F.count("*").over(Window.partitionBy("doc_id"))
    return (
        values.join(common, "value")
        .withColumn("place", rarest + kept - listed)
        .where(F.col("place") <= kept - shared + 1)
        .select("value", "doc_id", "n_shingles")
    )


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): documents linked where their shingle sets are similar enough.

    Two documents are linked when 100 times the size of their sets' common part
    is at least ``percent`` times that of the union. ``component_id`` is the
    smallest doc_id that links reach, and that document alone is ``kept``.
    Null, empty and blank texts have no shingles and are linked with nothing.
    A doc_id should occur once; rows without doc_id count for nothing. Only
    doc_id and text are read, so further columns may have any name.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    similarity = percent / 100
    known = saved(sketches(docs, width), "sketches")
    same = known.where("n_shingles > 0").groupBy("fingerprint", "n_shingles").agg(F.min(F.struct("doc_id", "sketch")).alias("first"))
    classes = saved(same.select("first.doc_id", "n_shingles", "fingerprint", "first.sketch"), "classes")
    copies = (
        known.where("n_shingles > 0").join(classes.select("fingerprint", "n_shingles", F.col("doc_id").alias("b")), ["fingerprint", "n_shingles"])
        .where("doc_id != b").select(F.col("doc_id").alias("a"), "b")
    )
    lists = saved(_lists(classes, similarity), "lists")
    slim = classes.select("doc_id", "sketch")

    one = F.struct("n_shingles", "doc_id")
    leaders = lists.groupBy("value").agg(F.min(F.struct("doc_id", "n_shingles")).alias("first"), F.min(one).alias("small"), F.max(one).alias("large")).where("small.doc_id != large.doc_id")
    leaders = leaders.select("value", F.explode(F.array(F.struct("first.n_shingles", "first.doc_id"), "small", "large")).alias("other"))
    first = lists.join(leaders, "value").where("doc_id != other.doc_id").where(100 * F.least("n_shingles", "other.n_shingles") >= percent * F.greatest("n_shingles", "other.n_shingles"))
    first = first.select(F.greatest("doc_id", "other.doc_id").alias("a"), F.least("doc_id", "other.doc_id").alias("b")).distinct()
    first = first.join(slim.toDF("a", "sketch_a"), "a").join(slim.toDF("b", "sketch_b"), "b").mapInArrow(_filter_pairs(similarity), "a long, b long, estimate double")
    best = first.groupBy("a").agg(F.min(F.struct((-F.col("estimate")).alias("estimate"), "b")).alias("best")).select("a", "best.b")
    links = _confirmed(docs, saved(best, "pairs"), width, percent)
    parts = connected_components(links)

    second = saved(_other_links(docs, lists, parts, width, percent), "links")
    groups = connected_components(copies.unionByName(parts.toDF("a", "b")).unionByName(second))
    component = F.coalesce("component", "doc_id")
    return (
        known.select("doc_id", "n_shingles")
        .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
    )


def _sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The shingle sets of the documents in ``wanted``; most other texts are not shuffled."""
    wanted = wanted.distinct()
    maybe = with_maybe(docs, wanted, "doc_id").where("_maybe").select("doc_id", "text")
    return saved(maybe.join(wanted, "doc_id").mapInArrow(_setter(width), "doc_id long, shingles binary"), "sets")


def _confirmed(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs that the full shingle sets confirm."""
    sets = _sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), width)
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    return both.mapInArrow(_confirm(percent), "a long, b long")


def _blocks(members: DataFrame) -> DataFrame:
    """``members`` of lists with several components, in blocks ``x``, ``y`` where each two members of a list meet."""
    found = members.groupBy("value").agg(
        F.count("*").alias("rows"),
        F.sum("n_shingles").alias("shingles"),
        F.min("component").alias("low"),
        F.max("component").alias("high"),
        F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("members"),
    )
    # Lists of the same documents would only repeat the work.
    found = found.where("low != high").groupBy("rows", "shingles", "members").agg(F.min("value").alias("value"))
    count = F.greatest(F.ceil(F.col("rows") / BLOCK), F.ceil(F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    rows = members.join(found.select("value", count.alias("blocks")), "value").withColumn("own", own)
    # The parts of a list that fits one block are the same.
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("blocks = 1 or own != other")
    return rows.select("value", "doc_id", "component", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))


def _other_links(docs: DataFrame, lists: DataFrame, parts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between documents of lists that still hold several components, found block by block."""
    members = lists.join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    rows = saved(_blocks(saved(members, "members")), "blocks")
    sets = _sets(docs, rows.select("doc_id"), width)
    return rows.join(sets, "doc_id").groupBy("value", "x", "y").applyInArrow(_link_block(percent), "a long, b long").distinct()
