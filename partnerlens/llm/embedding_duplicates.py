"""Near-duplicate vectors found through an inverted multi-index.

Each half of the unit vectors has a codebook of its own; a pair of codewords
names a cell of the product grid, and a vector is listed in the cell of its
nearest codewords. The grid is small, so a vector's distance to the border of
every cell is worked out, summed over the two halves. The vector visits all
cells that are no farther than two linked vectors can be apart, so no link is
missed. Vectors of the visited cells are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerlens.llm.components import connected_components, saved
from partnerlens.llm.vectors import matrices, unit, usable_rows

#: Codewords of each half.
CODEWORDS = 4
#: The codebooks are fitted on about this many vectors, chosen by a hash of their ids.
TRAINING_VECTORS = 20_000
#: Members of a cell, and visitors, that are compared in one piece.
BLOCK = 4096
#: How a row takes part in a cell: as one of its members, as a member that looks for partners, as a visitor from another cell.
MEMBER, HOST, GUEST = 0, 1, 2


def _codebook(points: np.ndarray) -> np.ndarray:
    """k-means centres; the start is fixed, so equal points give equal centres."""
    distinct = np.unique(points, axis=0)
    centres = distinct[np.random.default_rng(3).permutation(len(distinct))[:CODEWORDS]]
    for _ in range(15):
        nearest = ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)
        centres = np.array([points[nearest == k].mean(0) if (nearest == k).any() else centres[k] for k in range(len(centres))])
    return np.unique(centres, axis=0)


def _to_borders(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centre, and the squared distance to the border of every other centre's region."""
    squares = (points**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * points @ centres.T
    nearest = squares.argmin(1)
    apart = np.sqrt(((centres[:, None] - centres[None]) ** 2).sum(-1))[nearest]
    margin = (squares - squares.min(1)[:, None]) / (2 * np.where(apart > 0, apart, 1))
    return nearest, margin**2


def _fitted(points: np.ndarray, length: int) -> np.ndarray:
    """``points`` as unit vectors, cut or filled with zeros to ``length``: distances can only shrink."""
    points = unit(points)
    return np.pad(points, ((0, 0), (0, max(0, length - points.shape[1]))))[:, :length]


def _visits(first: np.ndarray, second: np.ndarray, similarity: float) -> Callable:
    """Adds each vector's own cell and the other cells that it visits."""
    length, half = first.shape[1] + second.shape[1], first.shape[1]
    farthest = 2 - 2 * similarity + 1e-9

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.zeros((batch.num_rows, length))
            for rows, found in matrices(batch.column("embedding")):
                points[rows] = _fitted(found, length)
            (own_1, away_1), (own_2, away_2) = _to_borders(points[:, :half], first), _to_borders(points[:, half:], second)
            own = own_1 * len(second) + own_2
            near = (away_1[:, :, None] + away_2[:, None, :]).reshape(len(points), -1) <= farthest
            # Linked vectors visit each other's cells; the one in the earlier cell does it for both.
            near &= np.arange(near.shape[1]) > own[:, None]
            visited = pa.array([np.flatnonzero(x).tolist() for x in near], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own, pa.int32()), visited], names=[*batch.schema.names, "cell", "visited"])

    return run


def _link(similarity: float) -> Callable:
    """Links of one block: how many vectors each one links with, and a forest that joins the linked."""

    def run(rows: pa.Table) -> pa.Table:
        ids, copies, side = rows["vec_id"].to_numpy(), rows["copies"].to_numpy(), rows["side"].to_numpy()
        ((_, points),) = matrices(rows["embedding"])
        points = unit(points)
        members, visitors = np.flatnonzero(side == MEMBER), np.flatnonzero(side != MEMBER)
        counts, parent = np.zeros(len(ids), dtype=np.int64), list(range(len(ids)))

        def root(x: int) -> int:
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        for start in range(0, len(visitors), 512):
            part = visitors[start : start + 512]
            linked = points[part] @ points[members].T >= similarity
            counts[part] += linked @ copies[members]
            guests = side[part] == GUEST
            counts[members] += copies[part[guests]] @ linked[guests]
            for i in np.flatnonzero(linked.any(1)):
                for end in members[linked[i]]:
                    x, y = root(part[i]), root(end)
                    if x != y:
                        parent[x] = y
        top = np.array([root(x) for x in range(len(ids))], dtype=np.int64)
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, top, ids)
        found = counts > 0
        return pa.table({"vec_id": ids[found], "n_links": counts[found], "joined": least[top[found]]})

    return run


def _classes(rows: DataFrame) -> DataFrame:
    """Equal vectors link with each other and with the same others: the smallest vec_id stands for all."""
    same = rows.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    return saved(same.select("vec_id", "copies", "label", "embedding"), "vectors")


def _codebooks(classes: DataFrame, total: int) -> tuple[np.ndarray, np.ndarray]:
    share = F.lit(int(min(1.0, TRAINING_VECTORS / total) * (1 << 30)) + 1)
    sample = classes.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < share).select("embedding")
    chosen = [x.embedding for x in sample.limit(2 * TRAINING_VECTORS).collect() or classes.select("embedding").take(1)]
    length = max(2, *map(len, chosen))
    points = np.vstack([_fitted(np.array([x]), length) for x in chosen])
    return _codebook(points[:, : length // 2]), _codebook(points[:, length // 2 :])


def _blocks(listed: DataFrame) -> DataFrame:
    """Members and visitors of each cell, dealt to blocks so that each pair of them meets in one block."""
    key = ["label", "length", "cell"]
    sides = listed.select("vec_id", *key, F.explode(F.array(F.lit(MEMBER), F.lit(HOST))).alias("side")).unionByName(
        listed.select("vec_id", "label", "length", F.explode("visited").alias("cell"), F.lit(GUEST).alias("side"))
    )
    is_member = F.col("side") == MEMBER
    pieces = sides.groupBy(*key).agg(
        F.ceil(F.count_if(is_member) / BLOCK).cast("int").alias("members"),
        F.ceil(F.count_if(~is_member) / BLOCK).cast("int").alias("visitors"),
    ).where("members > 0")
    own = F.pmod(F.xxhash64("vec_id"), F.when(is_member, F.col("members")).otherwise(F.col("visitors")))
    other = F.sequence(F.lit(0), F.when(is_member, F.col("visitors")).otherwise(F.col("members")) - 1)
    dealt = sides.join(pieces, key).withColumn("own", own.cast("int")).withColumn("other", F.explode(other))
    x, y = F.when(is_member, F.col("own")).otherwise(F.col("other")), F.when(is_member, F.col("other")).otherwise(F.col("own"))
    return dealt.select("vec_id", "side", *key, x.alias("x"), y.alias("y")).join(listed.select("vec_id", "copies", "embedding"), "vec_id").groupBy(*key, "x", "y")


def embedding_duplicates(vectors: DataFrame, similarity: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept): vectors linked where labels are equal and the cosine is high.

    ``n_links`` counts the other vectors at ``similarity`` or more;
    ``component_id`` is the smallest vec_id that links reach, and that vector
    alone is ``kept``. Vectors that are null, empty, all zero or hold null or
    non-finite components, and rows without a label, are linked with nothing;
    nor are vectors of different lengths. A vec_id should occur once. Only
    vec_id, embedding and label are read.
    """
    given = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.col("label").cast("string").alias("label"))
    rows = usable_rows(given, "vec_id", "label").where("label is not null")
    classes = _classes(rows)
    total = classes.count()
    if not total:
        alone = F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
        return given.select("vec_id", *alone)
    visits = _visits(*_codebooks(classes, total), similarity)
    listed = classes.mapInArrow(visits, "vec_id long, copies long, label string, embedding array<double>, cell int, visited array<int>")
    listed = saved(listed.withColumn("length", F.size("embedding")), "cells")
    found = saved(_blocks(listed).applyInArrow(_link(similarity), "vec_id long, n_links long, joined long"), "links")
    links = found.groupBy("vec_id").agg((F.sum("n_links") - 1).alias("n_links"))
    parts = connected_components(found.select(F.col("vec_id").alias("a"), F.col("joined").alias("b")))
    judged = classes.join(links, "vec_id", "left").join(parts.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    judged = judged.select("label", "embedding", "n_links", F.coalesce("component", "vec_id").alias("component"))
    by_row = rows.join(judged, ["label", "embedding"]).select("vec_id", "n_links", "component")
    component = F.coalesce("component", "vec_id")
    return given.select("vec_id").join(by_row, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )
