"""Approximate nearest vectors by a forest of random-projection trees.

The vectors are dealt to blocks of bounded size, and each block gets a forest
of its own. A query descends all trees of a block through one shared priority
queue, which always continues at the branch whose dividing planes lie nearest
to the query, whatever its tree. Once the leaves reached hold the wanted share
of the block, their vectors are ranked by their exact inner product. One matrix
product for many queries tells which of them can be among the nearest at all.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partnerlens.llm.components import saved
from partnerlens.llm.vectors import matrices, usable_rows

TREES = 12
LEAF = 256
#: Vectors that share one forest, and queries that search it in one task.
BLOCK, QUERIES = 8192, 16_384
#: Queries whose products with a block are held at once.
TOGETHER = 256


class Forest:
    """Random-projection trees over the rows of a matrix."""

    def __init__(self, points: np.ndarray, seed: int) -> None:
        self.points, self.random = points, np.random.default_rng(seed)
        self.planes: list[np.ndarray] = []
        self.nodes: list[tuple[int, float, int, int]] = []  # plane, threshold, low side, high side; leaves: -1 - place
        self.leaves: list[np.ndarray] = []
        self.roots = [self._grow(np.arange(len(points))) for _ in range(TREES)]
        self.normals = np.array(self.planes).reshape(-1, points.shape[1])

    def _grow(self, rows: np.ndarray) -> int:
        if len(rows) > LEAF:
            one, two = self.points[self.random.choice(rows, 2, replace=False)]
            normal = one - two if (one != two).any() else self.random.normal(size=len(one))
            normal = normal / np.sqrt((normal**2).sum())
            along = self.points[rows] @ normal
            middle = float(np.median(along))
            low = along < middle if (along < middle).any() else along <= middle
            if not low.all():
                place = len(self.nodes)
                self.nodes.append((place, middle, 0, 0))
                self.planes.append(normal)
                self.nodes[place] = (place, middle, self._grow(rows[low]), self._grow(rows[~low]))
                return place
        self.leaves.append(rows)
        return -len(self.leaves)

    def search(self, along: list[float], share: float) -> np.ndarray:
        """Marks the rows in the leaves nearest to a query that together hold ``share`` of all; ``along`` has its products with the planes' normals."""
        seen = np.zeros(len(self.points), dtype=bool)
        queue = [(0.0, root) for root in self.roots]
        wanted, checked = share * len(self.points), 0
        while queue:
            away, node = heapq.heappop(queue)
            while node >= 0:
                plane, middle, low, high = self.nodes[node]
                past = along[plane] - middle
                near, far = (low, high) if past < 0 else (high, low)
                heapq.heappush(queue, (away + past * past, far))
                node = near
            seen[self.leaves[-1 - node]] = True
            checked += 1
            if checked % 4 == 0 and np.count_nonzero(seen) >= wanted:
                break
        return seen


def nearest_rows(points: np.ndarray, query: np.ndarray, seen: np.ndarray, rough: np.ndarray, slack: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` rows seen of largest inner product with their scores, equal ones in their order.

    ``rough`` has the products but for a rounding error below ``slack``. Only
    rows that it could put among the nearest are multiplied again, each in the
    same way, so that equal vectors score alike.
    """
    rows = np.flatnonzero(seen)
    if len(rows) > count:
        rows = rows[~(rough[rows] < np.partition(rough[rows], -count)[-count] - 2 * slack)]
    scores = (points[rows] * query).sum(1)
    best = np.argsort(-scores, kind="stable")[:count]
    return rows[best], scores[best]


def _search(count: int, share: float) -> Callable:
    def run(rows: pa.Table) -> pa.Table:
        ids, queries = rows["vec_id"].to_numpy(), rows["is_query"].to_numpy(zero_copy_only=False)
        out: list[list[np.ndarray]] = [[], [], []]
        ((_, points),) = matrices(rows["embedding"])
        order = np.argsort(ids[~queries], kind="stable")
        members, member_ids = points[~queries][order], ids[~queries][order]
        asked, asked_ids = points[queries], ids[queries]
        forest = Forest(members, int(member_ids[0]) & 0xFFFF) if len(members) and len(asked) else None
        # Far above what adding up the products in another order can change.
        slack = 1e-14 * points.shape[1] * np.sqrt((members**2).sum(1).max(initial=0)) * np.sqrt((asked**2).sum(1))
        for first in range(0, len(asked) if forest else 0, TOGETHER):
            part = asked[first : first + TOGETHER]
            along, rough = part @ forest.normals.T, part @ members.T
            for row, (planes, products) in enumerate(zip(along.tolist(), rough, strict=True), first):
                seen = forest.search(planes, share) & (member_ids != asked_ids[row])
                found, scores = nearest_rows(members, asked[row], seen, products, slack[row], count)
                for column, values in zip(out, (np.full(len(found), asked_ids[row]), member_ids[found], scores), strict=True):
                    column.append(values)
        query_ids, found_ids, scores = (np.concatenate(x) if x else np.zeros(0, kind) for x, kind in zip(out, (np.int64, np.int64, np.float64), strict=True))
        return pa.table({"query_id": query_ids, "vec_id": found_ids, "score": scores})

    return run


def nearest_vectors(vectors: DataFrame, queries: Column, count: int = 20, share: float = 0.6) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` vectors found nearest to each query, by inner product.

    ``queries`` is a condition on vec_id that picks the queries; every other
    vector of the same length is a candidate. ``share`` is the part of a block
    that the leaves reached must hold; the more the vectors lie in clusters,
    the less it takes. On vectors without any structure, 0.6 finds more than
    0.9 of the true neighbours. Equal scores go to the smaller vec_id. Vectors
    that are null, empty, all zero or hold null or non-finite components take
    no part. A vec_id should occur once. Only vec_id and embedding are read.
    """
    rows = usable_rows(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding"), "vec_id")
    rows = saved(rows.withColumn("length", F.size("embedding")).withColumn("is_query", F.coalesce(queries, F.lit(False))), "vectors")
    sizes = rows.groupBy("length").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.ceil(F.count_if("is_query") / QUERIES).cast("int").alias("parts"))
    rows = rows.join(F.broadcast(sizes.where("parts > 0")), "length")  # one row for each length of vectors
    hashed = F.xxhash64("vec_id")
    members = rows.select("vec_id", "embedding", "length", F.pmod(hashed, "blocks").cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(False).alias("is_query"))
    asked = rows.where("is_query").select("vec_id", "embedding", "length", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.pmod(hashed, "parts").cast("int").alias("part"), "is_query")
    found = members.unionByName(asked).groupBy("length", "block", "part").applyInArrow(_search(count, share), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
