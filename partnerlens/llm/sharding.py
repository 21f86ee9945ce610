"""Dealing documents to shards by a hierarchical weighted hash tree.

Shards stand in racks and racks in regions. On each level a document draws a
hash for every choice, weighted by the shards below it, and follows the best
draw. A draw depends only on the document and the choice, so a change of
weights moves documents only into or out of the subtrees whose weights change.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partnerlens.llm.components import saved
from partnerlens.llm.numbering import with_group_number


class Shard(NamedTuple):
    """A shard's place in the tree and its share of the documents."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def shard_tree(count: int, racks: int = 2, shards: int = 2) -> list[Shard]:
    """``count`` equal shards, filling racks of ``shards`` in regions of ``racks``."""
    return [Shard(f"region-{n // (racks * shards)}", f"rack-{n // shards}", n) for n in range(count)]


def with_new_shard(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """``tree`` and one more shard in a region of its own, so that no document moves between the old ones."""
    number = max((shard.number for shard in tree), default=-1) + 1
    return [*tree, Shard(f"region-of-{number}", f"rack-of-{number}", number, weight)]


def _best(key: Column, level: str, weights: dict[object, float]) -> Column:
    """The choice with the smallest draw; a draw is exponential, its rate the weight."""
    draws = []
    for choice, weight in weights.items():
        # 52 random bits, as a number between 0 and 1 without either end.
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{level}/{choice}")), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
        draws.append(F.struct((-F.log(uniform) / F.lit(weight)).alias("draw"), F.lit(choice).alias("choice")))
    return F.array_min(F.array(*draws))["choice"]


def with_shard(rows: DataFrame, key: str, tree: Sequence[Shard], name: str) -> DataFrame:
    """``rows`` with column ``name``: the number of the shard that ``key`` belongs to in ``tree``."""
    regions, racks = Counter(), {}
    for shard in tree:
        regions[shard.region] += shard.weight
        racks.setdefault(shard.region, Counter())[shard.rack] += shard.weight
    below = {(shard.region, shard.rack): {} for shard in tree}
    for shard in tree:
        below[shard.region, shard.rack][shard.number] = shard.weight
    region, rack, number = f"_{name}_region", f"_{name}_rack", F.lit(None)
    rack_of = F.lit(None)
    for place, weights in racks.items():
        rack_of = F.when(F.col(region) == place, _best(F.col(key), place, weights)).otherwise(rack_of)
    for (place, inner), weights in below.items():
        number = F.when((F.col(region) == place) & (F.col(rack) == inner), _best(F.col(key), f"{place}/{inner}", weights)).otherwise(number)
    rows = rows.withColumn(region, _best(F.col(key), "", regions)).withColumn(rack, rack_of)
    return rows.withColumn(name, number.cast("int")).drop(region, rack)


def shard_documents(docs: DataFrame, tree: Sequence[Shard]) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot, grown_shard): each document's shard and its place there.

    ``size`` is the text's UTF-8 bytes and 1; ``slot`` numbers a shard's
    documents from 0 without gaps; ``grown_shard`` is the shard after one more
    of weight 1 has joined. Null texts count as empty. Rows with the same
    doc_id, or with none, share a shard but not a slot. Only doc_id and text
    are read.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.spark_partition_id().alias("task"),
    )
    dealt = with_shard(with_shard(rows, "doc_id", tree, "shard"), "doc_id", with_new_shard(tree), "grown_shard")
    dealt = saved(dealt, "shards")
    place = F.row_number().over(Window.partitionBy("shard", "task").orderBy("doc_id", "text_crc32")) - 1
    numbered = with_group_number(dealt.withColumn("place", place), "shard", "task", "place", "slot")
    return numbered.select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")
