"""A manifest of documents that proves each of them: a hash tree with a proof for every leaf.

Documents are the leaves, in order within their source. Every FANOUT
consecutive digests are hashed into one until a source has a single digest,
and the sources' digests are hashed likewise into the root. A leaf's proof is
the digests beside its path to the root.

The tree is built from blocks of neighbouring leaves. Within a block the lower
levels need no exchange. Above, blocks trade digests in a butterfly: in each
round a block meets the FANOUT - 1 blocks that stand at its own place in the
neighbouring subtrees, and each of them hashes the same parent. After the last
round every block holds the digest of its whole source and all digests beside
its path, so nothing has to be passed down again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partnerlens.llm.components import saved

FANOUT = 16
#: Leaves of a block, two levels of the tree.
BLOCK = FANOUT * FANOUT
_PATH = "array<struct<left: string, right: string>>"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of a document's fields, each with its length in bytes, so that no two documents read alike."""

    def written(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(written, fields)), 256)


def joined(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def beside(digests: Column, place: Column) -> Column:
    """The digests that share a parent with the one at ``place``: those before it and those after it."""
    at = place % FANOUT
    before, after = F.slice(digests, place - at + 1, at), F.slice(digests, place + 2, FANOUT - 1 - at)
    return F.struct(F.array_join(before, "").alias("left"), F.array_join(after, "").alias("right"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the digests beside its path lead to."""
    return F.aggregate(path, leaf, lambda digest, level: F.sha2(F.concat(level["left"], digest, level["right"]), 256))


def numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with ``number``, from 0 in ``order`` within each ``tree``, and ``count``, the tree's rows.

    Ranges of rows are sorted and counted; no tree is gathered in one task.
    """
    sort = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    placed = saved(sort.withColumn("part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()), "ordered")
    parts = placed.groupBy(tree, "part").agg(F.count("*").alias("rows"), F.min("place").alias("first"))
    before = F.sum("rows").over(Window.partitionBy(tree).orderBy("part")) - F.col("rows")
    count = F.sum("rows").over(Window.partitionBy(tree))
    parts = parts.select(tree, "part", (before - F.col("first")).alias("shift"), count.alias("count"))
    return placed.join(parts, [tree, "part"]).withColumn("number", F.col("place") + F.col("shift")).drop("part", "place", "shift")


def exchanged(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, number, count, digest) after the butterfly: ``digest`` is the tree's root, ``path`` what stands beside the way there.

    A tree's last subtree can be smaller than those beside it. Its nodes then
    also answer for the places that it lacks, at most once for each node of a
    full subtree.
    """
    largest = nodes.agg(F.max("count")).first()[0] or 0
    state, width = nodes.withColumn("path", F.array().cast(_PATH)), 1
    while width < largest:
        subtree, own = F.floor(F.col("number") / width), F.col("number") % width
        members = F.least(F.lit(width), F.col("count") - F.col("subtree") * width)
        places = F.when(F.col("count") > width, F.sequence(F.col("own"), F.lit(width - 1).cast("long"), members)).otherwise(F.array("own"))
        sent = state.withColumn("subtree", subtree).withColumn("own", own).withColumn("place", F.explode(places))
        met = Window.partitionBy("tree", F.floor(F.col("subtree") / FANOUT), "place").orderBy("subtree")
        met = met.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        heard = sent.withColumn("heard", F.collect_list("digest").over(met)).where("place = own")
        level = beside(F.col("heard"), (F.col("subtree") % FANOUT).cast("int"))
        rises = F.col("count") > width
        state = heard.select(
            "tree",
            "number",
            "count",
            F.when(rises, joined(F.col("heard"))).otherwise(F.col("digest")).alias("digest"),
            F.when(rises, F.concat("path", F.array(level))).otherwise(F.col("path")).alias("path"),
        )
        width *= FANOUT
    return state


def document_manifest(docs: DataFrame, tampered: Column) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) of every document.

    Leaves cover doc_id, source, lang, n_chars and text. They stand in order of
    doc_id within their source, equal ids in order of their digests; a null id
    or source comes first. ``proof_sha256`` is the digest of all digests beside
    the path. ``folded_root`` is computed from the proof and the document as it
    would be received: where ``tampered`` holds, its text has a-z for A-Z. Only
    documents that were not altered are ``verified``. Repeated rows are leaves
    each; an empty table has no rows.
    """
    fields = [F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), "lang", "n_chars", F.col("text").cast("string").alias("text")]
    received = F.when(F.coalesce(tampered, F.lit(False)), F.translate("text", _UPPER, _LOWER)).otherwise(F.col("text"))
    leaf, other = (leaf_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", text))) for text in ("text", "received"))
    # The mark keeps a null source apart from an empty one, and before it.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    altered = F.when(F.col("received") != F.col("text"), other).otherwise(F.col("leaf"))
    leaves = docs.select(*fields).withColumn("received", received).withColumn("leaf", leaf)
    leaves = saved(leaves.select(tree.alias("tree"), "doc_id", "leaf", altered.alias("received")), "leaves")

    block = F.floor(F.col("number") / BLOCK)
    parts = F.sort_array(F.collect_list(F.struct("number", "doc_id", "leaf", "received")))
    blocks = numbered(leaves, "tree", ["doc_id", "leaf", "received"]).groupBy("tree", "count", block.alias("block")).agg(parts.alias("leaves"))
    run = F.transform(F.sequence(F.lit(0), F.floor((F.size("leaves") - 1) / FANOUT).cast("int")), lambda i: F.slice("leaves", i * FANOUT + 1, FANOUT))
    blocks = blocks.select("tree", "count", "block", run.alias("runs"))
    blocks = saved(blocks.withColumn("digests", F.transform("runs", lambda run: joined(run["leaf"]))), "blocks")

    digest = F.when(F.col("count") == 1, F.col("runs")[0][0]["leaf"]).when(F.col("count") <= FANOUT, F.col("digests")[0]).otherwise(joined(F.col("digests")))
    nodes = blocks.select("tree", F.col("block").alias("number"), F.ceil(F.col("count") / BLOCK).alias("count"), digest.alias("digest"))
    above = saved(exchanged(nodes), "paths")
    sources = above.where("number = 0").select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    sources = numbered(sources, "tree", ["source"])
    top = exchanged(sources.select("tree", "number", "count", "digest")).select("number", F.col("digest").alias("root"), F.col("path").alias("top"))
    top = sources.join(top, "number").select(F.col("source").alias("tree"), "root", "top")

    above = above.select("tree", F.col("number").alias("block"), F.col("digest").alias("subroot"), "path")
    runs = blocks.join(above, ["tree", "block"]).join(top, "tree").select("*", F.posexplode("runs").alias("at", "run"))
    upper = F.concat(F.when(F.col("count") > FANOUT, F.array(beside(F.col("digests"), F.col("at")))).otherwise(F.array().cast(_PATH)), "path", "top")
    runs = runs.select("count", "subroot", "root", "run", upper.alias("upper")).select("*", F.posexplode("run").alias("at", "own"))
    lowest = F.when(F.col("count") > 1, F.array(beside(F.col("run")["leaf"], F.col("at")))).otherwise(F.array().cast(_PATH))
    proven = runs.select("own.*", "subroot", "root", F.concat(lowest, "upper").alias("path"))
    proof = F.array_join(F.transform("path", lambda level: F.concat(level["left"], level["right"])), "")
    proven = proven.select("doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), folded(F.col("received"), F.col("path")).alias("folded_root"))
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))
