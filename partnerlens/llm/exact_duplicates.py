"""Exact duplicates by sorting the documents' content.

Texts count as equal when they differ only in blanks and ASCII control
characters of white space. Sampled splitters deal the normalised texts to
ranges, each range is sorted, spilling to disk where memory ends, and equal
texts then stand side by side, where each is compared with its neighbour in full.

The splitters are the text's beginning and its digest, so they stay short
however long the texts are. A text that would fill much of a range by itself
is dealt to several runs; the runs' best rows are sorted and compared once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partnerlens.llm.components import saved

#: What two equal texts may differ in.
BLANKS = " \t\n\v\f\r"
#: Characters of a text that splitters hold besides its digest.
BEGINNING = 32


def without_blanks(text: Column) -> Column:
    for blank in BLANKS:
        text = F.replace(text, F.lit(blank), F.lit(""))
    return text


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of every row of ``docs``.

    Of equal texts the one with the most code points stays, then the smallest
    doc_id; ``keep_id`` is its doc_id and ``text_sha256`` the digest of the
    text without blanks. Null counts as empty, and empty texts are equal. A
    repeated row is one more copy: exactly one row of a group is ``kept``. A
    null doc_id comes after all others. Only doc_id and text are read.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.length(text).alias("n_chars"), without_blanks(text).alias("content"))
    rows = rows.withColumn("text_sha256", F.sha2("content", 256))

    # Fewer than two such texts for each range, so the list is safe to send to every task.
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    room = max(docs.count() // (2 * ranges), 1)
    frequent = rows.groupBy("text_sha256").count().where(F.col("count") > room).select("text_sha256", F.ceil(F.col("count") / room).alias("runs"))
    run = F.when(F.col("runs").isNotNull(), F.pmod(F.xxhash64("doc_id"), "runs"))
    rows = rows.join(F.broadcast(frequent), "text_sha256", "left").withColumn("run", run).withColumn("beginning", F.substring("content", 1, BEGINNING))

    splitters = ["beginning", "text_sha256", "run"]
    best_first = [F.desc("n_chars"), F.asc_nulls_last("doc_id")]
    equal = Window.partitionBy(*splitters, "content").orderBy(*best_first)
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.row_number().over(equal) == 1
    compared = saved(
        rows.repartitionByRange(*splitters).select(
            "doc_id",
            "n_chars",
            "text_sha256",
            "run",
            F.first("doc_id").over(whole).alias("run_keeps"),
            F.count("*").over(whole).alias("run_size"),
            first.alias("first"),
            F.when(first & F.col("run").isNotNull(), F.col("content")).alias("content"),
        ),
        "compared",
    )

    across = Window.partitionBy("content").orderBy(*best_first)
    whole = across.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = compared.where("content is not null").select(
        "text_sha256",
        "run",
        F.first("doc_id").over(whole).alias("all_keep"),
        F.sum("run_size").over(whole).alias("all_size"),
        (F.row_number().over(across) == 1).alias("leads"),
    )
    return compared.join(F.broadcast(runs), ["text_sha256", "run"], "left").select(
        "doc_id",
        F.when(F.col("leads").isNull(), F.col("run_keeps")).otherwise(F.col("all_keep")).alias("keep_id"),
        F.coalesce("all_size", "run_size").alias("group_size"),
        (F.col("first") & F.coalesce("leads", F.lit(True))).alias("kept"),
        "text_sha256",
    )
