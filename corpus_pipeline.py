"""From raw documents to packed training sequences, in four stages.

Each stage reads the documents that the one before it kept. All but the last
return them with the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerlens.llm.components import saved
from partnerlens.llm.language import learn_languages, without_unknown
from partnerlens.llm.lookup import rows_without_keys
from partnerlens.llm.near_duplicates import near_duplicates
from partnerlens.llm.packing import pack_documents, read_ranks
from partnerlens.llm.queries import table, vocabulary_file
from partnerlens.llm.toxicity import learn_toxicity, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the toxicity model calls toxic."""
    model = learn_toxicity(docs, table(spark, data_dir, "labels"))
    return without_toxic(docs, model)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents whose text is in no learned language: null texts and texts without letters."""
    model = learn_languages(docs, vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    return without_unknown(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one row of each group of near duplicates, one with the smallest doc_id.

    Rows are told apart by a stored number, as a doc_id can be null or repeated.
    """
    rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    found = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).where("not kept")
    found = saved(found.select(F.col("doc_id").alias("_row"), "component_id"), "duplicates")
    members = found.unionByName(found.select(F.col("component_id").alias("_row"), "component_id").distinct())
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = rows.select("_row", "doc_id").join(members, "_row").groupBy("component_id").agg(F.min(rank).alias("first")).select("first._row")
    rejected = saved(members.select("_row").join(first, "_row", "left_anti"), "rejected")
    return rows_without_keys(rows, rejected, "_row").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the remaining documents into training sequences of 1024 tokens."""
    return pack_documents(docs, read_ranks(vocabulary_file("byte_bpe_50k.tiktoken")), 1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of all documents of ``data_dir``; each stage's result is written and read again."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
