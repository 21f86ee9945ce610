"""The package's operators applied to the whole tables of a data folder.

Every function takes a Spark session and the folder and returns a DataFrame.
Vocabulary files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerlens.llm.byte_pairs import encode_documents
from partnerlens.llm.embedding_duplicates import embedding_duplicates
from partnerlens.llm.exact_duplicates import exact_duplicates
from partnerlens.llm.language import learn_languages, predict_languages
from partnerlens.llm.main_text import extract_main_text
from partnerlens.llm.manifest import document_manifest
from partnerlens.llm.near_duplicates import near_duplicates
from partnerlens.llm.nearest_vectors import nearest_vectors
from partnerlens.llm.packing import pack_documents, read_ranks
from partnerlens.llm.ranked_search import ranked_search
from partnerlens.llm.samples import held_out
from partnerlens.llm.sharding import shard_documents, shard_tree
from partnerlens.llm.toxicity import learn_toxicity, score_toxicity
from partnerlens.llm.url_rules import judge_urls

#: Hosts (with their subdomains) and paths whose pages are wanted or not.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
SHARDS = 16


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of their decoding."""
    return encode_documents(table(spark, data_dir, "documents"), read_ranks(vocabulary_file("byte_bpe_50k.tiktoken")))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; held_out marks those that no model learned from."""
    docs = table(spark, data_dir, "documents")
    model = learn_toxicity(docs, table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate vectors of equal label, at a cosine of 0.93 or more."""
    return embedding_duplicates(table(spark, data_dir, "embeddings"), 0.93)


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's url judged by the allow and block rules."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return judge_urls(table(spark, data_dir, "pages"), rules)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_vectors(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; held_out marks those that no model learned from."""
    docs = table(spark, data_dir, "documents")
    model = learn_languages(docs, vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    return predict_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(table(spark, data_dir, "pages"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate documents by their four-word shingles, at a similarity of 0.8 or more."""
    return near_duplicates(table(spark, data_dir, "documents"), width=4, percent=80)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), read_ranks(vocabulary_file("byte_bpe_50k.tiktoken")), 1024)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to 16 shards by their ids, and where they go once there are 17."""
    law = F.lit("key").alias("law")
    return shard_documents(table(spark, data_dir, "documents"), shard_tree(SHARDS)).select("doc_id", "size", "text_crc32", law, "shard", "slot", "grown_shard")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that score highest for the words of each benchmark item."""
    return ranked_search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), 10)


def repeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that are equal but for their blanks, and which one of each group stays."""
    return exact_duplicates(table(spark, data_dir, "documents"))


def proven_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A proof for every document; a fifth of the documents are altered first, which their proofs must show."""
    return document_manifest(table(spark, data_dir, "documents"), held_out())
