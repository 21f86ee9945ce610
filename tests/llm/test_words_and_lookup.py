"""What looking up words and rows costs: memory in a task, and rows sent between tasks."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from partnerlens.llm.lookup import rows_without_keys, with_maybe
from partnerlens.llm.near_duplicates import _link_block
from partnerlens.llm.words import WordScanner, WordValues


def _scanned(texts: list[str | None]) -> list:
    return [words for _, _, words in WordScanner().scan(pa.array(texts, pa.string()))]


def test_a_words_hash_does_not_depend_on_its_place():
    long = "x" * 300_000
    many = " ".join(["Table", long, "river", *["filler"] * 60_000, "table", long, "end"])
    alone = {text: _scanned([text])[0].hash[0] for text in ("table", long, "river", "filler", "end")}
    found = _scanned([None, many, ""])[0]
    assert [alone[x.lower()] for x in many.split()] == found.hash.tolist()
    assert set(found.row) == {1}


def test_scanning_and_knowing_words_takes_little_memory():
    texts = [" ".join(f"w{n}" for n in range(start, start + 1000)) for start in range(0, 200_000, 1000)]
    known = WordValues(lambda words: np.array([[len(x)] for x in words]))
    column = pa.array(texts, pa.string())
    tracemalloc.start()
    for _ in range(2):
        for _, _, words in WordScanner().scan(column):
            values, place = known.of(words)
            assert (values[place, 0] == words.end - words.start).all()
    del words, values, place
    kept, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert kept < 200_000 * 30
    assert peak < 60e6


def test_few_rows_besides_the_wanted_ones_are_shuffled(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 100 > 0, F.col("id")).alias("key"), F.lit("text").alias("text"))
    keys = spark.createDataFrame([(n,) for n in [*range(1, 50), 1, 2, 30_000, None]], "key long")
    maybe = with_maybe(rows, keys, "key").where("_maybe")
    assert maybe.where("key < 50").count() == 49
    assert maybe.where("key >= 50").count() < 10
    left = rows_without_keys(rows, keys, "key")
    assert left.columns == rows.columns
    assert sorted(left.collect(), key=str) == sorted(rows.where("key is null or key >= 50").collect(), key=str)


def test_a_block_returns_fewer_links_than_documents():
    # 200 small sets that are just similar enough: 16 common shingles of 18 + 18 - 16.
    sets = [np.array([*range(16), 100 + 2 * n, 101 + 2 * n], dtype=np.uint64).tobytes() for n in range(200)]
    other = np.arange(1000, 1018, dtype=np.uint64).tobytes()
    ids = pa.array(range(201), pa.int64())
    links = _link_block(80)(pa.table({"doc_id": ids, "component": ids, "shingles": [*sets, other]}))
    assert links.num_rows == 199
    assert set(links["a"].to_pylist()) | set(links["b"].to_pylist()) == set(range(200))
