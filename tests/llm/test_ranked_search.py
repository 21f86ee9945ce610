"""Ranked search against a plain scan of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from partnerlens.llm import ranked_search as module
from partnerlens.llm.ranked_search import ranked_search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain(docs: list[tuple], items: dict, count: int) -> list[tuple]:
    found = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    number, length = len(found), sum(x.total() for _, x in found)
    held = Counter(term for _, x in found for term in x)
    rows = []
    for item_id, text in items.items():
        scores = []
        for doc_id, own in found:
            m = 10 + 90 * own.total() * number // length
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * held[x] + 1))) * (10**9 * own[x] // (1000 * own[x] + 8 * m)) for x in set(terms(text)))
            scores += [(-score, doc_id)] if score else []
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:count], 1)]
    return rows


def test_search_equals_a_plain_scan(spark, monkeypatch):
    random.seed(9)
    words = [f"w{n}" for n in range(60)] + ["Über", "naïve", "漢字", "É", "x1"]
    chance = [1 / (n + 1) for n in range(len(words))]
    texts = [" ".join(random.choices(words, chance, k=random.choice([1, 3, 8, 8, 8, 40, 200]))) for _ in range(700)]
    texts += [None, "", "--- !!", "w1 " * 9000, "W59,w58;É", *texts[:3], *["w7 w9"] * 40]
    docs = list(enumerate(texts)) + [(5, texts[5])]
    items = {n: " ".join(random.choices(words, k=6)) for n in range(30)} | {40: None, 41: "", 42: "unheard of", 43: "w7 W7 w9 unheard", 44: "é É"}
    table = spark.createDataFrame([(*x, 1) for x in docs], "doc_id long, text string, score int").repartition(5)
    wanted = spark.createDataFrame([(*x, 1) for x in items.items()], "item_id long, text string, rank int")
    assert sorted(map(tuple, ranked_search(table, wanted).collect())) == plain(docs, items, 10)
    # In several passes, with items in two rows.
    monkeypatch.setattr(module, "ITEMS", 20)
    halves = wanted.unionByName(wanted.where("item_id = 43").withColumn("text", module.F.lit("w3")))
    assert sorted(map(tuple, ranked_search(table, halves, 3).collect())) == plain(docs, items | {43: "w3 w7 w9"}, 3)
    assert ranked_search(table.where("false"), wanted).count() == 0
    assert ranked_search(table, wanted.where("false")).count() == 0
