"""The corpus stages on rows whose doc_id is null, repeated or shared by different texts."""

from __future__ import annotations

import random

from corpus_pipeline import drop_near_duplicates, drop_toxic, drop_unknown_languages

DOCS = "doc_id long, text string, lang string"


def test_rows_are_judged_for_themselves(spark, tmp_path):
    # Invented sentences; the insult is made up for the test from a mild word.
    random.seed(3)
    plain = ["morning", "garden", "window", "table", "quiet", "river", "letter", "bread", "winter", "market", "yellow", "travel"]
    texts = [" ".join(["blockhead"] * (n % 4 == 0) + random.choices(plain, k=12)) for n in range(400)]
    spark.createDataFrame([(n, int(n % 4 == 0)) for n in range(400)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    known = [(n, text, "en") for n, text in enumerate(texts)]
    odd = [(None, "quiet blockhead table", None), (None, "quiet garden table", None), (900, "river blockhead bread", None), (900, "river letter bread", None)]
    odd += [(None, "12 34", None), (901, "56", None), (901, "yellow market", None)]
    clean = drop_toxic(spark, spark.createDataFrame(known + odd, DOCS), str(tmp_path))
    assert clean.columns == ["doc_id", "text", "lang"]
    wanted = {(None, "quiet garden table"), (900, "river letter bread"), (901, "yellow market")}
    found = {(x.doc_id, x.text) for x in clean.where("lang is null").collect()}
    assert found == wanted | {(None, "12 34"), (901, "56")}
    lettered = drop_unknown_languages(spark, clean, str(tmp_path))
    assert {(x.doc_id, x.text) for x in lettered.where("lang is null").collect()} == wanted


def test_one_row_of_each_group_of_duplicates_is_kept(spark):
    texts = [" ".join(f"{kind}{n}" for n in range(60)) for kind in "abcd"]
    rows = [(7, texts[0]), (7, texts[0]), (3, texts[0] + " more"), (None, texts[0]), (None, texts[1]), (None, texts[1]), (3, texts[2]), (8, texts[3]), (8, None), (8, None)]
    docs = spark.createDataFrame([(*row, "en") for row in rows], DOCS)
    found = sorted(((x.doc_id, x.text) for x in drop_near_duplicates(spark, docs, "").collect()), key=str)
    assert found == sorted([(3, texts[0] + " more"), (None, texts[1]), (3, texts[2]), (8, texts[3]), (8, None), (8, None)], key=str)
