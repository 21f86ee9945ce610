"""Document operators against brute force, exact round trips and held-out labels, on small built rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken

from partnerlens.llm.byte_pairs import encode_documents, merged_long
from partnerlens.llm.language import learn_languages, predict_languages
from partnerlens.llm.near_duplicates import near_duplicates
from partnerlens.llm.packing import SPLIT_PATTERN, cuts, pack_documents, read_ranks
from partnerlens.llm.sharding import shard_documents, shard_tree, with_new_shard, with_shard
from partnerlens.llm.toxicity import learn_toxicity, score_toxicity
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, shingles string, sketch string"
ODD = [None, "", "   ", "one", "Two  words", "é ß 漢字\n\n  tabs\t", "x" * 3000, "same text here again", "same text here again"]


def _docs(spark, texts):
    """Texts as documents, with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, "other", "other") for i, text in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def encoding(ranks):
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_byte_pairs_equal_the_tokenizer_and_decode_to_the_text(spark, ranks, encoding):
    random.seed(6)
    texts = [*ODD, "It's a test: 12345 words, isn't it?   Yes!", "a" * 300_000 + " b", "".join(random.choices("abcdeghiorstÄé", k=100_000))]
    texts += [" ".join("".join(random.choices("aeirstn", k=random.randrange(1, 9))) for _ in range(30)) for _ in range(60)]
    for row in encode_documents(_docs(spark, texts), ranks).collect():
        text = texts[row.doc_id] or ""
        ids = encoding.encode_ordinary(text)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), text)]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [len(ids), *digests]


def test_long_words_merge_like_the_tokenizer(ranks, encoding):
    random.seed(7)
    for letters in ("ab", "aeinrst", "xé漢"):
        word = "".join(random.choices(letters, k=5000))
        assert merged_long(word.encode(), ranks) == encoding.encode_ordinary(word)


def test_packing_places_every_token_once_without_gaps(spark, ranks, encoding):
    texts = [*ODD, *(" word" * n for n in range(0, 400, 7))]
    rows = pack_documents(_docs(spark, texts), ranks, capacity=128).collect()
    for doc_id, text in enumerate(texts):
        ids = np.array([*encoding.encode_ordinary(text or ""), 0], dtype="<u4")
        at = 0
        for row in sorted((x for x in rows if x.doc_id == doc_id), key=lambda x: x.start):
            assert (row.start, row.doc_tokens) == (at, len(ids))
            assert row.ids_crc32 == zlib.crc32(ids[at : at + row.length].tobytes())
            at += row.length
        assert at == len(ids)
    for _, pieces in itertools.groupby(sorted(rows, key=lambda x: (x.sequence_id, x.offset)), key=lambda x: x.sequence_id):
        end = 0
        for row in pieces:
            assert row.offset == end
            end += row.length
        assert end <= 128
    assert all(sum(cuts(n, 1024)) == n for n in range(1, 3000))
    assert pack_documents(_docs(spark, texts).where("false"), ranks).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    random.seed(5)
    words = [f"w{n}" for n in range(300)]
    base = [[random.choice(words) for _ in range(size)] for size in (3, 12, 60, 200)]
    passage = " ".join(random.choice(words) for _ in range(60))
    texts = [*ODD, *(" ".join(random.choice(words) for _ in range(90)) + " " + passage for _ in range(12))]
    for text in base:
        for edits in (0, 0, 1, 1, 2, 4, 6):
            copy = list(text)
            for _ in range(edits):
                copy[random.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        found = (text or "").lower().split()
        sets.append({tuple(found[i : i + 5]) for i in range(len(found) - 4)} if len(found) >= 5 else {tuple(found)} - {()})
    least = list(range(len(texts)))
    for _ in texts:
        for i, j in itertools.combinations(range(len(texts)), 2):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                least[i] = least[j] = min(least[i], least[j])
    rows = sorted(near_duplicates(_docs(spark, texts)).collect())
    assert [(x.doc_id, x.n_shingles, x.component_id, x.kept) for x in rows] == [(i, len(sets[i]), least[i], least[i] == i) for i in range(len(texts))]
    assert near_duplicates(_docs(spark, texts).where("false")).count() == 0


def test_new_shard_takes_rows_only_into_itself(spark):
    rows = shard_documents(_docs(spark, [*ODD, *map(str, range(400))]), shard_tree(6)).collect()
    assert all(x.grown_shard in (x.shard, 6) for x in rows) and {x.shard for x in rows} == set(range(6))
    for shard in range(6):
        slots = sorted(x.slot for x in rows if x.shard == shard)
        assert slots == list(range(len(slots)))
    assert rows[0].size >= 1


def test_changed_weight_moves_rows_only_within_the_path(spark):
    old = shard_tree(8)
    new = [shard._replace(weight=3.0) if shard.number == 0 else shard for shard in old]
    moved = with_shard(with_shard(spark.range(2000), "id", old, "before"), "id", new, "after").where("before != after")
    assert moved.count() and moved.where("after not in (0, 1, 2, 3)").count() == 0
    assert len(with_new_shard(old)) == 9


def test_toxicity_finds_held_out_and_altered_insults(spark):
    # Invented sentences; the insults are made up for the test from mild words.
    random.seed(3)
    plain = ["morning", "garden", "window", "table", "quiet", "river", "letter", "bread", "winter", "market", "yellow", "travel"]
    texts, labels = [], []
    for n in range(400):
        found = [random.choice(plain) for _ in range(12)]
        if n % 4 == 0:
            found[n % 12] = random.choice(["blockhead", "nitwit", "dimwit"])
        texts.append(" ".join(found) + ".")
        labels.append((n, int(n % 4 == 0)))
    model = learn_toxicity(_docs(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int"))
    held = [n for n in range(400) if zlib.crc32(str(n).encode()) % 5 == 0]
    found = {x.doc_id: x for x in score_toxicity(_docs(spark, texts), model).collect()}
    assert all(found[n].predicted == int(n % 4 == 0) for n in held)
    altered = score_toxicity(_docs(spark, ["quiet b-l-o-c-k-h-e-a-d table", "quiet blockhheads table", "n i t w i t", *ODD]), model)
    assert [x.predicted for x in sorted(altered.collect())] == [1, 1, 1, *[0] * len(ODD)]


def test_languages_of_held_out_documents(spark):
    random.seed(4)
    sounds = {"aa": ["ba", "lo", "mi", "ta"], "bb": ["sch", "ung", "ver", "ein"]}
    rows = []
    for n in range(200):
        lang = "aa" if n % 2 else "bb"
        text = " ".join("".join(random.choices(sounds[lang], k=3)) for _ in range(20))
        rows.append((n, text, lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    assert all(x.lang_pred == rows[x.doc_id][2] for x in predict_languages(docs, model).collect())
    odd = sorted(predict_languages(_docs(spark, [None, "", "12 34 !?", "bami"]), model).collect())
    assert [x.lang_pred for x in odd] == ["und", "und", "und", "aa"] and odd[0].score == 0


def test_short_documents_fill_their_sequences(spark, ranks):
    for words in (0, 2, 10, 99):
        docs = spark.range(6000 if words < 99 else 600).select("id", F.repeat(F.lit(" word"), words).alias("text")).toDF("doc_id", "text")
        tokens, sequences = pack_documents(docs, ranks).agg(F.sum("length"), F.countDistinct("sequence_id")).first()
        assert sequences <= tokens / 1024 * 1.02 + 1


def test_texts_that_contain_a_near_duplicate_are_found(spark):
    # 400 of 500 shingles: a similarity of exactly 0.8.
    words = "array_join(transform(sequence(1, if(id % 2 = 0, 404, 504)), i -> concat('w', id div 2, 'x', i)), ' ')"
    docs = spark.range(0, 8000, 1, 8).selectExpr("id as doc_id", f"{words} as text")
    assert near_duplicates(docs).where("component_id != doc_id - doc_id % 2").count() == 0
