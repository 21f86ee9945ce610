"""Exact duplicates and the manifest's proofs against plain Python, on small built rows."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from partnerlens.llm.exact_duplicates import exact_duplicates
from partnerlens.llm.manifest import document_manifest

DOCS = "doc_id long, source string, lang string, n_chars long, text string, content string, number string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_duplicates_equal_brute_force(spark):
    texts = [None, "", " \t\n", "a b", "ab", "a  b", "AB", "a b", "long " * 5000, "long" * 5000, "same", "é 漢", "é漢"]
    rows = [(n, text) for n, text in enumerate(texts)] + [(n, "hot text" if n % 3 else " hot  text") for n in range(100, 400)]
    rows += [(3, "a b"), (None, "ab"), (None, "alone")]
    docs = spark.createDataFrame([(*row, "other") for row in rows], "doc_id long, text string, content string")
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id or 0))
    wanted = []
    for text, members in groups.items():
        members.sort()
        ids = [None if missing else doc_id for _, missing, doc_id in members]
        wanted += [(doc_id, ids[0], len(ids), place == 0, sha(text)) for place, doc_id in enumerate(ids)]
    assert sorted(map(tuple, exact_duplicates(docs).collect()), key=str) == sorted(wanted, key=str)
    assert exact_duplicates(docs.where("false")).count() == 0


def merkle(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and each leaf's siblings level by level, left and right."""
    paths, nodes, width = [[] for _ in leaves], leaves, 1
    while len(nodes) > 1:
        for leaf, path in enumerate(paths):
            at = leaf // width
            start = at // 16 * 16
            path.append(("".join(nodes[start:at]), "".join(nodes[at + 1 : start + 16])))
        nodes = [sha("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
        width *= 16
    return nodes[0], paths


def leaf(*fields) -> str:
    return sha("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in fields))


@pytest.mark.parametrize("sizes", [{"one": 1}, {None: 3, "": 16, "é": 17, "z": 1}, {"large": 4400, "b": 256, "a": 257, **{f"s{n}": 1 for n in range(20)}}])
def test_proofs_equal_a_plain_hash_tree(spark, sizes):
    rows, doc_id = [], 0
    for source, size in sizes.items():
        for n in range(size):
            doc_id += 7
            text = None if n % 11 == 3 else f"Text É {n}" if n % 3 else "lower only"
            rows.append((doc_id % 100_003, source, "en" if n % 5 else None, None if n % 7 == 0 else n, text, "other", "other"))
    rows.append(rows[0])
    docs = spark.createDataFrame(rows, DOCS)
    found = document_manifest(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).collect()

    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append((row[0], leaf(*row[:5]), row))
    names = sorted(sources, key=lambda x: (x is not None, (x or "").encode()))
    trees = {name: merkle([x[1] for x in sorted(sources[name], key=lambda x: x[:2])]) for name in names}
    root, tops = merkle([trees[name][0] for name in names])
    wanted = []
    for name, top in zip(names, tops, strict=True):
        subroot, paths = trees[name]
        for (doc_id, digest, row), path in zip(sorted(sources[name], key=lambda x: x[:2]), paths, strict=True):
            text = row[4]
            if text and zlib.crc32(str(doc_id).encode()) % 5 == 0:
                text = re.sub("[A-Z]", lambda x: x[0].lower(), text)
            up = leaf(*row[:4], text)
            for left, right in path + top:
                up = sha(left + up + right)
            proof = sha("".join(left + right for left, right in path + top))
            wanted.append((doc_id, digest, subroot, root, proof, up, up == root))
    assert sorted(map(tuple, found)) == sorted(wanted)
    assert document_manifest(docs.where("false"), F.lit(True)).count() == 0
