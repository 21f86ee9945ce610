"""Sums over all segmentations of a word, against a sum of each one by itself."""

from __future__ import annotations

import math

import numpy as np
import pytest

from partnerlens.llm import language
from partnerlens.llm.language import LanguageModel, Pieces, Segmentations, long_word_logs

#: Made-up pieces, among them one longer than twelve bytes and one that no word can hold.
PIECES = [b" ", b"a", b"b", b"ab", b" a", b"ba", b"aba", b"abababababababa", b" ab", b"\xc3", b"\xa4", b"\xc3\xa4", b"a-b"]


def ways(word: bytes) -> list[list[bytes]]:
    if not word:
        return [[]]
    return [[piece, *rest] for piece in PIECES if word.startswith(piece) for rest in ways(word[len(piece) :])]


@pytest.fixture(scope="module")
def model():
    pieces = Pieces(PIECES)
    chances = np.random.default_rng(2).random((pieces.count + 1, 2))
    chances[-1] = 0
    numbers = {piece: int(pieces.between(np.frombuffer(piece, np.uint8).astype(np.uint64)[:, None])[0, len(piece), 0]) for piece in PIECES if piece != b"a-b"}
    return pieces, chances / chances.sum(0), numbers


def test_sums_cover_every_segmentation(model):
    pieces, chances, numbers = model
    words = ["a", "ab", "abab", "bäa", "abababababababa", "b" * 18]
    found = Segmentations(pieces, words).logs(chances)
    counts = np.zeros(len(chances))
    for row, word in enumerate(words):
        each = [[numbers[piece] for piece in way] for way in ways(b" " + word.encode())]
        total = sum(np.prod(chances[way], axis=0) for way in each)
        assert np.allclose(found[row], np.log(total))
        assert np.allclose(long_word_logs(pieces, word, chances), np.log(total))
        for way in each:
            np.add.at(counts, way, (row + 1) * np.prod(chances[way, 0]) / total[0])
    assert np.allclose(Segmentations(pieces, words).expected(chances[:, 0], np.arange(1.0, len(words) + 1)), counts)


def test_very_long_words_have_finite_logs(model):
    pieces, chances, _ = model
    one, two = (long_word_logs(pieces, "ab" * n, chances) for n in (5000, 10_000))
    assert np.all(np.isfinite(two)) and np.allclose(two / one, 2, atol=0.01)
    values = LanguageModel(["x", "y"], pieces, chances).values(["ab" * 5000, "12"])
    assert math.isclose(values[0, 0], one[0], rel_tol=1e-4) and values[1].tolist() == [0, 0, 0]
    assert language.letter_runs("Ab1cd") == ["ab", "cd"]
