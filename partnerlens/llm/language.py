"""The language of documents, by piece probabilities summed over all segmentations.

Each language has a probability for every piece of one public vocabulary. A
word can be cut into pieces in many ways; its probability in a language is the
sum over all of them, which a forward pass over the word's bytes gives. The
piece probabilities come from the same sums by expectation maximisation, whose
counts the tasks add up over the words of the sampled documents.
"""

from __future__ import annotations

import base64
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerlens.llm.components import saved
from partnerlens.llm.judged import rows_without
from partnerlens.llm.samples import balanced_sample, held_out
from partnerlens.llm.words import WordScanner, WordValues

#: Documents of each language that the probabilities are learned from, all their words included.
TRAINING_DOCUMENTS = 600
ROUNDS = 4
#: Words of so many bytes are summed together with others, and so many at a time; longer words one by one.
TOGETHER, AT_A_TIME = 100, 8192
UNKNOWN = "und"
_LETTERS = re.compile(r"[^\W\d_]+")
#: Pieces that can stand in a word in lower case, after its leading blank or not.
_IN_WORDS = re.compile(rb" ?[a-z\x80-\xff]*")


def read_pieces(path: str) -> list[bytes]:
    """The pieces of a rank file: base64 and rank on each line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def letter_runs(word: str) -> list[str]:
    runs = _LETTERS.findall(word.lower())
    return [x for x in ("".join(filter(str.isalpha, run)) for run in runs) if x] if runs and not word.isalpha() else runs


class Pieces:
    """The pieces of a vocabulary, looked up for many byte ranges at once by 64-bit hash."""

    _BASE, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
    _BITS = np.uint64(64 - 22)

    def __init__(self, pieces: list[bytes]) -> None:
        pieces = [piece for piece in pieces if _IN_WORDS.fullmatch(piece)]
        self.count, self.longest = len(pieces), max(map(len, pieces))
        hashes = np.array([self._hash(piece) for piece in pieces], dtype=np.uint64)
        self._number = np.argsort(hashes).astype(np.int32)
        self._hashes = hashes[self._number]
        self._maybe = np.zeros(1 << 22, dtype=bool)
        self._maybe[(hashes * self._SPREAD) >> self._BITS] = True

    def _hash(self, piece: bytes) -> int:
        value = 0
        for byte in piece:
            value = (value * int(self._BASE) + byte + 1) % 2**64
        return value

    def between(self, data: np.ndarray) -> np.ndarray:
        """For words in the columns of ``data``: the piece from each start of each size, or ``count`` for none."""
        high, words = data.shape
        table = np.full((high + 1, min(self.longest, high) + 1, words), self.count, dtype=np.int32)
        hashes = np.zeros((high + 1, words), dtype=np.uint64)
        for size in range(1, table.shape[1]):
            hashes = hashes[:-1] * self._BASE + data[size - 1 :] + np.uint64(1)
            start, word = np.nonzero(self._maybe[(hashes * self._SPREAD) >> self._BITS])
            wanted = hashes[start, word]
            place = np.minimum(np.searchsorted(self._hashes, wanted), self.count - 1)
            found = self._hashes[place] == wanted
            table[start[found], size, word[found]] = self._number[place[found]]
        return table


class Segmentations:
    """All ways to cut words into pieces, as the number of the piece between any two positions.

    Holds words of up to TOGETHER bytes; ``longer`` has the places of others.
    """

    def __init__(self, pieces: Pieces, words: list[str]) -> None:
        self.count = len(words)
        encoded = [b" " + word.encode() for word in words]
        self.groups = []
        lengths = np.array([len(x) for x in encoded], dtype=np.int64)
        self.longer = np.flatnonzero(lengths > TOGETHER)
        low = 0
        for high in (6, 9, 13, 20, 40, TOGETHER):
            rows = np.flatnonzero((lengths > low) & (lengths <= high))
            low = high
            if len(rows):
                # Pieces that reach into the padding lie beyond the word's end, where no sum is read.
                padded = b"".join([encoded[row].ljust(high, b" ") for row in rows])
                data = np.frombuffer(padded, dtype=np.uint8).reshape(-1, high).T.astype(np.uint64)
                self.groups.append((rows, lengths[rows], pieces.between(data)))

    def _forward(self, table: np.ndarray, chances: np.ndarray) -> np.ndarray:
        sums = np.zeros((table.shape[0], table.shape[2], chances.shape[1]))
        sums[0] = 1
        for end in range(1, table.shape[0]):
            for size in range(1, min(table.shape[1] - 1, end) + 1):
                sums[end] += sums[end - size] * chances[table[end - size, size]]
        return sums

    def logs(self, chances: np.ndarray) -> np.ndarray:
        """Log probability of each word in each language; ``chances`` ends with a row of zeros."""
        out = np.zeros((self.count, chances.shape[1]))
        for rows, lengths, table in self.groups:
            sums = self._forward(table, chances)
            out[rows] = np.log(np.maximum(sums[lengths, np.arange(len(rows))], 1e-300))
        return out

    def expected(self, chances: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, each ``weights`` times, by one language's ``chances``."""
        counts = np.zeros(len(chances))
        for rows, lengths, table in self.groups:
            sums = self._forward(table, chances[:, None])[:, :, 0]
            back = np.zeros_like(sums)
            total = np.maximum(sums[lengths, np.arange(len(rows))], 1e-300)
            back[lengths, np.arange(len(rows))] = weights[rows] / total
            for start in range(table.shape[0] - 2, -1, -1):
                for size in range(1, min(table.shape[1] - 1, table.shape[0] - 1 - start) + 1):
                    found = np.flatnonzero(table[start, size] < len(chances) - 1)
                    piece = table[start, size, found]
                    part = back[start + size, found] * chances[piece]
                    back[start, found] += part
                    counts += np.bincount(piece, part * sums[start, found], len(counts))
        return counts


def long_word_logs(pieces: Pieces, word: str, chances: np.ndarray) -> np.ndarray:
    """Log probability of a word of any length in each language, in memory that does not grow with it."""
    data = np.frombuffer(b" " + word.encode(), dtype=np.uint8).astype(np.uint64)
    high = pieces.longest
    # The sums for the last positions, the latest first; they are scaled up again as they fall.
    sums, logs = np.zeros((high, chances.shape[1])), np.zeros(chances.shape[1])
    sums[0] = 1
    for first in range(0, len(data), 4096):
        # For each end in this part: the piece of each size that ends there.
        ends = np.arange(first + 1, min(first + 4096, len(data)) + 1)
        places = ends[None, :] - np.arange(high, 0, -1)[:, None]
        windows = pieces.between(np.where(places >= 0, data[np.maximum(places, 0)], np.uint64(0)))
        ending = np.stack([windows[high - size, size] for size in range(1, high + 1)])
        for column in range(len(ends)):
            total = (sums * chances[ending[:, column]]).sum(0)
            sums[1:] = sums[:-1].copy()
            sums[0] = total
            if column % 16 == 15:
                top = np.maximum(sums.max(0), 1e-300)
                sums /= top
                logs += np.log(top)
    return logs + np.log(np.maximum(sums[0], 1e-300))


class LanguageModel:
    """Piece probabilities of the learned languages."""

    def __init__(self, languages: list[str], pieces: Pieces, chances: np.ndarray) -> None:
        self.languages, self.pieces, self.chances = languages, pieces, chances

    def values(self, words: list[str]) -> np.ndarray:
        """For each word: its log probability in each language, and 1 if it has a letter."""
        runs = [letter_runs(word) for word in words]
        flat = [run for found in runs for run in found]
        logs = np.zeros((len(flat), len(self.languages)))
        for first in range(0, len(flat), AT_A_TIME):
            part = flat[first : first + AT_A_TIME]
            ways = Segmentations(self.pieces, part)
            logs[first : first + len(part)] = ways.logs(self.chances)
            for row in ways.longer:
                logs[first + row] = long_word_logs(self.pieces, part[row], self.chances)
        out = np.zeros((len(words), len(self.languages) + 1), dtype=np.float32)
        owner = np.repeat(np.arange(len(words)), [len(x) for x in runs])
        np.add.at(out[:, :-1], owner, logs)
        out[:, -1] = [bool(x) for x in runs]
        return out


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            counts.update((lang, run) for word in text.split() for run in letter_runs(word))
        keys = list(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[0] for x in keys], pa.string()), pa.array([x[1] for x in keys], pa.string()), pa.array(list(counts.values()), pa.int64())],
            names=["lang", "word", "n"],
        )


def _expect(pieces: Pieces, languages: list[str], chances: np.ndarray) -> Callable:
    """How often a task's words are expected to hold each piece, by language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(chances.shape)
        for batch in batches:
            langs, words = np.array(batch.column("lang").to_pylist(), dtype=object), batch.column("word").to_pylist()
            weights = batch.column("n").to_numpy().astype(float)
            for number, lang in enumerate(languages):
                rows = np.flatnonzero(langs == lang)
                for first in range(0, len(rows), AT_A_TIME):
                    part = rows[first : first + AT_A_TIME]
                    counts[:, number] += Segmentations(pieces, [words[row] for row in part]).expected(chances[:, number], weights[part])
        piece, number = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(piece, pa.int64()), pa.array(number, pa.int64()), pa.array(counts[piece, number])], names=["piece", "language", "n"])

    return run


def learn_languages(docs: DataFrame, vocabulary: str) -> LanguageModel:
    """Piece probabilities from the documents that have text and ``lang`` and are not held out.

    ``vocabulary`` is the path of a public rank file; its pieces are fixed, only
    their probabilities are learned here, from all words of TRAINING_DOCUMENTS
    documents of each language. Words of over TOGETHER bytes teach nothing.
    """
    known = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    known = known.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
    counted = balanced_sample(known, "lang", TRAINING_DOCUMENTS).select("lang", "text").mapInArrow(_count_words, "lang string, word string, n long")
    counted = saved(counted.groupBy("lang", "word").agg(F.sum("n").alias("n")), "words")
    languages = sorted(row.lang for row in counted.select("lang").distinct().collect())
    pieces = Pieces(read_pieces(vocabulary))
    chances = np.full((pieces.count + 1, len(languages)), 1 / pieces.count)
    chances[-1] = 0
    for _ in range(ROUNDS if languages else 0):
        parts = counted.mapInArrow(_expect(pieces, languages, chances), "piece long, language long, n double")
        # At most one row for each piece and language.
        found = parts.groupBy("piece", "language").agg(F.sum("n").alias("n")).toArrow()
        chances = np.full(chances.shape, 0.01)
        chances[found["piece"].to_numpy(), found["language"].to_numpy()] += found["n"].to_numpy()
        chances[-1] = 0
        chances /= chances.sum(0)
    return LanguageModel(languages, pieces, chances)


def _predict(model: LanguageModel) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, known = WordScanner(), WordValues(model.values)
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            sums = np.zeros((batch.num_rows, len(model.languages) + 1))
            for first, last, words in scanner.scan(batch.column("text")):
                values, place = known.of(words)
                for column in range(sums.shape[1]):
                    sums[first:last, column] = np.bincount(words.row, values[place, column], last - first)
            logs, lettered = sums[:, :-1], sums[:, -1] > 0
            best = logs.argmax(1) if logs.shape[1] else np.zeros(len(sums), dtype=int)
            score = 1 / np.exp(logs - logs.max(1, initial=-np.inf)[:, None]).sum(1) if logs.shape[1] else np.zeros(len(sums))
            lettered &= logs.shape[1] > 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[np.where(lettered, best, len(names) - 1)], pa.string()), pa.array(np.where(lettered, score, 0.0))],
                names=["doc_id", "lang_pred", "score"],
            )

    return run


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every document; score is the language's share of the probability.

    Null texts and texts without a letter are ``und`` with score 0. Repeated
    rows are judged one by one. Only doc_id and text are read.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_predict(model), "doc_id long, lang_pred string, score double")


def without_unknown(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text is in a learned language, with all their columns."""
    return rows_without(docs, _predict(model), "lang_pred", UNKNOWN)
