"""Toxicity of documents by a string kernel that tolerates gaps and inserted characters.

Two words are as similar as the letter triples they share, where a triple may
skip letters at the price of a lower weight. So an insult's stem stays close to
its inflections; each inserted letter makes a short word less alike. A sentence is described by
the best match of its words with each of a few landmark words (the Nystroem
approximation of the kernel), and a linear support vector machine on those
matches judges it. A document is as toxic as its worst sentence.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerlens.llm.judged import rows_without
from partnerlens.llm.samples import balanced_sample, held_out
from partnerlens.llm.words import Words, WordScanner, WordValues

#: Documents of each label that the model is trained on.
TRAINING_DOCUMENTS = 1500
LANDMARKS = 64
#: A landmark's share of toxic documents is this many standard deviations above its share of the others.
LEAST_DEVIATIONS = 5
#: Matches below this are taken for chance.
LEAST_MATCH = 0.5
#: A triple's letters lie this far apart; each step beyond the next letter costs half.
STEPS = ((1, 1), (1, 2), (2, 1), (2, 2), (1, 3), (3, 1))
#: Longer words are read in overlapping pieces of this many letters.
WINDOW = 16
#: Mark where a word starts and ends; they count as letters.
START, END = "<", ">"


def letters(word: str) -> str:
    """The word without anything but its letters, so that "i-d-i.ot" reads "idiot"."""
    return word.lower() if word.isalpha() else "".join(filter(str.isalpha, word.lower()))


def _triples(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For pieces of the words: the word's row, its triples (0 for none), the triples' weights, the norm."""
    pieces = [(row, word[at : at + WINDOW]) for row, word in enumerate(words) for at in range(0, max(1, len(word) - WINDOW // 2), WINDOW // 2)]
    owner = np.array([x[0] for x in pieces], dtype=np.int64)
    codes = np.array([x[1] for x in pieces] or [""], dtype=f"U{WINDOW}").view(np.uint32).reshape(-1, WINDOW)[: len(pieces)].astype(np.int64)
    other = np.where(codes == ord(START), 27, np.where(codes == ord(END), 28, 29 + codes * 31 % 35))
    codes = np.where(codes == 0, 0, np.where((codes >= 97) & (codes <= 122), codes - 96, other))
    found, weights = [], []
    for one, two in STEPS:
        width = WINDOW - one - two
        last = codes[:, one + two :]
        found.append(np.where(last > 0, (codes[:, :width] * 64 + codes[:, one : one + width]) * 64 + last, 0))
        weights.append(np.full(width, 0.5 ** (one + two - 2)))
    triples, weight = np.hstack(found), np.concatenate(weights)
    return owner, triples, weight, np.sqrt(np.maximum((triples > 0) @ weight**2, 1e-9))


class Landmarks:
    """Kernel values between words and the landmark words."""

    def __init__(self, words: list[str]) -> None:
        self.count = len(words)
        owner, triples, weight, norm = _triples([word[:WINDOW] for word in words])
        used = np.unique(triples[triples > 0])
        self.place = np.zeros(64**3, dtype=np.int32)
        self.place[used] = np.arange(1, len(used) + 1)
        self.table = np.zeros((len(used) + 1, self.count), dtype=np.float32)
        rows, columns = np.nonzero(triples)
        np.add.at(self.table, (self.place[triples[rows, columns]], owner[rows]), weight[columns] / norm[rows])
        self.most = self.table.max(1)

    def match(self, words: list[str]) -> np.ndarray:
        """For each word and landmark the squared kernel value, or 0 if it is too small to count."""
        best = np.zeros((len(words), self.count), dtype=np.float32)
        for start in range(0, len(words), 5_000):
            owner, triples, weight, norm = _triples(words[start : start + 5_000])
            places = self.place[triples]
            # No landmark can match better than all triples at their highest values together.
            rows = np.flatnonzero(self.most[places] @ weight >= LEAST_MATCH * norm)
            if len(rows):
                values = np.zeros((len(rows), self.count), dtype=np.float32)
                for column in range(len(weight)):
                    some = np.flatnonzero(places[rows, column])
                    values[some] += self.table[places[rows[some], column]] * np.float32(weight[column])
                values /= norm[rows][:, None]
                firsts = np.flatnonzero(np.diff(owner[rows], prepend=-1))
                best[start + owner[rows[firsts]]] = np.maximum.reduceat(values, firsts, axis=0)
        best[best < LEAST_MATCH] = 0
        return best**2


class KnownMatches:
    """Landmark matches of the words seen so far; only words with a match take a row."""

    def __init__(self, values: Callable[[list[str]], np.ndarray]) -> None:
        self._values, self._rows = values, []
        self._numbers = WordValues(self._number)
        self.direct = values

    def _number(self, words: list[str]) -> np.ndarray:
        found = self._values(words)
        matching = np.flatnonzero(found.any(1))
        numbers = np.zeros((len(words), 1), dtype=np.int64)
        numbers[matching, 0] = np.arange(len(self._rows), len(self._rows) + len(matching)) + 1
        self._rows.extend(found[matching])
        return numbers

    def of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The places of the words that match a landmark, and their matches."""
        numbers, place = self._numbers.of(words)
        each = numbers[place, 0] if len(place) else np.zeros(0, dtype=np.int64)
        active = np.flatnonzero(each)
        return active, np.array([self._rows[x - 1] for x in each[active]])


def _spelled_out(words: Words) -> Iterator[tuple[int, str]]:
    """Words written letter by letter ("i d i o t"): the place of their first letter, and the word."""
    single = np.flatnonzero((words.end - words.start == 1) & (words.row >= 0))
    if len(single) < 3:
        return
    breaks = np.flatnonzero((np.diff(single) > 1) | (np.diff(words.row[single]) > 0)) + 1
    for run in np.split(single, breaks) if len(breaks) < len(single) - 1 else ():
        if len(run) >= 3:
            yield run[0], letters(words.data[words.start[run]].tobytes().decode("ascii", "replace"))


class ToxicityModel:
    """Landmarks with the weights of a linear support vector machine on their matches."""

    def __init__(self, landmarks: Landmarks, weights: np.ndarray, bias: float) -> None:
        self.landmarks, self.weights, self.bias = landmarks, weights, bias

    def values(self, words: list[str]) -> np.ndarray:
        return self.landmarks.match([f"{START}{letters(word)}{END}" for word in words])


def _sentences(words: Words, known: KnownMatches) -> tuple[np.ndarray, np.ndarray]:
    """Sentences in which any word matches a landmark: the text's row, and the best match with each landmark."""
    active, found = known.of(words)
    spelled = list(_spelled_out(words))
    if spelled:
        active = np.concatenate([active, [x[0] for x in spelled]]).astype(np.int64)
        own = known.direct([x[1] for x in spelled])
        found = np.vstack([found, own]) if len(found) else own
        order = np.argsort(active, kind="stable")
        active, found = active[order], found[order]
    if not len(active):
        return active, np.zeros((0, 1))
    ends = np.isin(words.data[words.end - 1], np.frombuffer(b".!?", dtype=np.uint8))
    sentence = (np.cumsum(ends) - ends)[active] + words.row[active]
    firsts = np.flatnonzero(np.diff(sentence, prepend=-1))
    return words.row[active[firsts]], np.maximum.reduceat(found, firsts, axis=0)


def _landmark_words(texts: list[str], toxic: np.ndarray) -> list[str]:
    """Words and beginnings of words that stand out most among toxic documents.

    Of a word and its beginnings only the one that stands out most is taken,
    the longest if several do.
    """
    counts = [Counter(), Counter()]
    for text, label in zip(texts, toxic, strict=True):
        words = {f"{START}{x}{END}" for x in map(letters, text.split()) if len(x) > 2}
        counts[label].update(words | {x[:size] for x in words for size in (5, 6, 7) if len(x) > size + 1})
    bad, good = max(1, int(toxic.sum())), max(1, int(len(toxic) - toxic.sum()))
    scored = []
    for word, n in counts[1].items():
        if n > 1:
            other = counts[0][word]
            pooled = (n + other) / (bad + good)
            deviation = np.sqrt((pooled * (1 - pooled) + 1e-9) * (1 / bad + 1 / good))
            scored.append((-(n / bad - other / good) / deviation, -len(word), word))
    chosen: list[str] = []
    for score, _, word in sorted(scored):
        if len(chosen) == LANDMARKS or -score < LEAST_DEVIATIONS:
            break
        if not any(word.startswith(x) or x.startswith(word) for x in chosen):
            chosen.append(word)
    return chosen


def _without_copies(rows: list) -> list:
    """One document of those whose smallest hash of four words in a row is the same: copies would make all their words stand out."""
    firsts = {}
    for row in rows:
        words = row.text.lower().split()
        least = min(zlib.crc32(" ".join(words[at : at + 4]).encode()) for at in range(max(1, len(words) - 3)))
        firsts.setdefault(least, row)
    return list(firsts.values())


def _fit(points: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss; all toxic sentences count half as much as all others."""
    points = np.hstack([points, np.ones((len(points), 1))])
    sign = np.where(toxic, 1.0, -1.0)
    cost = np.where(toxic, 1 / max(1, toxic.sum()), 2 / max(1, (~toxic).sum())) * 1000
    weights = np.zeros(points.shape[1])
    ridge = np.eye(len(weights))
    ridge[-1, -1] = 1e-3
    for _ in range(30):
        inside = sign * (points @ weights) < 1
        part = points[inside] * cost[inside][:, None]
        new = np.linalg.solve(ridge + part.T @ points[inside], part.T @ sign[inside])
        if np.allclose(new, weights, atol=1e-9):
            break
        weights = new
    return weights[:-1], float(weights[-1])


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model of ``labels.toxic``, from labelled documents with text that are not held out.

    Without documents of both labels, the model calls nothing toxic.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    known = balanced_sample(known.where(~held_out()), "toxic", TRAINING_DOCUMENTS)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    rows = sorted(texts.join(F.broadcast(known), "doc_id").select("doc_id", "toxic", "text").collect())  # a bounded sample of ids
    rows = _without_copies(rows)
    toxic = np.array([row.toxic for row in rows], dtype=np.int64)
    chosen = _landmark_words([row.text for row in rows], toxic) if rows else []
    landmarks = Landmarks(chosen or ["-"])
    if not chosen or toxic.all():
        return ToxicityModel(landmarks, np.zeros(landmarks.count), -1.0)
    model = ToxicityModel(landmarks, np.zeros(landmarks.count), 0.0)
    known_words, owner, points = KnownMatches(model.values), [], []
    for first, _, words in WordScanner().scan(pa.array([row.text for row in rows], pa.large_string())):
        found = _sentences(words, known_words)
        if len(found[0]):
            owner.append(first + found[0])
            points.append(found[1])
    # Every document also has a sentence without any match.
    owner, points = np.concatenate([*owner, np.arange(len(rows))]), np.vstack([*points, np.zeros((len(rows), landmarks.count))]).astype(float)
    between = landmarks.match(chosen).astype(float)
    size, axes = np.linalg.eigh((between + between.T) / 2)
    whiten = axes / np.sqrt(np.maximum(size, 0.05)) @ axes.T
    judged = points.sum(1)
    for _ in range(4):
        # In a toxic document only the sentence that looks worst has to be toxic.
        order = np.lexsort((-judged, owner))
        worst = order[np.flatnonzero(np.diff(owner[order], prepend=-1))]
        worst = worst[toxic[owner[worst]] == 1]
        used = np.concatenate([worst, np.flatnonzero(toxic[owner] == 0)])
        weights, bias = _fit(points[used] @ whiten, toxic[owner[used]] == 1)
        judged = points @ whiten @ weights
    return ToxicityModel(landmarks, whiten @ weights, bias)


def _score(model: ToxicityModel) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, known = WordScanner(), KnownMatches(model.values)
        for batch in batches:
            margins = np.full(batch.num_rows, model.bias)
            for first, _, words in scanner.scan(batch.column("text")):
                rows, points = _sentences(words, known)
                if len(rows):
                    np.maximum.at(margins, first + rows, points @ model.weights + model.bias)
            score = 1 / (1 + np.exp(-3 * np.clip(margins, -10, 10)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], names=["doc_id", "score", "predicted"])

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, predicted) for every document; score is between 0 and 1, and 0.5 or more is toxic.

    Null and empty texts get the score of a text without any insult. Repeated
    rows are judged one by one. Only doc_id and text are read.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_score(model), "doc_id long, score double, predicted int")


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` that are not toxic, with all their columns."""
    return rows_without(docs, _score(model), "predicted", 1)
