"""Byte-level byte-pair encoding of whole texts with Spark's higher-order functions.

A word's bytes are merged pair by pair, always the pair whose joint bytes have
the lowest rank, until no pair is in the vocabulary. That fold runs on distinct
words: the most frequent words of all texts are folded once and sent to all
tasks as a dictionary of bounded size; the words that it lacks are folded where
they stand. No text is shuffled. Decoding joins the byte pieces that the ids
stand for.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerlens.llm.components import saved
from partnerlens.llm.packing import SPLIT_PATTERN

#: Distinct words in the dictionary that every task holds, at most.
DICTIONARY_WORDS = 500_000
#: A word of more bytes is merged with a queue, as a fold over it would copy it for each merge.
LONG_WORD = 256
#: Texts that a task looks up at a time.
ROWS = 4096


class RankMap:
    """The rank of every two tokens' joint bytes, as a literal that column expressions can look up.

    A pair's key has a group, and each group a shift that moves its pairs to
    free slots, so that one look into ``slots`` finds a pair's rank or nothing.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._tokens = max(ranks.values()) + 1
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self._tokens + right] = rank
        # These two have no common factor and a product above every key, so keys of one group never share a slot.
        self._groups = max(len(pairs) // 2, self._tokens) + 1
        self._size = 4 * self._groups + 1
        groups: dict[int, list[int]] = {}
        for key in pairs:
            groups.setdefault(key % self._groups, []).append(key)
        shifts, slots = [0] * self._groups, {}
        for group, keys in sorted(groups.items(), key=lambda x: -len(x[1])):
            shift = 0
            while any((key + shift) % self._size in slots for key in keys):
                shift += 1
            shifts[group] = shift
            slots.update(((key + shift) % self._size, (key, pairs[key])) for key in keys)
        found = [slots.get(slot, (-1, None)) for slot in range(self._size)]
        self._shifts = self._literal(shifts, "int")
        self._keys, self._ranks = self._literal([x[0] for x in found], "bigint"), self._literal([x[1] for x in found], "int")
        self._bytes = self._literal([ranks[bytes([value])] for value in range(256)], "int")
        self._byte_pairs = self._literal([ranks.get(bytes([left, right])) for left in range(256) for right in range(256)], "int")
        tokens = {rank: token.decode("latin-1") for token, rank in ranks.items()}
        self._tokens_text = self._literal([tokens.get(rank) for rank in range(self._tokens)], "string")

    @staticmethod
    def _literal(values: list, kind: str) -> Column:
        return F.from_json(F.lit(json.dumps(values)), f"array<{kind}>")

    def start(self, word: Column) -> Column:
        """A binary's single bytes as token ``ids``, and the rank of each with the next one as ``pairs``."""

        def look(codes: Column) -> Column:
            pairs = F.transform(codes, lambda code, i: F.get(self._byte_pairs, code * 256 + F.get(codes, i + 1)))
            return F.struct(F.transform(codes, lambda code: F.get(self._bytes, code)).alias("ids"), pairs.alias("pairs"))

        return _bound(F.transform(F.split(F.decode(word, "ISO-8859-1"), ""), F.ascii), look)

    def decoded(self, ids: Column) -> Column:
        """The bytes that token ids stand for, each byte as the character of its number."""
        return F.array_join(F.transform(ids, lambda x: F.get(self._tokens_text, x)), "")

    def of_pair(self, left: Column, right: Column) -> Column:
        """The rank of two tokens' joint bytes, null if they have none."""

        def look(key: Column) -> Column:
            slot = ((key + F.get(self._shifts, (key % self._groups).cast("int"))) % self._size).cast("int")
            return _bound(slot, lambda at: F.when(F.get(self._keys, at) == key, F.get(self._ranks, at)))

        return _bound(left.cast("long") * self._tokens + right, look)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def merged(word: Column, ranks: RankMap) -> Column:
    """The token ids of one word, a binary of at least one byte.

    The state holds the tokens so far and the rank of each with its successor;
    a merge looks up only the two pairs that it makes.
    """
    def step(state: Column, _: Column) -> Column:
        ids, pairs = state["ids"], state["pairs"]

        def merge(found: Column) -> Column:
            rank, at = found["rank"], found["at"]
            before, after = F.slice(ids, F.lit(1), at - 1), F.slice(ids, at + 2, F.size(ids))
            new = F.concat(
                F.slice(pairs, F.lit(1), F.greatest(at - 2, F.lit(0))),
                F.when(at > 1, F.array(ranks.of_pair(F.get(ids, at - 2), rank))).otherwise(F.slice(pairs, F.lit(1), F.lit(0))),
                F.array(ranks.of_pair(rank, F.get(ids, at + 1))),
                F.slice(pairs, at + 2, F.size(pairs)),
            )
            return F.struct(F.concat(before, F.array(rank), after).alias("ids"), new.alias("pairs"))

        place = _bound(F.array_min(pairs), lambda rank: F.struct(rank.alias("rank"), F.array_position(pairs, rank).cast("int").alias("at")))
        return F.when(F.array_min(pairs).isNull(), state).otherwise(_bound(place, merge))

    return F.aggregate(F.sequence(F.lit(2), F.greatest(F.octet_length(word), F.lit(2))), ranks.start(word), step)["ids"]


def merged_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one word of any length: the next pair to merge comes from a queue."""
    # Tokens by their start: where each ends, and where the one before it starts.
    ends, before = list(range(1, len(word) + 1)), list(range(-1, len(word)))
    queue: list[tuple[int, int, int]] = []

    def offer(start: int) -> None:
        if start >= 0 and ends[start] < len(word):
            end = ends[ends[start]]
            rank = ranks.get(word[start:end])
            if rank is not None:
                heapq.heappush(queue, (rank, start, end))

    for start in range(len(word)):
        offer(start)
    while queue:
        _, start, end = heapq.heappop(queue)
        middle = ends[start]
        if 0 < middle < end and ends[middle] == end:
            ends[start], ends[middle] = end, 0
            before[end] = start
            offer(before[start])
            offer(start)
    found, start = [], 0
    while start < len(word):
        found.append(ranks[word[start : ends[start]]])
        start = ends[start]
    return found


def _frequent(pieces: DataFrame, ranks: RankMap) -> pa.Table:
    """Frequent words with their ids and what these decode to: at most DICTIONARY_WORDS of at most 64 bytes."""
    counts = pieces.select(F.explode("pieces").alias("word")).groupBy("word").agg(F.count("*").alias("n")).where("octet_length(word) <= 64")
    counts = saved(counts.select("word", F.floor(F.log(F.col("n")) * 8).alias("size")), "words")
    least, room = 0, DICTIONARY_WORDS
    for row in counts.groupBy("size").agg(F.count("*").alias("words")).orderBy(F.desc("size")).collect():
        room -= row.words
        if room < 0:
            least = row["size"] + 1
            break
    words = counts.where(F.col("size") >= least).select("word", merged(F.col("word").cast("binary"), ranks).alias("ids"))
    words = saved(words, "folded")
    return words.select("word", F.array_join("ids", " ").alias("ids"), ranks.decoded(F.col("ids")).alias("decoded"), F.size("ids").alias("n")).toArrow()


def _look_up(known: Callable[[], tuple[pa.Table, dict[bytes, int]]]) -> Callable:
    """Replaces each text's known words, run by run, and leaves the words between the runs to be folded."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, ranks = known()
        words, ids, decoded = (table[name].combine_chunks() for name in ("word", "ids", "decoded"))
        sizes = table["n"].to_numpy()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                yield look_up(part.column("doc_id"), part.column("pieces"), words, ids, decoded, sizes, ranks)

    def look_up(doc_id: pa.Array, pieces: pa.Array, words: pa.Array, ids: pa.Array, decoded: pa.Array, sizes: np.ndarray, ranks: dict[bytes, int]) -> pa.RecordBatch:
        flat = pieces.flatten()
        long = pc.unique(flat.filter(pc.greater(pc.binary_length(flat), LONG_WORD)))
        if len(long):
            merges = [merged_long(word.encode(), ranks) for word in long.to_pylist()]
            words, ids = pa.concat_arrays([words, long]), pa.concat_arrays([ids, pa.array([" ".join(map(str, x)) for x in merges], pa.string())])
            tokens = {rank: token for token, rank in ranks.items()}
            decoded = pa.concat_arrays([decoded, pa.array([b"".join(tokens[rank] for rank in x).decode("latin-1") for x in merges], pa.string())])
            sizes = np.r_[sizes, [len(x) for x in merges]]
        place = pc.index_in(flat, value_set=words)
        rare = pc.is_null(place).to_numpy(zero_copy_only=False)
        lengths = pc.list_value_length(pieces).to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(pieces)), lengths)
        # Every rare word ends a run, and so does every text.
        runs = row + np.cumsum(rare) - rare
        taken = place.drop_null()
        bounds = pa.array(np.searchsorted(runs[~rare], np.arange(len(pieces) + rare.sum() + 1)), pa.int32())
        before = np.r_[0, np.cumsum(np.bincount(row[rare], minlength=len(pieces)))]
        of_rows = pa.array(before + np.arange(len(pieces) + 1), pa.int32())
        joined = [pa.ListArray.from_arrays(of_rows, pc.binary_join(pa.ListArray.from_arrays(bounds, values.take(taken)), mark)) for values, mark in ((ids, " "), (decoded, ""))]
        count = np.bincount(row[~rare], sizes[taken.to_numpy()], len(pieces)).astype(np.int64)
        left = pa.ListArray.from_arrays(pa.array(before, pa.int32()), flat.filter(pa.array(rare)))
        return pa.RecordBatch.from_arrays([doc_id, pa.array(count), *joined, left], names=["doc_id", "n", "ids", "decoded", "rare"])

    return run


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every document's whole text.

    The digests are those of the ids, decimal and joined by blanks, and of the
    bytes that decoding the ids gives. Null and empty texts have no tokens.
    Repeated rows are encoded each. Only doc_id and text are read.
    """
    rank_map = RankMap(ranks)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    pieces = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.regexp_extract_all(text, F.lit("(?U)" + SPLIT_PATTERN), F.lit(0)).alias("pieces"))
    known = docs.sparkSession.sparkContext.broadcast((_frequent(pieces, rank_map), ranks))  # both of bounded size
    found = pieces.mapInArrow(_look_up(lambda: known.value), "doc_id long, n long, ids array<string>, decoded array<string>, rare array<string>")
    found = found.withColumn("folded", F.transform("rare", lambda word: merged(word.cast("binary"), rank_map)))

    def woven(runs: str, between: Callable[[Column], Column], mark: str) -> Column:
        """The texts of the runs with those of the words between them."""
        parts = F.transform(runs, lambda run, i: F.array(run, between(F.coalesce(F.get("folded", i), F.array().cast("array<int>")))))
        return F.array_join(F.filter(F.flatten(parts), lambda x: x != ""), mark)

    return found.select(
        "doc_id",
        (F.col("n") + F.aggregate("folded", F.lit(0).cast("long"), lambda sum, ids: sum + F.size(ids))).alias("n_tokens"),
        F.sha2(woven("ids", lambda ids: F.array_join(ids, " "), " "), 256).alias("ids_sha256"),
        F.sha2(F.encode(woven("decoded", rank_map.decoded, ""), "ISO-8859-1"), 256).alias("decoded_sha256"),
    )
