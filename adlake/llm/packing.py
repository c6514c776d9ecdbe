"""Best-fit packing of documents into fixed-length training sequences.

Minimum bin slack: each sequence takes the largest piece left, then the set of
other pieces that fills it best, found by subset-sum dynamic programming over
the lengths still available, held as the bits of one integer.

Only lengths matter to that search, and there are at most `capacity` of them.
So it runs over the histogram of lengths: a combination is used as often as its
lengths last, which packs any number of documents in a few thousand steps. The
pieces themselves never leave the executors. Each finds its place from its
length and its rank among pieces of that length.
"""

from __future__ import annotations

import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlake.llm.frames import durable, table
from adlake.llm.tokens import WordCache, encoder, read_tokenizer, tokenizer_path

CAPACITY = 2048
END_ID = 0


def _id_bytes(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


@lru_cache(maxsize=2)
def _id_cache(text: str) -> WordCache:
    return WordCache({}, encoder(text).encode, _id_bytes)


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, after a shorter first one if need be."""
    first = length % capacity or capacity
    return [(0, first)] + [(start, capacity) for start in range(first, length, capacity)]


def pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize `docs` and cut longer ones: doc_id, piece, start, length, ids_crc32, part, turn.

    `turn` counts the pieces of one length within the partition `part`.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))
    end = _id_bytes([END_ID])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, ids_of = encoder(shared.value), _id_cache(shared.value).__getitem__
        part, turns = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = encode.whole(text or "")
                if ids is None:
                    first, *words = (text or "").split(" ")
                    data = _id_bytes(encode.encode(first)) + b"".join(map(ids_of, words)) + end
                else:
                    data = _id_bytes(ids) + end
                for piece, (start, length) in enumerate(cut(len(data) // 4, capacity)):
                    rows.append((doc_id, piece, start, length, zlib.crc32(data[4 * start : 4 * (start + length)]), part, turns[length]))
                    turns[length] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), _PIECE_TYPES, strict=True)], _PIECE_NAMES
            ) if rows else pa.RecordBatch.from_arrays([pa.array([], kind) for kind in _PIECE_TYPES], _PIECE_NAMES)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long, part int, turn long")


_PIECE_NAMES = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "turn"]
_PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]


def fullest(counts: dict[int, int], room: int) -> Counter:
    """The lengths, each at most as often as counted, whose sum comes closest to `room` from below."""
    reached, steps = 1, []
    within = (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room and counts[n]), reverse=True):
        copies, group = min(counts[length], room // length), 1
        while copies and not reached >> room:
            group = min(group, copies)
            steps.append((reached, length, group))
            reached |= (reached << (length * group)) & within
            copies -= group
            group *= 2
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, Counter()
    for before, length, group in reversed(steps):
        if not before >> total & 1:
            chosen[length] += group
            total -= length * group
    return chosen


def plan(counts: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Combinations of lengths that use up `counts`, each with the number of sequences that take it."""
    left, combinations = dict(counts), []
    while left:
        largest = max(left)
        left[largest] -= 1
        chosen = fullest(left, capacity - largest)
        left[largest] += 1
        chosen[largest] += 1
        times = min(left[length] // copies for length, copies in chosen.items())
        for length, copies in chosen.items():
            left[length] -= copies * times
            if not left[length]:
                del left[length]
        combinations.append((chosen, times))
    return combinations


def _places(combinations: list[tuple[Counter, int]]) -> np.ndarray:
    """Columns length, first rank, first sequence, copies, offset: where each rank of a length goes."""
    rows, used, sequence = [], Counter(), 0
    for chosen, times in combinations:
        offset = 0
        for length, copies in sorted(chosen.items(), reverse=True):
            rows.append((length, used[length], sequence, copies, offset))
            used[length] += copies * times
            offset += length * copies
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


_RESULT_NAMES = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
_RANK_BITS = 48


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack `docs` (doc_id, text) into sequences of at most `capacity` tokens.

    A document is its token ids and an end id. Only documents longer than a
    sequence are cut. Returns per piece: doc_id, piece, start (ids of the
    document before it), length, ids_crc32 (of its ids as little-endian 32-bit
    numbers), sequence_id and offset within the sequence, gapless from 0.

    A null text is empty and packs as its end id alone. Repeated rows are packed
    once each; an empty table gives an empty result; other columns are ignored.
    """
    items = durable(pieces(docs, tokenizer_file, capacity))
    by_part = items.groupBy("part", "length").agg(F.count("*").alias("n"))
    histogram = {row["length"]: row["n"] for row in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = items.sparkSession.sparkContext.broadcast(_places(plan(histogram, capacity)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_part.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where = places.value
        begins = (where[:, 0] << _RANK_BITS) + where[:, 1] if len(where) else where
        for batch in batches:
            length, rank = (batch.column(i).to_numpy() for i in (3, 5))
            _, first, sequence, copies, offset = where[np.searchsorted(begins, (length << _RANK_BITS) + rank, side="right") - 1].T
            turn, copy = np.divmod(rank - first, copies)
            columns = [*batch.columns[:5], pa.array(sequence + turn), pa.array(offset + copy * length)]
            yield pa.RecordBatch.from_arrays(columns, _RESULT_NAMES)

    return (
        items.join(offsets, ["part", "length"])
        .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("turn") + F.col("before")).alias("rank"))
        .mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack(table(spark, tables_dir, "documents"), tokenizer_path())
