"""Resampling of documents towards a target distribution of text.

Words and pairs of neighbouring words are features, hashed by CRC-32 into a
fixed number of buckets. A bucket's gain is the logarithm of how much likelier
it is in the target texts than in the documents, and a document's weight is the
mean gain of its features. Gumbel noise from a hash of the id is added to the
weight, so the highest scores are a sample without replacement in which likely
documents have the better chance.

CRC-32 is linear: the checksum of a string is the exclusive or of what each of
its bytes contributes at its distance from the end, and of a constant for the
length. The contributions of a block of `BLOCK` distances lie in a table, so all
features of a batch are hashed by one lookup per byte and one reduction. Longer
features are cut into blocks, whose values are then moved to their distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlake.llm.frames import durable, slices, table

BUCKETS = 10_000
LEAST_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7

BLOCK = 64
_ONES = np.uint32(0xFFFFFFFF)
# Bytes that are hashed together, which bounds what a task holds for texts of any length.
_BYTES_AT_ONCE = 1 << 19

# The byte that a text's byte counts as: word bytes as they are, A-Z as a-z, all others as a space.
_LETTER = np.arange(256, dtype=np.uint8)
_LETTER[65:91] += 32
_LETTER[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 32


def _contributions() -> np.ndarray:
    """Row d holds what each byte adds to a checksum that ends d bytes after it."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(0xEDB88320), step >> 1).astype(np.uint32)
    rows = [step]
    while len(rows) < BLOCK:
        rows.append((rows[-1] >> 8) ^ step[rows[-1] & 0xFF])
    return np.stack(rows)


_TABLE = _contributions()


def _through(moves: np.ndarray, values: np.ndarray) -> np.ndarray:
    """`values` after the zero bytes that the four rows of `moves` stand for."""
    return moves[0][values & 0xFF] ^ moves[1][(values >> 8) & 0xFF] ^ moves[2][(values >> 16) & 0xFF] ^ moves[3][values >> 24]


def _moved(values: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Checksum states after as many whole blocks of zero bytes, by the binary digits of `blocks`."""
    moves, left = _TABLE[BLOCK - 1 : BLOCK - 5 : -1], int(blocks.max(initial=0))
    while left:
        values = np.where(blocks & 1, _through(moves, values), values)
        moves = np.stack([_through(moves, row) for row in moves])
        blocks, left = blocks >> 1, left >> 1
    return values


def _length_constants(sizes: np.ndarray) -> np.ndarray:
    """What the checksum's initial and final inversion add for strings of these sizes."""
    short = [_ONES]
    while len(short) < BLOCK:
        short.append((short[-1] >> np.uint32(8)) ^ _TABLE[0][short[-1] & np.uint32(0xFF)])
    return _moved(np.array(short, np.uint32)[sizes % BLOCK], sizes // BLOCK) ^ _ONES


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of every span of `data`; spans may overlap but not be empty."""
    blocks = -(-(ends - starts) // BLOCK)
    first = np.cumsum(blocks) - blocks
    behind = np.repeat(first + blocks - 1, blocks) - np.arange(blocks.sum())  # blocks that follow within the span
    upto = np.repeat(ends, blocks) - BLOCK * behind
    begin = np.maximum(np.repeat(starts, blocks), upto - BLOCK)
    values = np.empty(len(begin), np.uint32)
    many = _BYTES_AT_ONCE // BLOCK
    for at in range(0, len(begin), many):
        low, high = begin[at : at + many], upto[at : at + many]
        sizes = high - low
        offsets = np.cumsum(sizes) - sizes
        place = np.arange(sizes.sum())
        place += np.repeat(low - offsets, sizes)
        codes = (np.repeat(high - 1, sizes) - place) * 256 + data[place]
        values[at : at + many] = np.bitwise_xor.reduceat(_TABLE.ravel()[codes], offsets)
    if len(values):
        values = np.bitwise_xor.reduceat(_moved(values, behind), first)
    return values ^ _length_constants(ends - starts)


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every feature, repeats included, and the position of its text in `texts`."""
    data = _LETTER[np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)]
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    word = data != 32
    begins = np.flatnonzero(word & np.concatenate(([True], ~word[:-1])))
    counts = np.diff(np.searchsorted(begins, text_ends), prepend=0)
    owner = np.repeat(np.arange(len(texts)), counts)
    # Words with one space between them, so that a pair is a span too.
    data = data[word | np.concatenate(([False], word[:-1]))]
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate(([0], ends[:-1] + 1)) if len(ends) else ends
    pairs = np.flatnonzero(owner[1:] == owner[:-1])
    crc = checksums(data, np.concatenate((starts, starts[pairs])), np.concatenate((ends, ends[pairs + 1])))
    return (crc % np.uint32(BUCKETS)).astype(np.int64), np.concatenate((owner, owner[pairs]))


def _batches(texts: list[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data = [(text or "").encode("utf-8", "replace") for text in texts]
    for start, end in slices([len(text) for text in data], _BYTES_AT_ONCE):
        yield start, end, *features(data[start:end])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Features of all texts per bucket. Each task sends one row per bucket, whatever it read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, buckets, _ in _batches(batch.column(0).to_pylist()):
                counts += np.bincount(buckets, minlength=BUCKETS)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["bucket", "n"])

    found = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS, np.int64)
    counts[found["bucket"].to_numpy(np.int64)] = found["n"]
    return counts


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the documents, smoothed by one."""
    all_documents, all_target = float(documents.sum() + BUCKETS), float(target.sum() + BUCKETS)
    pairs = zip(documents.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_documents / ((s + 1.0) * all_target))) for s, t in pairs])


def weigh(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """Features and weight (mean gain, rounded down; 0 without words) of each of `docs`: doc_id, n_features, weight."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, totals = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for start, end, buckets, owner in _batches(batch.column(1).to_pylist()):
                sizes[start:end] = np.bincount(owner, minlength=end - start)
                totals[start:end] = np.bincount(owner, shared.value[buckets], end - start)
            weight = totals // np.maximum(sizes, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(weight)], ["doc_id", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, n_features long, weight long")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED
) -> DataFrame:
    """Draw `percent` of the documents of at least `least_words` words, the likelier in `target` the likelier.

    Takes `docs` (doc_id, text) and `target` (text). Returns every document:
    doc_id, n_features, weight, score, and its rank among those drawn, from 1,
    or null. Ties go to the smaller id.

    Null and empty texts have no features and are never drawn. A null id counts
    as an empty one for the noise and comes first among ties. Each row gives one
    row, repeats included; either table may be empty; other columns are ignored.

    Scores are whole thousandths within a range that the logarithms bound, so
    the table of documents per score stays small, and each rank is the documents
    with a higher score and the place among those with the same one.
    """
    gain = gains(bucket_counts(docs), bucket_counts(target))
    number = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((number.cast("double") + 0.5) / 4294967296.0)))
    # n words make 2n - 1 features.
    scored = durable(
        weigh(docs, gain)
        .withColumn("score", F.col("weight") + noise)
        .withColumn("fits", F.col("n_features") >= 2 * least_words - 1)
    )
    per_score = scored.where("fits").groupBy("score").agg(F.count("*").alias("n")).toPandas().sort_values("score", ascending=False)
    drawn = percent * int(per_score["n"].sum()) // 100
    before = per_score["n"].cumsum() - per_score["n"]
    rows = [(int(score), int(n)) for score, n in zip(per_score["score"], before, strict=True) if n < drawn]
    higher = scored.sparkSession.createDataFrame(rows, "score long, higher long")
    place = F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    placed = scored.where("fits").join(F.broadcast(higher), "score").withColumn("rank", F.col("higher") + place)
    rest = scored.join(F.broadcast(higher.withColumn("fits", F.lit(True))), ["score", "fits"], "left_anti")
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank")).unionByName(
        rest.select("doc_id", "n_features", "weight", "score", F.lit(None).cast("long").alias("rank"))
    )


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, with the quarter drawn to resemble the benchmark's texts."""
    return resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
