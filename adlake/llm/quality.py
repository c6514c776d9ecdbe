"""Document quality by histogram gradient-boosted trees over text statistics.

Each text becomes a row of statistics of its own characters, words and lines.
Trees are grown on a bounded sample of labelled rows whose statistics are cut
into at most 64 bins, so a split is found from per-bin sums. The trees are full
and of one depth, flattened into arrays: all rows of a batch step down every
tree together, one level at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.llm.frames import map_batches, table

SAMPLE_ROWS = 50_000
ACCEPT = 0.3

FEATURES = (
    "bytes", "words", "lines", "letter_share", "digit_share", "space_share", "high_byte_share", "sign_share",
    "stop_share", "commonest_sign_share", "word_length", "distinct_words", "distinct_lines", "line_length",
    "upper_share", "short_word_share", "commonest_word_share", "character_entropy",
)

_CLASS = np.zeros((6, 256))
_CLASS[0, [*range(65, 91), *range(97, 123)]] = 1
_CLASS[1, 48:58] = 1
_CLASS[2, [32, *range(9, 14)]] = 1
_CLASS[3, 128:] = 1
_CLASS[4] = 1 - _CLASS[:4].sum(axis=0)
_CLASS[5, 65:91] = 1
_STOPS = [ord(c) for c in ".,;:!?"]
_RARE_SIGNS = [byte for byte in range(33, 127) if _CLASS[4, byte] and byte not in _STOPS]


def statistics(text: str | None) -> list[float]:
    """The statistics of one text, in the order of `FEATURES`; a null text is empty."""
    data = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size = max(len(data), 1)
    letters, digits, spaces, high, signs, upper = _CLASS @ counts / size
    words, lines = data.split(), data.split(b"\n")
    distinct = Counter(words)
    n = max(len(words), 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    share = counts[counts > 0] / size
    return [
        len(data), len(words), len(lines), letters, digits, spaces, high, signs,
        counts[_STOPS].sum() / size, counts[_RARE_SIGNS].max() / size, lengths.sum() / n, len(distinct) / n,
        len(set(lines)) / len(lines), size / len(lines), upper, (lengths < 4).sum() / n,
        max(distinct.values(), default=0) / n, -(share * np.log2(share)).sum(),
    ]


@dataclass(frozen=True)
class Trees:
    """Full trees of one depth: `feature` and `cut` per inner node, `value` per leaf, by tree."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of a good text per row, between 0 and 1."""
        total = np.full(len(rows), self.start)
        at = np.arange(len(rows))
        for feature, cut, value in zip(self.feature, self.cut, self.value, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            while node.size and node[0] < len(feature):
                node = 2 * node + 1 + (rows[at, feature[node]] > cut[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def grow(
    rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, least: float = 5.0
) -> Trees:
    """Boost trees for the logistic loss of 0/1 `labels`; `least` is the curvature a child needs."""
    inner, leaves = 2**depth - 1, 2**depth
    mean = float(np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3))
    start = float(np.log(mean / (1 - mean)))
    features = rows.shape[1]
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) if len(rows) else np.zeros(1) for f in range(features)]
    binned = np.stack([np.searchsorted(edges[f], rows[:, f], side="left") for f in range(features)], axis=1)
    score = np.full(len(rows), start)
    shape = (trees, inner)
    feature, cut, value = np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros((trees, leaves))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            place = node - first
            best = np.zeros(width)
            for f in range(features):
                cell = place * bins + binned[:, f]
                g = np.bincount(cell, slope, width * bins).reshape(width, bins).cumsum(axis=1)
                h = np.bincount(cell, bend, width * bins).reshape(width, bins).cumsum(axis=1)
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                gain = g**2 / (h + 1) + rest_g**2 / (rest_h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                gain = np.where((h >= least) & (rest_h >= least), gain, 0)[:, : len(edges[f])]
                top = gain.argmax(axis=1)
                better = gain[np.arange(width), top] > best
                best = np.maximum(best, gain[np.arange(width), top])
                feature[tree, first : first + width][better] = f
                cut[tree, first : first + width][better] = edges[f][top[better]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[tree, node]] > cut[tree, node])
        leaf = node - inner
        value[tree] = rate * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, bend, leaves) + 1)
        score += value[tree][leaf]
    return Trees(feature, cut, value, start)


def held_out(key: str = "doc_id") -> Column:
    """True for the fifth of all ids kept from learning."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Trees learnt from labelled rows outside the held-out fifth.

    `sample_rows` bounds the labels used, taken by a hash of the id, so what is
    broadcast and what reaches the driver (numbers only) is bounded too. Null
    labels and ids are left out. Without any labels every score is 0.5.
    """
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
        .select("doc_id", F.col("quality").cast("double").alias("quality"))
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = pa.array([statistics(text) for text in batch.column(2).to_pylist()], pa.list_(pa.float64()))
        return pa.RecordBatch.from_arrays([*batch.columns[:2], rows], ["doc_id", "quality", "row"])

    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")
    known = map_batches(labelled, each, "doc_id long, quality double, row array<double>").toPandas()
    rows = np.array(known["row"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    order = np.lexsort((*rows.T, known["doc_id"]))  # the same trees whatever order the rows arrive in
    return grow(rows[order], known["quality"].to_numpy(float)[order])


def scorer(spark: SparkSession, trees: Trees) -> Callable[[str], Column]:
    """A column function from a text column to its quality score, 0 to 1; null texts score as empty."""
    shared = spark.sparkContext.broadcast(trees)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = np.array([statistics(text) for text in texts], dtype=float).reshape(-1, len(FEATURES))
        return pd.Series(shared.value.score(rows))

    return score


def accepted(docs: DataFrame, trees: Trees, least: float = ACCEPT) -> DataFrame:
    """The rows of `docs` whose text scores at least `least`, with all their columns."""
    return docs.where(scorer(docs.sparkSession, trees)("text") >= least)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents, learnt from the labels outside the held-out fifth.

    Returns per document: doc_id, held_out, score (higher is better) and
    predicted (1 if the score reaches `ACCEPT`, else 0).
    """
    docs = table(spark, tables_dir, "documents")
    trees = learn(docs, table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), scorer(spark, trees)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))
