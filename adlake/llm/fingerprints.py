"""Document fingerprints by consistent weighted sampling.

A text is a bag of weighted terms: its five-word shingles, each weighted by how
often it occurs. Every term draws two Gamma(2, 1) variates and a uniform one
from its own hash, which place its weight on a random logarithmic grid and give
it a race time; the earliest term of a race, with its grid step, is a sample.
Two texts draw the same sample with a probability equal to their generalised
Jaccard similarity, the sum of minimum weights over the sum of maximum weights.

The terms race in `SAMPLES` lanes, one lane per term, so a text of any length
costs one draw per term instead of one per term and sample. As all lanes count
alike, no term may outweigh a lane: a heavy one is cut into parts of at most
`PART_WEIGHT`, filled in order, which race as terms of their own. The minima and
maxima of the parts add up to those of the term. A lane without a
term repeats another lane's sample, looked up in an order fixed for that lane,
which keeps the collision rate in place for short texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.llm.frames import map_batches, slices, table
from adlake.llm.shingles import mix, shingles

SAMPLES = 128
PART_WEIGHT = 2
_LANE_BITS = 7
_LOOKUP_ORDER = np.array([np.random.default_rng(lane).permutation(SAMPLES) for lane in range(SAMPLES)])


def _uniform(terms: np.ndarray, salt: int) -> np.ndarray:
    return ((mix(terms, salt) >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def signatures(texts: list[bytes]) -> np.ndarray:
    """One row of `SAMPLES` 16-bit samples per text; all zero for a text without words."""
    out = np.zeros((len(texts), SAMPLES), dtype=np.uint16)
    for start, end in slices([len(text) for text in texts]):
        out[start:end] = _signatures(texts[start:end])
    return out


def _signatures(texts: list[bytes]) -> np.ndarray:
    terms, owner = shingles(texts)
    out = np.zeros((len(texts), SAMPLES), dtype=np.uint16)
    if not len(terms):
        return out
    order = np.lexsort((terms, owner)) if len(texts) > 1 else np.argsort(terms)
    terms, owner = terms[order], owner[order]
    first = np.flatnonzero(np.concatenate(([True], (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1]))))
    weight = np.diff(np.append(first, len(terms)))
    parts = -(-weight // PART_WEIGHT)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    terms, owner = np.repeat(terms[first], parts), np.repeat(owner[first], parts)
    weight = np.minimum(np.repeat(weight, parts) - PART_WEIGHT * part, PART_WEIGHT).astype(np.float64)
    terms = np.where(part > 0, mix(terms + part.astype(np.uint64), 7), terms)

    scale = -np.log(_uniform(terms, 1) * _uniform(terms, 2))
    race = -np.log(_uniform(terms, 3) * _uniform(terms, 4))
    shift = _uniform(terms, 5)
    step = np.floor(np.log(weight) / scale + shift)
    time = np.log(race) - scale * (step - shift) - scale

    lane = (terms >> np.uint64(64 - _LANE_BITS)).astype(np.int64)
    cell = owner * SAMPLES + lane
    if part.any():  # otherwise terms are sorted, so those of one text and lane stand together
        order = np.argsort(cell, kind="stable")
        cell, terms, step, time = cell[order], terms[order], step[order], time[order]
    starts = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
    earliest = np.repeat(np.minimum.reduceat(time, starts), np.diff(np.append(starts, len(cell))))
    winners = np.flatnonzero(time == earliest)
    sample = mix(terms[winners] + step[winners].astype(np.int64).astype(np.uint64), 6)
    out.reshape(-1)[cell[winners]] = (sample % np.uint64(2**16 - 1)).astype(np.uint16) + 1

    found = out.copy()
    row, lane = np.nonzero((out == 0) & found.any(axis=1)[:, None])
    for turn in range(SAMPLES):
        out[row, lane] = found[row, _LOOKUP_ORDER[lane, turn]]
        still = out[row, lane] == 0
        row, lane = row[still], lane[still]
    return out


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The share of equal samples, row by row; two texts without words are alike."""
    return (left == right).mean(axis=1)


def _hex(signature: np.ndarray) -> list[str]:
    return [row.astype(">u2").tobytes().hex() for row in signature]


def _utf8(texts: list[str | None]) -> list[bytes]:
    return [(text or "").encode("utf-8", "replace") for text in texts]


def fingerprint(docs: DataFrame) -> DataFrame:
    """Fingerprint of every text of `docs` (doc_id, text): doc_id, fingerprint (hex).

    Equal texts have equal fingerprints. A null text counts as empty, and a text
    without words has the all-zero fingerprint. Repeated rows and ids are each
    returned; an empty table gives an empty result; other columns are ignored.
    """

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        signature = signatures(_utf8(batch.column(1).to_pylist()))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(_hex(signature))], ["doc_id", "fingerprint"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), each, "doc_id long, fingerprint string")


def with_successor(docs: DataFrame) -> DataFrame:
    """Rows (slot, ahead, place, doc_id, text) in which each document is followed by its successor.

    Ids are cut into consecutive slots at quantiles. A slot's first document is
    also sent to the slot before it, marked `ahead`, and the very first to the
    last slot. Rows of a slot share a partition and are sorted, so one pass over
    a partition sees every document next to its successor, and no task needs
    more than its own slots. Null ids come first; ties are ordered by text.
    """
    spark = docs.sparkSession
    place = F.coalesce(F.col("doc_id"), F.lit(-(2**63)))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("place", place)
    count = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(
        F.min("place").alias("first"),
        F.percentile_approx("place", [i / count for i in range(1, count)], 100 * count).alias("cuts"),
    ).first()
    starts = np.array(sorted({cuts["first"], *(cuts["cuts"] or [])} - {None}) or [0], dtype=np.int64)

    @F.pandas_udf("array<struct<slot: int, ahead: boolean>>")
    def slots(places):
        import pandas as pd

        slot = np.searchsorted(starts, places.to_numpy(), side="right") - 1
        begins = starts[slot] == places.to_numpy()
        return pd.Series(
            [
                [{"slot": s, "ahead": False}, {"slot": (s - 1) % len(starts), "ahead": True}] if b else [{"slot": s, "ahead": False}]
                for s, b in zip(slot.tolist(), begins.tolist(), strict=True)
            ]
        )

    return (
        rows.withColumn("slots", F.explode(slots("place")))
        .select("slots.slot", "slots.ahead", "place", "doc_id", "text")
        .repartition(count // 4, "slot")
        .sortWithinPartitions("slot", "ahead", "place", "text")
    )


_EDIT_SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def edit_sensitivity(docs: DataFrame) -> DataFrame:
    """How far each document's fingerprint moves under an edit, against an unrelated text.

    The edited text has its last quarter of code points replaced by the start of
    the next document in order of doc_id (the first follows the last). Returns
    per document: doc_id, n_chars, edited_sha256, both fingerprints, near_edited
    (likeness to the edited text) and near_next (likeness to the next document).

    Null texts count as empty, null ids come first, rows with the same id are
    ordered by text, and a lone document follows itself. An empty table gives an
    empty result.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            rows = [*held, *zip(*(batch.column(i).to_pylist() for i in (0, 1, 3, 4)), strict=True)]
            for start, end in slices([len(row[3] or "") * 4 for row in rows[:-1]], 4 << 20):
                yield _compare(rows[start : end + 1])
            held = rows[-1:]

    return with_successor(docs).mapInArrow(walk, _EDIT_SCHEMA)


def _compare(rows: list[tuple]) -> pa.RecordBatch:
    """Results of all rows but the last, each with its follower; `ahead` rows only follow."""
    texts = [text or "" for *_, text in rows]
    own = signatures(_utf8(texts))
    kept = [i for i in range(len(rows) - 1) if not rows[i][1]]
    edited = []
    for i in kept:
        swap = len(texts[i]) // 4
        edited.append(texts[i][: len(texts[i]) - swap] + texts[i + 1][:swap])
    edited = _utf8(edited)
    moved = signatures(edited)
    at = np.array(kept, dtype=np.int64)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([rows[i][2] for i in kept], pa.int64()),
            pa.array([len(texts[i]) for i in kept], pa.int64()),
            pa.array([hashlib.sha256(text).hexdigest() for text in edited], pa.string()),
            pa.array(_hex(own[at]), pa.string()),
            pa.array(_hex(moved), pa.string()),
            pa.array(likeness(own[at], moved), pa.float64()),
            pa.array(likeness(own[at], own[at + 1]), pa.float64()),
        ],
        ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return edit_sensitivity(table(spark, tables_dir, "documents"))
