"""Toxicity of texts by a convolutional network over hashed word embeddings.

A word's embedding is the sum of those of its hash and of the hashes of its
beginnings, so that derived forms of a word learn from each other. Filters of
several widths slide over the embeddings of a whole text, each keeps its highest
response anywhere in it, and a linear layer turns these into a logit. All of it
is numpy inside Spark tasks. The labelled texts are dealt into lanes of bounded
size. One lane gives a first network, which all lanes then improve side by side;
the changes they make are averaged.

Languages differ in how far clean texts reach towards the toxic side. So a
threshold is calibrated for each language on all texts kept from the fitting, and
scores are shifted so that every threshold lies at 0.5. A text's language is
guessed from its commonest function words.
"""

from __future__ import annotations

import copy
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.llm.frames import map_batches, slices, table
from adlake.llm.quality import held_out
from adlake.llm.shingles import mix

# About how many texts, and how many bytes of them, one task learns from at once.
LANE_TEXTS, LANE_BYTES = 6_000, 1 << 24
# Steps that a new network is fitted in at least.
STEPS = 600
TOXIC = 0.5

SLOTS = 1 << 16
SIZE = 12
WIDTHS = (1, 2, 3)
FILTERS = 8
_PREFIXES = (4, 5, 6, 7)
_SLICE_BYTES = 1 << 18
# Words whose embeddings are held together, so that a text may have any length.
_WORDS_AT_ONCE = 1 << 16

# Function words by which a text's language is guessed.
FUNCTION_WORDS = {
    "de": "der die und das nicht mit von ist zu den ein dem sich auf",
    "en": "the of and to in is that for was with as it on are",
    "es": "el la los del las por con una para que es lo se su",
    "fr": "le les des et est une du dans que pour pas sur au qui",
    "it": "il di che della per sono non gli una del alla nel",
    "nl": "het een van niet dat op te zijn met voor aan",
    "pt": "o os do da em um uma para com não dos mais",
}
_LANGUAGES = (*FUNCTION_WORDS, "")

_LETTER = np.zeros(256, dtype=np.uint64)
_LETTER[[*range(48, 58), *range(97, 123), *range(128, 256)]] = np.random.default_rng(12).integers(1, 2**63, 164, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(size: int) -> np.ndarray:
    steps = np.ones((2, size), dtype=np.uint64)
    steps[0, 1:], steps[1, 1:] = _BASE, _INVERSE
    return np.cumprod(steps, axis=1, dtype=np.uint64)


@dataclass
class Words:
    """Words of several texts: slots of their embeddings, and where each text's words start and end.

    Every text is followed by blank words, so that each has a window of every width.
    """

    slots: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    language: np.ndarray


def read_words(texts: list[str | None]) -> Words:
    """The words of `texts`: runs of letters and digits, in any letter case."""
    data = [(text or "").lower().encode("utf-8", "replace") for text in texts]
    joined = np.frombuffer(b"\n".join([*data, b""]), dtype=np.uint8)
    inside = _LETTER[joined] != 0
    starts = np.flatnonzero(inside & np.concatenate(([True], ~inside[:-1])))
    ends = np.flatnonzero(inside & np.concatenate((~inside[1:], [True]))) + 1
    whole, columns = np.empty(len(starts), np.uint64), np.zeros((len(starts), 1 + len(_PREFIXES)), np.int32)
    for at in range(0, len(starts), _WORDS_AT_ONCE):
        some = slice(at, at + _WORDS_AT_ONCE)
        whole[some], columns[some] = _hashes(joined, starts[some], ends[some])

    counts = np.diff(np.searchsorted(starts, np.cumsum([len(text) + 1 for text in data])), prepend=0)
    pad = max(WIDTHS)
    first = np.cumsum(counts + pad) - counts - pad
    owner = np.repeat(np.arange(len(data)), counts)
    slots = np.zeros((len(owner) + pad * (len(data) + 1), columns.shape[1]), np.int32)
    slots[np.arange(len(owner)) + pad * owner] = columns
    return Words(slots, first, first + counts, _guess(whole, owner, len(data)))


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the slots of the word and of its beginnings."""
    first = starts[0]
    powers = _powers(ends[-1] - first)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_LETTER[data[first : ends[-1]]] * powers[0])))
    starts, ends = starts - first, ends - first

    def upto(end: np.ndarray) -> np.ndarray:
        return mix((sums[end] - sums[starts]) * powers[1, starts])

    whole = upto(ends)
    slots = [whole % np.uint64(SLOTS - 1) + np.uint64(1)]
    for size in _PREFIXES:
        # A beginning has its own slot, apart from that of an equal word.
        begins = (upto(np.minimum(starts + size, ends)) + np.uint64(size)) % np.uint64(SLOTS - 1) + np.uint64(1)
        slots.append(np.where(starts + size <= ends, begins, np.uint64(0)))
    return whole, np.stack(slots, axis=1)


def _guess(words: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Position in `_LANGUAGES` of each text's language, the last one if no function word occurs."""
    known, languages = _function_words()
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    hit = known[at] == words
    votes = np.zeros((n, len(_LANGUAGES)))
    np.add.at(votes, owner[hit], languages[at[hit]])
    votes[:, -1] = 1e-9
    return votes.argmax(axis=1)


_known_words: list[np.ndarray] = []


def _function_words() -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of all function words, and per word the languages that have it."""
    if not _known_words:
        names = sorted({word for words in FUNCTION_WORDS.values() for word in words.split()})
        hashes = []
        for name in names:
            codes = _LETTER[np.frombuffer(name.encode(), np.uint8)]
            hashes.append(mix(np.array([(codes * _powers(len(codes))[0]).sum(dtype=np.uint64)]))[0])
        order = np.argsort(np.array(hashes, np.uint64))
        member = np.array([[name in FUNCTION_WORDS.get(language, "").split() for language in _LANGUAGES] for name in names], float)
        _known_words.extend((np.array(hashes, np.uint64)[order], member[order]))
    return _known_words[0], _known_words[1]


@dataclass
class Network:
    """Embeddings, filters and output weights, and the logit that counts as 0.5 in each language."""

    words: np.ndarray
    filters: list[np.ndarray]
    bias: list[np.ndarray]
    out: np.ndarray
    start: np.ndarray
    shift: np.ndarray = field(default_factory=lambda: np.zeros(len(_LANGUAGES)))

    @classmethod
    def fresh(cls, seed: int = 12) -> Network:
        numbers = np.random.default_rng(seed)
        words = numbers.normal(0, 0.1, (SLOTS, SIZE)).astype(np.float32)
        words[0] = 0
        filters = [numbers.normal(0, 0.3, (width, SIZE, FILTERS)).astype(np.float32) for width in WIDTHS]
        out = numbers.normal(0, 0.3, FILTERS * len(WIDTHS)).astype(np.float32)
        return cls(words, filters, [np.zeros(FILTERS, np.float32) for _ in WIDTHS], out, np.full(1, -1.0, np.float32))

    def parts(self) -> list[np.ndarray]:
        """All that is learnt."""
        return [self.words, *self.filters, *self.bias, self.out, self.start]

    def embed(self, slots: np.ndarray) -> np.ndarray:
        total = self.words[slots[:, 0]]
        for column in range(1, slots.shape[1]):
            total += self.words[slots[:, column]]
        return total

    def responses(self, slots: np.ndarray) -> list[np.ndarray]:
        """Every filter's response at every word but the last `max(WIDTHS)`, by width."""
        embedded = self.embed(slots)
        n = len(embedded) - max(WIDTHS)
        found = []
        for filters, bias in zip(self.filters, self.bias, strict=True):
            found.append(sum(embedded[j : n + j] @ part for j, part in enumerate(filters)) + bias)
        return found

    def peaks(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The word of each text where every filter responds most, and that response: by width, text and filter."""
        shape = len(WIDTHS), len(words.starts), FILTERS
        places, most = np.zeros(shape, np.int64), np.full(shape, -np.inf, np.float32)
        last = len(words.slots) - max(WIDTHS)
        for at in range(0, last, _WORDS_AT_ONCE):
            upto = min(at + _WORDS_AT_ONCE, last)
            found = np.stack(self.responses(words.slots[at : upto + max(WIDTHS)]))
            for text in np.flatnonzero((words.starts < upto) & (words.ends >= at)):
                start = max(words.starts[text] - at, 0)
                own = found[:, start : words.ends[text] + 1 - at]
                place = own.argmax(axis=1)
                peak = np.take_along_axis(own, place[:, None], axis=1)[:, 0]
                better = peak > most[:, text]
                places[:, text] = np.where(better, place + start + at, places[:, text])
                most[:, text] = np.where(better, peak, most[:, text])
        return places, most

    def logits(self, words: Words) -> np.ndarray:
        pooled = np.zeros((len(words.starts), len(self.out)), np.float32)
        last = len(words.slots) - max(WIDTHS)
        for at in range(0, last, _WORDS_AT_ONCE):
            upto = min(at + _WORDS_AT_ONCE, last)
            found = self.responses(words.slots[at : upto + max(WIDTHS)])
            texts = np.flatnonzero((words.starts < upto) & (words.ends >= at))
            if len(texts):
                spans = np.stack((np.maximum(words.starts[texts], at), np.minimum(words.ends[texts] + 1, upto)), axis=1).ravel() - at
                spans = spans[:-1] if spans[-1] == upto - at else spans
                peaks = np.concatenate([np.maximum.reduceat(each, spans, axis=0)[::2] for each in found], axis=1)
                pooled[texts] = np.maximum(pooled[texts], peaks)
        return pooled @ self.out + self.start

    def rate(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's logit, and the position of its language in `_LANGUAGES`."""
        logits, languages = [np.empty(0)], [np.empty(0, np.int64)]
        for start, end in slices([len(text or "") for text in texts], _SLICE_BYTES):
            words = read_words(texts[start:end])
            logits.append(self.logits(words))
            languages.append(words.language)
        return np.concatenate(logits).astype(float), np.concatenate(languages)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic, 0 to 1, with its language's threshold at 0.5."""
        logits, languages = self.rate(texts)
        return 1 / (1 + np.exp(-np.clip(logits - self.shift[languages], -500, 500)))


def _picked(words: Words, texts: np.ndarray) -> Words:
    """The words of some of the texts."""
    pad = max(WIDTHS)
    sizes = words.ends[texts] - words.starts[texts] + pad
    first = np.cumsum(sizes) - sizes
    at = np.repeat(words.starts[texts] - first, sizes) + np.arange(sizes.sum())
    slots = np.concatenate((words.slots[at], np.zeros((pad, words.slots.shape[1]), np.int32)))
    return Words(slots, first, first + sizes - pad, words.language[texts])


def fit(network: Network, words: Words, labels: np.ndarray, steps: int = STEPS, batch: int = 32, rate: float = 0.2, seed: int = 12) -> None:
    """Fit `network` to 0/1 `labels` of texts by Adagrad; toxic texts weigh as much as all others.

    All texts are gone through as often as `steps` steps need, and once at least.
    """
    numbers = np.random.default_rng(seed)
    toxic = labels.mean() if len(labels) else 0.5
    weight = np.where(labels == 1, 0.5 / max(toxic, 1e-3), 0.5 / max(1 - toxic, 1e-3))
    parts = network.parts()
    seen = [np.full(part.shape, 1e-2, np.float32) for part in parts]

    def step(which: int, change: np.ndarray, rows=...) -> None:
        seen[which][rows] += change**2
        parts[which][rows] -= rate * change / np.sqrt(seen[which][rows])

    for _ in range(-(-steps * batch // len(labels)) if len(labels) else 0):
        order = numbers.permutation(len(labels))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            some = _picked(words, chosen)
            # Only the words where a filter responds most are changed.
            peaks, most = network.peaks(some)
            pooled = np.concatenate(most, axis=1)
            active = np.maximum(pooled, 0)
            chance = 1 / (1 + np.exp(-np.clip(active @ network.out + network.start, -50, 50)))
            slope = ((chance - labels[chosen]) * weight[chosen] / len(chosen)).astype(np.float32)
            back = slope[:, None] * network.out * (pooled > 0)
            step(-2, slope @ active)
            step(-1, slope.sum(keepdims=True))
            places, changes = [], []
            for k, (filters, peak) in enumerate(zip(network.filters, peaks, strict=True)):
                own = back[:, k * FILTERS : (k + 1) * FILTERS]
                near = peak[:, :, None] + np.arange(len(filters))
                window = network.embed(some.slots[near.ravel()]).reshape(*near.shape, SIZE)
                places.append(near.ravel())
                changes.append(np.einsum("df,wsf->dfws", own, filters).reshape(-1, SIZE))
                step(1 + k, np.einsum("df,dfws->wsf", own, window))
                step(1 + len(WIDTHS) + k, own.sum(axis=0))
            slots = some.slots[np.concatenate(places)]
            rows, at_row = np.unique(slots, return_inverse=True)
            total = np.zeros((len(rows), SIZE), np.float32)
            np.add.at(total, at_row.ravel(), np.repeat(np.concatenate(changes), slots.shape[1], axis=0))
            total[rows == 0] = 0
            step(0, total, rows)


def threshold(logits: np.ndarray, toxic: np.ndarray, texts: np.ndarray | None = None) -> float:
    """The logit that parts toxic texts from others with the best F1 score, midway between its neighbours.

    `toxic` counts the toxic texts at each logit, `texts` all of them (one if not given).
    """
    order = np.argsort(-logits)
    ranked, hits = logits[order], np.cumsum(toxic[order])
    taken = np.cumsum(np.ones(len(logits)) if texts is None else texts[order])
    best = int((2 * hits / (taken + toxic.sum())).argmax())
    return float(ranked[best] + ranked[min(best + 1, len(ranked) - 1)]) / 2


def calibrate(network: Network, known: DataFrame, least: int = 10) -> None:
    """Set the threshold of every language with at least `least` texts of either label in `known`; others share one.

    Texts are counted by logit, to a thousandth, so what is collected is bounded.
    """
    shared = known.sparkSession.sparkContext.broadcast(network)

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        logits, languages = shared.value.rate(batch.column("text").to_pylist())
        places = np.round(np.clip(logits, -100, 100) * 1000).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(languages), pa.array(places), batch.column("toxic")], ["language", "place", "toxic"])

    counted = (
        map_batches(known.select("toxic", "text"), each, "language long, place long, toxic double")
        .groupBy("language", "place")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts"))
        .toPandas()
    )

    def parted(some: pd.DataFrame, least: int) -> float | None:
        some = some.groupby("place", as_index=False)[["toxic", "texts"]].sum()
        toxic, texts = some["toxic"].to_numpy(float), some["texts"].to_numpy(float)
        return threshold(some["place"].to_numpy(float) / 1000, toxic, texts) if min(toxic.sum(), (texts - toxic).sum()) >= least else None

    common = parted(counted, 1)
    if common is not None:
        network.shift[:] = common
        for language in range(len(_LANGUAGES)):
            own = parted(counted[counted["language"] == language], least)
            network.shift[language] = common if own is None else own


def labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` with a label outside the held-out fifth of all ids, with `toxic` and a hash to deal them by.

    Null labels and ids are left out. Labels grow with the documents, so they are
    shuffled, never broadcast.
    """
    chosen = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
        .select("doc_id", F.col("toxic").cast("double").alias("toxic"))
        .dropDuplicates(["doc_id"])
    )
    return docs.where(~held_out()).join(chosen.hint("merge"), "doc_id").withColumn("dealt", F.xxhash64("doc_id"))


def learn(docs: DataFrame, labels: DataFrame, lane_texts: int = LANE_TEXTS, lane_bytes: int = LANE_BYTES) -> Network:
    """A network learnt from all labelled texts outside the held-out fifth of all ids.

    A quarter of the texts is kept to calibrate thresholds. The rest is dealt by
    a hash of the id into lanes of about `lane_texts` texts and `lane_bytes` bytes
    at most. Without any labels no text is toxic.
    """
    known = labelled(docs.select("doc_id", "text"), labels)
    kept = F.pmod("dealt", F.lit(4)) == 3
    sizes = labelled(docs.select("doc_id", F.octet_length("text").alias("size")), labels)  # texts stay where they are
    size = sizes.where(~kept).agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    lanes = max(-(-size[0] // lane_texts), -(-size[1] // lane_bytes), 1)
    dealt = known.where(~kept).withColumn("lane", F.pmod(F.shiftright("dealt", 2), F.lit(lanes)))
    network = improved(Network.fresh(), dealt.where("lane = 0"), 1, STEPS)
    if lanes > 1:
        network = improved(network, dealt, lanes, 1)
    calibrate(network, known.where(kept))
    return network


# Changes are added up as whole numbers of this size, so their order makes no difference.
_UNIT = 2.0**-32


def improved(network: Network, dealt: DataFrame, lanes: int, steps: int) -> Network:
    """`network` after every lane of labelled texts went on fitting it, each on its own.

    Every weight changes by the mean over the lanes that changed its row, so a
    word that few lanes have is learnt as fast as a common one.
    """
    shared = dealt.sparkSession.sparkContext.broadcast(network)
    columns = [f"c{i}" for i in range(SIZE)]

    def each(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by([("doc_id", "ascending"), ("text", "ascending")])  # the same whatever order the rows arrive in
        own = copy.deepcopy(shared.value)
        fit(own, read_words(lane["text"].to_pylist()), lane["toxic"].to_numpy().astype(np.float32), steps)
        change = np.round((_rows(own) - _rows(shared.value)) / _UNIT).astype(np.int64)
        at = np.flatnonzero(change.any(axis=1))
        return pa.table([pa.array(at), *(pa.array(column) for column in change[at].T)], ["at", *columns])

    changes = (
        dealt.select("lane", "doc_id", "toxic", "text")
        .repartition(lanes, "lane")
        .groupBy("lane")
        .applyInArrow(each, f"at long, {', '.join(f'{name} long' for name in columns)}")
        .groupBy("at")
        .agg(F.count("*").alias("lanes"), *(F.sum(name).alias(name) for name in columns))
        .toPandas()
    )
    rows = _rows(network)
    rows[changes["at"]] += changes[columns].to_numpy(float) * _UNIT / changes[["lanes"]].to_numpy(float)
    found, flat, at = copy.deepcopy(network), rows.ravel(), 0
    for part in found.parts():
        part[...] = flat[at : at + part.size].reshape(part.shape)
        at += part.size
    return found


def _rows(network: Network) -> np.ndarray:
    """All weights in rows of `SIZE`; each word's embedding is one."""
    flat = np.concatenate([part.ravel() for part in network.parts()]).astype(float)
    return np.pad(flat, (0, -len(flat) % SIZE)).reshape(-1, SIZE)


def scorer(spark: SparkSession, network: Network) -> Callable[[str], Column]:
    """A column function from a text column to its toxicity, 0 to 1; null texts score as empty."""
    shared = spark.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts.tolist()))

    return score


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labels outside the held-out fifth.

    Returns per document: doc_id, held_out, score (higher is more toxic) and
    predicted (1 if the score reaches `TOXIC`, else 0).
    """
    docs = table(spark, tables_dir, "documents")
    network = learn(docs, table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), scorer(spark, network)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))
