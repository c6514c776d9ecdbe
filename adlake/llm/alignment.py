"""Alignment of two tokenizers over a corpus, and how often their tokens meet.

Both tokenizers cut the same bytes, so tokens are linked where their byte ranges
overlap. Each link is one stretch between neighbouring cuts of either tokenizer,
which makes all links of a batch the result of one sorted union of cuts. Both
always cut before the white space after a word. So each task aligns a word, with
the space before it, once, and puts texts together from their words.

Pairs of ids are counted corpus-wide without sending a pair twice through a
shuffle: the distinct pairs get a minimal perfect hash, which numbers them from
0 without gaps. Counts then are dense vectors, added up in a tree. A second pass
aligns the documents again and looks its pairs up by their numbers, each checked
against the pair that has the number. Pairs are dealt to blocks of bounded size,
one hash each, so a task holds one block however many pairs there are.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.llm.frames import durable, row_key, slices, table
from adlake.llm.shingles import mix
from adlake.llm.tokens import encoder, read_tokenizer, tokenizer_path

PIECE_FILE = "piece_bpe_32k.model"
# Pairs of one block. A task holds 16 bytes for each, and so does the driver for one block at a time.
BLOCK_PAIRS = 2_000_000
# A pair is the first tokenizer's id times this, plus the second's.
_SECOND_IDS = 1 << 24
# Size of the texts that are put together at once.
_TEXT_BYTES = 1 << 21
# Different words after which a task starts a new table of aligned words, which bounds what it holds.
TABLE_WORDS = 150_000
# Slots of a count vector that travel together, and vectors that one task adds up.
_SLICE = 1 << 16
_FAN_IN = 32


# Words with the white space before them. A text with other white space is cut more carefully, and never before that.
_WORD = re.compile(r"[ \t\n]+[^ \t\n]+|[ \t\n]+")
_OTHER_SPACE = re.compile(r"[^\S \t\n]")
_BEFORE_SPACE = re.compile(r"(?<=\S)(?=[ \t\n])")
_OVER_SPACE = re.compile(r"[^▁\s]▁|[\t\n]")


def words_of(text: str | None) -> list[str]:
    """The words of a space and `text`, white space included; none for an empty text."""
    if not text:
        return []
    return _BEFORE_SPACE.split(" " + text) if _OTHER_SPACE.search(text) else _WORD.findall(" " + text)


class PairTokenizers:
    """Token ids of words under a byte-level BPE file and a sentence-piece model, with each token's bytes."""

    def __init__(self, byte_level: str, pieces: bytes):
        words = encoder(byte_level)
        self._encode = words.encode
        size = max(words.ranks.values()) + 1
        self._first = [b""] * size
        for data, rank in words.ranks.items():
            self._first[rank] = data
        self._model = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        ids = range(self._model.get_piece_size())
        named = [self._model.id_to_piece(i) for i in ids]
        if any(map(_OVER_SPACE.search, named)):
            raise ValueError("the piece model has pieces that reach over white space")
        self._space = self._model.piece_to_id("▁")
        self._second = [
            bytes([int(name[3:-1], 16)]) if self._model.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in zip(ids, named, strict=True)
        ]
        self.sizes = [np.array([len(data) for data in tokens], np.int64) for tokens in (self._first, self._second)]
        # Each id as text with what follows it: inside its side of a group, or at the side's end.
        self.names = np.array([f"{i}," for i in range(size)] + [f"{i}|" for i in range(size)], dtype=object)
        self.second_names = np.array([f"{i}," for i in ids] + [f"{i};" for i in ids], dtype=object)

    def _cut(self, words: list[str]) -> tuple[list[np.ndarray], np.ndarray, bool]:
        """Ids of both tokenizers for all words, the tokens of each word, and whether no byte is lost.

        Words that end in white space come last.
        """
        closed = next((i for i, word in enumerate(words) if word[-1].isspace()), len(words))
        first = self._encode("".join(words[:closed]))
        for word in words[closed:]:
            first += self._encode(word)
        # The model adds a space itself, which stays apart from other white space; only an empty text gets none.
        second = self._model.encode([word.removeprefix(" ") for word in words], num_threads=1)
        for i, word in enumerate(words):
            if word[0] != " " and second[i][:1] == [self._space]:
                second[i] = second[i][1:]
            elif word == " ":
                second[i] = [self._space]
        counts = np.fromiter(map(len, second), np.int64, len(words))
        second = list(chain.from_iterable(second))
        data = [word.encode("utf-8", "replace") for word in words]
        joined = b"".join(data)
        same = joined == b"".join(map(self._first.__getitem__, first)) == b"".join(map(self._second.__getitem__, second))
        ids = [np.array(first, np.int64), np.array(second, np.int64)]
        ends = np.searchsorted(np.cumsum(self.sizes[0][ids[0]]), np.cumsum([len(word) for word in data]), side="right")
        return ids, np.stack((np.diff(ends, prepend=0), counts)), same

    def tokens(self, words: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
        """Ids of both tokenizers for all words, and the tokens of each word; none where either loses a byte."""
        ids, counts, same = self._cut(words)
        if not same:
            kept = [i for i, word in enumerate(words) if self._cut([word])[2]]
            ids, some, _ = self._cut([words[i] for i in kept])
            counts = np.zeros((2, len(words)), np.int64)
            counts[:, kept] = some
        return ids, counts


@lru_cache(maxsize=1)
def _tokenizers(byte_level: str, pieces: bytes) -> PairTokenizers:
    return PairTokenizers(byte_level, pieces)


@dataclass
class Aligned:
    """Aligned words: tokens of both kinds, groups and links per word; linked pairs and their words; groups as text."""

    figures: np.ndarray
    pairs: np.ndarray
    owner: np.ndarray
    names: list[str]


def align(words: list[str], using: PairTokenizers, named: bool) -> Aligned:
    """Align both tokenizers over `words`, of which those that end in white space come last."""
    ids, counts = using.tokens(words)
    ends = [np.cumsum(sizes[tokens]) for sizes, tokens in zip(using.sizes, ids, strict=True)]
    cut = np.zeros((2, ends[0][-1] + 1 if len(ends[0]) else 1), bool)
    cut[0, ends[0]] = cut[1, ends[1]] = True
    cuts, shared = np.flatnonzero(cut.any(axis=0)), np.flatnonzero(cut.all(axis=0))
    at = [(np.cumsum(side) - side)[cuts] for side in cut]
    pairs = ids[0][at[0]] * _SECOND_IDS + ids[1][at[1]]
    owner = np.repeat(np.arange(len(words)), counts[0])[at[0]]
    # A word's last cut is always shared, so groups never reach into the next word.
    groups = np.bincount(owner[cut.all(axis=0)[cuts]], minlength=len(words))
    figures = np.stack((*counts, groups, np.bincount(owner, minlength=len(words))), axis=1)
    return Aligned(figures, pairs, owner, _names(using, ids, ends, shared, groups) if named else [])


def _names(using: PairTokenizers, ids: list[np.ndarray], ends: list[np.ndarray], shared: np.ndarray, groups: np.ndarray) -> list[str]:
    """Each word's groups written as ``a1,a2|b1;a3|b2,b3;``."""
    group = [np.searchsorted(shared, side) for side in ends]
    last = [shared[g] == side if len(shared) else g for g, side in zip(group, ends, strict=True)]
    written = [names[side + done * (len(names) // 2)] for names, side, done in zip((using.names, using.second_names), ids, last, strict=True)]
    order = np.argsort(np.concatenate((2 * group[0], 2 * group[1] + 1)), kind="stable")
    texts = np.concatenate(written)[order].tolist()
    tokens = np.concatenate(([0], np.cumsum(np.bincount(np.concatenate(group), minlength=len(shared)))))
    bounds = tokens[np.concatenate(([0], np.cumsum(groups)))].tolist()
    return ["".join(texts[start:end]) for start, end in zip(bounds, bounds[1:], strict=False)]


class WordTable:
    """The words that a task has met, each aligned once and numbered."""

    def __init__(self, using: PairTokenizers, named: bool = False):
        self._using, self._named = using, named
        self.numbers: dict[str, int] = {}
        self.lossy: set[str] = set()

    def add(self, words: Iterable[str]) -> Aligned:
        """Align the words that are not here yet; returns these alone."""
        new = sorted(set(words).difference(self.numbers), key=lambda word: word[-1].isspace())
        found = align(new, self._using, self._named)
        self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new)), strict=True))
        self.lossy.update(word for word, n in zip(new, found.figures[:, 0].tolist(), strict=True) if not n)
        return found

    def rows(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Number of every word, and the position of its text; texts with a lossy word have none."""
        if self.lossy:
            texts = [words if self.lossy.isdisjoint(words) else [] for words in texts]
        rows = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(texts)), np.int64)
        return rows, np.repeat(np.arange(len(texts)), [len(words) for words in texts])


class PerfectHash:
    """A minimal perfect hash: numbers the keys it was made from 0 to n - 1, each another number.

    Keys are thrown on a row of bits, and those that land alone set theirs. The
    others go on to the next row. A key's number is the set bits before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.starts, words, left = [0], [], keys.astype(np.uint64)
        while len(left):
            size = 64 * (len(left) // 32 + 1)
            place = self._place(left, len(words), size)
            hits = np.bincount(place, minlength=size)
            words.append(np.packbits(hits == 1, bitorder="little").view(np.uint64))
            self.starts.append(self.starts[-1] + size)
            left = left[hits[place] > 1]
        self.words = np.concatenate(words) if words else np.empty(0, np.uint64)
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)

    @staticmethod
    def _place(keys: np.ndarray, row: int, size: int) -> np.ndarray:
        return (mix(keys, 100 + row) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of every key; a key that was not among those given gets any number, or -1."""
        keys = keys.astype(np.uint64)
        out, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for row, (start, end) in enumerate(zip(self.starts, self.starts[1:], strict=False)):
            bit = start + self._place(keys[open_], row, end - start)
            word, shift = self.words[bit >> 6], (bit & 63).astype(np.uint64)
            found = (word >> shift & np.uint64(1)).astype(bool)
            below = word[found] & ((np.uint64(1) << shift[found]) - np.uint64(1))
            out[open_[found]] = self.before[bit[found] >> 6] + np.bitwise_count(below)
            open_ = open_[~found]
        return out


class PairCounts:
    """Corpus-wide counts of one block of pairs, by their numbers."""

    def __init__(self, keys: np.ndarray):
        self.hash = PerfectHash(keys)
        self.keys = np.empty_like(keys)
        self.keys[self.hash.numbers(keys)] = keys
        self.counts = np.zeros(len(keys), np.int64)

    def slots(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the pairs of this block, and which of `pairs` those are."""
        if not len(self.keys):
            return np.empty(0, np.int64), np.zeros(len(pairs), bool)
        slot = self.hash.numbers(pairs)
        known = (slot >= 0) & (self.keys[slot] == pairs)
        return slot[known], known


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("key"), "text")


def task_pairs(docs: DataFrame, tokenizers) -> DataFrame:
    """First pass: the pairs linked in each task's texts, with their links (pair, n).

    A task reports a pair once for every `TABLE_WORDS` different words it meets.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        using = _tokenizers(*tokenizers.value)
        known, parts, uses = WordTable(using), [], np.zeros(0, np.int64)
        for batch in batches:
            texts = batch.column(2).to_pylist()
            for start, end in slices([len(text or "") for text in texts], _TEXT_BYTES):
                words = [words_of(text) for text in texts[start:end]]
                first = len(known.numbers)
                found = known.add(chain.from_iterable(words))
                parts.append((found.pairs, found.owner + first))
                now = np.bincount(known.rows(words)[0], minlength=len(known.numbers))
                now[: len(uses)] += uses
                uses = now
                if len(uses) > TABLE_WORDS:
                    yield _pair_rows(parts, uses)
                    known, parts, uses = WordTable(using), [], np.zeros(0, np.int64)
        if parts:
            yield _pair_rows(parts, uses)

    return _texts(docs).mapInArrow(run, "pair long, n long")


def _pair_rows(parts: list[tuple[np.ndarray, np.ndarray]], uses: np.ndarray) -> pa.RecordBatch:
    pairs, words = (np.concatenate(column) for column in zip(*parts, strict=True))
    keys, at = np.unique(pairs, return_inverse=True)
    counts = np.zeros(len(keys), np.int64)
    np.add.at(counts, at, uses[words])
    return pa.RecordBatch.from_arrays([pa.array(keys[counts > 0]), pa.array(counts[counts > 0])], ["pair", "n"])


def _tree_sum(vectors: DataFrame, tasks: int) -> np.ndarray:
    """Add up dense vectors sent in slices (part, slice, counts), `_FAN_IN` of them per task and level."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for part, at, data in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                counts, key = np.frombuffer(data, np.int64), (part // _FAN_IN, at)
                sums[key] = sums[key] + counts if key in sums else counts
        yield _vector_rows([(*key, counts.tobytes()) for key, counts in sums.items()])

    while True:
        tasks = -(-tasks // _FAN_IN)
        above = F.floor(F.col("part") / _FAN_IN)
        vectors = vectors.repartition(above, "slice").mapInArrow(add, _VECTOR)
        if tasks <= 1:
            rows = sorted((row["slice"], row["counts"]) for row in vectors.collect())
            return np.concatenate([np.frombuffer(data, np.int64) for _, data in rows]) if rows else np.empty(0, np.int64)


_VECTOR = "part int, slice int, counts binary"


def _vector_rows(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    columns = zip(zip(*rows, strict=True) if rows else ((), (), ()), (pa.int32(), pa.int32(), pa.binary()), strict=True)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in columns], ["part", "slice", "counts"])


def _count(pairs: DataFrame, keys: np.ndarray) -> PairCounts:
    """Number the pairs `keys` and add up their counts over all tasks' rows of `pairs`."""
    known = PairCounts(keys)
    shared = pairs.sparkSession.sparkContext.broadcast(known)

    def dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(shared.value.keys), np.int64)
        for batch in batches:
            slot, own = shared.value.slots(batch.column(0).to_numpy())
            np.add.at(counts, slot, batch.column(1).to_numpy()[own])
        part = TaskContext.get().partitionId()
        for at in range(0, len(counts), _SLICE):
            if counts[at : at + _SLICE].any():
                yield _vector_rows([(part, at // _SLICE, counts[at : at + _SLICE].tobytes())])

    known.counts = _tree_sum(pairs.mapInArrow(dense, _VECTOR), pairs.rdd.getNumPartitions())
    shared.destroy()
    return known


def _sums(found: Aligned, counted: PairCounts, highest: np.ndarray) -> np.ndarray:
    """Per word, the links whose pair is the commonest of its second id, and the counts of all its links."""
    slot, own = counted.slots(found.pairs)
    counts, sums = counted.counts[slot], np.zeros((len(found.figures), 2), np.int64)
    best = counts == highest[found.pairs[own] % _SECOND_IDS]
    np.add.at(sums, found.owner[own], np.stack((best, counts), axis=1))
    return sums


_COLUMNS = "doc_id key n_a n_b n_groups n_links n_best count_sum groups_sha256".split()


def _looked_up(docs: DataFrame, tokenizers, block, highest) -> DataFrame:
    """Second pass: align again, and add up what the pairs of one block count.

    All but `docs` are broadcast: `block` as `PairCounts`, `highest` as the highest count of each second id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        using, counted = _tokenizers(*tokenizers.value), block.value
        known, figures, names = WordTable(using, named=True), np.zeros((0, 6), np.int64), []
        for batch in batches:
            texts = batch.column(2).to_pylist()
            for start, end in slices([len(text or "") for text in texts], _TEXT_BYTES):
                if len(names) > TABLE_WORDS:
                    known, figures, names = WordTable(using, named=True), figures[:0], []
                words = [words_of(text) for text in texts[start:end]]
                found = known.add(chain.from_iterable(words))
                figures = np.concatenate((figures, np.column_stack((found.figures, _sums(found, counted, highest.value)))))
                names += found.names
                rows, owner = known.rows(words)
                totals = np.zeros((end - start, 6), np.int64)
                filled = np.flatnonzero(np.diff(owner, prepend=-1))
                if len(rows):
                    totals[owner[filled]] = np.add.reduceat(figures[rows], filled)
                digests, at, bounds = [""] * (end - start), rows.tolist(), [*filled.tolist(), len(rows)]
                for text, first, last in zip(owner[filled].tolist(), bounds, bounds[1:], strict=False):
                    written = "".join(map(names.__getitem__, at[first:last]))
                    digests[text] = hashlib.sha256(written[:-1].encode()).hexdigest()
                keys = [column.slice(start, end - start) for column in batch.columns[:2]]
                columns = [*keys, *(pa.array(np.ascontiguousarray(column)) for column in totals.T), pa.array(digests, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, _COLUMNS)

    schema = ", ".join(f"{name} {'string' if name == 'groups_sha256' else 'long'}" for name in _COLUMNS)
    return _texts(docs).mapInArrow(run, schema)


def align_tokenizers(docs: DataFrame, byte_level_file: str, piece_file: str, block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """How two tokenizers cut each of `docs` (doc_id, text), and how common their links are in all of them.

    Returns per row: doc_id, n_a and n_b (tokens of the byte-level and of the
    piece tokenizer), n_groups (parts between cuts that both make), n_links
    (pairs of tokens that overlap), n_best (links whose pair is the commonest of
    its second id, ties included), count_sum (corpus-wide counts of the pairs,
    over all links) and groups_sha256.

    Null and empty texts have no tokens, and neither has a text of which either
    tokenizer loses a byte; their figures are 0 and their digest is empty. Each
    row gives one row and counts, repeats included; an empty table gives an
    empty result; other columns are ignored.
    """
    with open(piece_file, "rb") as file:
        tokenizers = docs.sparkSession.sparkContext.broadcast((read_tokenizer(byte_level_file), file.read()))
    pairs = durable(task_pairs(docs, tokenizers))
    distinct = pairs.select("pair").distinct()
    blocks = distinct.count() // block_pairs + 1
    block_of = F.pmod(F.xxhash64("pair"), F.lit(blocks))
    if blocks > 1:
        distinct = durable(distinct)
    best = np.zeros(sentencepiece.SentencePieceProcessor(model_file=piece_file).get_piece_size(), np.int64)
    counted = []
    for block in range(blocks):
        keys = distinct.where(block_of == block).toPandas()["pair"].to_numpy(np.int64)
        known = _count(pairs.where(block_of == block), keys)
        np.maximum.at(best, known.keys % _SECOND_IDS, known.counts)
        counted.append(docs.sparkSession.sparkContext.broadcast(known))
    best = docs.sparkSession.sparkContext.broadcast(best)
    found = [_looked_up(docs, tokenizers, known, best) for known in counted]
    if blocks > 1:
        # Every block reports every row; rows that repeat id and text have equal figures.
        same = [name for name in _COLUMNS if name not in ("n_best", "count_sum")]
        copies = F.col("copies")
        summed = reduce(DataFrame.unionByName, map(durable, found)).groupBy(*same).agg(
            F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"), (F.count("*") / blocks).cast("long").alias("copies")
        )
        exact = {name: (F.col(name) / copies).cast("long") for name in ("n_best", "count_sum")}
        found = [summed.withColumns(exact).withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))]
    return found[0].select(*[name for name in _COLUMNS if name != "key"])


def piece_path(folder: str | None = None) -> str:
    """The sentence-piece model in `folder`, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_FILE)


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both tokenizers aligned over all documents."""
    return align_tokenizers(table(spark, tables_dir, "documents"), tokenizer_path(), piece_path())
