"""Removal of lines that recur across documents, found through a tree of line templates.

Lines are parsed as log messages are: down a tree of fixed depth, by their
number of words and then by their leading words. At a leaf, a template keeps
one half of the remaining words and leaves the other half open, and any word
with a digit is open everywhere. So lines that differ in a name, a date or a
number fall under one template. A node of the tree is a hash of its path, which
lets every task parse its own lines against the same tree.

Short lines recur in texts that have nothing else in common: headings, answers,
`else:` in code. So a short line goes only with the lines around it, as part of a
passage that is long enough and recurs as a whole, like a menu of links. The
first and last line of a text, where banners and footers stand, may also go
alone, if they recur in a fair share of all texts and have a few words.

A template recurs if it stands in enough different surroundings, not merely in
enough documents: copies of one document are a matter of deduplicating
documents. What surrounds a line is the text of its document that far fewer
documents share, so lines that recur together do not hide each other. A line
without such text around it stands in a copy, and stays there. Lines of edited
copies are known by their longest words too, as edits seldom touch all of them.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.llm.frames import durable, map_batches, table, unused_name

LEAST_WORDS = 10
LEADING_WORDS = 2
LEAST_SURROUNDINGS = 3
# Surroundings needed where all of them are slight, and by short lines.
MANY_SURROUNDINGS = 10
# Shares of a document's text: the least that counts as surroundings, and what is more than slight.
LEAST_REST, AMPLE_REST = 0.1, 0.2
# Words that a short first or last line needs, and the texts to one that has to begin or end with it.
LEAST_EDGE_WORDS = 3
ONE_EDGE_IN = 200
# Templates of 8 bytes each; more of them are joined by shuffling.
BROADCAST_TEMPLATES = 1_000_000
_DIGITS = b"0123456789"
_OPEN = b"\0"
_ANCHOR, _TEMPLATE, _PASSAGE, _EDGE = range(4)


def _hash(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) - 2**63


def templates(line: bytes, least_words: int = LEAST_WORDS) -> list[int]:
    """The templates a line falls under: one per half that is kept.

    None if the line has too few words, and none for a half made up mostly of
    open words, as in tables of numbers, which would fit any other such line.
    """
    words = line.split()
    if len(words) < least_words:
        return []
    if len(line.translate(None, _DIGITS)) != len(line):
        words = [_OPEN if word.translate(None, _DIGITS) != word else word for word in words]
    path = [str(len(words)).encode(), *words[:LEADING_WORDS]]
    middle = (len(words) + LEADING_WORDS) // 2
    halves = ((b"\1", words[LEADING_WORDS:middle]), (b"\2", words[middle:]))
    return [_hash(b" ".join([*path, side, *half])) for side, half in halves if 2 * half.count(_OPEN) < len(half)]


def anchors(line: bytes, least_words: int = LEAST_WORDS) -> list[int]:
    """Marks that edited copies of a line share: the longest word of each half, with its neighbours."""
    words = line.split()
    if len(words) < least_words:
        return []
    sizes, middle = list(map(len, words)), len(words) // 2
    longest = (sizes.index(max(sizes[:middle])), sizes.index(max(sizes[middle:]), middle))
    return [_hash(b" ".join([b"\3", *words[max(at - 1, 0) : at + 2]])) for at in longest]


def short_marks(lines: list[str], least_words: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """Templates (line, mark, kind) of the lines with too few words for `templates`.

    From each of them on, the lines up to `least_words` words together are a
    passage, and every line of it gets its mark. A first or last line also has a
    template of its own. Lines without letters, such as rules, do not count.
    """
    words = [(number, line.encode("utf-8", "replace").split()) for number, line in enumerate(lines) if any(map(str.isalpha, line))]
    found = []
    for at, (number, own) in enumerate(words):
        if len(own) >= least_words:
            continue
        size, upto = 0, at
        while size < least_words and upto < len(words):
            size += len(words[upto][1])
            upto += 1
        if size >= least_words:
            passage = words[at:upto]
            mark = _hash(b"\n".join([b"\4", *(b" ".join(line) for _, line in passage)]))
            found += [(line, mark, _PASSAGE) for line, _ in passage]
        if at in (0, len(words) - 1) and len(own) >= LEAST_EDGE_WORDS:
            found.append((number, _hash(b" ".join([b"\5", *own])), _EDGE))
    return found


def parse(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """A row per line and mark: key (of the text), total, line (from 0), size, mark, kind.

    Marks are the line's templates and anchors. Sizes are in code points, total is that of all lines.
    """

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns: tuple[list, ...] = ([], [], [], [], [], [])
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            lines = (text or "").split("\n")
            total = sum(map(len, lines))
            marks = short_marks(lines, least_words)
            for number, line in enumerate(lines):
                coded = line.encode("utf-8", "replace")
                marks += [(number, mark, _TEMPLATE) for mark in templates(coded, least_words)]
                marks += [(number, mark, _ANCHOR) for mark in anchors(coded, least_words)]
            for number, mark, kind in marks:
                for column, value in zip(columns, (key, total, number, len(lines[number]), mark, kind), strict=True):
                    column.append(value)
        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int32())
        arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
        return pa.RecordBatch.from_arrays(arrays, ["key", "total", "line", "size", "mark", "kind"])

    rows = docs.select(F.xxhash64("text").alias("key"), "text")
    return map_batches(rows, each, "key long, total int, line int, size int, mark long, kind int")


def surrounded(key: int, total: int, marks: list[tuple[int, int, int, int, int]], least: int) -> list[tuple[int, int, int, bool, bool]]:
    """The templates of one text that stand in surroundings: (template, line, surroundings, whether ample, whether of an edge).

    `marks` are those that other texts share: (line, size, mark, kind, number of
    texts). A line's surroundings are the lines that at most one in `least` of
    the template's texts share. They are named by the text if it has enough
    lines of its own, else by the rarest mark, which copies have in common.
    """
    spread: dict[int, tuple[int, int, int]] = {}
    for line, size, mark, _, texts in marks:
        spread[line] = max(spread.get(line, (0, 0, 0)), (texts, mark, size))
    own = total - sum(size for _, _, size in spread.values())
    name = key if own >= LEAST_REST * total else min(spread.values())[1]
    shared = sorted((texts, size) for texts, _, size in spread.values())
    reach, rest = [texts for texts, _ in shared], list(accumulate((size for _, size in shared), initial=own))
    found = []
    for line, _, mark, kind, texts in marks:
        around = rest[bisect_right(reach, texts // least)]
        if kind != _ANCHOR and around >= LEAST_REST * total:
            found.append((mark, line, name, kind == _TEMPLATE and around >= AMPLE_REST * total, kind == _EDGE))
    return found


def _in_surroundings(parsed: DataFrame, least: int) -> DataFrame:
    """The rows of `surrounded` for all texts: key, template, line, around, ample, edge."""
    spread = parsed.select("mark", "key").distinct().groupBy("mark").agg(F.count("*").alias("texts")).where("texts > 1")
    marks = F.collect_set(F.struct("line", "size", "mark", "kind", "texts")).alias("marks")
    shared = parsed.join(spread, "mark").groupBy("key", "total").agg(marks)

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for key, total, *lists in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            rows += [(key, *found) for found in surrounded(key, total, list(zip(*lists, strict=True)), least)]
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.bool_(), pa.bool_())
        columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
        arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
        return pa.RecordBatch.from_arrays(arrays, ["key", "template", "line", "around", "ample", "edge"])

    lists = [f"marks.{name}" for name in ("line", "size", "mark", "kind", "texts")]
    return map_batches(shared.select("key", "total", *lists), each, "key long, template long, line int, around long, ample boolean, edge boolean")


def without_recurring_lines(
    docs: DataFrame,
    least_words: int = LEAST_WORDS,
    least_surroundings: int = LEAST_SURROUNDINGS,
    many_surroundings: int = MANY_SURROUNDINGS,
) -> DataFrame:
    """`docs` without the lines whose template recurs in `least_surroundings` different surroundings.

    Slight surroundings, of less than a fifth of a document's text, count only
    if there are `many_surroundings`, and passages of lines of fewer than
    `least_words` words need as many. A short first or last line needs that many
    and one document in `ONE_EDGE_IN`. Lines without letters stay, and so do lines of a
    document that is a copy: one with next to no text but what as many others
    share. The text of changed rows is rebuilt from its other lines, in order,
    and n_chars, if there is such a column, is counted anew; all other columns stay.

    No row is dropped. Null and empty texts stay as they are; equal texts count
    as one document and change alike; an empty table stays empty.
    """
    found = durable(_in_surroundings(durable(parse(docs, least_words)), least_surroundings))
    often = max(many_surroundings, docs.count() // ONE_EDGE_IN)
    recurring = (
        found.groupBy("template", "around")
        .agg(F.max(F.col("ample").cast("int")).alias("ample"), F.first("edge").alias("edge"))
        .groupBy("template")
        .agg(F.count("*").alias("all"), F.sum("ample").alias("ample"), F.first("edge").alias("edge"))
        .where((F.col("ample") >= least_surroundings) | (F.col("all") >= F.when(F.col("edge"), often).otherwise(many_surroundings)))
    )
    recurring = durable(recurring.select("template"))
    if recurring.count() <= BROADCAST_TEMPLATES:
        recurring = F.broadcast(recurring)
    key = unused_name(docs, "key")
    lines = f"{key}_lines"
    dropped = (
        found.join(recurring, "template", "left_semi")
        .groupBy(F.col("key").alias(key))
        .agg(F.collect_set("line").alias(lines))
    )
    marked = docs.withColumn(key, F.xxhash64("text")).join(dropped, key, "left")
    changes = F.col(lines).isNotNull()
    rest = F.filter(F.split("text", "\n"), lambda _, number: ~F.array_contains(lines, number))
    text = F.when(changes, F.array_join(rest, "\n")).otherwise(F.col("text"))
    columns = {"text": text}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        columns["n_chars"] = F.when(changes, F.char_length(text).cast(kind)).otherwise(F.col("n_chars"))
    return marked.withColumns(columns).select(*docs.columns)


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that recur across them."""
    return without_recurring_lines(table(spark, tables_dir, "documents"))
