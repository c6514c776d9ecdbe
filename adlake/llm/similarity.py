"""Exact similarity join of documents on their sets of five-word shingles.

Two sets are linked if their Jaccard similarity reaches a threshold. The join
finds the groups of documents that links connect, and misses no link:

1. Shingles get one global order, rare ones first. Linked sets then share a
   shingle among the first quarter or so of each, their prefixes, so only
   prefixes are shuffled, and equal sets count as one.
2. Sets that share several prefix shingles with a common partner form a family,
   and so do families of which one holds enough shingles of a set of the other.
   Within a family sets are compared in cells of bounded size: in a large one
   first with one set that represents it, and then only those not linked to it
   with all others. So near copies of one text cost in proportion to their number. A cell
   keeps index lists from shingle to sets, ordered by size, so that lists are
   skipped up to the first set large enough. A set's overlaps are derived from
   those of the similar set before it: only lists of shingles that one of the
   two lacks are read. A cell returns a spanning forest of its links.
3. Sets of different families that share enough of their prefixes for a link to
   be possible at all are compared in cells of two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.llm.frames import durable, row_key, slices, table, unused_name
from adlake.llm.shingles import shingle_sets

# The threshold as a fraction: 100 * intersection >= 75 * union.
PART, WHOLE = 3, 4
# The global order ranks shingles by how often their slot of this table is hit.
ORDER_SLOTS = 1 << 18
_CHUNK = 1 << 14
CELL = 512
PREFIX_ROWS_PER_TASK = 1_000_000
# Ids of 8 bytes each.
BROADCAST_IDS = 1_000_000


def _sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    data = [(text or "").encode("utf-8", "replace") for text in texts]
    for start, end in slices([len(text) for text in data]):
        yield from shingle_sets(data[start:end])


def _name(shingles: np.ndarray) -> int:
    """A set's name: equal sets have equal names."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63


def _prefix(size: int) -> int:
    return size - -(-PART * size // WHOLE) + 1


def describe(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, key, size, name of its set; and per task, hits of the order table.

    Table rows have a `chunk` number and `hits`; document rows have neither.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = np.zeros(ORDER_SLOTS, dtype=np.int32)
        for batch in batches:
            sizes, names = [], []
            for shingles in _sets(batch.column(2).to_pylist()):
                np.add.at(hits, (shingles % np.uint64(ORDER_SLOTS)).astype(np.int64), 1)
                sizes.append(len(shingles))
                names.append(_name(shingles))
            n = len(sizes)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.list_(pa.int32()))],
                columns,
            )
        chunks = hits.reshape(-1, _CHUNK)
        n = len(chunks)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(n, pa.int64())] * 4 + [pa.array(range(n), pa.int32()), pa.array(list(chunks), pa.list_(pa.int32()))], columns
        )

    columns = ["doc_id", "key", "size", "name", "chunk", "hits"]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("key"), "text")
    return rows.mapInArrow(run, "doc_id long, key long, size long, name long, chunk int, hits array<int>")


def shared_prefixes(docs: DataFrame, order: np.ndarray, tasks: int) -> DataFrame:
    """Prefix shingles that several sets share: shingle, name, size, and first, the least name among them.

    Tasks exchange packed arrays, one row per batch and bucket, not a row per shingle.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(order)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            shingles, names, sizes = [], [], []
            for each in _sets(batch.column(0).to_pylist()):
                name = _name(each)
                if len(each) and name not in seen:
                    seen.add(name)
                    rank = ranks.value[(each % np.uint64(ORDER_SLOTS)).astype(np.int64)]
                    shingles.append(each[np.lexsort((each, rank))[: _prefix(len(each))]])
                    names.append(name)
                    sizes.append(len(each))
            if not names:
                continue
            counts = [len(each) for each in shingles]
            packed = np.empty(sum(counts), dtype=_ENTRY)
            packed["shingle"] = np.concatenate(shingles).view(np.int64)
            packed["name"] = np.repeat(np.array(names, np.int64), counts)
            packed["size"] = np.repeat(np.array(sizes, np.int32), counts)
            bucket = (packed["shingle"].view(np.uint64) >> np.uint64(20)) % np.uint64(tasks)
            rows = np.argsort(bucket, kind="stable")
            parts = np.split(packed[rows], np.searchsorted(bucket[rows], np.arange(1, tasks, dtype=np.uint64)))
            filled = [i for i, part in enumerate(parts) if len(part)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(filled, pa.int32()), pa.array([parts[i].tobytes() for i in filled], pa.binary())], ["bucket", "entries"]
            )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.frombuffer(entry, dtype=_ENTRY) for batch in batches for entry in batch.column(1).to_pylist()]
        if not parts:
            return
        entries = np.concatenate(parts)
        parts.clear()
        entries = entries[np.lexsort((entries["name"], entries["shingle"]))]
        new = np.concatenate(([True], (entries["shingle"][1:] != entries["shingle"][:-1]) | (entries["name"][1:] != entries["name"][:-1])))
        entries = entries[new]
        starts = np.flatnonzero(np.concatenate(([True], entries["shingle"][1:] != entries["shingle"][:-1])))
        counts = np.diff(np.append(starts, len(entries)))
        first = np.repeat(entries["name"][starts], counts)
        shared = np.repeat(counts > 1, counts)
        entries, first = entries[shared], first[shared]
        for at in range(0, len(entries), 100_000):
            some = entries[at : at + 100_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.ascontiguousarray(some[c])) for c in ("shingle", "name", "size")] + [pa.array(first[at : at + 100_000])],
                ["shingle", "name", "size", "first"],
            )

    parts = docs.select("text").mapInArrow(split, "bucket int, entries binary").repartition(tasks, "bucket")
    return parts.mapInArrow(gather, "shingle long, name long, size int, first long")


_ENTRY = np.dtype([("shingle", np.int64), ("name", np.int64), ("size", np.int32)])


def components(links: DataFrame) -> DataFrame:
    """The connected groups of an undirected graph of `links` (a, b): name, root (the least name in reach).

    Each round gives every node the least root among its neighbours, then that
    root's own root, so the rounds grow with the logarithm of a path's length.
    """
    # Both directions come from one reading of the links: which of them connect a cell may differ between two.
    both = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    links = durable(links.where("a != b").select(F.inline(both)).distinct())
    roots = durable(links.groupBy(F.col("a").alias("name")).agg(F.least(F.min("b"), F.col("a")).alias("root")))
    while True:
        around = links.join(roots, F.col("b") == F.col("name")).groupBy(F.col("a").alias("name")).agg(F.min("root").alias("near"))
        met = roots.join(around, "name").select("name", F.col("root").alias("old"), F.least("root", "near").alias("via"))
        above = roots.select(F.col("name").alias("via"), F.col("root").alias("top"))
        step = durable(met.join(above, "via", "left").select("name", "old", F.least("via", F.coalesce("top", "via")).alias("root")))
        roots = step.select("name", "root")
        if step.where("old != root").isEmpty():
            return roots


def _bounded(ids: DataFrame) -> DataFrame:
    """`ids`, marked for broadcast if there are few enough of them; otherwise joins shuffle it."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _relatives(shared: DataFrame, family: DataFrame) -> DataFrame:
    """Links (a, b) between families of which a set shares enough prefix shingles with any members of the other.

    Each shingle is counted for the least family that has it, so a family of
    any size adds one row per set and shingle, not one per pair of sets. All sets
    with a shingle that more than a cell's worth of sets share are related.
    """
    placed = shared.join(_bounded(family), "name", "left").select("shingle", "name", "size", F.coalesce("root", "name").alias("family"))
    least = placed.groupBy("shingle").agg(F.min("family").alias("least"), F.count("*").alias("sets"))
    return (
        placed.join(least, "shingle")
        .where("family != least")
        .groupBy("name", "family", "least")
        .agg(F.count("*").alias("n"), F.first("size").alias("size"), F.max("sets").alias("sets"))
        .where((16 * F.col("n") >= F.col("size")) | (F.col("sets") > CELL))
        .select(F.col("family").alias("a"), F.col("least").alias("b"))
    )


def _families(shared: DataFrame) -> DataFrame:
    """The families of sets that share prefix shingles: name, root (the least name among them)."""
    near = (
        shared.where("name != first")
        .groupBy("name", "first")
        .agg(F.count("*").alias("n"), F.first("size").alias("size"))
        .where("16 * n >= size")
    )
    near = durable(near.select(F.col("name").alias("a"), F.col("first").alias("b")))
    return components(near.union(_relatives(shared, components(near))))


def _in_blocks(members: DataFrame, prefix: str = "") -> DataFrame:
    """`members` (root, name) with the block of each, and the number of blocks of its family."""
    sizes = members.groupBy("root").agg(F.ceil(F.count("*") / CELL).cast("int").alias(f"{prefix}blocks"))
    block = F.pmod(F.xxhash64("name"), F.col(f"{prefix}blocks")).cast("int")
    return members.join(_bounded(sizes), "root").withColumn(f"{prefix}block", block)


def _each_with_all(members: DataFrame) -> DataFrame:
    """Cells that compare every two members of a family."""
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        _in_blocks(members)
        .withColumn("other", others)
        .select(
            F.xxhash64("root", F.least("block", "other"), F.greatest("block", "other")).alias("cell"),
            F.when(F.col("block") != F.col("other"), (F.col("block") > F.col("other")).cast("int")).alias("part"),
            "name",
        )
    )


def _across_parts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cells that compare every set of `left` (root, name) with every one of the same family in `right`."""
    sides = []
    left, right = _in_blocks(left, "l"), _in_blocks(right, "r")
    for part, (own, other, blocks) in enumerate(((left, right, "rblocks"), (right, left, "lblocks"))):
        counts = other.select("root", blocks).distinct()
        number = F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
        placed = own.join(_bounded(counts), "root").withColumn("rblock" if part == 0 else "lblock", number)
        sides.append(placed.select(F.xxhash64("root", "lblock", "rblock", F.lit("across")).alias("cell"), F.lit(part).alias("part"), "name"))
    return sides[0].unionByName(sides[1])


def _strangers(shared: DataFrame, family: DataFrame) -> DataFrame:
    """Cells of two sets of different families that may be linked."""
    placed = shared.join(_bounded(family), "name", "left").select("shingle", "name", "size", F.coalesce("root", "name").alias("family"))
    mixed = placed.groupBy("shingle").agg(F.min("family").alias("low"), F.max("family").alias("high")).where("low != high")
    placed = placed.join(mixed.select("shingle"), "shingle", "left_semi")
    other = placed.select("shingle", *[F.col(c).alias(f"{c}2") for c in ("name", "size", "family")])
    alike = (F.col("size") * WHOLE >= F.col("size2") * PART) & (F.col("size2") * WHOLE >= F.col("size") * PART)
    overlap = F.ceil(PART * (F.col("size") + F.col("size2")) / (PART + WHOLE))
    # A prefix shingle that the other prefix lacks is missing from the other set, for the prefix that ends first.
    least = [overlap - F.col(size) + F.floor(F.col(size) / WHOLE) + 1 for size in ("size", "size2")]
    return (
        placed.join(other, "shingle")
        .where((F.col("name") < F.col("name2")) & (F.col("family") != F.col("family2")) & alike)
        .groupBy("name", "name2", "size", "size2")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= F.least(*least))
        .select(F.xxhash64("name", "name2").alias("cell"), F.lit(None).cast("int").alias("part"), F.explode(F.array("name", "name2")).alias("name"))
    )


def linked(sets: list[np.ndarray], parts: list[int | None]) -> list[tuple[int, int]]:
    """A spanning forest of the links among `sets`, as pairs of positions.

    Sets are compared if their `parts` differ or are null.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    side = np.array([-1 if parts[i] is None else parts[i] for i in order])
    _, codes = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    owner = np.repeat(np.arange(len(order)), sizes)
    coded = np.split(codes, np.cumsum(sizes)[:-1])
    rows = np.argsort(codes, kind="stable")  # each shingle's list is in order of set size
    lists, begins = owner[rows], np.concatenate(([0], np.cumsum(np.bincount(codes))))

    places = codes[rows] * len(order) + lists

    def overlaps(shingles: np.ndarray, least: int) -> np.ndarray:
        """How many of `shingles` each set after `least` holds; smaller sets are skipped."""
        starts = np.searchsorted(places, shingles * len(order) + least, side="right")
        counts = begins[shingles + 1] - starts
        at = np.repeat(starts - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(counts.sum())
        return np.bincount(lists[at], minlength=len(order))

    root = list(range(len(order)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    forest, before, common = [], np.empty(0, np.int64), np.zeros(len(order), np.int64)
    for i, shingles in enumerate(coded):
        gone = np.setdiff1d(before, shingles, assume_unique=True)
        come = np.setdiff1d(shingles, before, assume_unique=True)
        if len(gone) + len(come) < len(shingles):
            common = common + (overlaps(come, i) if len(come) else 0) - (overlaps(gone, i) if len(gone) else 0)
        else:
            common = overlaps(shingles, i)
        before = shingles
        enough = WHOLE * common >= PART * (sizes + sizes[i] - common)
        enough[: i + 1] = False
        for j in np.flatnonzero(enough & ((side != side[i]) | (side < 0))).tolist():
            a, b = top(i), top(j)
            if a != b:
                root[b] = a
                forest.append((order[i], order[j]))
    return forest


def links(docs: DataFrame, described: DataFrame, shared: DataFrame) -> DataFrame:
    """Pairs of names (a, b) that connect all sets that are linked."""
    family = durable(_families(shared))
    strangers = durable(_strangers(shared, family))
    sets = durable(_shingles_of(docs, described, family.select("name").union(strangers.select("name")).distinct()))
    large = _bounded(durable(family.groupBy("root").agg(F.count("*").alias("n")).where(F.col("n") > CELL).select("root")))
    crowd = family.join(large, "root", "left_semi")
    by_root = durable(compare(_across_parts(crowd.where("name != root"), crowd.where("name = root")), sets))
    known = by_root.select(F.explode(F.array("a", "b")).alias("name")).distinct()
    apart = durable(crowd.where("name != root").join(_bounded(known), "name", "left_anti").select("root", "name"))
    rest = _each_with_all(family.join(large, "root", "left_anti").unionByName(apart)).unionByName(strangers)
    if not apart.isEmpty():
        rest = rest.unionByName(_across_parts(apart, crowd.join(_bounded(known), "name", "left_semi")))
    return by_root.unionByName(compare(rest, sets))


def _shingles_of(docs: DataFrame, described: DataFrame, names: DataFrame) -> DataFrame:
    """The shingles of the sets in `names`, each read from one text that has them."""
    wanted = durable(described.join(names, "name", "left_semi").groupBy("name").agg(F.min("key").alias("key")))
    texts = docs.select(row_key().alias("key"), "text").join(_bounded(wanted), "key").select("name", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles.tobytes() for shingles in _sets(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["name", "shingles"])

    return texts.mapInArrow(encode, "name long, shingles binary").dropDuplicates(["name"])


def compare(cells: DataFrame, sets: DataFrame) -> DataFrame:
    """Compare the sets of every cell: pairs of names (a, b) that connect what is linked in it.

    `cells` has rows (cell, part, name); sets of a cell are compared if their parts differ or are null.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, rows = None, {}
        for batch in batches:
            found = []
            for at, part, name, shingles in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if at != cell:
                    found += _named(rows)
                    cell, rows = at, {}
                rows[name] = (part, np.frombuffer(shingles, np.uint64))
            yield _pairs(found)
        yield _pairs(_named(rows))

    placed = cells.join(sets, "name").select("cell", "part", "name", "shingles")
    return placed.repartition("cell").sortWithinPartitions("cell").mapInArrow(each, "a long, b long")


def _named(rows: dict[int, tuple[int | None, np.ndarray]]) -> list[tuple[int, int]]:
    names = list(rows)
    if len(names) < 2:
        return []
    return [(names[i], names[j]) for i, j in linked([rows[n][1] for n in names], [rows[n][0] for n in names])]


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*found, strict=True) if found else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def similar_documents(docs: DataFrame) -> DataFrame:
    """Groups of `docs` (doc_id, text) that links connect: doc_id, key, n_shingles, component_id, first_key.

    `component_id` is the smallest doc_id that a document reaches over links, its
    own included. A text with fewer than five words has its whole word sequence
    as its only shingle. A null text, and one without words, has no shingles and
    is linked with nothing. Each row gives one row, repeats included; null ids
    never name a group unless it has no other; an empty table gives an empty
    result; other columns are ignored. `key` identifies the row's id and text,
    and `first_key` is the least key among the group's rows of the smallest id.
    """
    described = durable(describe(docs))
    hits = described.where("chunk is not null").select("chunk", F.posexplode("hits").alias("at", "n"))
    table_rows = hits.groupBy((F.col("chunk") * _CHUNK + F.col("at")).alias("slot")).agg(F.sum("n").alias("n")).toPandas()
    order = np.zeros(ORDER_SLOTS, dtype=np.int64)
    order[table_rows["slot"]] = table_rows["n"]
    described = described.where("chunk is null").select("doc_id", "key", "size", "name")

    tasks = int(order.sum()) // WHOLE // PREFIX_ROWS_PER_TASK + 1
    tasks = max(tasks, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    shared = durable(shared_prefixes(docs, order, tasks))
    roots = components(links(docs, described, shared))

    grouped = described.join(roots, "name", "left").withColumn(
        "group", F.when(F.col("size") > 0, F.coalesce("root", "name"))
    )
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first")
    least = grouped.where("group is not null").groupBy("group").agg(first)
    return grouped.join(least, "group", "left").select(
        "doc_id",
        "key",
        F.col("size").alias("n_shingles"),
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.coalesce("first.key", "key").alias("first_key"),
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of `docs` with one row kept of every group of similar ones: one with the smallest doc_id.

    All columns stay as they are. Texts without words are all kept. Of rows that
    repeat both id and text, any one stays.
    """
    key = unused_name(docs, "key")
    rows = similar_documents(docs).where("n_shingles > 0").groupBy(F.col("key").alias(key), (F.col("key") == F.col("first_key")).alias("first"))
    leaving = durable(rows.agg(F.count("*").alias("n")).where("n > 1 or not first"))
    keyed = docs.withColumn(key, row_key())
    repeated = keyed.join(leaving.where("first").select(key), key, "left_semi").dropDuplicates([key])
    return keyed.join(leaving.select(key), key, "left_anti").unionByName(repeated).select(*docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of similar documents over all documents."""
    return similar_documents(table(spark, tables_dir, "documents")).select("doc_id", "n_shingles", "component_id")
