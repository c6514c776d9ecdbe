"""Benchmark decontamination: documents that repeat passages of test items.

Every run of `WIDTH` consecutive words of a test item is a window; an item with
fewer words is one window. Documents are scanned for these windows inside the
tasks that read them: a hash of some of a window's words is looked up in the
broadcast set of test windows, and all its words are compared on a match. A test set too large to
broadcast is joined by shuffling the hashes instead. Only DataFrame functions are used.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.llm.frames import row_key, table, unused_name

WIDTH = 13
# A broadcast window takes about 150 bytes.
BROADCAST_WINDOWS = 500_000
# A document is contaminated if one word in this many lies in a test passage.
ONE_IN = 20


_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 if it is null."""
    return F.coalesce(F.size(F.array_remove(F.split(text, _SEPARATORS), "")), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text: runs of letters, digits and all characters beyond ASCII, with A-Z as a-z."""
    plain = F.octet_length(text) == F.char_length(text)
    # lower() is the faster of the two, but also changes letters beyond ASCII.
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.array_remove(F.split(lowered, _SEPARATORS), "")


def _key(tokens: Column, start: Column, width: int) -> Column:
    """Hash of four words spread over the `width` words from `start` (from 0), by which a window is looked up."""
    return F.xxhash64(*[F.get(tokens, start + F.lit(j)) for j in sorted({i * (width - 1) // 3 for i in range(4)})])


def _keys(tokens: Column, width: int) -> Column:
    """The keys of all runs of `width` words, in order."""
    last = F.size(tokens) - width
    keys = F.transform(F.sequence(F.lit(0), last), lambda i: _key(tokens, i, width))
    return F.when(last >= 0, keys).otherwise(F.array().cast("array<bigint>"))


def test_windows(benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """Distinct windows of `benchmark` (item_id, text): hash (its key), width, gram, items (ids as text)."""
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    size = F.least(F.lit(width), F.size("words"))
    starts = F.sequence(F.lit(1), F.size("words") - size + 1)
    runs = items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("run"))
    key = F.coalesce(*[F.when(F.size("run") == n, _key(F.col("run"), F.lit(0), n)) for n in range(1, width + 1)])
    gram = F.concat(F.array_join("run", " "), F.lit(" "))
    return (
        runs.select("item_id", key.alias("hash"), F.size("run").alias("width"), gram.alias("gram"))
        .groupBy("hash", "width", "gram")
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    )


def _hits(docs: DataFrame, benchmark: DataFrame, width: int) -> DataFrame:
    """Per row key with any match: the words hit (n_hit) and the ids of the items found."""
    windows = test_windows(benchmark, width)
    sizes = {row["width"]: row["n"] for row in windows.groupBy("width").agg(F.count("*").alias("n")).collect()}
    by_width = [F.struct(F.lit(n).alias("width"), _keys(F.col("words"), n).alias("keys")) for n in sorted(sizes) or [width]]
    # The outer forms, as the inner ones would first filter on the keys and so build them twice.
    scanned = (
        docs.select(row_key().alias("key"), words(F.col("text")).alias("words"))
        .select("key", "words", F.array(*by_width).alias("widths"))
        .select("key", "words", F.explode_outer("widths").alias("at"))
        .select("key", "words", "at.width", F.posexplode_outer("at.keys").alias("before", "hash"))
        .withColumn("start", F.col("before") + 1)
    )
    # Both end in a space and have as many words, so one starts with the other only if they are equal.
    same = F.concat(F.array_join(F.slice("words", F.col("start"), scanned["width"]), " "), F.lit(" ")).startswith(F.col("gram"))
    lookup = (scanned["hash"] == windows["hash"]) & (scanned["width"] == windows["width"])
    if sum(sizes.values()) <= BROADCAST_WINDOWS:
        found = scanned.join(F.broadcast(windows), lookup & same).select("key", "start", scanned["width"], "items")
    else:
        # Only keys and hashes are shuffled by window; texts are fetched for the matches alone.
        matches = scanned.drop("words").join(windows, lookup).select("key", "start", scanned["width"], "gram", "items")
        texts = docs.select(row_key().alias("key"), words(F.col("text")).alias("words"))
        same = F.concat(F.array_join(F.slice("words", F.col("start"), F.col("width")), " "), F.lit(" ")).startswith(F.col("gram"))
        found = matches.join(texts, "key").where(same)
    spans = F.array_sort(F.collect_set(F.struct(F.col("start"), (F.col("start") + F.col("width")).alias("end"))))
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda done, span: F.struct(
            (done["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], done["upto"]))).alias("n"),
            F.greatest(done["upto"], span["end"]).alias("upto"),
        ),
        lambda done: done["n"],
    )
    return (
        found.groupBy("key")
        .agg(spans.alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
        .select("key", covered.cast("long").alias("n_hit"), "items")
    )


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """What each of `docs` (doc_id, text) shares with `benchmark` (item_id, text).

    Returns per row: doc_id, n_words, n_hit (words inside any occurrence of a
    test window), n_items and items_sha256 (the items found, sorted as text and
    joined by commas) and contaminated (at least one word in `ONE_IN` is hit).

    A null or empty text has no words and is never contaminated; items without
    words match nothing, and items without an id are not listed. Repeated rows
    are each returned; an empty table on either side is allowed; other columns
    are ignored.
    """
    counted = docs.select("doc_id", row_key().alias("key"), word_count(F.col("text")).cast("long").alias("n_words"))
    hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(_hits(docs, benchmark, width), "key", "left").select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        ((hit > 0) & (ONE_IN * hit >= F.col("n_words"))).alias("contaminated"),
    )


def decontaminated(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """The rows of `docs` that are not contaminated, with all their columns unchanged."""
    key = unused_name(docs, "key")
    size = word_count(F.col("text"))
    hits = _hits(docs, benchmark, width).select(F.col("key").alias(key), F.col("n_hit").alias(f"{key}_hit"))
    kept = docs.withColumn(key, row_key()).join(hits, key, "left")
    return kept.where(F.col(f"{key}_hit").isNull() | (ONE_IN * F.col(f"{key}_hit") < size)).select(*docs.columns)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
