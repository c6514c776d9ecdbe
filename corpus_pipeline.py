"""From raw documents to packed training sequences.

Five stages, each a function (spark, docs, tables_dir) -> DataFrame over all
that the stage before it kept. `run` writes each stage's result as Parquet in
the shared folder and reads it again as the next one's documents, so a lost
executor never costs more than the current stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from adlake.config import scratch_root
from adlake.llm import decontamination, lines, packing, quality, similarity
from adlake.llm.frames import table
from adlake.llm.tokens import tokenizer_path


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    trees = quality.learn(docs, table(spark, tables_dir, "labels"))
    return quality.accepted(docs, trees)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that recur across them."""
    return lines.without_recurring_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of similar ones."""
    return similarity.one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that do not repeat benchmark items."""
    return decontamination.decontaminated(docs, table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens, placed in training sequences."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("quality", keep_good),
    ("recurring lines", drop_recurring_lines),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of `tables_dir`; returns the packed pieces."""
    folder = f"{scratch_root(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stored = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
