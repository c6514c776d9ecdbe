"""Helpers the operators share: row keys, batch mapping, durable intermediate results."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.config import scratch_root

SLICE_BYTES = 1 << 18


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def row_key(key: str = "doc_id", text: str = "text") -> Column:
    """A 64-bit key of a row's id and text.

    Rows that repeat both get the same key, and every operator decides the same
    for them; rows that share only the id stay apart.
    """
    return F.xxhash64(F.col(key), F.col(text))


def unused_name(frame: DataFrame, stem: str) -> str:
    """A column name that no column of `frame` has, in any letter case."""
    taken = {column.lower() for column in frame.columns}
    name = f"_{stem}"
    while name.lower() in taken:
        name = f"_{name}"
    return name


def map_batches(frame: DataFrame, each: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply `each` to every Arrow batch of `frame`, inside its own tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield each(batch)

    return frame.mapInArrow(run, schema)


def slices(sizes: list[int], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges whose sizes add up to about `limit`; one large item gets its own."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def durable(frame: DataFrame) -> DataFrame:
    """`frame`, computed once and stored as a table in the shared checkpoint folder.

    Later steps read the stored rows, so a lost executor costs no recomputation
    of what came before, and plans stay short however many steps follow. The
    tables lie under ``corpus-steps`` and are of no use once the result that
    needed them is written.
    """
    spark = frame.sparkSession
    path = f"{scratch_root(spark)}/corpus-steps/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
