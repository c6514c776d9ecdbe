"""Where the lake writes: Parquet directories and catalog tables.

Stream sinks append with a checkpoint directory each, so a restart resumes
exactly where the last committed micro-batch ended. A sink and its checkpoint
are one unit: a new checkpoint on an old file sink would skip batch ids the
sink has already seen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from adlake.sources.tables import set_location

# Trigger value for a bounded run: process what is available at start, then stop.
AVAILABLE_NOW = "availableNow"


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """Apply a trigger: None runs micro-batches back to back, ``availableNow``
    runs a bounded catch-up, and a duration such as ``15 seconds`` sets a
    processing-time interval."""
    if trigger is None:
        return writer
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def _by_partition(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Bring rows of one partition value together before they are written.

    Otherwise each task of a micro-batch writes a file per value it meets.
    Spark sizes the write tasks from the shuffled data, and splits large values.
    """
    return stream.hint("rebalance", *columns) if columns else stream


def stream_to_parquet(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str | None = None,
    partition_by: Sequence[str] = (),
    query_name: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet directory; each input row lands exactly once."""
    writer = _by_partition(stream, partition_by).writeStream.format("parquet").outputMode("append")
    writer = writer.option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    return with_trigger(writer, trigger).start(path)


def stream_to_table(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    query_name: str,
    trigger: str | None = None,
    partition_by: Sequence[str] = (),
    provider: str = "parquet",
) -> StreamingQuery:
    """Append a named stream to an existing catalog table.

    For a Parquet table the partition columns are passed to the writer too, so
    files land under one directory per partition value.
    """
    writer = _by_partition(stream, partition_by).writeStream.queryName(query_name).outputMode("append")
    writer = writer.option("checkpointLocation", checkpoint)
    if provider != "parquet":
        writer = writer.format(provider)
    elif partition_by:
        writer = writer.partitionBy(*partition_by)
    return with_trigger(writer, trigger).toTable(table)


def overwrite_table(
    frame: DataFrame,
    table: str,
    location: str | None = None,
    nonempty: DataFrame | None = None,
) -> bool:
    """Replace an unpartitioned table's content, all at once for its readers.

    A Parquet table takes a new folder as ``location``: the rows are written
    there, and the table then points to it. Readers that opened the old folder
    keep it. Without ``location`` the table's own format replaces the rows.
    An empty result replaces nothing and leaves the table as it was. Emptiness
    is checked on ``nonempty`` when given, a cheap input that is empty exactly
    when ``frame`` is, so the result is computed once. Returns whether it wrote.
    """
    probe = frame if nonempty is None else nonempty
    if probe.isEmpty():
        return False
    if location is None:
        frame.writeTo(table).overwritePartitions()
    else:
        frame.write.parquet(location)
        set_location(frame.sparkSession, table, location)
    return True


def overwrite_parquet(frame: DataFrame, path: str) -> None:
    """Replace a Parquet directory with ``frame``; an empty frame leaves no rows."""
    frame.write.mode("overwrite").parquet(path)
