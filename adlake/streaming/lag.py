"""How far each ingest stream trails the end of the log.

The log's records are observed on their way into a stream: every micro-batch's
progress report then carries the highest offset it read from each partition. A
report is only made once its batch is committed. `record_positions` stores what
the reports of a running or stopped stream say, so the lag can be told later and
from any session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlake.config import LakeConfig
from adlake.schemas import COORDINATES
from adlake.sources.log import ClickLog

METRICS = "log-positions"
POSITIONS = "stream string, topic string, partition int, offset bigint"
_BEYOND = "beyond"


class ObservedLog:
    """A log whose streams report the highest offset that they read from each of its first `partitions` partitions."""

    def __init__(self, log: ClickLog, partitions: int):
        self._log = log
        self.partitions = partitions
        self.topic = log.topic

    def __getattr__(self, name: str):
        return getattr(self._log, name)

    def read_stream(self, **options: str) -> DataFrame:
        partition = F.col("partition")
        highest = [F.max(F.when(partition == p, F.col("offset"))).alias(str(p)) for p in range(self.partitions)]
        beyond = F.count_if(partition >= self.partitions).alias(_BEYOND)
        return self._log.read_stream(**options).observe(METRICS, *highest, beyond)


def record_positions(spark: SparkSession, cfg: LakeConfig, log: ObservedLog, **queries: StreamingQuery) -> None:
    """Store the positions that the given streams' progress reports hold, by the streams' names.

    Spark keeps the latest reports of a stream (``spark.sql.streaming.numRecentProgressUpdates``),
    so call this at least once for as many micro-batches, and after a stop.
    """
    rows = []
    for stream, query in queries.items():
        reports = [report.observedMetrics[METRICS].asDict() for report in query.recentProgress if METRICS in report.observedMetrics]
        if any(report[_BEYOND] for report in reports):
            raise ValueError(f"{stream} reads partitions beyond the first {log.partitions}; observe more of them")
        for partition in range(log.partitions):
            offsets = [report[str(partition)] for report in reports if report[str(partition)] is not None]
            if offsets:
                rows.append((stream, log.topic, partition, max(offsets)))
    if rows:
        spark.createDataFrame(rows, POSITIONS).coalesce(1).write.mode("append").parquet(cfg.positions_path)


def stream_lag(log: DataFrame, positions: DataFrame, streams: tuple[str, ...] = ("bronze", "silver")) -> DataFrame:
    """Per stream and partition of `log`: committedOffset, endOffset and lag, all in offsets.

    A position is the offset after the last record. A stream that has committed
    nothing in a partition stands at its first record.
    """
    keys = ["topic", "partition"]
    ends = log.groupBy(*keys).agg(F.min("offset").alias("first"), (F.max("offset") + 1).alias("endOffset"))
    every = ends.withColumn("stream", F.explode(F.array(*[F.lit(stream) for stream in streams])))
    committed = positions.groupBy("stream", *keys).agg((F.max("offset") + 1).alias("committed"))
    at: Column = F.coalesce("committed", "first")
    return every.join(committed, ["stream", *keys], "left").select(
        "stream", *keys, at.alias("committedOffset"), "endOffset", (F.col("endOffset") - at).alias("lag")
    )


def lake_lag(spark: SparkSession, cfg: LakeConfig, log: ClickLog) -> DataFrame:
    """The lag of a lake's streams by the positions recorded so far."""
    return stream_lag(log.read().select(*COORDINATES), spark.read.schema(POSITIONS).parquet(cfg.positions_path))
