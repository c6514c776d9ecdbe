"""The two ingest streams and their shared lifecycle.

Bronze and silver each read the log on their own, with their own checkpoint
and position: silver never waits for bronze, and a restart of one does not
touch the other. Both are stateless and append-only.
"""

from __future__ import annotations

import logging
import time

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from adlake.config import LakeConfig, use_utc
from adlake.operators import bronze_project, to_silver
from adlake.schemas import SILVER_PARTITION
from adlake.sources.log import ClickLog
from adlake.sources.sinks import AVAILABLE_NOW, stream_to_parquet, stream_to_table
from adlake.sources.tables import create_silver_table

log = logging.getLogger(__name__)

BRONZE_QUERY_NAME = "kafka-to-bronze-clicks"

# Trigger argument meaning "use the job's configured trigger".
DEFAULT = "default"


def log_to_bronze(click_log: ClickLog, cfg: LakeConfig, trigger: str | None = None) -> StreamingQuery:
    """Archive every log record as a bronze row in an unpartitioned Parquet directory.

    Without a trigger, micro-batches run back to back.
    """
    return stream_to_parquet(
        bronze_project(click_log.read_stream(**cfg.source_options)),
        cfg.bronze_path,
        cfg.bronze_checkpoint,
        trigger=trigger,
        query_name=BRONZE_QUERY_NAME,
    )


def log_to_silver(
    spark: SparkSession, click_log: ClickLog, cfg: LakeConfig, trigger: str | None = DEFAULT
) -> StreamingQuery:
    """Parse, type and validate clicks into the date-partitioned silver table.

    Creates the namespace and table if absent, then appends on the configured
    processing-time trigger (15 seconds by default). Bad records drop only
    their own row; late clicks are kept however late.
    """
    use_utc(spark)
    create_silver_table(spark, cfg)
    return stream_to_table(
        to_silver(click_log.read_stream(**cfg.source_options)),
        cfg.silver_name,
        cfg.silver_checkpoint,
        query_name=cfg.silver_query_name,
        trigger=cfg.silver_trigger if trigger == DEFAULT else trigger,
        partition_by=[SILVER_PARTITION],
        provider=cfg.provider,
    )


def drain(query: StreamingQuery, bounded: bool = False, stop: bool = True) -> None:
    """Wait until a stream has processed everything available, then stop it.

    A bounded (``availableNow``) run stops by itself; an unbounded one is
    stopped once caught up. A failed stream raises here.
    """
    if bounded:
        query.awaitTermination()
    else:
        query.processAllAvailable()
        if stop:
            query.stop()
    error = query.exception()
    if error is not None:
        raise error


class LakeStreams:
    """Bronze and silver ingest from one log, started and stopped together.

    If silver fails to start, bronze is stopped before the error propagates,
    so no orphan stream is left. Stopping leaves the Spark session running.
    """

    def __init__(
        self,
        spark: SparkSession,
        click_log: ClickLog,
        cfg: LakeConfig,
        bronze_trigger: str | None = None,
        silver_trigger: str | None = DEFAULT,
    ):
        self.spark = spark
        self.click_log = click_log
        self.cfg = cfg
        self.bronze_trigger = bronze_trigger
        self.silver_trigger = silver_trigger
        self.bronze: StreamingQuery | None = None
        self.silver: StreamingQuery | None = None

    def start(self) -> LakeStreams:
        self.bronze = log_to_bronze(self.click_log, self.cfg, self.bronze_trigger)
        try:
            self.silver = log_to_silver(self.spark, self.click_log, self.cfg, self.silver_trigger)
        except Exception:
            self.bronze.stop()
            self.bronze = None
            raise
        return self

    def is_running(self) -> bool:
        return all(q is not None and q.isActive for q in (self.bronze, self.silver))

    def drain(self) -> None:
        """Let both streams catch up with the log, then stop them."""
        try:
            for query, trigger in ((self.bronze, self.bronze_trigger), (self.silver, self.silver_trigger)):
                if query is not None:
                    drain(query, bounded=trigger == AVAILABLE_NOW, stop=False)
        finally:
            self.stop()

    def supervise(self, max_restarts: int = 3, poll_seconds: int = 10, healthy_seconds: float = 600.0) -> None:
        """Keep both streams running until they are stopped.

        A stream that fails is started again from its checkpoint, so it resumes
        after its last committed micro-batch and loses or repeats nothing. Each
        restart waits twice as long as the one before. Once the streams have run
        for ``healthy_seconds``, earlier failures no longer count. After more than
        ``max_restarts`` failures that do, both streams are stopped and the last
        error is raised. Returns when both streams have stopped cleanly.
        """
        restarts, last_failure = 0, time.monotonic()
        while True:
            try:
                self.spark.streams.awaitAnyTermination(poll_seconds)
            except StreamingQueryException:
                pass  # each failed query is found and handled below
            self.spark.streams.resetTerminated()
            failed = [
                (name, query)
                for name, query in (("bronze", self.bronze), ("silver", self.silver))
                if query is not None and not query.isActive and query.exception() is not None
            ]
            if not failed and not any(q is not None and q.isActive for q in (self.bronze, self.silver)):
                return
            if failed:
                if time.monotonic() - last_failure > healthy_seconds:
                    restarts = 0
                last_failure = time.monotonic()
            for name, query in failed:
                restarts += 1
                log.error("%s stream failed (%d of %d restarts): %s", name, restarts, max_restarts, query.exception())
                if restarts > max_restarts:
                    self.stop()
                    raise query.exception()
                time.sleep(min(2 ** (restarts - 1), 60))
                if name == "bronze":
                    self.bronze = log_to_bronze(self.click_log, self.cfg, self.bronze_trigger)
                else:
                    self.silver = log_to_silver(self.spark, self.click_log, self.cfg, self.silver_trigger)

    def stop(self) -> None:
        errors = []
        for query in (self.bronze, self.silver):
            if query is None:
                continue
            try:
                query.stop()
            except Exception as error:  # keep stopping the other stream
                log.error("stopping %s failed: %s", query.name, error)
                errors.append(error)
        if errors:
            raise errors[0]
