"""One lake end to end: its log, the ingest streams and the gold refresh.

`Lake` ties a `LakeConfig` to a log and runs the jobs in the order the lake
runs them. The runnable reports in this package build a fresh lake per run
under the shared scratch folder, deliver the given log records to its log and
read back what the jobs wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlake.config import DEFAULT_TOPIC, LakeConfig, fresh_lake, use_utc
from adlake.sources.log import ClickLog, ParquetLog
from adlake.sources.sinks import AVAILABLE_NOW
from adlake.sources.tables import read_bronze, read_gold, read_silver
from adlake.streaming.jobs import LakeStreams, drain, log_to_bronze, log_to_silver
from adlake.plans.refresh import silver_to_gold


class Lake:
    """A lake's configuration and log, with its jobs as methods.

    ``deliver`` appends records to the log; ``run_bronze``, ``run_silver`` and
    ``run_streams`` run the ingest streams until the log is drained;
    ``refresh_gold`` recomputes gold; ``bronze``, ``silver`` and ``gold`` read
    the stored layers.
    """

    def __init__(self, spark: SparkSession, cfg: LakeConfig, click_log: ClickLog):
        self.spark = spark
        self.cfg = cfg
        self.log = click_log

    @classmethod
    def fresh(cls, spark: SparkSession, label: str, topic: str = DEFAULT_TOPIC, **overrides) -> Lake:
        """An empty lake with a Parquet log, in a new folder under the scratch root."""
        use_utc(spark)
        cfg = fresh_lake(spark, label, **overrides)
        return cls(spark, cfg, ParquetLog(spark, cfg.path("log", topic), topic))

    def deliver(self, records: DataFrame) -> Lake:
        """Append records already on the topic (with their coordinates) to the log."""
        self.log.append_records(records)
        return self

    def run_bronze(self, trigger: str | None = AVAILABLE_NOW) -> Lake:
        drain(log_to_bronze(self.log, self.cfg, trigger), bounded=trigger == AVAILABLE_NOW)
        return self

    def run_silver(self, trigger: str | None = AVAILABLE_NOW) -> Lake:
        query = log_to_silver(self.spark, self.log, self.cfg, trigger)
        drain(query, bounded=trigger == AVAILABLE_NOW)
        return self

    def run_streams(self, trigger: str | None = AVAILABLE_NOW) -> Lake:
        """Run bronze and silver together until both have drained the log."""
        LakeStreams(self.spark, self.log, self.cfg, trigger, trigger).start().drain()
        return self

    def refresh_gold(self) -> bool:
        return silver_to_gold(self.spark, self.cfg)

    def bronze(self) -> DataFrame:
        return read_bronze(self.spark, self.cfg)

    def silver(self) -> DataFrame:
        return read_silver(self.spark, self.cfg)

    def gold(self) -> DataFrame:
        return read_gold(self.spark, self.cfg)
