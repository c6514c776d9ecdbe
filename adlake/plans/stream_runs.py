"""Reports that run the lake's streams and refreshes and read back what they wrote.

Each builds a fresh lake over the click log table and returns the stored
result. Reports about a restart or late data copy the log first, so that the
tail of the topic can arrive in it afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.config import PARTITIONED_PARQUET_TRIGGER
from adlake.operators import to_silver
from adlake.plans.lake import Lake
from adlake.plans.layer_views import lake_over_log, lake_with_log, lake_with_silver
from adlake.plans.refresh import silver_to_gold_parquet
from adlake.schemas import ENVELOPE, GOLD, SILVER_PARTITION
from adlake.sources import tables
from adlake.sources import sinks
from adlake.sources.sinks import AVAILABLE_NOW
from adlake.streaming import lag
from adlake.streaming.gold_stream import silver_to_gold_stream as start_gold_stream
from adlake.streaming.jobs import DEFAULT, LakeStreams, drain
from adlake.streaming.jobs import log_to_bronze as start_bronze
from adlake.streaming.unique_clicks import log_to_sent_clicks, unique_clicks


def _deliver_tail(lake: Lake, tables_dir: str) -> Lake:
    return lake.deliver(tables.read_table_file(lake.spark, tables_dir, "click_log_tail"))


def _copy_log(lake: Lake, trigger: str | None) -> str:
    """Stream the log, unchanged, into a Parquet directory; returns the directory."""
    path = lake.cfg.path("log-copy")
    query = sinks.stream_to_parquet(
        lake.log.read_stream(), path, lake.cfg.checkpoint("log-copy"), trigger=trigger
    )
    drain(query, bounded=trigger == AVAILABLE_NOW)
    return path


def log_stream_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The click topic read as a stream from its earliest record, as delivered."""
    lake = lake_over_log(spark, tables_dir, "log-stream-source")
    return spark.read.schema(ENVELOPE).parquet(_copy_log(lake, AVAILABLE_NOW))


def stream_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stream appended to a Parquet directory, then restarted with nothing new.

    The restart reuses the checkpoint and adds no row.
    """
    lake = lake_over_log(spark, tables_dir, "stream-to-parquet")
    _copy_log(lake, AVAILABLE_NOW)
    path = _copy_log(lake, AVAILABLE_NOW)
    return spark.read.schema(ENVELOPE).parquet(path)


def log_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze after the archive stream, with back-to-back micro-batches, drained the log."""
    lake = lake_over_log(spark, tables_dir, "log-to-bronze")
    return lake.run_bronze(trigger=None).bronze()


def dual_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in bronze and in silver after both streams ran together over one log."""
    lake = lake_over_log(spark, tables_dir, "dual-stream-ingest")
    streams = LakeStreams(spark, lake.log, lake.cfg, bronze_trigger=None, silver_trigger=DEFAULT)
    streams.start()
    if not streams.is_running():
        streams.stop()
        raise RuntimeError("the bronze and silver streams did not both start")
    streams.drain()
    counts = [
        frame.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(sink).alias("sink"), "rows")
        for sink, frame in (("bronze", lake.bronze()), ("silver", lake.silver()))
    ]
    return counts[0].unionByName(counts[1])


def checkpoint_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze after both streams stopped, the tail arrived and they resumed.

    Both restart from their checkpoints; a further restart with no new record
    adds nothing.
    """
    lake = lake_with_log(spark, tables_dir, "checkpoint-resume")
    lake.run_streams(AVAILABLE_NOW)
    _deliver_tail(lake, tables_dir)
    lake.run_streams(AVAILABLE_NOW)
    lake.run_streams(AVAILABLE_NOW)
    return lake.bronze()


def stream_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far both streams trail the log after silver stopped and bronze went on to read the tail."""
    lake = lake_with_log(spark, tables_dir, "stream-lag")
    last = lake.log.read().agg(F.max("partition").alias("last")).first().last
    log = lag.ObservedLog(lake.log, last + 1)
    streams = LakeStreams(spark, log, lake.cfg, AVAILABLE_NOW, AVAILABLE_NOW).start()
    streams.drain()
    lag.record_positions(spark, lake.cfg, log, bronze=streams.bronze, silver=streams.silver)
    _deliver_tail(lake, tables_dir)
    bronze = start_bronze(log, lake.cfg, AVAILABLE_NOW)
    drain(bronze, bounded=True)
    lag.record_positions(spark, lake.cfg, log, bronze=bronze)
    return lag.lake_lag(spark, lake.cfg, log)


def unique_clicks_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each click once, after the stream stopped, the tail arrived and it resumed."""
    lake = lake_with_log(spark, tables_dir, "unique-clicks")
    drain(log_to_sent_clicks(lake.log, lake.cfg, AVAILABLE_NOW), bounded=True)
    _deliver_tail(lake, tables_dir)
    drain(log_to_sent_clicks(lake.log, lake.cfg, AVAILABLE_NOW), bounded=True)
    return unique_clicks(spark, lake.cfg)


def _partitioned_silver_dir(lake: Lake, trigger: str | None) -> str:
    path = lake.cfg.path("silver-parquet")
    query = sinks.stream_to_parquet(
        to_silver(lake.log.read_stream()),
        path,
        lake.cfg.checkpoint("silver-parquet"),
        trigger=trigger,
        partition_by=[SILVER_PARTITION],
        query_name="kafka-to-silver-clicks-parquet",
    )
    drain(query, bounded=trigger == AVAILABLE_NOW)
    return path


def stream_to_partitioned_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver streamed every 10 seconds to Parquet, one folder per click date."""
    lake = lake_over_log(spark, tables_dir, "stream-to-partitioned-parquet")
    path = _partitioned_silver_dir(lake, PARTITIONED_PARQUET_TRIGGER)
    return tables.parquet_scan_typed(spark, path)


def parquet_scan_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date-partitioned silver Parquet files read with the declared silver schema."""
    lake = lake_over_log(spark, tables_dir, "parquet-scan-typed")
    return tables.parquet_scan_typed(spark, _partitioned_silver_dir(lake, AVAILABLE_NOW))


def silver_to_gold_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold kept by the streaming aggregate once it has read all of silver.

    The state is split into as many partitions as the cluster has cores.
    """
    lake = lake_with_silver(spark, tables_dir, "silver-to-gold-stream")
    cores = spark.sparkContext.defaultParallelism
    query, changelog = start_gold_stream(spark, lake.cfg, AVAILABLE_NOW, state_partitions=cores)
    drain(query, bounded=True)
    return changelog.current()


def _gold_before_and_after_tail(spark: SparkSession, tables_dir: str, label: str) -> Lake:
    lake = lake_with_log(spark, tables_dir, label).run_silver()
    lake.refresh_gold()
    _deliver_tail(lake, tables_dir)
    lake.run_silver(AVAILABLE_NOW)
    lake.refresh_gold()
    return lake


def late_click_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold after late clicks arrived with the tail and gold was refreshed again."""
    return _gold_before_and_after_tail(spark, tables_dir, "late-click-refresh").gold()


def refresh_gold_under_readers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold as seen by a reader who opened it before a refresh, and by one who did after.

    Neither fetches a row until the refresh is over.
    """
    lake = lake_with_log(spark, tables_dir, "refresh-gold-under-readers").run_silver()
    lake.refresh_gold()
    before = lake.gold()
    _deliver_tail(lake, tables_dir).run_silver(AVAILABLE_NOW).refresh_gold()
    after = lake.gold()
    readers = [gold.select(F.lit(name).alias("reader"), "*") for name, gold in (("before", before), ("after", after))]
    return readers[0].unionByName(readers[1])


def overwrite_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold table after a second write replaced the first."""
    return _gold_before_and_after_tail(spark, tables_dir, "overwrite-table").gold()


def overwrite_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A gold Parquet directory written, then replaced after the tail arrived."""
    lake = lake_with_log(spark, tables_dir, "overwrite-parquet").run_silver()
    path = lake.cfg.path("gold", "campaign_clicks_five_mins")
    silver_to_gold_parquet(spark, lake.cfg, path)
    _deliver_tail(lake, tables_dir)
    lake.run_silver(AVAILABLE_NOW)
    silver_to_gold_parquet(spark, lake.cfg, path)
    return spark.read.schema(GOLD).parquet(path)
