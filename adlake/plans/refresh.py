"""Batch jobs over the lake's tables: the gold refresh and the bronze replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.config import LakeConfig, use_utc
from adlake.operators import bronze_to_silver, gold_metrics
from adlake.operators.topk import DEFAULT_ROWS, preview
from adlake.schemas import SILVER, SILVER_PARTITION, column_names
from adlake.sources.sinks import overwrite_parquet, overwrite_table
from adlake.sources.tables import create_gold_table, read_silver
from adlake.sources.versions import new_version, publish


def silver_to_gold(spark: SparkSession, cfg: LakeConfig) -> bool:
    """Recompute clicks and revenue per campaign and window from all of silver.

    Creates the gold table if absent, reads every silver row however late, and
    replaces gold's whole content. An empty silver leaves gold as it was; a
    rerun over unchanged silver writes the same rows. Only the three columns
    the aggregate needs are read from silver's files. Readers see the old gold
    or the new one, never a mixture, and a refresh that fails leaves the old
    one. Returns whether gold was written.
    """
    use_utc(spark)
    version = new_version(spark, cfg.gold_versions_path) if cfg.provider == "parquet" else None
    silver = read_silver(spark, cfg)
    create_gold_table(spark, cfg)
    gold = gold_metrics(silver, cfg.window)
    timed = silver.select("clickTS").where(F.col("clickTS").isNotNull())
    written = overwrite_table(gold, cfg.gold_name, version and version.path, nonempty=timed)
    if written and version:
        publish(spark, version)
    return written


def preview_gold(spark: SparkSession, cfg: LakeConfig, n: int = DEFAULT_ROWS) -> DataFrame:
    """Any n rows of the gold a refresh would write now, without writing it."""
    return preview(gold_metrics(read_silver(spark, cfg), cfg.window), n)


def silver_to_gold_parquet(spark: SparkSession, cfg: LakeConfig, path: str) -> None:
    """Recompute gold from all of silver and replace a Parquet directory with it."""
    overwrite_parquet(gold_metrics(read_silver(spark, cfg), cfg.window), path)


def replay_bronze(spark: SparkSession, cfg: LakeConfig, bronze: DataFrame) -> None:
    """Rebuild silver from archived bronze rows with silver's own rules.

    Records archived twice count once. The rows go to a backfill of their own,
    beside the table that the ingest stream writes, and :func:`read_silver`
    returns both; a stream's table would hide files it did not write. Another
    replay takes the place of the last, so replaying twice changes nothing, and
    those who read silver meanwhile keep the one they opened. Replay
    only records that the stream has not delivered: silver keeps every copy.
    """
    use_utc(spark)
    rows = bronze_to_silver(bronze).select(*column_names(SILVER))
    version = new_version(spark, cfg.silver_backfill_path)
    rows.write.partitionBy(SILVER_PARTITION).parquet(version.path)
    publish(spark, version)
