"""Reports over an archived bronze directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlake.config import use_utc
from adlake.operators import silver as silver_ops
from adlake.operators import topk
from adlake.plans.lake import Lake
from adlake.plans.layer_views import lake_with_log
from adlake.plans.refresh import replay_bronze
from adlake.sources import tables


# The archive as stored, in DuckDB over a view named bronze_archive.
PARQUET_SCAN_SQL = "SELECT * FROM bronze_archive"

# The 20 archived rows with the highest offsets, in DuckDB.
LATEST_BRONZE_SQL = """
SELECT * FROM bronze_archive
ORDER BY "offset" DESC, topic ASC, "partition" ASC
LIMIT 20
"""


def _archive_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/bronze_archive.parquet"


def _archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.parquet_scan(spark, _archive_path(tables_dir))


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive directory with its stored schema and every stored row."""
    return _archive(spark, tables_dir)


def latest_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 archived rows with the highest offsets."""
    return topk.latest_bronze(_archive(spark, tables_dir))


def rejected_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived records that silver rejects, with the first check each fails."""
    return silver_ops.rejected_clicks(_archive(spark, tables_dir))


def bronze_to_silver_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fresh silver table rebuilt from the archive with silver's rules."""
    lake = Lake.fresh(spark, "bronze-to-silver-replay")
    replay_bronze(spark, lake.cfg, _archive(spark, tables_dir))
    return lake.silver()


def archive_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold over streamed and archived clicks, the archive replayed into a live lake.

    The silver stream has run before the replay and resumes after it with the
    topic's tail. A second replay adds nothing.
    """
    lake = lake_with_log(spark, tables_dir, "archive-backfill").run_silver()
    replay_bronze(spark, lake.cfg, _archive(spark, tables_dir))
    lake.deliver(tables.read_table_file(spark, tables_dir, "click_log_tail")).run_silver()
    replay_bronze(spark, lake.cfg, _archive(spark, tables_dir))
    lake.refresh_gold()
    return lake.gold()
