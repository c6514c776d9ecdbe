"""Audit reports over the click log and the silver it feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlake.config import use_utc
from adlake.operators import audit
from adlake.operators.silver import is_valid_click, typed_log
from adlake.plans.layer_views import lake_with_log, lake_with_silver
from adlake.sources.sinks import AVAILABLE_NOW
from adlake.sources.tables import read_table_file


def bronze_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How completely bronze holds the log, per partition, after the archive
    stream stopped, the tail arrived and the stream resumed."""
    lake = lake_with_log(spark, tables_dir, "bronze-coverage")
    lake.run_bronze(AVAILABLE_NOW)
    tail = read_table_file(spark, tables_dir, "click_log_tail")
    lake.deliver(tail)
    lake.run_bronze(AVAILABLE_NOW)
    log = read_table_file(spark, tables_dir, "click_log").unionByName(tail)
    return audit.bronze_coverage(log, lake.bronze())


def duplicate_click_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated event ids in silver per campaign and click date, and the extra rows gold counts."""
    lake = lake_with_silver(spark, tables_dir, "duplicate-click-audit")
    return audit.duplicate_click_audit(lake.silver())


def click_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far broker time trails click time for the valid clicks of the log, per broker date."""
    use_utc(spark)
    log = read_table_file(spark, tables_dir, "click_log")
    valid = typed_log(log, keep=("timestamp",)).where(is_valid_click())
    return audit.click_lateness(valid)
