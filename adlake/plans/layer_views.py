"""Reports over silver and gold as the lake's own jobs write them.

Each report builds a fresh lake, runs the silver stream over the click log
where it lies (and the gold refresh where gold is read) and returns a view of
the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlake.operators import gold as gold_ops
from adlake.operators import topk
from adlake.plans.lake import Lake
from adlake.schemas import SILVER
from adlake.sources.log import StoredLog
from adlake.sources.sinks import AVAILABLE_NOW
from adlake.sources import tables
from adlake.streaming.jobs import DEFAULT

# The click dates the date-range report reads, inclusive.
SILVER_RANGE = ("2026-04-10", "2026-04-12")


def lake_with_log(spark: SparkSession, tables_dir: str, label: str) -> Lake:
    """A fresh lake with a log of its own that holds a copy of ``click_log``, for more records to follow."""
    lake = Lake.fresh(spark, label)
    return lake.deliver(tables.read_table_file(spark, tables_dir, "click_log"))


def lake_over_log(spark: SparkSession, tables_dir: str, label: str) -> Lake:
    """A fresh lake whose streams read ``click_log`` where it lies.

    The file source takes a folder or a pattern, not the path of one file; the
    pattern fits the table in either form.
    """
    lake = Lake.fresh(spark, label)
    lake.log = StoredLog(spark, f"{tables_dir.rstrip('/')}/click_log.parquet*")
    return lake


def lake_with_silver(
    spark: SparkSession, tables_dir: str, label: str, trigger: str | None = AVAILABLE_NOW
) -> Lake:
    """A fresh lake whose silver holds the silver stream's rows over ``click_log``."""
    return lake_over_log(spark, tables_dir, label).run_silver(trigger)


def log_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver after the ingest stream, on its 15-second trigger, has drained the log."""
    return lake_with_silver(spark, tables_dir, "log-to-silver", DEFAULT).silver()


def triggered_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver after a bounded catch-up run that stops once the log is drained."""
    return lake_with_silver(spark, tables_dir, "triggered-ingest", AVAILABLE_NOW).silver()


def stream_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date-partitioned silver table after a named stream appended to it."""
    return lake_with_silver(spark, tables_dir, "stream-to-table").silver()


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole silver table exactly as stored, columns in table order."""
    lake = lake_with_silver(spark, tables_dir, "table-scan")
    return tables.table_scan(spark, lake.cfg.silver_name, SILVER)


def silver_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows written with a click date from 10 to 12 April 2026, by partition."""
    lake = lake_with_silver(spark, tables_dir, "silver-by-date")
    return tables.silver_by_date(lake.silver(), *SILVER_RANGE)


def campaign_window_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows per campaign and five-minute window."""
    lake = lake_with_silver(spark, tables_dir, "campaign-window-clicks")
    return gold_ops.campaign_window_clicks(lake.silver(), lake.cfg.window)


def campaign_window_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver revenue per campaign and five-minute window."""
    lake = lake_with_silver(spark, tables_dir, "campaign-window-revenue")
    return gold_ops.campaign_window_revenue(lake.silver(), lake.cfg.window)


def window_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The campaign window aggregate in gold's shape."""
    lake = lake_with_silver(spark, tables_dir, "window-bounds")
    return gold_ops.gold_metrics(lake.silver(), lake.cfg.window)


def silver_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold table after a refresh from all of silver."""
    lake = lake_with_silver(spark, tables_dir, "silver-to-gold")
    lake.refresh_gold()
    return lake.gold()


def latest_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 newest gold rows by window start."""
    lake = lake_with_silver(spark, tables_dir, "latest-gold")
    lake.refresh_gold()
    return topk.latest_gold(lake.gold())


def latest_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 newest silver rows by click time."""
    return topk.latest_silver(lake_with_silver(spark, tables_dir, "latest-silver").silver())


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Any 20 silver rows."""
    return topk.preview(lake_with_silver(spark, tables_dir, "preview").silver())
