"""Silver clicks to gold: clicks and revenue per campaign per time window.

Windows are tumbling, aligned to the epoch and half-open. The aggregation is a
partial hash aggregate in every task, one shuffle on (campaign, window) and a
final aggregate; a hot campaign is spread over its windows and pre-combined in
each task, so no single key dominates a reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlake.config import GOLD_WINDOW
from adlake.schemas import COORDINATES


def tumbling_window(clicks: DataFrame, duration: str = GOLD_WINDOW) -> DataFrame:
    """Add ``window`` (start, end), the one window holding each click's ``clickTS``."""
    return clicks.withColumn("window", F.window("clickTS", duration))


def click_windows(valid: DataFrame, duration: str = GOLD_WINDOW) -> DataFrame:
    """Coordinates, ``clickTS`` and window of each valid click."""
    return tumbling_window(valid, duration).select(*COORDINATES, "clickTS", "window")


def _campaign_windows(silver: DataFrame, duration: str, *aggregates) -> DataFrame:
    grouped = silver.groupBy("campaignId", F.window("clickTS", duration).alias("window"))
    return grouped.agg(*aggregates)


def _bounds(aggregated: DataFrame, *metrics: str) -> DataFrame:
    return aggregated.select(
        "campaignId",
        F.col("window.start").alias("windowStart"),
        F.col("window.end").alias("windowEnd"),
        *metrics,
    )


def campaign_window_clicks(silver: DataFrame, duration: str = GOLD_WINDOW) -> DataFrame:
    """Silver rows per campaign and window, repeats included."""
    counted = _campaign_windows(silver, duration, F.count(F.lit(1)).alias("clickCount"))
    return _bounds(counted, "clickCount")


def campaign_window_revenue(silver: DataFrame, duration: str = GOLD_WINDOW) -> DataFrame:
    """Revenue summed per campaign and window; NaN and infinities follow IEEE rules."""
    summed = _campaign_windows(silver, duration, F.sum("revenue").alias("totalRevenue"))
    return _bounds(summed, "totalRevenue")


def window_bounds(aggregated: DataFrame) -> DataFrame:
    """Gold's shape from a (campaign, window) aggregate: start and end as columns."""
    return _bounds(aggregated, "clickCount", "totalRevenue")


def gold_metrics(silver: DataFrame, duration: str = GOLD_WINDOW) -> DataFrame:
    """Gold rows from silver: count and revenue per campaign and window, in one pass."""
    aggregated = _campaign_windows(
        silver,
        duration,
        F.count(F.lit(1)).alias("clickCount"),
        F.sum("revenue").alias("totalRevenue"),
    )
    return window_bounds(aggregated)
