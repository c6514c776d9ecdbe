"""Reports on the users behind the clicks of silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlake.operators import audience, campaigns, reach
from adlake.plans.layer_views import lake_with_silver


def campaign_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users that each campaign reaches per day, and those it reaches for the first time."""
    return audience.campaign_reach(lake_with_silver(spark, tables_dir, "campaign-reach").silver())


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of each user: clicks at most 30 minutes apart."""
    return audience.user_sessions(lake_with_silver(spark, tables_dir, "user-sessions").silver())


def reach_over_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users that each campaign reached over the last 7 and 30 days, from stored daily summaries."""
    lake = lake_with_silver(spark, tables_dir, "reach-over-dates")
    path = lake.cfg.path("daily_users")
    reach.daily_users(lake.silver()).write.parquet(path)
    return reach.users_over_last_days(spark.read.parquet(path), 7, 30)


def audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten campaigns that share most users with each campaign."""
    return campaigns.audience_overlap(lake_with_silver(spark, tables_dir, "audience-overlap").silver())


def campaign_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks on all campaigns that depend on each campaign."""
    return campaigns.campaign_paths(lake_with_silver(spark, tables_dir, "campaign-paths").silver())


def click_rate_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaigns whose share of all clicks changed lastingly, and since when."""
    lake = lake_with_silver(spark, tables_dir, "click-rate-shifts")
    lake.refresh_gold()
    return campaigns.click_rate_shifts(lake.gold())
