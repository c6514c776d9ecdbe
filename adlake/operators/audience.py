"""Who clicks: how many users campaigns reach, and the visits that clicks form.

A NULL or empty user id is an unknown user. Ids are compared as exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP_MINUTES = 30

_KNOWN_USER = "userId != ''"


def campaign_reach(silver: DataFrame) -> DataFrame:
    """Per campaign and day of the click time: clickCount, users and newUsers.

    ``users`` counts the day's different known users exactly, ``newUsers`` those
    without an earlier day in the campaign. Clicks are first counted per
    campaign, user and day, so a crawler adds one row a day to what follows.
    """
    daily = silver.groupBy("campaignId", "userId", F.to_date("clickTS").alias("day")).agg(F.count("*").alias("clicks"))
    first_day = F.min("day").over(Window.partitionBy("campaignId", "userId"))
    return (
        daily.withColumn("isNew", F.col("day") == first_day)
        .groupBy("campaignId", "day")
        .agg(
            F.sum("clicks").alias("clickCount"),
            F.count_if(F.expr(_KNOWN_USER)).alias("users"),
            F.count_if(F.expr(_KNOWN_USER) & F.col("isNew")).alias("newUsers"),
        )
    )


def user_sessions(silver: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Visits of known users: clicks of which none follows the one before by more than the gap.

    Clicks within one slot of the gap's length always share a session. So they
    are aggregated per slot first, and only slots are put in order: a user has
    a bounded number of them a day, however often they click.
    """
    gap = gap_minutes * 60 * 1_000_000
    slot = F.floor(F.unix_micros("clickTS") / F.lit(gap)).alias("slot")
    clicks = (
        silver.where(_KNOWN_USER)
        .groupBy("userId", slot, "campaignId")
        .agg(
            F.min("clickTS").alias("first"),
            F.max("clickTS").alias("last"),
            F.count("*").alias("clicks"),
            F.sum("revenue").alias("revenue"),
        )
    )
    slots = clicks.groupBy("userId", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("userId").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = slots.withColumn("start", F.when(pause.isNull() | (pause > gap), F.col("first"))).select(
        "userId", "slot", F.last("start", ignorenulls=True).over(in_order).alias("sessionStart")
    )
    return (
        clicks.join(starts, ["userId", "slot"])
        .groupBy("userId", "sessionStart", "campaignId")
        .agg(F.max("last").alias("last"), F.sum("clicks").alias("clicks"), F.sum("revenue").alias("revenue"))
        .groupBy("userId", "sessionStart")
        .agg(
            F.max("last").alias("sessionEnd"),
            F.sum("clicks").alias("clickCount"),
            F.count("campaignId").alias("campaigns"),
            F.sum("revenue").alias("totalRevenue"),
        )
    )
