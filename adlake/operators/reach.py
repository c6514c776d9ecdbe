"""Daily summaries of who clicked, which answer any range of days without the clicks.

A summary holds a sketch of the user ids that a campaign reached on one day.
Sketches of several days merge into one, in which a user counts once, so a range
of days costs a read of its summaries however many clicks lie behind them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Binary logarithm of a sketch's size: estimates have a standard error of 0.8%,
# and few users are counted exactly. A full sketch takes 16 KB, that of few users some bytes.
SKETCH_SIZE = 14


def daily_users(silver: DataFrame) -> DataFrame:
    """Per campaign and UTC day of the click time: campaignId, day and a sketch of its known users."""
    user = F.when(F.col("userId") != "", F.col("userId"))
    return silver.groupBy("campaignId", F.to_date("clickTS").alias("day")).agg(F.hll_sketch_agg(user, SKETCH_SIZE).alias("users"))


def users_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Users that each campaign reached from day `first` to day `last`: campaignId, users."""
    days = summaries.where(F.col("day").between(F.to_date(F.lit(first)), F.to_date(F.lit(last))))
    return days.groupBy("campaignId").agg(F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("users"))


def users_over_last_days(summaries: DataFrame, *spans: int) -> DataFrame:
    """Per summary: campaignId, day, and for each of `spans` the users of so many days up to that one (users7 for 7).

    A campaign has one summary a day, so its days fit into one task however much it is clicked.
    """
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    by_day = Window.partitionBy("campaignId").orderBy(number)

    def users(span: int):
        return F.hll_sketch_estimate(F.hll_union_agg("users").over(by_day.rangeBetween(1 - span, 0))).cast("double")

    return summaries.select("campaignId", "day", *[users(span).alias(f"users{span}") for span in spans])
