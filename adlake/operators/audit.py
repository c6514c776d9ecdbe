"""Audits of the lake: bronze coverage of the log, repeated clicks and lateness.

Bronze must hold every log record exactly once; the coverage audit counts,
per log partition, records bronze lacks and rows it holds more than once, the
trace a lost or swapped checkpoint leaves. Gold counts every silver row, so a
click sent twice is counted twice; the duplicate audit shows where that
happens. The lateness profile measures how far the log's broker time trails
each click's own time, the figure a watermark for a streaming gold would have
to cover.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quantiles of the lateness profile, and the relative error of their estimate.
LATENESS_QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000
LATE_AFTER_SECONDS = 3600


def bronze_coverage(log: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per topic and partition: log records, records missing from bronze, extra bronze rows.

    Bronze rows are first counted per coordinate, in every task before the
    shuffle, so a record archived many times arrives as one row; the join is
    then one to one on (topic, partition, offset) and carries no payloads.
    ``missing`` counts log records with no bronze row, ``repeated`` bronze rows
    beyond the first of a record, ``unknown`` bronze rows whose coordinates
    are not in the log.
    """
    keys = ["topic", "partition", "offset"]
    in_log = log.select(*keys).distinct().withColumn("_in_log", F.lit(1))
    archived = bronze.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies"))
    joined = in_log.join(archived, keys, "full_outer")
    return joined.groupBy("topic", "partition").agg(
        F.count("_in_log").alias("logRecords"),
        F.sum(F.when(F.col("_copies").isNull(), 1).otherwise(0)).alias("missing"),
        F.sum(F.when(F.col("_in_log").isNotNull(), F.greatest(F.col("_copies") - 1, F.lit(0)))).alias(
            "repeated"
        ),
        F.sum(F.when(F.col("_in_log").isNull(), F.col("_copies")).otherwise(0)).alias("unknown"),
    )


def duplicate_click_audit(silver: DataFrame) -> DataFrame:
    """Per campaign and click date, events seen more than once and the extra rows.

    One row per campaignId and clickDate that holds a repeated eventId:
    ``repeatedEvents`` distinct such ids, ``extraClicks`` the rows beyond the
    first of each. A single id repeated throughout (a load test, a crawler) is
    pre-counted in every task before the shuffle, so it never lands whole on
    one reducer.
    """
    per_event = silver.groupBy("campaignId", "clickDate", "eventId").agg(
        F.count(F.lit(1)).alias("copies")
    )
    repeated = per_event.where(F.col("copies") > 1)
    return repeated.groupBy("campaignId", "clickDate").agg(
        F.count(F.lit(1)).alias("repeatedEvents"),
        F.sum(F.col("copies") - 1).alias("extraClicks"),
    )


def click_lateness(typed: DataFrame) -> DataFrame:
    """Per broker date, how far broker time trails the click's own time.

    ``typed`` holds valid clicks with the log's ``timestamp``. Lateness is in
    seconds and negative when a device clock runs ahead. Quantiles are
    estimates with a bounded sketch per group; counts and the maximum are exact.
    """
    lateness = F.unix_micros("timestamp") / F.lit(1_000_000.0) - F.unix_micros("clickTS") / F.lit(
        1_000_000.0
    )
    measured = typed.select(F.to_date("timestamp").alias("brokerDate"), lateness.alias("lateness"))
    quantiles = F.percentile_approx("lateness", list(LATENESS_QUANTILES), QUANTILE_ACCURACY)
    profile = measured.groupBy("brokerDate").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.sum((F.col("lateness") > LATE_AFTER_SECONDS).cast("long")).alias("lateClicks"),
        F.max("lateness").alias("maxLatenessSeconds"),
        quantiles.alias("_q"),
    )
    return profile.select(
        "brokerDate",
        "clicks",
        "lateClicks",
        F.col("_q")[0].alias("p50LatenessSeconds"),
        F.col("_q")[1].alias("p90LatenessSeconds"),
        F.col("_q")[2].alias("p99LatenessSeconds"),
        "maxLatenessSeconds",
    )
