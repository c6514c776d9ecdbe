"""Newest-rows views over each layer.

Each is a sort paired with a limit, which Spark plans as a top-k in every
task merged once, never a full sort. Extra sort keys make the choice
repeatable where the main key ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from adlake.schemas import SILVER, column_names

DEFAULT_ROWS = 20


def _highest(frame: DataFrame, key: str, n: int) -> DataFrame:
    """The rows of `frame` whose `key` reaches its n-th highest value, ties included.

    That value is found by reading the key column alone. As a filter it reaches
    the scan, which then skips the files and row groups of older rows.
    """
    key_only = frame.select(key).where(F.col(key).isNotNull()).orderBy(F.col(key).desc()).limit(n)
    is_time = frame.schema[key].dataType == TimestampType()
    value = F.unix_micros(key) if is_time else F.col(key)
    top = key_only.agg(F.count("*").alias("rows"), F.min(value).alias("least")).first()
    if not n or top["rows"] < n:
        return frame
    least = F.lit(top["least"])
    return frame.where(F.col(key) >= (F.timestamp_micros(least) if is_time else least))


def latest_gold(gold: DataFrame, n: int = DEFAULT_ROWS) -> DataFrame:
    """The n gold rows with the latest window start, ties by campaign."""
    return gold.orderBy(F.col("windowStart").desc(), F.col("campaignId").asc()).limit(n)


def latest_silver(silver: DataFrame, n: int = DEFAULT_ROWS) -> DataFrame:
    """The n silver rows with the latest click time, ties by id, then every other column."""
    rest = [name for name in column_names(SILVER) if name not in ("clickTS", "eventId")]
    order = [F.col("clickTS").desc(), F.col("eventId").asc_nulls_first()]
    order += [F.col(name).asc_nulls_first() for name in rest]
    return _highest(silver, "clickTS", n).orderBy(*order).limit(n)


def latest_bronze(bronze: DataFrame, n: int = DEFAULT_ROWS) -> DataFrame:
    """The n bronze rows with the highest offsets, ties by topic and partition."""
    return _highest(bronze, "offset", n).orderBy(
        F.col("offset").desc(), F.col("topic").asc(), F.col("partition").asc()
    ).limit(n)


def preview(frame: DataFrame, n: int = DEFAULT_ROWS) -> DataFrame:
    """Any n rows; which ones and their order are open."""
    return frame.limit(n)
