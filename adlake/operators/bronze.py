"""Log records to bronze rows.

Bronze is the raw archive: one row per log record, nothing parsed, validated
or deduplicated. Records rejected later by silver survive only here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlake.functions import utf8_text


def decode_payload(log: DataFrame) -> DataFrame:
    """Key and value bytes of each record read as UTF-8 text, with coordinates."""
    return log.select(
        "topic",
        "partition",
        "offset",
        utf8_text(F.col("key")).alias("kafka_key"),
        utf8_text(F.col("value")).alias("raw_json"),
    )


def bronze_project(log: DataFrame) -> DataFrame:
    """Every log record as a bronze row: coordinates, broker time, key and value text.

    A narrow projection; it works the same on a batch or a streaming log.
    """
    return log.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("kafka_timestamp"),
        utf8_text(F.col("key")).alias("kafka_key"),
        utf8_text(F.col("value")).alias("raw_json"),
    )
