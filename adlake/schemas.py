"""Schemas of the click lake, each declared once.

The log envelope is the record shape a log stream source delivers. Bronze keeps
every record with its coordinates and text; silver holds typed, valid clicks;
gold holds clicks and revenue per campaign per time window.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The eight text fields of a click, in wire order.
CLICK_FIELDS = ("eventId", "userId", "adId", "campaignId", "country", "device", "eventTime", "cost")

# Log coordinates: together they identify one record of the log.
COORDINATES = ("topic", "partition", "offset")

ENVELOPE = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

BRONZE = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("kafka_timestamp", TimestampType()),
        StructField("kafka_key", StringType()),
        StructField("raw_json", StringType()),
    ]
)

# Every click field is text on the wire; nullability is not enforced by parsing.
CLICK = StructType([StructField(name, StringType()) for name in CLICK_FIELDS])

SILVER = StructType(
    list(CLICK.fields)
    + [
        StructField("clickTS", TimestampType()),
        StructField("clickDate", DateType()),
        StructField("revenue", DoubleType()),
    ]
)

SILVER_PARTITION = "clickDate"

GOLD = StructType(
    [
        StructField("campaignId", StringType()),
        StructField("windowStart", TimestampType()),
        StructField("windowEnd", TimestampType()),
        StructField("clickCount", LongType()),
        StructField("totalRevenue", DoubleType()),
    ]
)

GOLD_KEY = ("campaignId", "windowStart")


def column_names(schema: StructType) -> list[str]:
    return [field.name for field in schema.fields]


def ddl_columns(schema: StructType) -> str:
    """Column list for CREATE TABLE, e.g. ``eventId STRING, clickTS TIMESTAMP``."""
    return ",\n    ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)
