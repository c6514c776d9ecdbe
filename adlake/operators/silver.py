"""Log records to silver clicks: parse, type and validate.

The payload is parsed once per record. Flattening the parsed struct through a
generator (``inline``) keeps Catalyst from copying the JSON parse into every
pushed-down filter, which would otherwise parse each payload six times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlake.functions import click_date, click_revenue, click_timestamp, parse_click, utf8_text
from adlake.schemas import COORDINATES, SILVER, column_names

SILVER_COLUMNS = column_names(SILVER)

# The checks a click must pass to reach silver, in the order they are reported.
VALIDITY_CHECKS = ("eventId", "campaignId", "clickTS", "clickDate", "revenue")


def parse_click_json(log: DataFrame) -> DataFrame:
    """Coordinates and the parsed click struct ``event`` of each log record."""
    return log.select(*COORDINATES, parse_click(utf8_text(F.col("value"))).alias("event"))


def flatten_event(parsed: DataFrame, event: str = "event") -> DataFrame:
    """The eight click fields of a parsed struct as columns; nothing else is kept.

    A NULL or unparsable event gives a row of eight NULLs, which is kept.
    """
    return parsed.select(F.inline(F.array(F.col(event))))


def _typed(frame: DataFrame, text: Column, keep: Sequence[str]) -> DataFrame:
    """Parse ``text`` once and derive ``clickTS``, ``clickDate`` and ``revenue``."""
    flat = frame.select(*keep, F.inline(F.array(parse_click(text))))
    return flat.withColumns(
        {
            "clickTS": click_timestamp(F.col("eventTime")),
            "clickDate": click_date(F.col("eventTime")),
            "revenue": click_revenue(F.col("cost")),
        }
    )


def typed_log(log: DataFrame, keep: Sequence[str] = COORDINATES) -> DataFrame:
    """Each log record's ``keep`` columns, its eight parsed fields and derived values."""
    return _typed(log, utf8_text(F.col("value")), keep)


def typed_bronze(bronze: DataFrame, keep: Sequence[str] = COORDINATES) -> DataFrame:
    """The same as :func:`typed_log` for bronze rows, whose payload is already text."""
    return _typed(bronze, F.col("raw_json"), keep)


def is_valid_click() -> Column:
    """True where all five checks pass: id, campaign, time, date and revenue present."""
    condition = F.lit(True)
    for name in VALIDITY_CHECKS:
        condition = condition & F.col(name).isNotNull()
    return condition


def first_failed_check() -> Column:
    """The name of the first check a typed click fails, or NULL when it passes."""
    reason = F.lit(None).cast("string")
    for name in reversed(VALIDITY_CHECKS):
        reason = F.when(F.col(name).isNull(), F.lit(name)).otherwise(reason)
    return reason


def valid_click_filter(log: DataFrame) -> DataFrame:
    """Log records whose click passes all checks, with coordinates and typed values.

    Rejected records drop out without error; nothing is trimmed or changed.
    """
    return typed_log(log).where(is_valid_click()).select(*COORDINATES, *SILVER_COLUMNS)


def to_silver(log: DataFrame) -> DataFrame:
    """Silver rows of a batch or streaming log: valid clicks without coordinates.

    Stateless and narrow, so a stream runs it per micro-batch without state.
    """
    return typed_log(log, keep=()).where(is_valid_click()).select(*SILVER_COLUMNS)


def bronze_to_silver(bronze: DataFrame) -> DataFrame:
    """Silver rows rebuilt from archived bronze rows.

    Rows equal in their coordinates are one record archived twice; each record
    counts once. Parsing and filtering run first, so only valid clicks, without
    the raw payload, reach the deduplicating shuffle.
    """
    valid = typed_bronze(bronze).where(is_valid_click())
    return valid.dropDuplicates(list(COORDINATES)).select(*SILVER_COLUMNS)


def rejected_clicks(bronze: DataFrame) -> DataFrame:
    """Archived records that never reach silver, with the first check each fails.

    Tombstones and malformed payloads fail the first check, ``eventId``.
    """
    typed = typed_bronze(bronze, keep=(*COORDINATES, "kafka_timestamp", "raw_json"))
    rejected = typed.select(
        *COORDINATES, "kafka_timestamp", "raw_json", first_failed_check().alias("reason")
    ).where(F.col("reason").isNotNull())
    return rejected.dropDuplicates(list(COORDINATES))


