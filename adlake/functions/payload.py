"""Column functions that turn raw log payloads into typed click values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Bad input gives NULL instead of an error, whatever the
session's ANSI setting: the ``try_`` forms read text exactly as a cast does
with ANSI mode off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlake.schemas import CLICK, CLICK_FIELDS


def utf8_text(binary: Column) -> Column:
    """Bytes read as UTF-8 text; each invalid sequence becomes U+FFFD.

    Valid text is kept exactly: no trimming, case change or normalization.
    NULL stays NULL and empty bytes give the empty string.
    """
    return F.make_valid_utf8(binary.cast("string"))


def _all_null_click() -> Column:
    return F.struct(*[F.lit(None).cast("string").alias(name) for name in CLICK_FIELDS])


def parse_click(text: Column) -> Column:
    """Parse a JSON payload into the eight click fields, leniently.

    Field names match exactly; unknown fields are ignored; a repeated key keeps
    its last value; single quotes and text after the closing brace are
    accepted; numbers, booleans, objects and arrays become their JSON text.
    A NULL payload gives a NULL struct; anything that is not one JSON object
    (cut short, an array, junk, empty text) gives a struct of eight NULLs.
    """
    parsed = F.from_json(text, CLICK, {"mode": "PERMISSIVE"})
    return F.when(text.isNull(), F.lit(None).cast(CLICK)).otherwise(
        F.coalesce(parsed, _all_null_click())
    )


def click_timestamp(event_time: Column) -> Column:
    """The instant an event-time text denotes, or NULL.

    ISO dates with an optional time and zone; zone-less text is read in the
    session zone (the lake pins UTC). Fractions beyond microseconds are
    truncated. Dates that do not exist, words and epoch digits give NULL.
    """
    return _try_cast(event_time, "timestamp")


def click_date(event_time: Column) -> Column:
    """The calendar date written at the start of an event-time text, or NULL.

    Any time or zone after the date is ignored, so the date is the one written,
    not necessarily the UTC date of :func:`click_timestamp`.
    """
    return _try_cast(event_time, "date")


def click_revenue(cost: Column) -> Column:
    """The cost text read as a double, or NULL when it is not a number.

    Accepts signs, exponents, ``d``/``f`` suffixes, hexadecimal floats, NaN and
    infinities; rejects ``1,25``, ``$1.25``, ``n/a`` and empty text.
    """
    return _try_cast(cost, "double")


def _try_cast(column: Column, type_name: str) -> Column:
    return column.try_cast(type_name)


def iso_utc_text(instant: Column) -> Column:
    """An instant as ISO-8601 UTC text with the shortest exact fraction.

    ``yyyy-MM-ddTHH:mm:ss``, then ``.SSS`` or ``.SSSSSS`` only when the
    fraction is not zero, then ``Z``: ``2026-04-12T10:00:00.120Z``. The
    instant is formatted in UTC whatever the session zone.
    """
    since_epoch = F.unix_micros(instant)
    # A zone-less timestamp: local times that a session's zone skips or repeats cannot interfere.
    seconds = (since_epoch.cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    utc = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
    micros = F.pmod(since_epoch, F.lit(1_000_000))
    fraction = (
        F.when(micros == 0, F.lit(""))
        .when(micros % 1000 == 0, F.concat(F.lit("."), F.lpad((micros / 1000).cast("int").cast("string"), 3, "0")))
        .otherwise(F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    )
    return F.concat(F.translate(F.substring(utc.cast("string"), 1, 19), " ", "T"), fraction, F.lit("Z"))


def click_json(*fields: Column) -> Column:
    """The eight click fields as one JSON object, nulls written as ``null``.

    Keys come in wire order; no value is validated or changed.
    """
    if not fields:
        fields = tuple(F.col(name) for name in CLICK_FIELDS)
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
