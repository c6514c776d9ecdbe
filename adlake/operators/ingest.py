"""Posted click bodies to log payloads.

Ingest stamps each click with its arrival time and encodes it as JSON; it
validates nothing. Validation belongs to silver, so a bad click still reaches
the log and bronze.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlake.functions import click_json, iso_utc_text
from adlake.schemas import CLICK_FIELDS


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request: an access log shipped twice repeats whole rows."""
    return requests.distinct()


def stamp_ingest_time(clicks: DataFrame, clock: Column | None = None) -> DataFrame:
    """Replace ``eventTime`` with the arrival time as ISO-8601 UTC text.

    ``clock`` defaults to the query's current time; pass a column such as the
    server's receive time to stamp each click with its own arrival.
    """
    arrival = F.current_timestamp() if clock is None else clock
    return clicks.withColumn("eventTime", iso_utc_text(arrival))


def encode_clicks(clicks: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The ``keep`` columns and ``json``, the eight click fields as one JSON object."""
    return clicks.select(*keep, click_json(*[F.col(name) for name in CLICK_FIELDS]).alias("json"))
