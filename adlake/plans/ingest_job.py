"""Posted clicks onto the click log.

The ingest endpoint's data work as a Spark job over a batch of request bodies:
each distinct request is stamped with its arrival time, encoded as JSON and
appended to the log without a key. Nothing is validated on the way in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlake.functions import click_json
from adlake.operators import distinct_requests, stamp_ingest_time
from adlake.sources.log import ClickLog


def ingest_requests(click_log: ClickLog, requests: DataFrame, arrival: str = "received_at") -> DataFrame:
    """Stamp, encode and publish each distinct request; returns the records appended.

    ``arrival`` names the column holding the server's receive time; it becomes
    both the click's ``eventTime`` and the record's timestamp.
    """
    stamped = stamp_ingest_time(distinct_requests(requests), clock=F.col(arrival))
    return click_log.publish(stamped, value=click_json(), timestamp=F.col(arrival))


def publish_clicks(click_log: ClickLog, clicks: DataFrame, timestamp: Column | None = None) -> DataFrame:
    """Append each click row, as it stands, to the log as a keyless JSON record."""
    return click_log.publish(clicks, value=click_json(), timestamp=timestamp)
