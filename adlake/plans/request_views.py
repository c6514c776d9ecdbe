"""Reports over posted click bodies: stamping, encoding, publishing and their gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.config import use_utc
from adlake.operators import ingest as ingest_ops
from adlake.plans import ingest_job
from adlake.plans.lake import Lake
from adlake.schemas import CLICK_FIELDS
from adlake.sources import tables
from adlake.sources.sinks import AVAILABLE_NOW


# Posted clicks with eventTime replaced by received_at as ISO-8601 UTC text with the
# shortest exact fraction (none, 3 or 6 digits), in DuckDB over click_requests.
STAMP_INGEST_TIME_SQL = """
WITH utc AS (
  SELECT *, received_at AT TIME ZONE 'UTC' AS arrival,
         microsecond(received_at) % 1000000 AS micros
  FROM click_requests
)
SELECT request_id, eventId, userId, adId, campaignId, country, device,
       strftime(arrival, '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN micros = 0 THEN ''
               WHEN micros % 1000 = 0 THEN '.' || lpad(CAST(micros // 1000 AS VARCHAR), 3, '0')
               ELSE '.' || lpad(CAST(micros AS VARCHAR), 6, '0') END
       || 'Z' AS eventTime,
       cost
FROM utc
"""

# Each posted click's eight fields as one JSON object with nulls kept, in DuckDB.
ENCODE_CLICKS_SQL = """
SELECT request_id,
       CAST(json_object('eventId', eventId, 'userId', userId, 'adId', adId,
                        'campaignId', campaignId, 'country', country, 'device', device,
                        'eventTime', eventTime, 'cost', cost) AS VARCHAR) AS json
FROM click_requests
"""


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.read_table_file(spark, tables_dir, "click_requests")


def stamp_ingest_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each posted click with eventTime replaced by its arrival time."""
    stamped = ingest_ops.stamp_ingest_time(_requests(spark, tables_dir), clock=F.col("received_at"))
    return stamped.select("request_id", *CLICK_FIELDS)


def encode_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each posted click's eight fields as one JSON object, nulls kept."""
    return ingest_ops.encode_clicks(_requests(spark, tables_dir), keep=("request_id",))


def publish_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records appended to the log, a keyless JSON record per click."""
    lake = Lake.fresh(spark, "publish-clicks")
    return ingest_job.publish_clicks(lake.log, _requests(spark, tables_dir))


def ingest_click_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records the ingest job appended: one per distinct, stamped request."""
    lake = Lake.fresh(spark, "ingest-click-requests")
    return ingest_job.ingest_requests(lake.log, _requests(spark, tables_dir))


def requests_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold of posted clicks carried through the log, silver and the gold refresh."""
    lake = Lake.fresh(spark, "requests-to-gold")
    ingest_job.ingest_requests(lake.log, _requests(spark, tables_dir))
    lake.run_silver(AVAILABLE_NOW)
    lake.refresh_gold()
    return lake.gold()
