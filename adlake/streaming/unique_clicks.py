"""Each valid click once, although producers send some records again.

The stream stores every valid record with a digest of its payload. A record is a
repeat if an equal payload was sent at most `delay` before it, so a chain of
repeats counts once however long it lasts. Which records are repeats is settled
when the clicks are read: a record that arrives late is never lost, and one that
turns out to be the first of its kind takes the place of those sent after it.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlake.config import LakeConfig
from adlake.operators.silver import is_valid_click, typed_log
from adlake.schemas import COORDINATES
from adlake.sources.log import ClickLog
from adlake.sources.sinks import stream_to_parquet

RETRY_DELAY = timedelta(minutes=10)
SENT_CLICKS = "sent-clicks"

CLICK = ("eventId", "campaignId", "clickTS", "revenue")


def sent_clicks(log: DataFrame) -> DataFrame:
    """Valid records of a batch or streaming log, with the time they were sent and their payload's digest."""
    digested = log.withColumn("payload", F.sha2("value", 256))
    typed = typed_log(digested, keep=(*COORDINATES, "timestamp", "payload"))
    return typed.where(is_valid_click()).select(*COORDINATES, "timestamp", "payload", *CLICK)


def without_repeats(sent: DataFrame, delay: timedelta = RETRY_DELAY) -> DataFrame:
    """The rows of `sent` whose payload was not sent before within `delay`, that time included.

    Of records sent at the same time, the lower partition, then the lower offset
    is the first. Time is cut into slots as long as `delay`. Within one, all
    records but the first are repeats, and the first can only repeat one of the
    slot before. So each task reduces a payload to one row per slot before the
    shuffle, however often it was sent.
    """
    width = delay // timedelta(microseconds=1)
    sent_at = F.unix_micros("timestamp")
    slots = (
        sent.withColumn("slot", sent_at - F.pmod(sent_at, F.lit(width)))
        .groupBy("payload", "slot")
        .agg(F.min(F.struct("timestamp", "partition", "offset", "topic", *CLICK)).alias("first"), F.max(sent_at).alias("last"))
    )
    before = F.lag("last").over(Window.partitionBy("payload").orderBy("slot"))
    firsts = slots.withColumn("before", before).where(
        F.col("before").isNull() | (F.unix_micros("first.timestamp") - F.col("before") > width)
    )
    return firsts.select(*(f"first.{name}" for name in (*COORDINATES, "timestamp", *CLICK)))


def log_to_sent_clicks(click_log: ClickLog, cfg: LakeConfig, trigger: str | None = None) -> StreamingQuery:
    """Append the log's valid records to the lake's sent clicks; resumes from its checkpoint."""
    return stream_to_parquet(
        sent_clicks(click_log.read_stream(**cfg.source_options)),
        cfg.path(SENT_CLICKS),
        cfg.checkpoint(SENT_CLICKS),
        trigger=trigger,
        query_name=f"log-to-{SENT_CLICKS}",
    )


def unique_clicks(spark: SparkSession, cfg: LakeConfig, delay: timedelta = RETRY_DELAY) -> DataFrame:
    """Each click of the lake's sent clicks once, as far as the stream has read the log."""
    return without_repeats(spark.read.parquet(cfg.path(SENT_CLICKS)), delay)
