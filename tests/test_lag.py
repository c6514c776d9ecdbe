"""The lag of the ingest streams against the offsets in the log tables."""

import pytest
from pyspark.sql import functions as F

from adlake.plans.lake import Lake
from adlake.plans.stream_runs import stream_lag
from adlake.sources.tables import read_table_file
from adlake.streaming.jobs import drain, log_to_bronze
from adlake.streaming.lag import ObservedLog, record_positions


def _range(frame):
    rows = frame.groupBy("partition").agg(F.min("offset").alias("first"), F.max("offset").alias("last")).collect()
    return {row.partition: (row.first, row.last + 1) for row in rows}


def test_lag_of_a_stopped_stream(spark, small):
    log, tail = (_range(read_table_file(spark, small, name)) for name in ("click_log", "click_log_tail"))
    got = {(row.stream, row.partition): (row.committedOffset, row.endOffset, row.lag) for row in stream_lag(spark, small).collect()}
    assert got.keys() == {(stream, p) for stream in ("bronze", "silver") for p in log.keys() | tail.keys()}
    for (stream, p), (committed, end, lag) in got.items():
        assert end == max(part[p][1] for part in (log, tail) if p in part) and lag == end - committed
        assert committed == (end if stream == "bronze" else log[p][1] if p in log else tail[p][0])


def test_partitions_that_are_not_observed_are_reported(spark, small):
    lake = Lake.fresh(spark, "test-lag").deliver(read_table_file(spark, small, "click_log"))
    log = ObservedLog(lake.log, 1)
    query = log_to_bronze(log, lake.cfg, "availableNow")
    drain(query, bounded=True)
    with pytest.raises(ValueError, match="observe more"):
        record_positions(spark, lake.cfg, log, bronze=query)
