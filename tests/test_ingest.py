"""Stamping, encoding and publishing posted clicks."""

import glob
import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from adlake.functions import iso_utc_text
from adlake.plans import ingest_job, request_views
from adlake.config import scratch_root
from adlake.plans.lake import Lake
from adlake.schemas import CLICK_FIELDS
from adlake.sources.log import ParquetLog
from adlake.sources.tables import read_table_file


@pytest.mark.parametrize(
    "instant, text",
    [
        (datetime(2026, 4, 12, 10, 0, 0), "2026-04-12T10:00:00Z"),
        (datetime(2026, 4, 12, 10, 0, 0, 120000), "2026-04-12T10:00:00.120Z"),
        (datetime(2026, 4, 12, 10, 0, 0, 100), "2026-04-12T10:00:00.000100Z"),
        (datetime(2026, 4, 12, 10, 0, 0, 123456), "2026-04-12T10:00:00.123456Z"),
        (datetime(2026, 4, 12, 23, 59, 59, 1000), "2026-04-12T23:59:59.001Z"),
    ],
)
def test_iso_utc_text(spark, instant, text):
    frame = spark.createDataFrame([(instant,)], "t timestamp")
    assert frame.select(iso_utc_text(F.col("t"))).first()[0] == text


def test_iso_text_is_utc_in_any_session_zone(spark):
    frame = spark.createDataFrame([(datetime(2026, 4, 12, 10, 0, tzinfo=timezone.utc),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert frame.select(iso_utc_text(F.col("t"))).first()[0] == "2026-04-12T10:00:00Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_stamp_replaces_only_event_time(spark, small):
    stamped = request_views.stamp_ingest_time(spark, small)
    requests = read_table_file(spark, small, "click_requests")
    assert stamped.count() == requests.count()
    kept = [name for name in CLICK_FIELDS if name != "eventTime"]
    joined = stamped.alias("s").join(requests.alias("r"), "request_id")
    for name in kept:
        assert joined.where(~F.col(f"s.{name}").eqNullSafe(F.col(f"r.{name}"))).count() == 0
    times = [row.eventTime for row in stamped.collect()]
    assert all(t.endswith("Z") and len(t) in (20, 24, 27) for t in times)


def test_encode_keeps_keys_order_and_nulls(spark, small):
    encoded = request_views.encode_clicks(spark, small)
    table = read_table_file(spark, small, "click_requests")
    requests = {row.request_id: row for row in table.collect()}
    rows = encoded.collect()
    assert len(rows) == table.count()
    for row in rows:
        parsed = json.loads(row.json)
        assert list(parsed) == list(CLICK_FIELDS)
        source = requests[row.request_id]
        assert parsed == {name: getattr(source, name) for name in CLICK_FIELDS}


def test_publish_assigns_fresh_coordinates(spark, small):
    lake = Lake.fresh(spark, "test-publish")
    lake.deliver(read_table_file(spark, small, "click_log"))
    last = {r.partition: r.last for r in lake.log.read().groupBy("partition").agg(F.max("offset").alias("last")).collect()}
    requests = read_table_file(spark, small, "click_requests")
    appended = ingest_job.publish_clicks(lake.log, requests).collect()
    assert len(appended) == requests.count()
    coordinates = {(r.topic, r.partition, r.offset) for r in appended}
    assert len(coordinates) == len(appended)
    for record in appended:
        assert record.key is None and record.timestampType == 0 and record.topic == "ad-clicks"
        assert record.offset > last.get(record.partition, -1)
    by_partition = {}
    for record in appended:
        by_partition.setdefault(record.partition, []).append(record.offset)
    for partition, offsets in by_partition.items():
        offsets.sort()
        assert offsets == list(range(last.get(partition, -1) + 1, last.get(partition, -1) + 1 + len(offsets)))
    log_coordinates = lake.log.read().select("topic", "partition", "offset")
    assert log_coordinates.distinct().count() == log_coordinates.count()


def test_a_log_delivers_only_the_topic_subscribed_to(spark, small, tmp_path):
    records = read_table_file(spark, small, "click_log")
    other = records.limit(7).withColumn("topic", F.lit("page-views"))
    records.unionByName(other).write.parquet(str(tmp_path / "log"))
    for topic, expected in (("ad-clicks", records.count()), ("page-views", 7), ("nothing", 0)):
        log = ParquetLog(spark, str(tmp_path / "log"), topic)
        query = log.read_stream().writeStream.format("memory").queryName("topic_" + topic.replace("-", "_")).trigger(availableNow=True).start()
        query.awaitTermination()
        assert spark.table(query.name).count() == log.read().count() == expected


def test_publishing_leaves_no_second_copy(spark, small):
    lake = Lake.fresh(spark, "test-one-copy")
    requests = read_table_file(spark, small, "click_requests").repartition(3)
    ingest_job.publish_clicks(lake.log, requests)
    ingest_job.publish_clicks(lake.log, requests.limit(0))
    assert lake.log.read().count() == requests.count()
    assert not glob.glob(f"{scratch_root(spark)}/publish-*")


def test_publish_to_an_empty_log(spark, small, tmp_path):
    log = ParquetLog(spark, str(tmp_path / "log"))
    requests = read_table_file(spark, small, "click_requests").limit(5)
    appended = ingest_job.publish_clicks(log, requests).collect()
    assert sorted(r.offset for r in appended) == [0, 1, 2, 3, 4]
    assert log.read().count() == 5


def test_ingest_publishes_each_distinct_request_stamped(spark, small):
    records = request_views.ingest_click_requests(spark, small)
    requests = read_table_file(spark, small, "click_requests")
    assert records.count() == requests.distinct().count()
    by_id = {}
    for row in requests.distinct().collect():
        by_id[row.request_id] = row
    stamped = {}
    for record in records.collect():
        click = json.loads(bytes(record.value).decode("utf-8"))
        assert list(click) == list(CLICK_FIELDS)
        assert record.key is None
        stamped.setdefault(click["eventId"], []).append((click, record.timestamp))
    for row in by_id.values():
        matches = [
            (click, ts)
            for click, ts in stamped.get(row.eventId, [])
            if ts == row.received_at and click["campaignId"] == row.campaignId and click["cost"] == row.cost
        ]
        assert matches, row.request_id
        assert matches[0][0]["eventTime"].startswith(row.received_at.strftime("%Y-%m-%dT%H:%M:%S"))


def test_requests_to_gold_counts_valid_requests(spark, small):
    gold = request_views.requests_to_gold(spark, small)
    requests = read_table_file(spark, small, "click_requests").distinct()
    valid = requests.where(
        F.col("eventId").isNotNull() & F.col("campaignId").isNotNull() & F.col("cost").try_cast("double").isNotNull()
    )
    assert gold.agg(F.sum("clickCount")).first()[0] == valid.count()
    expected = valid.groupBy("campaignId", F.window("received_at", "5 minutes").start.alias("windowStart")).count()
    got = {(r.campaignId, r.windowStart): r.clickCount for r in gold.collect()}
    assert got == {(r.campaignId, r.windowStart): r["count"] for r in expected.collect()}


def test_offsets_table_keeps_publishes_cheap_and_safe(spark, small, tmp_path):
    from adlake.sources.log import OFFSETS_FOLDER

    path = str(tmp_path / "log")
    records = read_table_file(spark, small, "click_log")
    # A log written directly, before any offsets table existed.
    records.write.parquet(path)
    log = ParquetLog(spark, path)
    highest = {r.partition: r.o for r in records.groupBy("partition").agg(F.max("offset").alias("o")).collect()}
    requests = read_table_file(spark, small, "click_requests").limit(20)
    first = ingest_job.publish_clicks(log, requests).collect()
    assert all(r.offset > highest[r.partition] for r in first if r.partition in highest)
    assert spark.read.parquet(f"{path}/{OFFSETS_FOLDER}").count() > 0
    assert log.read().count() == records.count() + 20

    # Offsets reserved by an append that never wrote its records leave a gap, never a clash.
    used = {(r.partition, r.offset) for r in log.read().select("partition", "offset").collect()}
    reserved = max(o for _, o in used) + 100
    spark.createDataFrame([(p, reserved) for p in {p for p, _ in used}], "partition int, offset bigint").write.mode(
        "append"
    ).parquet(f"{path}/{OFFSETS_FOLDER}")
    second = ingest_job.publish_clicks(log, requests).collect()
    assert all(r.offset > reserved for r in second)
    coordinates = log.read().select("topic", "partition", "offset")
    assert coordinates.distinct().count() == coordinates.count() == records.count() + 40
