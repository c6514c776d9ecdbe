"""Audits checked against brute-force counts over small tables the test builds."""

from collections import Counter
from datetime import date, datetime

import pytest

from adlake.operators import audit
from adlake.plans import audit_views


def test_duplicate_audit_by_brute_force(spark, small):
    silver = audit_views.lake_with_silver(spark, small, "test-duplicates").silver()
    rows = silver.select("campaignId", "clickDate", "eventId").collect()
    copies = Counter((r.campaignId, r.clickDate, r.eventId) for r in rows)
    expected = {}
    for (campaign, day, _), n in copies.items():
        if n > 1:
            events, extra = expected.get((campaign, day), (0, 0))
            expected[(campaign, day)] = (events + 1, extra + n - 1)
    got = {
        (r.campaignId, r.clickDate): (r.repeatedEvents, r.extraClicks)
        for r in audit.duplicate_click_audit(silver).collect()
    }
    assert got == expected


def test_duplicate_audit_with_odd_rows(spark):
    # Made-up silver rows: a repeated id, a NULL campaign-free row and an empty campaign.
    rows = [
        ("e1", "c", date(2026, 4, 1)),
        ("e1", "c", date(2026, 4, 1)),
        ("e1", "c", date(2026, 4, 1)),
        ("e1", "c", date(2026, 4, 2)),
        ("e2", "", date(2026, 4, 1)),
        ("e2", "", date(2026, 4, 1)),
        ("e3", "c", date(2026, 4, 1)),
    ]
    silver = spark.createDataFrame(rows, "eventId string, campaignId string, clickDate date")
    got = {(r.campaignId, r.clickDate): (r.repeatedEvents, r.extraClicks) for r in audit.duplicate_click_audit(silver).collect()}
    assert got == {("c", date(2026, 4, 1)): (1, 2), ("", date(2026, 4, 1)): (1, 1)}


def test_lateness_profile(spark):
    # Made-up clicks: broker times and click times in seconds apart.
    rows = [
        (datetime(2026, 4, 1, 12, 0, 10), datetime(2026, 4, 1, 12, 0, 0)),
        (datetime(2026, 4, 1, 12, 0, 10), datetime(2026, 4, 1, 12, 0, 20)),
        (datetime(2026, 4, 1, 14, 0, 0), datetime(2026, 4, 1, 12, 0, 0)),
        (datetime(2026, 4, 2, 0, 0, 5), datetime(2026, 4, 1, 23, 59, 59)),
    ]
    typed = spark.createDataFrame(rows, "timestamp timestamp, clickTS timestamp")
    got = {r.brokerDate: r for r in audit.click_lateness(typed).collect()}
    first = got[date(2026, 4, 1)]
    assert first.clicks == 3 and first.lateClicks == 1
    assert first.maxLatenessSeconds == pytest.approx(7200.0)
    assert first.p50LatenessSeconds == pytest.approx(10.0)
    second = got[date(2026, 4, 2)]
    assert second.clicks == 1 and second.lateClicks == 0 and second.maxLatenessSeconds == pytest.approx(6.0)


def test_lateness_counts_every_valid_click(spark, small):
    from adlake.operators import valid_click_filter
    from adlake.sources.tables import read_table_file

    profile = audit_views.click_lateness(spark, small)
    total = sum(r.clicks for r in profile.collect())
    assert total == valid_click_filter(read_table_file(spark, small, "click_log")).count()


def test_bronze_coverage_of_a_complete_archive(spark, small):
    from adlake.sources.tables import read_table_file

    rows = audit_views.bronze_coverage(spark, small).collect()
    log = read_table_file(spark, small, "click_log").unionByName(read_table_file(spark, small, "click_log_tail"))
    assert sum(r.logRecords for r in rows) == log.count()
    assert all(r.missing == 0 and r.repeated == 0 and r.unknown == 0 for r in rows)


def test_bronze_coverage_finds_losses_and_copies(spark):
    # Made-up coordinates: record 2 lost, record 3 archived three times, one stray row.
    log = spark.createDataFrame([("t", 0, 1), ("t", 0, 2), ("t", 0, 3), ("t", 1, 1)], "topic string, partition int, offset bigint")
    bronze = spark.createDataFrame(
        [("t", 0, 1), ("t", 0, 3), ("t", 0, 3), ("t", 0, 3), ("t", 1, 1), ("t", 1, 9)],
        "topic string, partition int, offset bigint",
    )
    got = {(r.topic, r.partition): (r.logRecords, r.missing, r.repeated, r.unknown) for r in audit.bronze_coverage(log, bronze).collect()}
    assert got == {("t", 0): (3, 1, 2, 0), ("t", 1): (1, 0, 0, 1)}
