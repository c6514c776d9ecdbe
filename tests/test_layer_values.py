"""Reports over a small made-up click log, compared with results worked out by hand."""

import json
from datetime import datetime, timezone

import pytest

from adlake.plans import layer_views, log_views
from adlake.schemas import ENVELOPE

# Made-up clicks: id, campaign, time, cost. Windows are five minutes, start included, end not.
CLICKS = [
    ("e1", "c1", "2026-04-10T10:00:00Z", "1.5"),
    ("e2", "c1", "2026-04-10T10:04:59.999Z", "2"),
    ("e3", "c1", "2026-04-10T10:05:00Z", "4"),
    ("e4", "c2", "2026-04-12T23:59:59Z", "8"),
    ("e5", "c2", "2026-04-13T00:00:00Z", "16"),
    ("e5", "c2", "2026-04-13T00:00:00Z", "16"),
    ("e6", "c2", "2026-04-09T23:59:59Z", "32"),
    ("e7", "c2", "2026-04-12T10:00:00Z", "free"),
]


def _at(text):
    return datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("made-up")
    stamp = datetime(2026, 4, 14, tzinfo=timezone.utc)
    rows = []
    for offset, (event, campaign, time, cost) in enumerate(CLICKS):
        click = {"eventId": event, "campaignId": campaign, "eventTime": time, "cost": cost}
        rows.append((None, bytearray(json.dumps(click).encode()), "ad-clicks", 0, offset, stamp, 0))
    spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.parquet(f"{folder}/click_log.parquet")
    return str(folder)


def _windows(frame, *values):
    rows = frame.selectExpr("campaignId", "date_format(windowStart, 'dd HH:mm')", *values).collect()
    return sorted(tuple(row) for row in rows)


def test_windows_of_clicks(spark, made_up):
    start, end = (f"date_format(window.{bound}, 'dd HH:mm')" for bound in ("start", "end"))
    rows = log_views.tumbling_window(spark, made_up).selectExpr("offset", start, end)
    # The last click has no price, so it is not valid.
    assert sorted(tuple(row) for row in rows.collect()) == [
        (0, "10 10:00", "10 10:05"),
        (1, "10 10:00", "10 10:05"),
        (2, "10 10:05", "10 10:10"),
        (3, "12 23:55", "13 00:00"),
        (4, "13 00:00", "13 00:05"),
        (5, "13 00:00", "13 00:05"),
        (6, "09 23:55", "10 00:00"),
    ]


def test_clicks_and_revenue_per_window(spark, made_up):
    assert _windows(layer_views.campaign_window_clicks(spark, made_up), "clickCount") == [
        ("c1", "10 10:00", 2), ("c1", "10 10:05", 1), ("c2", "09 23:55", 1), ("c2", "12 23:55", 1), ("c2", "13 00:00", 2),
    ]
    assert _windows(layer_views.campaign_window_revenue(spark, made_up), "totalRevenue") == [
        ("c1", "10 10:00", 3.5), ("c1", "10 10:05", 4.0), ("c2", "09 23:55", 32.0), ("c2", "12 23:55", 8.0), ("c2", "13 00:00", 32.0),
    ]


def test_newest_rows_and_date_range(spark, made_up):
    newest = layer_views.latest_gold(spark, made_up).selectExpr("campaignId", "clickCount", "totalRevenue").collect()
    assert [tuple(r) for r in newest] == [("c2", 2, 32.0), ("c2", 1, 8.0), ("c1", 1, 4.0), ("c1", 2, 3.5), ("c2", 1, 32.0)]
    assert [r.eventId for r in layer_views.latest_silver(spark, made_up).collect()] == ["e5", "e5", "e4", "e3", "e2", "e1", "e6"]
    assert sorted(r.eventId for r in layer_views.silver_by_date(spark, made_up).collect()) == ["e1", "e2", "e3", "e4"]
    assert sorted(r.eventId for r in layer_views.preview(spark, made_up).collect()) == ["e1", "e2", "e3", "e4", "e5", "e5", "e6"]
