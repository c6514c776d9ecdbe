"""Reach and sessions against plain Python over the same silver rows, and over made-up edge cases."""

from collections import defaultdict
from datetime import UTC, datetime, timedelta

import pytest

from adlake.operators import audience
from adlake.plans.layer_views import lake_with_silver

SCHEMA = "userId string, campaignId string, micros long, revenue double"
START = int(datetime(2026, 4, 1, 23, 50, tzinfo=UTC).timestamp()) * 1_000_000
MINUTE = 60_000_000


def silver_of(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA)
    return frame.selectExpr("userId", "campaignId", "timestamp_micros(micros) AS clickTS", "revenue")


def plain_rows(silver):
    return [tuple(r) for r in silver.selectExpr("userId", "campaignId", "unix_micros(clickTS)", "revenue").collect()]


def expected_sessions(rows):
    clicks, sessions = defaultdict(list), {}
    for user, campaign, at, revenue in rows:
        if user:
            clicks[user].append((at, campaign, revenue))
    for user, own in clicks.items():
        own.sort(key=lambda click: click[0])
        start = before = None
        for at, campaign, revenue in own:
            if before is None or at - before > 30 * MINUTE:
                start = at
                sessions[user, start] = [at, 0, set(), 0.0]
            session = sessions[user, start]
            session[0], session[1], session[3] = at, session[1] + 1, session[3] + (revenue or 0.0)
            session[2].add(campaign)
            before = at
    return {key: (end, n, len(campaigns), pytest.approx(total, nan_ok=True)) for key, (end, n, campaigns, total) in sessions.items()}


def found_sessions(silver):
    rows = audience.user_sessions(silver).selectExpr(
        "userId", "unix_micros(sessionStart)", "unix_micros(sessionEnd)", "clickCount", "campaigns", "totalRevenue"
    )
    return {(r[0], r[1]): tuple(r[2:]) for r in rows.collect()}


def expected_reach(rows):
    def day_of(at):
        return (datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=at)).date()

    first, days = {}, defaultdict(lambda: [0, set()])
    for user, campaign, at, _ in rows:
        day = day_of(at)
        days[campaign, day][0] += 1
        if user:
            days[campaign, day][1].add(user)
            first[campaign, user] = min(day, first.get((campaign, user), day))
    return {(c, d): (n, len(users), sum(first[c, u] == d for u in users)) for (c, d), (n, users) in days.items()}


def found_reach(silver):
    return {(r.campaignId, r.day): (r.clickCount, r.users, r.newUsers) for r in audience.campaign_reach(silver).collect()}


def test_over_the_lake(spark, small):
    silver = lake_with_silver(spark, small, "test-audience").silver()
    rows = plain_rows(silver)
    assert found_sessions(silver) == expected_sessions(rows)
    assert found_reach(silver) == expected_reach(rows)


def test_edges(spark):
    # Made-up clicks: a gap of exactly 30 minutes, one a microsecond longer, repeats, unknown users.
    rows = [
        ("u", "a", START, 1.0),
        ("u", "a", START, 1.0),
        ("u", "", START + 30 * MINUTE, None),
        ("u", "b", START + 60 * MINUTE + 1, float("nan")),
        ("U", "a", START + MINUTE, -2.5),
        ("", "a", START, 4.0),
        (None, "a", START + 1440 * MINUTE, 4.0),
        ("u", "a", START + 1440 * MINUTE, 0.5),
    ]
    silver = silver_of(spark, rows)
    sessions = found_sessions(silver)
    assert sessions == expected_sessions(rows)
    assert sessions["u", START][:3] == (START + 30 * MINUTE, 3, 2)
    reach = found_reach(silver)
    assert reach == expected_reach(rows)
    assert reach["a", datetime(2026, 4, 2).date()] == (2, 1, 0)


def test_empty(spark):
    silver = silver_of(spark, [])
    assert found_sessions(silver) == {} and found_reach(silver) == {}
