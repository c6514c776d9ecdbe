"""Twenty hand-made log records through silver and gold, with ANSI mode on and off.

Every record is a made-up sample click with one change; half of them must be
rejected without stopping the job.
"""

import json
import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from adlake.operators import gold_metrics, to_silver
from adlake.schemas import ENVELOPE

# A made-up click for the tests.
SAMPLE = {
    "eventId": "123",
    "userId": "abc",
    "adId": "ad789",
    "campaignId": "campaign123",
    "country": "CA",
    "device": "mobile",
    "eventTime": "2026-05-01T10:00:00Z",
    "cost": "0.40",
}


def _payload(change):
    click = dict(SAMPLE)
    click.update(change)
    return json.dumps(click)


# (payload text or None, kept in silver)
RECORDS = [
    (_payload({}), True),
    (_payload({}), True),
    (_payload({"eventTime": "2026-05-01T10:04:59.999999999Z", "cost": "0.10"}), True),
    (_payload({"eventTime": "2026-05-01T10:05:00Z", "cost": "1e2"}), True),
    (_payload({"country": None, "userId": None}), True),
    (_payload({"cost": "-0.25"}), True),
    (_payload({"cost": 0.5, "extra": 1}), True),
    (_payload({"campaignId": ""}), True),
    (_payload({"campaignId": "tz", "eventTime": "2026-05-01T23:30:00-05:00"}), True),
    (_payload({"campaignId": "nan", "cost": "NaN"}), True),
    (_payload({"eventId": None}), False),
    (_payload({"campaignId": None}), False),
    (_payload({"eventTime": "2026-02-30T00:00:00Z"}), False),
    (_payload({"eventTime": "10:00:00"}), False),
    (_payload({"eventTime": "2026-05-01Tjunk"}), False),
    (_payload({"cost": "1,5"}), False),
    (_payload({"cost": None}), False),
    (_payload({})[:-1], False),
    ("[" + _payload({}) + "]", False),
    (None, False),
]

EXPECTED_GOLD = {
    ("", datetime(2026, 5, 1, 10, 0)): (1, 0.4),
    ("campaign123", datetime(2026, 5, 1, 10, 0)): (6, 1.55),
    ("campaign123", datetime(2026, 5, 1, 10, 5)): (1, 100.0),
    ("nan", datetime(2026, 5, 1, 10, 0)): (1, math.nan),
    ("tz", datetime(2026, 5, 2, 4, 30)): (1, 0.4),
}


def edge_log(spark):
    rows = [
        (None, None if text is None else text.encode(), "ad-clicks", 0, i, datetime(2026, 5, 1, 10), 0)
        for i, (text, _) in enumerate(RECORDS)
    ]
    return spark.createDataFrame(rows, ENVELOPE)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_silver_keeps_exactly_the_valid_records(spark, ansi):
    silver = to_silver(edge_log(spark)).collect()
    assert len(silver) == sum(kept for _, kept in RECORDS) == 10
    by_campaign = sorted(row.campaignId for row in silver)
    assert by_campaign == ["", "campaign123", "campaign123", "campaign123", "campaign123",
                           "campaign123", "campaign123", "campaign123", "nan", "tz"]


def test_silver_values(spark, ansi):
    rows = {(r.campaignId, r.cost): r for r in to_silver(edge_log(spark)).collect()}
    tz = rows[("tz", "0.40")]
    assert tz.clickTS == datetime(2026, 5, 2, 4, 30)
    assert str(tz.clickDate) == "2026-05-01"
    truncated = rows[("campaign123", "0.10")]
    assert truncated.clickTS == datetime(2026, 5, 1, 10, 4, 59, 999999)
    number = rows[("campaign123", "0.5")]
    assert number.revenue == 0.5
    assert math.isnan(rows[("nan", "NaN")].revenue)
    missing_country = [r for r in rows.values() if r.country is None]
    assert len(missing_country) == 1 and missing_country[0].userId is None


def test_gold(spark, ansi):
    gold = gold_metrics(to_silver(edge_log(spark))).collect()
    assert len(gold) == len(EXPECTED_GOLD)
    for row in gold:
        count, total = EXPECTED_GOLD[(row.campaignId, row.windowStart)]
        assert row.clickCount == count
        assert (row.windowEnd - row.windowStart).total_seconds() == 300
        if math.isnan(total):
            assert math.isnan(row.totalRevenue)
        else:
            assert round(row.totalRevenue, 2) == total


def test_gold_counts_sum_to_silver(spark):
    log = edge_log(spark)
    gold = gold_metrics(to_silver(log))
    assert gold.agg(F.sum("clickCount")).first()[0] == to_silver(log).count()
