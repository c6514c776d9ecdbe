"""Properties over generated logs: nothing lost in bronze, gold adds up to silver,
gold is unique per campaign and window, and silver keeps exactly the clicks the
reading rules accept."""

import json
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adlake.operators import bronze_project, gold_metrics, to_silver
from adlake.schemas import CLICK_FIELDS, ENVELOPE
from tests import reading_rules as rules

# Made-up field values, odd ones included; the campaign names hold one word in NFC and NFD.
TIMES = st.sampled_from(
    [
        "2026-04-01T10:00:00Z",
        "2026-04-01T10:04:59.999999999Z",
        "2026-04-01T10:05:00Z",
        "2026-04-01 23:59:59",
        "2026-04-01T23:30:00-05:00",
        "2026-04-02T00:10:00+02:00",
        "2026-04-01",
        " 2026-04-01T10:01:00Z ",
        "2026-04-31T10:00:00Z",
        "2026-04-01Tjunk",
        "not-a-time",
        "1775011038645",
        "",
    ]
)
COSTS = st.sampled_from(["0.40", "-1.25", "0", "NaN", "Infinity", "1e-2", "1.5d", " 2.00", "1,25", "$1", "n/a", ""])
CAMPAIGNS = st.sampled_from(["c1", "C1", " c1", "", "caf\u00e9", "cafe\u0301"])
TEXT = st.one_of(st.none(), st.text(max_size=6))


@st.composite
def clicks(draw):
    click = {
        "eventId": draw(st.one_of(st.none(), st.sampled_from(["e1", "e2", "test-event-1"]))),
        "userId": draw(TEXT),
        "adId": draw(TEXT),
        "campaignId": draw(st.one_of(st.none(), CAMPAIGNS)),
        "country": draw(TEXT),
        "device": draw(TEXT),
        "eventTime": draw(st.one_of(st.none(), TIMES)),
        "cost": draw(st.one_of(st.none(), COSTS)),
    }
    keys = draw(st.permutations(list(CLICK_FIELDS)))
    present = {key: click[key] for key in keys if click[key] is not None or draw(st.booleans())}
    payload = json.dumps(present, ensure_ascii=draw(st.booleans()))
    form = draw(st.sampled_from(["plain", "plain", "plain", "cut", "array", "tombstone"]))
    if form == "cut":
        return payload[: len(payload) // 3]
    if form == "array":
        return f"[{payload}]"
    if form == "tombstone":
        return None
    return payload


def _expected_valid(payload):
    if payload is None:
        return False
    fields = rules.click_fields(payload)
    if fields is None:
        return False
    event_time, cost = fields.get("eventTime"), fields.get("cost")
    return (
        fields.get("eventId") is not None
        and fields.get("campaignId") is not None
        and rules.instant(event_time, rules.utc_today()) is not None
        and rules.written_date(event_time) is not None
        and rules.revenue(cost) is not None
    )


@settings(max_examples=12, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(payloads=st.lists(clicks(), min_size=0, max_size=30))
def test_layers_add_up(spark, payloads):
    rows = [
        (None, None if p is None else p.encode(), "ad-clicks", i % 3, i, datetime(2026, 4, 1, 12), 0)
        for i, p in enumerate(payloads)
    ]
    log = spark.createDataFrame(rows, ENVELOPE)
    assert bronze_project(log).count() == len(payloads)
    silver = to_silver(log)
    silver_rows = silver.count()
    assert silver_rows == sum(_expected_valid(p) for p in payloads)
    gold = gold_metrics(silver)
    totals = gold.agg(F.count(F.lit(1)).alias("n"), F.sum("clickCount").alias("clicks")).first()
    assert (totals.clicks or 0) == silver_rows
    assert gold.select("campaignId", "windowStart").distinct().count() == totals.n
