"""Decoding, parsing and typing of log payloads, by hand-made cases and by brute force."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from adlake.functions import click_date, click_revenue, click_timestamp, parse_click, utf8_text
from adlake.operators import bronze_project, flatten_event, parse_click_json, typed_log
from adlake.plans import log_views
from adlake.schemas import CLICK_FIELDS, ENVELOPE
from tests import reading_rules as rules


def _texts(spark, values):
    return spark.createDataFrame([(v,) for v in values], "t string")


def _parse(spark, payloads):
    frame = _texts(spark, payloads)
    return [row.e for row in frame.select(parse_click(F.col("t")).alias("e")).collect()]


def test_parse_is_lenient(spark):
    events = _parse(
        spark,
        [
            '{"eventId":"a","cost":0.40}',
            '{"eventId":"a"} trailing junk',
            "{'eventId':'a'}",
            '{"campaignId":"x","campaignId":"y"}',
            '{"eventId":{"k":1},"cost":[1,2],"adId":true}',
            '{"eventId":" A\\u00e9 "}',
            '{"eventId":"a","extra":{"nested":[1]}}',
        ],
    )
    assert events[0].eventId == "a" and events[0].cost == "0.4"
    assert events[1].eventId == "a"
    assert events[2].eventId == "a"
    assert events[3].campaignId == "y"
    assert events[4].eventId == '{"k":1}' and events[4].cost == "[1,2]" and events[4].adId == "true"
    assert events[5].eventId == " Aé "
    assert events[6].eventId == "a"


def test_parse_rejects_what_is_not_one_object(spark):
    events = _parse(spark, ['{"EventId":"a"}', '{"eventId":"a"', '[{"eventId":"a"}]', "junk", "", "null"])
    assert events[0] == tuple([None] * 8)
    for event in events[1:]:
        assert event is not None and all(value is None for value in event)


def test_null_payload_gives_null_event(spark):
    assert _parse(spark, [None]) == [None]


def test_invalid_utf8_reads_as_replacement(spark):
    # Deliberately corrupted bytes, made up for the test.
    raw = b'{"eventId":"a\xffb","campaignId":"c"}'
    frame = spark.createDataFrame([(bytearray(raw),)], "v binary")
    text = frame.select(utf8_text(F.col("v")).alias("t")).first().t
    assert text == raw.decode("utf-8", errors="replace")
    event = frame.select(parse_click(utf8_text(F.col("v"))).alias("e")).first().e
    assert event.eventId == "a�b" and event.campaignId == "c"


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2026-05-01T23:30:00-05:00", datetime(2026, 5, 2, 4, 30)),
        ("2026-05-01T10:00:00 UTC", datetime(2026, 5, 1, 10)),
        ("2026-05-01T10:00:00America/New_York", datetime(2026, 5, 1, 14)),
        ("2026", datetime(2026, 1, 1)),
        ("2026-5", datetime(2026, 5, 1)),
        ("2026-05-01T1:2", datetime(2026, 5, 1, 1, 2)),
        ("  2026-05-01 10:00:00  ", datetime(2026, 5, 1, 10)),
        ("2026-05-01T10:04:59.999999999Z", datetime(2026, 5, 1, 10, 4, 59, 999999)),
        ("2026-04-31T00:00:00Z", None),
        ("2026-05-01Tjunk", None),
        ("1714557600000", None),
        ("not-a-time", None),
        ("", None),
        (None, None),
    ],
)
def test_click_timestamp(spark, text, expected):
    assert _texts(spark, [text]).select(click_timestamp(F.col("t"))).first()[0] == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2026-05-01T23:30:00-05:00", date(2026, 5, 1)),
        ("2026-04-01Tjunk", date(2026, 4, 1)),
        ("2026", date(2026, 1, 1)),
        ("2026-5-3 anything", date(2026, 5, 3)),
        (" 2026-05-01 ", date(2026, 5, 1)),
        ("10:00:00", None),
        ("1714557600000", None),
        ("2026-04-31", None),
        ("", None),
        (None, None),
    ],
)
def test_click_date(spark, text, expected):
    assert _texts(spark, [text]).select(click_date(F.col("t"))).first()[0] == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("0.40", 0.4),
        (" 1.25 ", 1.25),
        ("134e-2", 1.34),
        ("1.5d", 1.5),
        ("2f", 2.0),
        ("0x1p3", 8.0),
        ("-0.25", -0.25),
        ("0", 0.0),
        ("Infinity", math.inf),
        ("-inf", -math.inf),
        ("INF", math.inf),
        ("1,25", None),
        ("$1.25", None),
        ("n/a", None),
        ("1_000", None),
        ("", None),
        (None, None),
    ],
)
def test_click_revenue(spark, text, expected):
    got = _texts(spark, [text]).select(click_revenue(F.col("t"))).first()[0]
    assert got == expected


def test_nan_revenue(spark):
    got = _texts(spark, ["NaN", "nan", "+NaN"]).select(click_revenue(F.col("t"))).collect()
    assert all(math.isnan(row[0]) for row in got)


@pytest.fixture(scope="module")
def typed_rows(spark, medium, odd):
    rows = []
    for folder in (medium, odd):
        for table in ("click_log", "click_log_tail"):
            log = spark.read.parquet(f"{folder}/{table}.parquet")
            rows += typed_log(log, keep=("value",)).collect()
    return rows


def test_revenue_by_brute_force(typed_rows):
    for row in typed_rows:
        expected = rules.revenue(row.cost)
        if expected is not None and math.isnan(expected):
            assert math.isnan(row.revenue), row.cost
        else:
            assert row.revenue == expected, row.cost


def test_date_by_brute_force(typed_rows):
    for row in typed_rows:
        assert row.clickDate == rules.written_date(row.eventTime), row.eventTime


def test_timestamp_by_brute_force(typed_rows):
    today = rules.utc_today()
    for row in typed_rows:
        expected = rules.instant(row.eventTime, today)
        if expected is not None and row.clickTS is not None and row.clickTS.date() != expected.date():
            # A time of day alone falls on the current date, which may have just turned.
            expected = rules.instant(row.eventTime, row.clickTS.date())
        assert row.clickTS == expected, row.eventTime


def test_fields_by_brute_force(typed_rows):
    checked = 0
    for row in typed_rows:
        if row.value is None:
            assert all(getattr(row, name) is None for name in CLICK_FIELDS)
            continue
        payload = bytes(row.value).decode("utf-8", errors="replace")
        fields = rules.click_fields(payload)
        if fields is None:
            continue
        checked += 1
        for name in CLICK_FIELDS:
            if name in fields or name not in payload:
                assert getattr(row, name) == fields.get(name), (name, payload)
    assert checked > len(typed_rows) // 2


def test_bronze_decodes_by_brute_force(spark, medium):
    log = spark.read.parquet(f"{medium}/click_log.parquet")
    rows = bronze_project(log).join(log.select("topic", "partition", "offset", "key", "value"),
                                    ["topic", "partition", "offset"]).collect()
    assert len(rows) == log.count()
    for row in rows:
        expected = None if row.value is None else bytes(row.value).decode("utf-8", errors="replace")
        assert row.raw_json == expected
        key = None if row.key is None else bytes(row.key).decode("utf-8", errors="replace")
        assert row.kafka_key == key


def test_flatten_keeps_failed_parses(spark, small):
    log = spark.read.parquet(f"{small}/click_log.parquet")
    flat = flatten_event(parse_click_json(log))
    assert flat.columns == list(CLICK_FIELDS)
    assert flat.count() == log.count()


def test_per_record_views_keep_every_record(spark, small):
    total = spark.read.parquet(f"{small}/click_log.parquet").count()
    for view in (log_views.bronze_project, log_views.decode_payload, log_views.parse_click_json,
                 log_views.click_timestamp, log_views.click_date, log_views.click_revenue):
        frame = view(spark, small)
        assert frame.count() == total
        assert frame.select("topic", "partition", "offset").distinct().count() == total


def test_envelope_schema_matches_log(spark, small):
    log = spark.read.parquet(f"{small}/click_log.parquet")
    assert [(f.name, f.dataType) for f in log.schema] == [(f.name, f.dataType) for f in ENVELOPE]
