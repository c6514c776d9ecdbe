"""Queries whose result SQL can state, compared with that SQL run by DuckDB."""

import math
from collections import Counter
from datetime import datetime, timezone

import duckdb
import pytest

from adlake.plans import archive_views, request_views

TABLES = ("bronze_archive", "click_requests")

CASES = [
    (archive_views.parquet_scan, archive_views.PARQUET_SCAN_SQL, False),
    (archive_views.latest_bronze, archive_views.LATEST_BRONZE_SQL, True),
    (request_views.stamp_ingest_time, request_views.STAMP_INGEST_TIME_SQL, False),
    (request_views.encode_clicks, request_views.ENCODE_CLICKS_SQL, False),
]


def _plain(value):
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def _duckdb_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return [tuple(_plain(v) for v in row) for row in con.execute(sql).fetchall()]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("query, sql, ordered", CASES, ids=lambda c: getattr(c, "__name__", None))
def test_matches_sql(spark, data_root, scale, query, sql, ordered):
    folder = f"{data_root}/{scale}"
    got = [tuple(_plain(v) for v in row) for row in query(spark, folder).collect()]
    expected = _duckdb_rows(folder, sql)
    if ordered:
        assert got == expected
    else:
        assert Counter(got) == Counter(expected)
