"""Exact round trips between the lake's writers and readers."""

from collections import Counter
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adlake.functions import click_json, click_timestamp, iso_utc_text, parse_click
from adlake.operators import bronze_project, bronze_to_silver, to_silver
from adlake.schemas import CLICK, CLICK_FIELDS
from adlake.sources.tables import read_table_file

EPOCH = datetime(1970, 1, 1)
INSTANTS = st.integers(min_value=0, max_value=4_102_444_800 * 1_000_000).map(
    lambda micros: EPOCH + timedelta(microseconds=micros)
)
SETTINGS = settings(max_examples=10, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(instants=st.lists(INSTANTS, min_size=1, max_size=40))
def test_stamped_text_reads_back_as_the_same_instant(spark, instants):
    rows = [(i.replace(tzinfo=timezone.utc),) for i in instants]
    frame = spark.createDataFrame(rows, "t timestamp")
    back = frame.select("t", click_timestamp(iso_utc_text(F.col("t"))).alias("back")).collect()
    assert all(row.t == row.back for row in back)


# Made-up click field values: any text, quotes, escapes and control characters included.
FIELD = st.one_of(st.none(), st.text(max_size=12))


@SETTINGS
@given(clicks=st.lists(st.tuples(*[FIELD] * len(CLICK_FIELDS)), min_size=1, max_size=30))
def test_encoded_click_parses_back_to_its_fields(spark, clicks):
    frame = spark.createDataFrame(clicks, CLICK)
    back = frame.select(parse_click(click_json()).alias("e"), *CLICK_FIELDS).collect()
    for row in back:
        assert tuple(row.e) == tuple(row[name] for name in CLICK_FIELDS)


def test_silver_rebuilt_from_bronze_equals_silver_from_the_log(spark, medium):
    log = read_table_file(spark, medium, "click_log")
    rebuilt = bronze_to_silver(bronze_project(log))

    def bag(frame):
        return Counter(tuple("NaN" if v != v else v for v in row) for row in frame.collect())

    assert bag(rebuilt) == bag(to_silver(log))
