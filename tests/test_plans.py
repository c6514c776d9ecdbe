"""Plan shapes: one JSON parse, one shuffle for gold, top-k without a full sort,
no Python in the hot path, and pruning that reaches the scan."""

import contextlib
import io
import re

import pytest

from adlake.operators import gold_metrics, to_silver, valid_click_filter
from adlake.operators import topk
from adlake.plans import archive_views, layer_views, log_views
from adlake.sources import sinks
from adlake.sources.tables import read_table_file


def plan(frame, mode="formatted"):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        frame.explain(mode)
    return buffer.getvalue()


def physical(frame):
    text = plan(frame, "formatted")
    return text.split("\n\n")[0]


def test_payload_is_parsed_once(spark, small):
    log = read_table_file(spark, small, "click_log")
    for frame in (to_silver(log), valid_click_filter(log)):
        text = plan(frame, "extended")
        optimized = text.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
        assert optimized.count("from_json(") == 1


def test_gold_is_one_shuffle_with_partial_aggregation(spark, small):
    log = read_table_file(spark, small, "click_log")
    tree = physical(gold_metrics(to_silver(log)))
    assert tree.count("Exchange") == 1
    assert tree.count("HashAggregate") == 2


def test_gold_reads_three_silver_columns(spark, small):
    lake = layer_views.lake_with_silver(spark, small, "test-plan-pruning")
    text = plan(gold_metrics(lake.silver()))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schemas == ["struct<campaignId:string,clickTS:timestamp,revenue:double>"]


def test_silver_by_date_prunes_partitions(spark, small):
    text = plan(layer_views.silver_by_date(spark, small))
    assert re.search(r"PartitionFilters: \[[^\]]*clickDate", text)


@pytest.mark.parametrize("order", [topk.latest_gold, topk.latest_silver])
def test_top_k_is_not_a_full_sort(spark, small, order):
    lake = layer_views.lake_with_silver(spark, small, "test-plan-topk")
    lake.refresh_gold()
    frame = lake.gold() if order is topk.latest_gold else lake.silver()
    tree = physical(order(frame))
    assert "TakeOrderedAndProject" in tree and "Sort " not in tree


def test_latest_bronze_is_top_k(spark, small):
    assert "TakeOrderedAndProject" in physical(archive_views.latest_bronze(spark, small))


@pytest.mark.parametrize(
    "view",
    [log_views.bronze_project, log_views.valid_click_filter, log_views.tumbling_window, archive_views.rejected_clicks],
)
def test_no_python_in_plans(spark, small, view):
    tree = physical(view(spark, small))
    assert "EvalPython" not in tree and "PythonUDF" not in tree


def test_per_record_views_read_only_needed_columns(spark, small):
    text = plan(log_views.click_revenue(spark, small))
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in text


def test_replay_shuffles_parsed_clicks_not_payloads(spark, small):
    tree = physical(archive_views.rejected_clicks(spark, small))
    assert tree.count("Exchange") == 1
    from adlake.operators import bronze_to_silver

    replay = physical(bronze_to_silver(spark.read.parquet(f"{small}/bronze_archive.parquet")))
    exchange = replay.index("Exchange")
    assert replay.index("Generate") > exchange


def test_hot_campaign_window_is_aggregated_exactly(spark):
    # Made-up silver: one campaign and window hold a third of 30,000 rows, spread over 12 tasks.
    from pyspark.sql import functions as F

    rows = spark.range(30_000, numPartitions=12).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("c"), (F.col("id") % 97).cast("string"))).alias("campaignId"),
        F.when(F.col("id") % 3 == 0, F.lit("2026-04-01 10:01:00").cast("timestamp"))
        .otherwise(F.timestamp_seconds(F.lit(1_775_000_000) + F.col("id") * 7)).alias("clickTS"),
        F.lit(0.5).alias("revenue"),
    )
    gold = gold_metrics(rows)
    hot = gold.where(F.col("campaignId") == "hot").collect()
    assert len(hot) == 1 and hot[0].clickCount == 10_000 and hot[0].totalRevenue == 5_000.0
    assert gold.agg(F.sum("clickCount")).first()[0] == 30_000
    tree = physical(gold)
    assert "partial_count" in plan(gold) and tree.count("Exchange") == 1


def test_newest_rows_push_the_key_to_the_scan(spark, small):
    silver = layer_views.lake_with_silver(spark, small, "test-plan-newest").silver()
    assert "GreaterThanOrEqual(clickTS" in plan(topk.latest_silver(silver))
    assert "GreaterThanOrEqual(offset" in plan(archive_views.latest_bronze(spark, small))


def test_newest_rows_keep_ties_and_nulls(spark):
    # Made-up offsets: a tie at the cut, and fewer offsets than rows asked for.
    rows = [("a", 1, 5), ("a", 0, 5), ("b", 0, 5), ("a", 2, 9), ("a", 3, None)]
    bronze = spark.createDataFrame(rows, "topic string, partition int, offset long")
    assert [tuple(r) for r in topk.latest_bronze(bronze, 3).collect()] == [("a", 2, 9), ("a", 0, 5), ("a", 1, 5)]
    assert topk.latest_bronze(bronze, 5).count() == 5
    assert topk.latest_bronze(bronze, 0).count() == 0


def test_micro_batch_writes_few_files_per_date_and_splits_a_large_one(spark, tmp_path):
    source, target = str(tmp_path / "in"), str(tmp_path / "out")
    rows = spark.range(400_000).selectExpr("IF(id % 10 < 8, 0, id % 10) AS day", "sha2(string(id), 256) AS payload")
    rows.repartition(24).write.parquet(source)
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m", "spark.sql.files.maxPartitionBytes": "1m"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        stream = spark.readStream.schema(rows.schema).parquet(source)
        sinks.stream_to_parquet(
            stream, target, str(tmp_path / "checkpoint"), trigger=sinks.AVAILABLE_NOW, partition_by=["day"]
        ).awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    files = {day: len(list((tmp_path / "out" / f"day={day}").glob("*.parquet"))) for day in (0, 8, 9)}
    assert files[0] > 1 and files[8] <= 2 and files[9] <= 2
    assert spark.read.parquet(target).count() == 400_000
