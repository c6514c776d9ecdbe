"""Streams against batches: the lake's stream output must equal batch transforms."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adlake.operators import bronze_project, gold_metrics, to_silver
from adlake.plans import layer_views, stream_runs
from adlake.plans.lake import Lake
from adlake.sources.sinks import AVAILABLE_NOW
from adlake.sources.tables import read_table_file
from adlake.streaming import jobs
from adlake.streaming.jobs import LakeStreams


def _plain(value):
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _bag(frame):
    return Counter(tuple(_plain(v) for v in row) for row in frame.collect())


def _gold_map(frame):
    return {(r.campaignId, r.windowStart): (r.windowEnd, r.clickCount, r.totalRevenue) for r in frame.collect()}


def _assert_same_gold(got, expected):
    got, expected = _gold_map(got), _gold_map(expected)
    assert got.keys() == expected.keys()
    for key, (end, count, total) in expected.items():
        got_end, got_count, got_total = got[key]
        assert (got_end, got_count) == (end, count)
        assert got_total == pytest.approx(total, rel=1e-9, abs=1e-9, nan_ok=True)


@pytest.fixture(scope="module")
def log(spark, small):
    return read_table_file(spark, small, "click_log")


@pytest.fixture(scope="module")
def both_logs(spark, small, log):
    return log.unionByName(read_table_file(spark, small, "click_log_tail"))


def test_silver_stream_equals_batch(spark, small, log):
    streamed = layer_views.triggered_ingest(spark, small)
    assert _bag(streamed) == _bag(to_silver(log))


def test_bronze_stream_equals_batch(spark, small, log):
    streamed = stream_runs.log_to_bronze(spark, small)
    assert _bag(streamed) == _bag(bronze_project(log))


def test_stream_to_parquet_restart_adds_nothing(spark, small, log):
    assert _bag(stream_runs.stream_to_parquet(spark, small)) == _bag(log)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_checkpoint_resume(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    log = read_table_file(spark, folder, "click_log")
    both_logs = log.unionByName(read_table_file(spark, folder, "click_log_tail"))
    lake = Lake.fresh(spark, "test-resume")
    lake.deliver(log)
    lake.run_streams(AVAILABLE_NOW)
    first_bronze = lake.bronze().count()
    lake.deliver(read_table_file(spark, folder, "click_log_tail"))
    lake.run_streams(AVAILABLE_NOW)
    lake.run_streams(AVAILABLE_NOW)
    bronze = lake.bronze()
    assert first_bronze == log.count()
    assert _bag(bronze) == _bag(bronze_project(both_logs))
    assert bronze.select("topic", "partition", "offset").distinct().count() == both_logs.count()
    assert _bag(lake.silver()) == _bag(to_silver(both_logs))


def test_late_clicks_correct_old_windows(spark, small, both_logs, log):
    refreshed = stream_runs.late_click_refresh(spark, small)
    _assert_same_gold(refreshed, gold_metrics(to_silver(both_logs)))
    before = _gold_map(gold_metrics(to_silver(log)))
    tail_silver = to_silver(read_table_file(spark, small, "click_log_tail"))
    added = _gold_map(gold_metrics(tail_silver))
    after = _gold_map(refreshed)
    assert before.keys() <= after.keys()
    for key, (_, count, _) in after.items():
        assert count == before.get(key, (0, 0, 0))[1] + added.get(key, (0, 0, 0))[1]
    late = tail_silver.where(F.col("clickTS") < F.lit("2026-05-01").cast("timestamp"))
    assert late.count() > 0


def test_gold_refresh_is_idempotent(spark, small, log):
    lake = layer_views.lake_with_silver(spark, small, "test-idempotent")
    assert lake.refresh_gold()
    first = _gold_map(lake.gold())
    assert lake.refresh_gold()
    second = lake.gold()
    assert second.count() == len(first)
    _assert_same_gold(second, gold_metrics(to_silver(log)))


def test_empty_silver_leaves_gold(spark, small):
    lake = layer_views.lake_with_silver(spark, small, "test-empty")
    lake.refresh_gold()
    rows = lake.gold().count()
    empty = Lake.fresh(spark, "test-empty-silver")
    empty = Lake(spark, lake.cfg.with_(silver_table="silver_clicks_empty"), empty.log)
    from adlake.sources.tables import create_silver_table

    create_silver_table(spark, empty.cfg)
    assert empty.refresh_gold() is False
    assert lake.gold().count() == rows


def test_overwrite_parquet_replaces_directory(spark, small, both_logs):
    _assert_same_gold(stream_runs.overwrite_parquet(spark, small), gold_metrics(to_silver(both_logs)))


def test_gold_stream_equals_batch_gold(spark, small, log):
    _assert_same_gold(stream_runs.silver_to_gold_stream(spark, small), gold_metrics(to_silver(log)))


def test_partitioned_parquet_holds_each_row_under_its_date(spark, small, log):
    typed = stream_runs.parquet_scan_typed(spark, small)
    assert _bag(typed) == _bag(to_silver(log))
    files = typed.select(F.input_file_name().alias("f"), "clickDate").collect()
    assert all(f"clickDate={row.clickDate}" in row.f for row in files)


def test_dual_streams_count_both_sinks(spark, small, log):
    counts = {row.sink: row.rows for row in stream_runs.dual_stream_ingest(spark, small).collect()}
    assert counts == {"bronze": log.count(), "silver": to_silver(log).count()}


def test_failed_silver_start_stops_bronze(spark, small, monkeypatch):
    lake = Lake.fresh(spark, "test-failed-start")
    lake.deliver(read_table_file(spark, small, "click_log"))

    def broken(*args, **kwargs):
        raise RuntimeError("silver cannot start")

    monkeypatch.setattr(jobs, "log_to_silver", broken)
    streams = LakeStreams(spark, lake.log, lake.cfg)
    with pytest.raises(RuntimeError, match="silver cannot start"):
        streams.start()
    assert streams.bronze is None
    assert not any(q.name == jobs.BRONZE_QUERY_NAME for q in spark.streams.active)
    assert spark.range(1).count() == 1


def test_streams_stop_together_and_leave_session(spark, small):
    lake = Lake.fresh(spark, "test-stop")
    lake.deliver(read_table_file(spark, small, "click_log"))
    streams = LakeStreams(spark, lake.log, lake.cfg, bronze_trigger=None, silver_trigger=None).start()
    assert streams.is_running()
    streams.stop()
    assert not streams.bronze.isActive and not streams.silver.isActive
    assert spark.range(1).count() == 1


def test_silver_on_its_processing_time_trigger_equals_batch(spark, small, log):
    assert _bag(layer_views.log_to_silver(spark, small)) == _bag(to_silver(log))


def test_partitioned_parquet_on_its_trigger_equals_batch(spark, small, log):
    assert _bag(stream_runs.stream_to_partitioned_parquet(spark, small)) == _bag(to_silver(log))


def test_table_scan_returns_declared_order(spark, small, log):
    scanned = layer_views.table_scan(spark, small)
    assert scanned.columns == [f.name for f in to_silver(log).schema]
    assert [f.dataType for f in scanned.schema] == [f.dataType for f in to_silver(log).schema]
    assert _bag(scanned) == _bag(to_silver(log))


def test_gold_stream_with_snapshots_equals_batch_gold(spark, small, log):
    from adlake.streaming.gold_stream import silver_to_gold_stream as start_gold_stream

    lake = layer_views.lake_with_silver(spark, small, "test-gold-snapshots")
    query, changelog = start_gold_stream(
        spark, lake.cfg, AVAILABLE_NOW, max_files_per_trigger=3, compact_every=2, state_partitions=4
    )
    query.awaitTermination()
    batches = changelog.spark.read.parquet(changelog.updates_path).select("batchId").distinct().count()
    assert batches >= 4
    snapshots = spark.read.parquet(changelog.snapshots_path).select("upto").distinct().count()
    assert snapshots >= 1
    _assert_same_gold(changelog.current(), gold_metrics(to_silver(log)))


def test_silver_reattaches_after_a_new_session_definition(spark, small, log):
    from adlake.sources.tables import create_silver_table, read_silver

    streamed = layer_views.lake_with_silver(spark, small, "test-reattach-stream")
    batch = Lake.fresh(spark, "test-reattach-batch")
    create_silver_table(spark, batch.cfg)
    to_silver(log).select(*spark.table(batch.cfg.silver_name).columns).write.insertInto(batch.cfg.silver_name)
    for lake in (streamed, batch):
        spark.sql(f"DROP TABLE {lake.cfg.silver_name}")
        create_silver_table(spark, lake.cfg)
        assert _bag(read_silver(spark, lake.cfg)) == _bag(to_silver(log))


def test_supervisor_gives_up_on_a_stream_that_keeps_failing(spark, small):
    from adlake.sources.log import ParquetLog

    lake = Lake.fresh(spark, "test-supervise")
    lake.deliver(read_table_file(spark, small, "click_log"))
    # A made-up file of junk bytes in the log folder, so both streams fail on reading it.
    with open(f"{lake.log.path}/part-junk.parquet", "wb") as junk:
        junk.write(b"not a parquet file")
    streams = LakeStreams(spark, ParquetLog(spark, lake.log.path), lake.cfg, bronze_trigger=None, silver_trigger=None)
    streams.start()
    with pytest.raises(Exception):
        streams.supervise(max_restarts=2, poll_seconds=1)
    assert not streams.bronze.isActive and not streams.silver.isActive
    assert spark.range(1).count() == 1


def test_supervisor_returns_when_streams_stop(spark, small):
    import threading

    lake = Lake.fresh(spark, "test-supervise-stop")
    lake.deliver(read_table_file(spark, small, "click_log"))
    streams = LakeStreams(spark, lake.log, lake.cfg, bronze_trigger=None, silver_trigger=None).start()
    streams.bronze.processAllAvailable()
    streams.silver.processAllAvailable()
    timer = threading.Timer(2.0, streams.stop)
    timer.start()
    streams.supervise(poll_seconds=1)
    timer.join()
    assert lake.bronze().count() == read_table_file(spark, small, "click_log").count()


def test_gold_preview_before_writing(spark, small, log):
    from adlake.plans.refresh import preview_gold

    lake = layer_views.lake_with_silver(spark, small, "test-preview-gold")
    rows = preview_gold(spark, lake.cfg).collect()
    expected = _gold_map(gold_metrics(to_silver(log)))
    assert len(rows) == min(20, len(expected))
    for row in rows:
        end, count, total = expected[(row.campaignId, row.windowStart)]
        assert (row.windowEnd, row.clickCount) == (end, count)
    assert not spark.catalog.tableExists(lake.cfg.gold_name)
