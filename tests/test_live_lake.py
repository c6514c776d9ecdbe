"""Jobs that meet in one lake: replays beside a stream, several sessions, old files, other time zones."""

import glob
import os
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adlake.functions.payload import iso_utc_text
from adlake.operators import bronze_project, bronze_to_silver, gold_metrics, to_silver
from adlake.plans import refresh
from adlake.plans.archive_views import archive_backfill
from adlake.plans.lake import Lake
from adlake.plans.layer_views import lake_over_log
from adlake.plans.refresh import replay_bronze, silver_to_gold
from adlake.plans.stream_runs import refresh_gold_under_readers
from adlake.sources.tables import read_gold, read_silver, read_table_file


@pytest.fixture
def log(spark, small):
    return read_table_file(spark, small, "click_log")


@pytest.mark.parametrize("replay_first", [True, False])
def test_replayed_clicks_stand_beside_streamed_ones(spark, small, log, replay_first):
    tail = read_table_file(spark, small, "click_log_tail")
    archived = bronze_project(tail).distinct()
    lake = Lake.fresh(spark, "test-replay").deliver(log)
    if replay_first:
        replay_bronze(spark, lake.cfg, archived)
    lake.run_silver()
    for _ in range(2):
        replay_bronze(spark, lake.cfg, archived)
    expected = to_silver(log).count() + to_silver(tail.dropDuplicates(["partition", "offset"])).count()
    assert lake.silver().count() == expected
    lake.refresh_gold()
    assert lake.gold().agg(F.sum("clickCount")).first()[0] == expected


def test_a_session_reads_what_another_has_written_since(spark, small, log):
    lake = Lake.fresh(spark, "test-sessions").deliver(log).run_silver()
    lake.refresh_gold()
    other = spark.newSession()
    before = read_silver(other, lake.cfg).count()
    assert read_gold(other, lake.cfg).count() > 0
    lake.deliver(read_table_file(spark, small, "click_log_tail")).run_silver()
    lake.refresh_gold()
    now = lake.silver().count()
    assert now > before
    assert read_silver(other, lake.cfg).count() == now
    silver_to_gold(other, lake.cfg)
    assert lake.gold().agg(F.sum("clickCount")).first()[0] == now


def test_log_files_count_whatever_their_age(spark, small, log):
    lake = Lake.fresh(spark, "test-old-files").deliver(log).run_bronze()
    known = set(glob.glob(f"{lake.log.path}/*.parquet"))
    lake.deliver(read_table_file(spark, small, "click_log_tail"))
    ten_days_ago = time.time() - 10 * 86_400
    for path in set(glob.glob(f"{lake.log.path}/*.parquet")) - known:
        os.utime(path, (ten_days_ago, ten_days_ago))
    for _ in range(2):
        lake.run_bronze()
        assert lake.bronze().count() == lake.log.read().count()


def test_stamped_times_do_not_depend_on_the_session_zone(spark):
    # The second hour of 8 March 2026 does not exist in New York, and that of 1 November occurs twice.
    texts = ["2026-03-08T02:30:00Z", "2026-11-01T05:30:00.120Z", "2026-11-01T06:30:00.000001Z", "1969-12-31T23:59:59.500Z"]
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "America/New_York")
    for session in (spark, other):
        frame = session.createDataFrame([(text,) for text in texts], "text string")
        assert [row[0] for row in frame.select(iso_utc_text(F.col("text").cast("timestamp"))).collect()] == texts


def test_times_without_a_zone_are_utc_in_any_session(spark, log):
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "America/New_York")
    lake = Lake.fresh(spark, "test-zone").deliver(log)
    foreign = Lake(other, lake.cfg, type(lake.log)(other, lake.log.path)).run_silver()
    instants = F.unix_micros("clickTS").alias("at")
    assert sorted(foreign.silver().select(instants).collect()) == sorted(to_silver(log).select(instants).collect())


def gold_of(*silver):
    """Clicks per campaign and five-minute window, counted without the lake's own code."""
    counts = Counter()
    for frame in silver:
        for row in frame.select("campaignId", F.unix_micros("clickTS").alias("at")).collect():
            counts[row.campaignId, row.at // 300_000_000] += 1
    return counts


def counted(gold):
    rows = gold.select("campaignId", F.unix_micros("windowStart").alias("at"), "clickCount").collect()
    found = {(row.campaignId, row.at // 300_000_000): row.clickCount for row in rows}
    assert len(found) == len(rows)
    return found


def test_a_reader_keeps_the_gold_it_opened(spark, small, log):
    tail = read_table_file(spark, small, "click_log_tail")
    readers = refresh_gold_under_readers(spark, small)
    assert counted(readers.where("reader = 'before'")) == gold_of(to_silver(log))
    assert counted(readers.where("reader = 'after'")) == gold_of(to_silver(log), to_silver(tail))


def test_a_failed_refresh_leaves_the_old_gold(spark, log, monkeypatch):
    lake = Lake.fresh(spark, "test-failed-refresh").deliver(log).run_silver()
    lake.refresh_gold()
    before = counted(lake.gold())

    def failing(silver, duration):
        broken = F.when(F.col("clickCount") > 0, F.raise_error(F.lit("lost"))).cast("double")
        return gold_metrics(silver, duration).withColumn("totalRevenue", broken)

    monkeypatch.setattr(refresh, "gold_metrics", failing)
    with pytest.raises(Exception, match="lost"):
        lake.refresh_gold()
    assert counted(lake.gold()) == before
    assert counted(read_gold(spark.newSession(), lake.cfg)) == before


def test_gold_covers_streamed_and_archived_clicks(spark, small, log):
    archive = read_table_file(spark, small, "bronze_archive").dropDuplicates(["topic", "partition", "offset"])
    tail = read_table_file(spark, small, "click_log_tail")
    expected = gold_of(to_silver(log), to_silver(tail), bronze_to_silver(archive))
    assert counted(archive_backfill(spark, small)) == expected


def test_a_log_is_read_in_place_as_one_file_or_a_folder(spark, small, log, tmp_path):
    log.repartition(3).write.parquet(f"{tmp_path}/click_log.parquet")
    for folder in (small, str(tmp_path)):
        lake = lake_over_log(spark, folder, "test-in-place").run_bronze().run_bronze()
        assert lake.bronze().count() == log.count()
        assert not os.path.exists(lake.cfg.path("log"))
