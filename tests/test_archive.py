"""Replaying and auditing the raw bronze archive."""

from pyspark.sql import functions as F

from adlake.operators.silver import VALIDITY_CHECKS, typed_bronze
from adlake.plans import archive_views
from adlake.schemas import COORDINATES, SILVER, column_names


def _archive(spark, folder):
    return spark.read.parquet(f"{folder}/bronze_archive.parquet")


def test_rejected_and_replayed_split_each_record_once(spark, odd):
    archive = _archive(spark, odd)
    records = archive.select(*COORDINATES).distinct().count()
    rejected = archive_views.rejected_clicks(spark, odd)
    replayed = archive_views.bronze_to_silver_replay(spark, odd)
    assert rejected.select(*COORDINATES).distinct().count() == rejected.count()
    assert rejected.count() + replayed.count() == records
    assert replayed.columns == column_names(SILVER)


def test_replay_keeps_the_same_payload_at_two_offsets(spark, odd):
    archive = _archive(spark, odd)
    valid = typed_bronze(archive).where(
        F.col("eventId").isNotNull() & F.col("campaignId").isNotNull() & F.col("clickTS").isNotNull()
        & F.col("clickDate").isNotNull() & F.col("revenue").isNotNull()
    )
    expected = valid.dropDuplicates(list(COORDINATES)).count()
    assert archive_views.bronze_to_silver_replay(spark, odd).count() == expected


def test_reason_is_the_first_failed_check(spark, odd):
    archive = _archive(spark, odd)
    typed = {
        tuple(row[c] for c in COORDINATES): row
        for row in typed_bronze(archive, keep=(*COORDINATES, "raw_json")).collect()
    }
    rejected = archive_views.rejected_clicks(spark, odd).collect()
    assert rejected
    for row in rejected:
        source = typed[tuple(row[c] for c in COORDINATES)]
        first = next(name for name in VALIDITY_CHECKS if source[name] is None)
        assert row.reason == first
        assert row.raw_json == source.raw_json
        if row.raw_json is None:
            assert row.reason == "eventId"


def test_latest_bronze_order(spark, small):
    rows = archive_views.latest_bronze(spark, small).collect()
    assert len(rows) == 20
    keys = [(-r.offset, r.topic, r.partition) for r in rows]
    assert keys == sorted(keys)
    top = _archive(spark, small).agg(F.max("offset")).first()[0]
    assert rows[0].offset == top
