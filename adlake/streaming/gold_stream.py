"""Gold maintained continuously from the silver stream.

Silver is read as a stream and aggregated per campaign and window with no
watermark, so no click is ever dropped for being late: a late click updates
its old window's state. In ``update`` mode each micro-batch emits the new
totals of the windows it touched. Those are written as one folder per batch
id, overwriting on replay, so a retried batch is idempotent. The current gold
is, per key, the row of the newest batch; periodic snapshots keep that read
bounded.

The state holds one entry per gold row; at scale, run it on the RocksDB state
store provider.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlake.config import LakeConfig, use_utc
from adlake.operators import gold_metrics
from adlake.schemas import GOLD, GOLD_KEY, column_names
from adlake.sources.log import ANY_AGE
from adlake.sources.sinks import with_trigger
from adlake.sources.tables import create_silver_table

BATCH_COLUMN = "batchId"
SNAPSHOT_COLUMN = "upto"


class GoldChangelog:
    """Per-batch window updates in Parquet, and the gold they add up to.

    Layout under ``path``: ``updates/batchId=<n>/`` holds the windows batch n
    touched; ``snapshots/upto=<n>/`` holds all of gold as of batch n. Every
    ``compact_every`` batches a snapshot is written, so reading gold takes the
    newest snapshot and only the updates after it: both are chosen by
    partition pruning, and the read stays the size of gold plus recent changes.
    Nothing is deleted; folders older than the newest snapshot are no longer
    read and may be expired by retention.
    """

    def __init__(self, spark: SparkSession, path: str, compact_every: int = 100):
        self.spark = spark
        self.path = path.rstrip("/")
        self.compact_every = compact_every

    @property
    def updates_path(self) -> str:
        return f"{self.path}/updates"

    @property
    def snapshots_path(self) -> str:
        return f"{self.path}/snapshots"

    def write_batch(self, updates: DataFrame, batch_id: int) -> None:
        """Store one batch's updates; a replayed batch overwrites its own folder."""
        updates.write.mode("overwrite").parquet(f"{self.updates_path}/{BATCH_COLUMN}={batch_id}")
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(batch_id)

    def _read(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def compact(self, upto: int) -> None:
        """Write all of gold as of batch ``upto`` as a snapshot."""
        self.current(upto).write.mode("overwrite").parquet(f"{self.snapshots_path}/{SNAPSHOT_COLUMN}={upto}")

    def current(self, upto: int | None = None) -> DataFrame:
        """Gold as of batch ``upto`` (default: the newest): per key, its newest row."""
        values = [name for name in column_names(GOLD) if name not in GOLD_KEY]
        columns = [*GOLD_KEY, *values, BATCH_COLUMN]
        changes = self._read(self.updates_path)
        if changes is None:
            return self.spark.createDataFrame([], GOLD)
        if upto is not None:
            changes = changes.where(F.col(BATCH_COLUMN) <= upto)
        snapshots = self._read(self.snapshots_path)
        if snapshots is not None:
            if upto is not None:
                snapshots = snapshots.where(F.col(SNAPSHOT_COLUMN) < upto)
            newest = snapshots.agg(F.max(SNAPSHOT_COLUMN)).first()[0]
            if newest is not None:
                base = snapshots.where(F.col(SNAPSHOT_COLUMN) == newest)
                base = base.withColumn(BATCH_COLUMN, F.col(SNAPSHOT_COLUMN))
                changes = base.select(*columns).unionByName(
                    changes.where(F.col(BATCH_COLUMN) > newest).select(*columns)
                )
        latest = changes.groupBy(*GOLD_KEY).agg(
            F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_latest")
        )
        return latest.select(*GOLD_KEY, *[F.col(f"_latest.{name}").alias(name) for name in values])


def silver_to_gold_stream(
    spark: SparkSession,
    cfg: LakeConfig,
    trigger: str | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = 100,
    state_partitions: int | None = None,
) -> tuple[StreamingQuery, GoldChangelog]:
    """Start the stream that keeps gold current as silver grows.

    ``state_partitions`` sets how many partitions the aggregation state is
    split into; it is fixed by the first run of a checkpoint, so size it for
    the gold the stream will hold. By default the session's shuffle
    partitions apply. Returns the query and the changelog whose ``current()``
    is gold.
    """
    use_utc(spark)
    changelog = GoldChangelog(spark, cfg.path("gold_stream"), compact_every)
    create_silver_table(spark, cfg)
    reader = spark.readStream.option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    silver = reader.table(cfg.silver_name)
    updates = gold_metrics(silver, cfg.window)
    writer = (
        updates.writeStream.queryName("silver-to-gold-campaign-stream")
        .outputMode("update")
        .option("checkpointLocation", cfg.checkpoint("silver-to-gold-campaign-stream"))
        .foreachBatch(changelog.write_batch)
    )
    if state_partitions is None:
        return with_trigger(writer, trigger).start(), changelog
    # The stream copies the session's settings when it starts.
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return with_trigger(writer, trigger).start(), changelog
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
