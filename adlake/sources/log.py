"""The click log: where posted clicks land and where both ingest streams start.

Two backends share one interface (`StoredLog` has its reading half alone):

* `ParquetLog` keeps log records in a directory of Parquet files with the
  envelope columns of a log stream source. Streams read it with Spark's file
  source, which picks up newly appended files; appends assign coordinates.
* `KafkaLog` is a Kafka topic read and written through Spark's Kafka
  connector, which must be on the classpath.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlake.config import DEFAULT_TOPIC, delete_folder, scratch_root
from adlake.schemas import ENVELOPE, column_names

ENVELOPE_COLUMNS = column_names(ENVELOPE)

# Record timestamps are the producer's create time.
CREATE_TIME = 0

# Bits below a task's index in monotonically_increasing_id(): the row index within the task.
_ROW_INDEX_BITS = 33

# The file source otherwise passes over files a week older than the newest.
ANY_AGE = "36500d"

# Hidden folder, beside the records, holding each partition's highest offset.
OFFSETS_FOLDER = "_offsets"


class ClickLog(Protocol):
    """What the lake's jobs need from a log."""

    topic: str

    def read(self) -> DataFrame: ...

    def read_stream(self, **options: str) -> DataFrame: ...

    def publish(self, payloads: DataFrame, value: Column, key: Column | None = None, **kwargs): ...


class StoredLog:
    """Log records in Parquet files that another system writes: read where they lie, never appended to.

    The files may hold several topics; only records of `topic` are read.
    """

    def __init__(self, spark: SparkSession, path: str, topic: str = DEFAULT_TOPIC):
        self.spark = spark
        self.path = path.rstrip("/")
        self.topic = topic

    def read(self) -> DataFrame:
        """Every record of the topic as a batch DataFrame with the envelope columns."""
        return self._subscribed(self.spark.read.schema(ENVELOPE).parquet(self.path))

    def _subscribed(self, records: DataFrame) -> DataFrame:
        return records.where(F.col("topic") == self.topic)

    def read_stream(self, **options: str) -> DataFrame:
        """Every record of the topic as a stream, from the earliest file on first start.

        Files count whatever their age, so restored or copied ones are read too.
        Options pass through to the file source, e.g. ``maxFilesPerTrigger``.
        """
        options = {"maxFileAge": ANY_AGE} | options
        return self._subscribed(self.spark.readStream.schema(ENVELOPE).options(**options).parquet(self.path))


class ParquetLog(StoredLog):
    """A log topic stored as Parquet files in one directory.

    (topic, partition, offset) identifies a record. Appends never rewrite
    existing files, so a stream that has already read them is not disturbed.

    Beside the records, a hidden ``_offsets`` folder keeps each partition's
    highest offset, one small row per partition and append. An append records
    its new highest offsets there before it writes its records, so finding the
    next free offsets reads that table, not the whole log, and a failure
    between the two writes can leave a gap in the offsets but never reuse one.
    One writer at a time is assumed.
    """

    @property
    def offsets_path(self) -> str:
        return f"{self.path}/{OFFSETS_FOLDER}"

    def append_records(self, records: DataFrame) -> None:
        """Append records that already carry their coordinates, unchanged."""
        envelope = records.select(*ENVELOPE_COLUMNS)
        self._offsets_table()
        self._reserve(envelope)
        envelope.write.mode("append").parquet(self.path)

    def _read_or_none(self, reader) -> DataFrame | None:
        try:
            return reader()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _reserve(self, records: DataFrame) -> None:
        """Record the highest offset per partition of records about to be written."""
        highest = records.groupBy("partition").agg(F.max("offset").alias("offset"))
        highest.write.mode("append").parquet(self.offsets_path)

    def _offsets_table(self) -> DataFrame | None:
        """The offsets table; a log written before it existed is scanned once to start it."""
        table = self._read_or_none(lambda: self.spark.read.parquet(self.offsets_path))
        if table is None:
            existing = self._read_or_none(self.read)
            if existing is None:
                return None
            self._reserve(existing)
            table = self.spark.read.parquet(self.offsets_path)
        return table

    def _offsets_so_far(self) -> list[tuple[int, int]]:
        """(partition, highest offset) for every partition; one row per partition."""
        table = self._offsets_table()
        if table is None:
            return []
        highest = table.groupBy("partition").agg(F.max("offset").alias("offset"))
        return [(row.partition, row.offset) for row in highest.collect()]

    def publish(
        self,
        payloads: DataFrame,
        value: Column,
        key: Column | None = None,
        timestamp: Column | None = None,
        partitions: int | None = None,
    ) -> DataFrame:
        """Append one record per payload row and return the records appended.

        The log assigns coordinates: each Spark task writes to one log
        partition, as a sticky producer does, and offsets continue densely after
        the highest offset of that partition. So the offsets of a task depend on
        how many rows the tasks before it have. The payloads are staged with
        their task and place, counted per task, and written to the log with
        their offsets; the staged copy is then deleted. The records returned are
        read from the log.
        """
        key_column = F.lit(None).cast("binary") if key is None else key.cast("binary")
        time_column = F.current_timestamp() if timestamp is None else timestamp
        staging = f"{scratch_root(self.spark)}/publish-{uuid.uuid4().hex}"
        task = F.spark_partition_id()
        payloads.select(
            key_column.alias("key"),
            value.cast("binary").alias("value"),
            time_column.alias("timestamp"),
            task.alias("_task"),
            (F.monotonically_increasing_id() - F.shiftleft(task.cast("long"), _ROW_INDEX_BITS)).alias("_row"),
        ).write.parquet(staging)
        staged = self.spark.read.parquet(staging)

        so_far = self._offsets_so_far()
        if partitions is None:
            partitions = max(1, len(so_far))
        last = self.spark.createDataFrame(so_far, "partition int, _last bigint")
        per_task = (
            staged.groupBy("_task")
            .agg(F.count(F.lit(1)).alias("_rows"))
            .withColumn("partition", (F.col("_task") % F.lit(partitions)).cast("int"))
        )
        earlier = Window.partitionBy("partition").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
        # One row per task.
        starts = (
            per_task.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
            .join(last, "partition", "left")
            .select("_task", "partition", "_rows", (F.coalesce("_last", F.lit(-1)) + 1 + F.col("_before")).alias("_first"))
            .checkpoint(eager=True)
        )
        ends = F.max(F.col("_first") + F.col("_rows") - 1).alias("offset")
        ranges = starts.groupBy("partition").agg(F.min("_first").alias("first"), ends).collect()
        self.spark.createDataFrame(
            [(row.partition, row.offset) for row in ranges], "partition int, offset bigint"
        ).coalesce(1).write.mode("append").parquet(self.offsets_path)
        records = staged.join(F.broadcast(starts), "_task").select(
            "key",
            "value",
            F.lit(self.topic).alias("topic"),
            "partition",
            (F.col("_first") + F.col("_row")).alias("offset"),
            "timestamp",
            F.lit(CREATE_TIME).alias("timestampType"),
        )
        records.write.mode("append").parquet(self.path)
        delete_folder(self.spark, staging)
        appended = [(F.col("partition") == row.partition) & F.col("offset").between(row.first, row.offset) for row in ranges]
        return self.read().where(reduce(or_, appended, F.lit(False)))


class KafkaLog:
    """A Kafka topic through Spark's Kafka connector.

    Streams subscribe to the one topic and start from the earliest offset when
    they have no checkpoint; publishing writes keyless JSON values.
    """

    def __init__(self, spark: SparkSession, bootstrap: str, topic: str = DEFAULT_TOPIC, **options):
        self.spark = spark
        self.bootstrap = bootstrap
        self.topic = topic
        self.options = dict(options)

    def source_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            **self.options,
        }

    def sink_options(self) -> dict[str, str]:
        """Options for publishing; those of the Kafka client itself, such as for security, are the source's."""
        client = {name: value for name, value in self.options.items() if name.startswith("kafka.")}
        return {"kafka.bootstrap.servers": self.bootstrap, "topic": self.topic, **client}

    def _connector(self, load):
        try:
            return load()
        except AnalysisException as error:
            if "Failed to find data source: kafka" not in str(error):
                raise
            raise RuntimeError(
                "the Kafka connector is not on the classpath; add the "
                f"spark-sql-kafka-0-10 package built for Spark {self.spark.version}"
            ) from error

    def read(self) -> DataFrame:
        return self._connector(
            lambda: self.spark.read.format("kafka").options(**self.source_options()).load()
        )

    def read_stream(self, **options: str) -> DataFrame:
        merged = {**self.source_options(), **options}
        return self._connector(
            lambda: self.spark.readStream.format("kafka").options(**merged).load()
        )

    def publish(self, payloads: DataFrame, value: Column, key: Column | None = None, **_) -> None:
        columns = [value.cast("binary").alias("value")]
        if key is not None:
            columns.append(key.cast("binary").alias("key"))
        payloads.select(*columns).write.format("kafka").options(**self.sink_options()).save()
