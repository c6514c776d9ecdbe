"""Where the lake lives and how its jobs run.

`LakeConfig` names the tables, paths, checkpoint directories, backend and
durations. Defaults follow the click lake's deployment: a namespace ``lake``,
a silver trigger of 15 seconds and five-minute gold windows.

`scratch_root` finds the shared folder the cluster names in
``spark.checkpoint.dir``; isolated runs create their own lake below it.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import SparkSession

DEFAULT_TOPIC = "ad-clicks"
SILVER_TRIGGER = "15 seconds"
PARTITIONED_PARQUET_TRIGGER = "10 seconds"
GOLD_WINDOW = "5 minutes"
PROVIDERS = ("parquet", "iceberg")

# Catalog, namespace and table names are written into SQL, so they must be plain identifiers.
_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


@dataclass(frozen=True)
class LakeConfig:
    """Names and locations of one lake.

    ``root`` holds bronze, the table locations and every checkpoint directory.
    ``provider`` is ``parquet`` (session catalog, testable anywhere) or
    ``iceberg`` (needs the Iceberg runtime and a catalog named ``catalog``).
    ``source_options`` pass through to both ingest streams' log source.
    """

    root: str
    namespace: str = "lake"
    catalog: str | None = None
    provider: str = "parquet"
    silver_table: str = "silver_clicks"
    gold_table: str = "gold_campaign_five_minute_clicks"
    silver_trigger: str = SILVER_TRIGGER
    window: str = GOLD_WINDOW
    silver_query_name: str = "kafka-to-silver-clicks"
    # Options for the log's stream source, e.g. maxOffsetsPerTrigger for Kafka
    # or maxFilesPerTrigger for a Parquet log, to bound each micro-batch.
    source_options: dict[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if self.provider not in PROVIDERS:
            raise ValueError(f"provider must be one of {PROVIDERS}, not {self.provider!r}")
        names = [self.namespace, self.silver_table, self.gold_table]
        if self.catalog:
            names.append(self.catalog)
        for name in names:
            if not _IDENTIFIER.fullmatch(name):
                raise ValueError(f"{name!r} is not a plain SQL identifier")

    def _qualified(self, table: str) -> str:
        parts = [self.catalog] if self.catalog else []
        return ".".join(parts + [self.namespace, table])

    @property
    def qualified_namespace(self) -> str:
        return f"{self.catalog}.{self.namespace}" if self.catalog else self.namespace

    @property
    def silver_name(self) -> str:
        return self._qualified(self.silver_table)

    @property
    def gold_name(self) -> str:
        return self._qualified(self.gold_table)

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def bronze_path(self) -> str:
        return self.path("bronze", "clicks")

    @property
    def silver_location(self) -> str:
        return self.path("warehouse", self.namespace, self.silver_table)

    @property
    def silver_backfill_path(self) -> str:
        """Silver rows replayed from an archive, one folder per replay, apart from the stream's files."""
        return self.path("silver_backfill")

    @property
    def gold_location(self) -> str:
        return self.path("warehouse", self.namespace, self.gold_table)

    @property
    def gold_versions_path(self) -> str:
        """The versions of a Parquet gold table, one folder per refresh."""
        return self.path("gold_versions")

    @property
    def positions_path(self) -> str:
        """Committed log positions of the ingest streams, as their progress reports gave them."""
        return self.path("positions")

    def checkpoint(self, name: str) -> str:
        return self.path("checkpoints", name)

    @property
    def bronze_checkpoint(self) -> str:
        return self.checkpoint("kafka-to-bronze-clicks")

    @property
    def silver_checkpoint(self) -> str:
        return self.checkpoint("kafka-to-silver-clicks")

    def with_(self, **changes) -> LakeConfig:
        return replace(self, **changes)


def iceberg_catalog_settings(catalog: str, warehouse: str) -> dict[str, str]:
    """Session settings for an Iceberg Hadoop catalog named ``catalog``.

    Pass them to ``spark-submit --conf`` or the session builder, with an
    Iceberg runtime jar that matches the cluster's Spark build, and use
    ``LakeConfig(provider="iceberg", catalog=catalog)``.
    """
    prefix = f"spark.sql.catalog.{catalog}"
    return {
        "spark.sql.extensions": "org.apache.iceberg.spark.extensions.IcebergSparkSessionExtensions",
        prefix: "org.apache.iceberg.spark.SparkCatalog",
        f"{prefix}.type": "hadoop",
        f"{prefix}.warehouse": warehouse,
    }


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Zone-less event times are read in the session zone; the lake treats them as
    UTC so that results do not depend on the host.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and run outputs.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a fresh local folder, which is then registered as its
    checkpoint directory; a cluster session must name a shared folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="adlake-")
    sc.setCheckpointDir(local)
    return local


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself in this run, wherever Spark can write."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def fresh_lake(spark: SparkSession, label: str, **overrides) -> LakeConfig:
    """A new, empty lake for one run, isolated from every other run.

    Its root is a new folder under the scratch root, and its namespace is
    unique, so two runs in one session never share a catalog entry.
    """
    run_id = uuid.uuid4().hex[:12]
    root = "/".join([scratch_root(spark), "adlake-runs", f"{label}-{run_id}"])
    return LakeConfig(root=root, namespace=f"lake_{run_id}", **overrides)
