"""Catalog tables and file scans of the lake.

Silver is partitioned by ``clickDate``; gold is unpartitioned. With the
``parquet`` provider both live in the session catalog with an explicit
location, so re-running the DDL at start re-attaches them to their files.
With ``iceberg`` they live in the configured Iceberg catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adlake.config import LakeConfig
from adlake.schemas import BRONZE, GOLD, SILVER, SILVER_PARTITION, column_names, ddl_columns
from adlake.sources.versions import newest_path


def read_table_file(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def namespace_ddl(cfg: LakeConfig) -> str:
    """CREATE NAMESPACE IF NOT EXISTS; a Parquet lake keeps it under its own root."""
    location = f" {_location(cfg, cfg.path('warehouse', cfg.namespace))}" if cfg.provider == "parquet" else ""
    return f"CREATE NAMESPACE IF NOT EXISTS {cfg.qualified_namespace}{location}"


def create_namespace(spark: SparkSession, cfg: LakeConfig) -> None:
    spark.sql(namespace_ddl(cfg))


def _literal(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _location(cfg: LakeConfig, path: str) -> str:
    return f"LOCATION {_literal(path)}" if cfg.provider == "parquet" else ""


def silver_ddl(cfg: LakeConfig) -> str:
    """CREATE TABLE IF NOT EXISTS for the date-partitioned silver table."""
    return f"""CREATE TABLE IF NOT EXISTS {cfg.silver_name} (
    {ddl_columns(SILVER)}
)
USING {cfg.provider}
PARTITIONED BY ({SILVER_PARTITION})
{_location(cfg, cfg.silver_location)}""".rstrip()


def gold_ddl(cfg: LakeConfig) -> str:
    """CREATE TABLE IF NOT EXISTS for the unpartitioned gold table."""
    return f"""CREATE TABLE IF NOT EXISTS {cfg.gold_name} (
    {ddl_columns(GOLD)}
)
USING {cfg.provider}
{_location(cfg, cfg.gold_location)}""".rstrip()


def create_silver_table(spark: SparkSession, cfg: LakeConfig) -> None:
    """Create the namespace and the date-partitioned silver table if absent.

    Without a persistent metastore a Parquet table is defined again in each
    session over files already in its location. Batch-written partitions are
    then registered again, or the table would read no rows; a table the
    stream writes is read through the stream's commit log instead, and the
    catalog then lists it without partitions, so there is nothing to register.
    """
    create_namespace(spark, cfg)
    defined = spark.catalog.tableExists(cfg.silver_name)
    spark.sql(silver_ddl(cfg))
    if cfg.provider == "parquet" and not defined:
        _recover_partitions(spark, cfg.silver_name)


def _recover_partitions(spark: SparkSession, name: str) -> None:
    """Register partition folders; a brand-new table has no folder yet, and a
    table defined over stream output is not partitioned in the catalog."""
    try:
        spark.catalog.recoverPartitions(name)
    except Exception as error:
        message = str(error)
        if "does not exist" not in message and "NOT_A_PARTITIONED_TABLE" not in message:
            raise


def create_gold_table(spark: SparkSession, cfg: LakeConfig) -> None:
    """Create the namespace and the unpartitioned gold table if absent.

    A Parquet table is pointed to the newest version that any session wrote.
    """
    create_namespace(spark, cfg)
    spark.sql(gold_ddl(cfg))
    newest = newest_path(spark, cfg.gold_versions_path) if cfg.provider == "parquet" else None
    if newest:
        set_location(spark, cfg.gold_name, newest)


def set_location(spark: SparkSession, table: str, path: str) -> None:
    """Point a Parquet table to another folder; frames opened before keep the old one."""
    spark.sql(f"ALTER TABLE {table} SET LOCATION {_literal(path)}")


def table_scan(spark: SparkSession, name: str, schema: StructType | None = None) -> DataFrame:
    """A whole catalog table; with ``schema``, its columns in that order.

    A partitioned Parquet table lists partition columns last, so columns are
    selected by name to restore the declared order.
    """
    table = spark.table(name)
    return table if schema is None else table.select(*column_names(schema))


def read_silver(spark: SparkSession, cfg: LakeConfig) -> DataFrame:
    """All of silver: the rows its stream wrote and those replayed from an archive.

    The table is defined first in case this session has not yet, and its file
    list is renewed, so that what other sessions wrote since is read too.
    """
    create_silver_table(spark, cfg)
    spark.catalog.refreshTable(cfg.silver_name)
    live = table_scan(spark, cfg.silver_name, SILVER)
    backfill = newest_path(spark, cfg.silver_backfill_path)
    return live.unionByName(parquet_scan_typed(spark, backfill)) if backfill else live


def read_gold(spark: SparkSession, cfg: LakeConfig) -> DataFrame:
    """All of gold as last written by any session, its table defined first if need be."""
    create_gold_table(spark, cfg)
    spark.catalog.refreshTable(cfg.gold_name)
    return table_scan(spark, cfg.gold_name, GOLD)


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet directory with the schema taken from its files."""
    return spark.read.parquet(path)


def parquet_scan_typed(spark: SparkSession, path: str, schema: StructType = SILVER) -> DataFrame:
    """A (partitioned) Parquet directory read with a declared schema.

    Partition columns such as ``clickDate`` come from the directory names and
    take their declared type; columns come back in the declared order.
    """
    return spark.read.schema(schema).parquet(path).select(*column_names(schema))


def read_bronze(spark: SparkSession, cfg: LakeConfig) -> DataFrame:
    """The bronze directory with its declared schema (an empty one still reads)."""
    return spark.read.schema(BRONZE).parquet(cfg.bronze_path)


def silver_by_date(silver: DataFrame, first: str, last: str) -> DataFrame:
    """Silver rows whose written click date lies in [first, last].

    The filter is on the partition column, so only those dates' directories
    are listed and read.
    """
    return silver.where(F.col(SILVER_PARTITION).between(F.to_date(F.lit(first)), F.to_date(F.lit(last))))
