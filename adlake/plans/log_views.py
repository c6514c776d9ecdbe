"""Per-record views of a click log table: how each record is decoded, parsed and typed.

Each report takes the folder holding ``click_log.parquet`` and returns one row
per log record (or per valid click), keyed by the record's coordinates. They
are narrow projections of one scan: no shuffle, and the payload is parsed
once per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlake.config import use_utc
from adlake.operators import bronze as bronze_ops
from adlake.operators import gold as gold_ops
from adlake.operators import silver as silver_ops
from adlake.schemas import COORDINATES
from adlake.sources.tables import read_table_file


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table_file(spark, tables_dir, "click_log")


def bronze_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log record as a bronze row; none is dropped."""
    return bronze_ops.bronze_project(_log(spark, tables_dir))


def decode_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's key and value bytes as UTF-8 text."""
    return bronze_ops.decode_payload(_log(spark, tables_dir))


def parse_click_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's payload parsed into the click struct ``event``."""
    return silver_ops.parse_click_json(_log(spark, tables_dir))


def flatten_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's parsed click as eight columns, without coordinates."""
    return silver_ops.flatten_event(silver_ops.parse_click_json(_log(spark, tables_dir)))


def click_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's eventTime text and the instant clickTS it denotes, or NULL."""
    typed = silver_ops.typed_log(_log(spark, tables_dir))
    return typed.select(*COORDINATES, "eventTime", "clickTS")


def click_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's eventTime text and the date written at its start, or NULL."""
    typed = silver_ops.typed_log(_log(spark, tables_dir))
    return typed.select(*COORDINATES, "eventTime", "clickDate")


def click_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's cost text and its value as a double, or NULL."""
    typed = silver_ops.typed_log(_log(spark, tables_dir))
    return typed.select(*COORDINATES, "cost", "revenue")


def valid_click_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records whose click passes all five checks, with typed values."""
    return silver_ops.valid_click_filter(_log(spark, tables_dir))


def tumbling_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid click's five-minute window, chosen by clickTS alone."""
    return gold_ops.click_windows(silver_ops.valid_click_filter(_log(spark, tables_dir)))
