"""Sources and sinks of the click lake: the log, catalog tables and Parquet directories."""

from adlake.sources.log import ClickLog, KafkaLog, ParquetLog, StoredLog
from adlake.sources.sinks import (
    AVAILABLE_NOW,
    overwrite_parquet,
    overwrite_table,
    stream_to_parquet,
    stream_to_table,
)
from adlake.sources.tables import (
    create_gold_table,
    create_silver_table,
    parquet_scan,
    parquet_scan_typed,
    read_bronze,
    read_gold,
    read_silver,
    read_table_file,
    silver_by_date,
    table_scan,
)

__all__ = [
    "AVAILABLE_NOW",
    "ClickLog",
    "KafkaLog",
    "ParquetLog",
    "StoredLog",
    "create_gold_table",
    "create_silver_table",
    "overwrite_parquet",
    "overwrite_table",
    "parquet_scan",
    "parquet_scan_typed",
    "read_bronze",
    "read_gold",
    "read_silver",
    "read_table_file",
    "silver_by_date",
    "stream_to_parquet",
    "stream_to_table",
    "table_scan",
]
