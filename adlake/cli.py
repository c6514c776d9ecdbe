"""Command line for the lake's jobs, for ``spark-submit`` or ``python -m adlake``.

    ingest           start the bronze and silver streams (``--bounded`` drains and stops)
    refresh-gold     recompute gold from all of silver
    replay-bronze    rebuild silver rows from an archived bronze directory
    ingest-requests  stamp, encode and publish a batch of posted clicks to the log
    show             print the newest rows of bronze, silver or gold

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings are passed to ``spark-submit`` as usual.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from adlake.config import DEFAULT_TOPIC, LakeConfig, use_utc
from adlake.operators import topk
from adlake.plans import ingest_job, refresh
from adlake.sources.log import KafkaLog, ParquetLog
from adlake.sources.sinks import AVAILABLE_NOW
from adlake.sources.tables import read_bronze, read_gold, read_silver
from adlake.streaming.jobs import LakeStreams


def _lake_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--root", required=True, help="folder holding bronze, tables and checkpoints")
    parser.add_argument("--namespace", default="lake")
    parser.add_argument("--catalog", default=None, help="catalog name, for the iceberg provider")
    parser.add_argument("--provider", default="parquet", choices=["parquet", "iceberg"])


def _log_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument("--log-path", help="Parquet log directory")
    group.add_argument("--bootstrap", help="Kafka bootstrap servers")
    parser.add_argument("--topic", default=DEFAULT_TOPIC)
    parser.add_argument(
        "--kafka-option",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="option of the Kafka connector for reading and publishing, e.g. kafka.security.protocol=SSL; repeatable",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="adlake", description="Jobs of the advertising click lake")
    commands = parser.add_subparsers(dest="command", required=True)

    ingest = commands.add_parser("ingest", help="run the bronze and silver streams")
    _lake_arguments(ingest)
    _log_arguments(ingest)
    ingest.add_argument("--bounded", action="store_true", help="process what is available, then stop")
    ingest.add_argument(
        "--max-restarts", type=int, default=3, help="restarts of a failed stream before giving up"
    )
    ingest.add_argument(
        "--source-option",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="log source option, e.g. maxOffsetsPerTrigger=5000000; repeatable",
    )

    gold = commands.add_parser("refresh-gold", help="recompute gold from all of silver")
    _lake_arguments(gold)

    replay = commands.add_parser("replay-bronze", help="rebuild silver rows from a bronze archive")
    _lake_arguments(replay)
    replay.add_argument("--archive", required=True, help="bronze Parquet directory")

    requests = commands.add_parser("ingest-requests", help="publish a batch of posted clicks")
    _log_arguments(requests)
    requests.add_argument("--requests", required=True, help="Parquet files of posted click bodies")

    show = commands.add_parser("show", help="print the newest rows of a layer")
    _lake_arguments(show)
    show.add_argument("layer", choices=["bronze", "silver", "gold"])
    show.add_argument("-n", type=int, default=topk.DEFAULT_ROWS)
    return parser


def _config(args) -> LakeConfig:
    options = dict(item.split("=", 1) for item in getattr(args, "source_option", []))
    return LakeConfig(
        root=args.root,
        namespace=args.namespace,
        catalog=args.catalog,
        provider=args.provider,
        source_options=options,
    )


def _log(spark: SparkSession, args):
    if args.log_path:
        return ParquetLog(spark, args.log_path, args.topic)
    return KafkaLog(spark, args.bootstrap, args.topic, **dict(item.split("=", 1) for item in args.kafka_option))


def _ingest(spark: SparkSession, args) -> None:
    trigger = AVAILABLE_NOW if args.bounded else None
    cfg = _config(args)
    streams = LakeStreams(spark, _log(spark, args), cfg, bronze_trigger=trigger,
                          silver_trigger=AVAILABLE_NOW if args.bounded else cfg.silver_trigger)
    streams.start()
    if args.bounded:
        streams.drain()
        return
    try:
        streams.supervise(max_restarts=args.max_restarts)
    finally:
        streams.stop()


def _show(spark: SparkSession, args) -> None:
    cfg = _config(args)
    if args.layer == "bronze":
        view = topk.latest_bronze(read_bronze(spark, cfg), args.n)
    elif args.layer == "silver":
        view = topk.latest_silver(read_silver(spark, cfg), args.n)
    else:
        view = topk.latest_gold(read_gold(spark, cfg), args.n)
    view.show(args.n, truncate=False)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"adlake-{args.command}").getOrCreate()
    use_utc(spark)
    if args.command == "ingest":
        _ingest(spark, args)
    elif args.command == "refresh-gold":
        written = refresh.silver_to_gold(spark, _config(args))
        print("gold refreshed" if written else "silver is empty; gold left as it was")
    elif args.command == "replay-bronze":
        refresh.replay_bronze(spark, _config(args), spark.read.parquet(args.archive))
    elif args.command == "ingest-requests":
        ingest_job.ingest_requests(_log(spark, args), spark.read.parquet(args.requests))
    else:
        _show(spark, args)
