"""The command line runs the lake end to end on a Parquet log."""

from pyspark.sql import functions as F

from adlake.cli import build_parser, main
from adlake.config import LakeConfig, fresh_lake
from adlake.operators import bronze_project, gold_metrics, to_silver
from adlake.sources.log import ParquetLog
from adlake.sources.tables import read_bronze, read_gold, read_silver, read_table_file


def test_parser_requires_a_log():
    parser = build_parser()
    args = parser.parse_args(
        ["ingest", "--root", "/lake", "--log-path", "/log", "--bounded", "--source-option", "maxFilesPerTrigger=2"]
    )
    assert args.bounded and args.log_path == "/log" and args.namespace == "lake"
    assert args.source_option == ["maxFilesPerTrigger=2"]


def test_ingest_refresh_and_show(spark, small, capsys):
    base = fresh_lake(spark, "test-cli")
    log_path = base.path("log")
    ParquetLog(spark, log_path).append_records(read_table_file(spark, small, "click_log"))
    lake = ["--root", base.root, "--namespace", base.namespace]
    main(["ingest", *lake, "--log-path", log_path, "--bounded", "--source-option", "maxFilesPerTrigger=1"], spark=spark)
    main(["refresh-gold", *lake], spark=spark)
    main(["show", *lake, "gold", "-n", "5"], spark=spark)
    assert "campaignId" in capsys.readouterr().out

    cfg = LakeConfig(root=base.root, namespace=base.namespace)
    log = read_table_file(spark, small, "click_log")
    assert read_bronze(spark, cfg).count() == bronze_project(log).count()
    assert read_silver(spark, cfg).count() == to_silver(log).count()
    assert read_gold(spark, cfg).count() == gold_metrics(to_silver(log)).count()


def test_ingest_requests_appends_to_the_log(spark, small):
    base = fresh_lake(spark, "test-cli-requests")
    log_path = base.path("log")
    requests = f"{small}/click_requests.parquet"
    main(["ingest-requests", "--log-path", log_path, "--requests", requests], spark=spark)
    distinct = spark.read.parquet(requests).distinct().count()
    log = ParquetLog(spark, log_path).read()
    assert log.count() == distinct
    assert log.where(F.col("key").isNotNull()).count() == 0


def test_jobs_work_across_separate_sessions(spark, small, tmp_path):
    """Each command runs in its own process, as scheduled jobs do, with no shared catalog."""
    import os
    import subprocess
    import sys

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": repo}
    lake, log_path = str(tmp_path / "lake"), str(tmp_path / "log")

    def run(*args):
        done = subprocess.run([sys.executable, "-m", "adlake", *args], cwd=str(tmp_path), env=env,
                              capture_output=True, text=True, timeout=600)
        assert done.returncode == 0, done.stderr[-2000:]
        return done.stdout

    run("ingest-requests", "--log-path", log_path, "--requests", f"{small}/click_requests.parquet")
    run("ingest", "--root", lake, "--log-path", log_path, "--bounded")
    run("refresh-gold", "--root", lake)
    assert "campaignId" in run("show", "gold", "--root", lake, "-n", "3")

    cfg = LakeConfig(root=lake)
    records = ParquetLog(spark, log_path).read()
    assert read_bronze(spark, cfg).count() == records.count()
    assert read_silver(spark, cfg).count() == to_silver(records).count()
    assert read_gold(spark, cfg).agg(F.sum("clickCount")).first()[0] == to_silver(records).count()
