"""Whole versions of a Parquet dataset, so that no reader meets a half-written one.

Each rewrite goes to a new folder. Once its files are complete, one row in a
small list of versions names it, and readers then open it. A rewrite that
fails is never listed. Earlier versions stay for the readers that opened them;
remove them by age, once no such reader can be left.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

LIST_FOLDER = "_versions"
LIST_SCHEMA = "number bigint, folder string"


@dataclass(frozen=True)
class Version:
    root: str
    number: int
    folder: str

    @property
    def path(self) -> str:
        return f"{self.root}/{self.folder}"


def _newest(spark: SparkSession, root: str) -> Row | None:
    """The listed version with the highest number; the list has one row per rewrite."""
    try:
        listed = spark.read.schema(LIST_SCHEMA).option("recursiveFileLookup", True).parquet(f"{root}/{LIST_FOLDER}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return listed.agg(F.max(F.struct("number", "folder")).alias("newest")).first().newest


def newest_path(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest complete version, or None before the first."""
    newest = _newest(spark, root)
    return None if newest is None else f"{root}/{newest.folder}"


def new_version(spark: SparkSession, root: str) -> Version:
    """A version to write, newer than every listed one.

    Take it before reading the rewrite's input: of two rewrites at once, the one
    that began later, and so read later input, is then the one that readers see.
    """
    newest = _newest(spark, root)
    number = max(time.time_ns(), newest.number + 1 if newest else 0)
    return Version(root, number, f"{number}-{uuid.uuid4().hex[:12]}")


def publish(spark: SparkSession, version: Version) -> None:
    """List a version whose files are complete; each has its own folder in the list,
    so that rewrites at once don't disturb each other."""
    row = spark.range(1).select(F.lit(version.number).alias("number"), F.lit(version.folder).alias("folder"))
    row.coalesce(1).write.parquet(f"{version.root}/{LIST_FOLDER}/{version.folder}")
