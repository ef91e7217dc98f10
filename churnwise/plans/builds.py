"""Stored tables as plain Parquet folders, one new folder per build.

A build writes its tables to a folder of its own and is then finished by one empty marker file. Readers take
the newest finished build, so a table is never read half-written and several tables change
together. A build that stopped is simply followed by another. Nothing is deleted or changed afterwards: how
long older builds are kept is up to whoever runs the jobs.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.churnwise.warehouse.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir`` of the session."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir (a shared folder) or " + WAREHOUSE_CONF)
    return path


def stored_under(spark: SparkSession, name: str) -> str:
    """Where the session keeps ``name``: under ``spark.churnwise.warehouse.dir`` when set, else
    ``<spark.checkpoint.dir>/churnwise``."""
    root = spark.conf.get(WAREHOUSE_CONF, None) or shared_dir(spark).rstrip("/") + "/churnwise"
    return f"{root.rstrip('/')}/{name}"


class Build:
    """Tables being written together."""

    def __init__(self, builds: Builds):
        self.builds = builds
        self.name = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f-") + uuid.uuid4().hex[:8]

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Store ``df`` and return the stored copy, which no longer depends on the input."""
        path = f"{self.builds.root}/{self.name}/{table}"
        df.write.parquet(path)
        return self.builds.spark.read.schema(df.schema).parquet(path)

    def finish(self, label: str = "") -> None:
        """Make the tables current, or known under ``label``."""
        self.builds.mark(f"{label}@{self.name}")


class Builds:
    """All builds of one kind under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        marks = self._path(f"{self.root}/_finished")
        found = self._fs.listStatus(marks) if self._fs.exists(marks) else []
        self._marks = [status.getPath().getName() for status in found]

    @classmethod
    def for_session(cls, spark: SparkSession, name: str) -> Builds:
        return cls(spark, stored_under(spark, name))

    def start(self) -> Build:
        return Build(self)

    def mark(self, name: str) -> None:
        self._fs.create(self._path(f"{self.root}/_finished/{name}"), False).close()
        self._marks.append(name)

    def finished(self) -> dict[str, str]:
        """The first finished build of each label."""
        return dict(sorted((mark.split("@") for mark in self._marks), reverse=True))

    def current(self) -> str | None:
        """Folder of the newest finished build."""
        return f"{self.root}/{max(mark.split('@')[1] for mark in self._marks)}" if self._marks else None

    def read(self, table: str) -> DataFrame:
        if not self._marks:
            raise KeyError(f"no finished build under {self.root}")
        return self.spark.read.parquet(f"{self.current()}/{table}")
