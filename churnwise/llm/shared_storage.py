"""Cutting lineage through storage that every executor can read."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def use_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context at the session's spark.checkpoint.dir.

    Only a local session may run without that setting; it gets a folder of its
    own. On a cluster a machine-local folder would lose data with its machine,
    so a missing setting is an error there.
    """
    context = spark.sparkContext
    if context.getCheckpointDir():
        return
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="corpus-checkpoints-")
    context.setCheckpointDir(folder)


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Queries built inside delete their shuffle files when they end. Otherwise these stay until the driver happens to
    collect its garbage, and the disk holds the shuffles of all steps at once."""
    before = spark.conf.get(DROP_SHUFFLES, None)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(DROP_SHUFFLES)
        else:
            spark.conf.set(DROP_SHUFFLES, before)


def stored(frame: DataFrame) -> DataFrame:
    """Compute a frame once and keep it in shared storage, so that a lost
    executor costs later steps nothing."""
    use_checkpoint_dir(frame.sparkSession)
    with shuffles_dropped(frame.sparkSession):
        return frame.select("*").checkpoint()


def _new_table(spark: SparkSession) -> str:
    use_checkpoint_dir(spark)
    return f"{spark.sparkContext.getCheckpointDir()}/table-{uuid4().hex}"


def written(frame: DataFrame) -> DataFrame:
    """Like stored, but as a compressed table: smaller, and read back by column."""
    path = _new_table(frame.sparkSession)
    with shuffles_dropped(frame.sparkSession):
        frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def written_for_now(frame: DataFrame) -> tuple[DataFrame, Callable[[], None]]:
    """Like written, with a function that deletes the table once nothing reads it any more."""
    spark, path = frame.sparkSession, _new_table(frame.sparkSession)
    with shuffles_dropped(spark):
        frame.write.parquet(path)

    def delete() -> None:
        table = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(table, True)

    return spark.read.schema(frame.schema).parquet(path), delete


def written_apart(frame: DataFrame, column: str) -> dict[int, DataFrame]:
    """One table for each of the few values of a whole-number column. Spark knows the size of each and can choose joins by it."""
    spark, path = frame.sparkSession, _new_table(frame.sparkSession)
    with shuffles_dropped(spark):
        frame.write.partitionBy(column).parquet(path)
    values = [row[0] for row in spark.read.schema(frame.schema).parquet(path).select(column).distinct().collect()]
    rest = frame.drop(column).schema
    return {value: spark.read.schema(rest).parquet(f"{path}/{column}={value}") for value in values}
