"""Landing tables as Spark sees them: one Parquet dataset per source system."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from churnwise.sources.schemas import TABLES


@dataclass(frozen=True)
class Landing:
    """The three landing tables of one load."""

    members: DataFrame
    subscriptions: DataFrame
    workouts: DataFrame


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read landing table ``name`` from ``folder/name.parquet`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(os.path.join(folder, f"{name}.parquet"))


def read_landing(spark: SparkSession, folder: str) -> Landing:
    """Read members, subscriptions and workouts from one folder."""
    return Landing(
        members=read_table(spark, folder, "members"),
        subscriptions=read_table(spark, folder, "subscriptions"),
        workouts=read_table(spark, folder, "workouts"),
    )
