"""Layered builds: core models, reports, and the full rebuild from landing.

Every stored model is read back before anything depends on it: the stored copy is a snapshot that
later input changes do not alter, and shared models (memberships feed eight others) are computed
once. All models of a build come from the same DataFrames over the landing tables, whose files are
listed when they are created, so they see one consistent input. A build that stops leaves the one before it current.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.config import AS_OF
from churnwise.plans import loading
from churnwise.plans.builds import Build, Builds
from churnwise.plans.models import CORE_MODELS, REPORT_KEYS, STORED_REPORTS, VIEW_REPORTS, Models
from churnwise.sources.landing import Landing


def _counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    return spark.createDataFrame(sorted((name, df.count()) for name, df in tables.items()), "model_name string, row_count bigint")


def _store(models: Models, names: tuple[str, ...], build: Build) -> dict[str, DataFrame]:
    """Store the named models in order; each is used by those after it from then on."""
    stored = {}
    for name in names:
        stored[name] = build.write(name, getattr(models, name))
        setattr(models, name, stored[name])
    return stored


def present(df: DataFrame, name: str) -> DataFrame:
    """Report rows sorted by the report's key columns, NULLs last."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in REPORT_KEYS[name]])


def _register(core: dict[str, DataFrame], reports: dict[str, DataFrame]) -> None:
    for name, df in core.items():
        df.createOrReplaceTempView(name)
    for name, df in reports.items():
        present(df, name).createOrReplaceTempView(name)


def _reports(models: Models, build: Build) -> dict[str, DataFrame]:
    """Two reports are stored; the other four are views, evaluated again on each read."""
    return _store(models, STORED_REPORTS, build) | {name: getattr(models, name) for name in VIEW_REPORTS}


def build_core_models(models: Models, builds: Builds) -> dict[str, DataFrame]:
    """Store the ten core models together and register each under its name as a temporary view."""
    build = builds.start()
    core = _store(models, CORE_MODELS, build)
    build.finish()
    _register(core, {})
    return core


def build_reporting_models(models: Models, builds: Builds) -> dict[str, DataFrame]:
    """Store the core models and, on top of them, the six reports; all are registered as temporary views,
    the reports sorted by their key columns, NULLs last."""
    build = builds.start()
    core = _store(models, CORE_MODELS, build)
    reports = _reports(models, build)
    build.finish()
    _register(core, reports)
    return reports


def core_model_counts(models: Models, builds: Builds) -> DataFrame:
    return _counts(models.spark, build_core_models(models, builds))


def report_counts(models: Models, builds: Builds) -> DataFrame:
    return _counts(models.spark, build_reporting_models(models, builds))


def rebuild_all_layers(landing: Landing, builds: Builds, as_of: dt.date = AS_OF) -> DataFrame:
    """Stage with quarantine, then build every core model and report from the
    staged rows, all in one build. Output: one row per stored table or view with its row count."""
    build = builds.start()
    staged = loading.write_staging(landing, build)
    models = Models(staged["stg_users"], staged["stg_subscriptions"], staged["stg_workouts"], as_of)
    core = _store(models, CORE_MODELS, build)
    reports = _reports(models, build)
    build.finish()
    _register(core, reports)
    return _counts(models.spark, staged | core | reports)
