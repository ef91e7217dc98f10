"""Stored layers: snapshots, views, reruns and the full rebuild."""

import tempfile

import pytest

from churnwise.plans import layers
from churnwise.plans.builds import Build, Builds
from churnwise.plans.models import CORE_MODELS, STORED_REPORTS, Models
from tests import golden
from tests.compare import spark_rows


def _store(spark):
    return Builds(spark, tempfile.mkdtemp(prefix="churnwise-store-"))


def test_core_models_are_stored_snapshots(spark, tmp_path):
    landing = golden.landing(spark)
    # Write the inputs to files so the snapshot can be checked against a change.
    paths = {}
    for name in ("members", "subscriptions", "workouts"):
        paths[name] = str(tmp_path / name)
        getattr(landing, name).write.parquet(paths[name])
    read = {n: spark.read.parquet(p) for n, p in paths.items()}
    store = _store(spark)
    models = Models(read["members"], read["subscriptions"], read["workouts"])
    stored = layers.build_core_models(models, store)
    assert set(stored) == set(CORE_MODELS)
    for name in CORE_MODELS:
        assert golden.as_text_rows(store.read(name)) == golden.expected(name)
        assert golden.as_text_rows(spark.table(name)) == golden.expected(name)
    before =spark_rows(store.read("core_memberships"))
    spark.createDataFrame(golden.SUBSCRIPTION_ROWS[:2], read["subscriptions"].schema).write.mode("append").parquet(paths["subscriptions"])
    assert spark_rows(store.read("core_memberships")) == before


def test_rerun_gives_same_rows(spark):
    store = _store(spark)
    first = layers.build_core_models(Models.from_landing(golden.landing(spark)), store)
    again = layers.build_core_models(Models.from_landing(golden.landing(spark)), store)
    for name in CORE_MODELS:
        assert spark_rows(first[name]) == spark_rows(again[name])


def test_reports_are_stored_or_views(spark):
    store = _store(spark)
    reports = layers.build_reporting_models(Models.from_landing(golden.landing(spark)), store)
    for name, df in reports.items():
        assert golden.as_text_rows(df) == golden.expected(name)
    for name in STORED_REPORTS:
        assert golden.as_text_rows(store.read(name)) == golden.expected(name)
    shown = [tuple(r) for r in spark.table("rep_churn_monthly").collect()]
    assert shown[0][0].isoformat() == "2024-11-01"
    keys = [(r[0], r[1] is None, r[1], r[2] is None, r[2]) for r in shown]
    assert keys == sorted(keys)


def test_rebuild_all_layers_counts(spark):
    counts = {r["model_name"]: r["row_count"] for r in layers.rebuild_all_layers(golden.landing(spark), _store(spark)).collect()}
    assert len(counts) == 20
    assert counts["stg_users"] == 7 and counts["quarantine"] == 0
    assert counts["rep_churn_monthly"] == 10


def test_rebuild_counts_equal_models_over_staged_rows(spark, data_dir):
    import os

    from churnwise.plans import loading
    from churnwise.plans.models import VIEW_REPORTS
    from churnwise.sources.landing import read_landing

    landing = read_landing(spark, os.path.join(data_dir, "sf0.001"))
    got = {r["model_name"]: r["row_count"] for r in layers.rebuild_all_layers(landing, _store(spark)).collect()}
    staged = loading.staged(landing)
    models = Models(staged["stg_users"], staged["stg_subscriptions"], staged["stg_workouts"])
    for name in CORE_MODELS + STORED_REPORTS + VIEW_REPORTS:
        assert got[name] == getattr(models, name).count(), name
    assert got["stg_users"] == staged["stg_users"].count()
    assert got["quarantine"] == loading.quarantine_rows(staged).count()


def test_a_stopped_build_leaves_the_one_before_current(spark, monkeypatch):
    store = _store(spark)
    landing = golden.landing(spark)
    layers.build_core_models(Models.from_landing(landing), store)
    write, written = Build.write, []

    def failing_write(self, table, df):
        if len(written) == 4:
            raise RuntimeError("executor lost")
        written.append(table)
        return write(self, table, df)

    monkeypatch.setattr(Build, "write", failing_write)
    one = Models(landing.members, landing.subscriptions.limit(1), landing.workouts)
    with pytest.raises(RuntimeError, match="executor lost"):
        layers.build_core_models(one, store)
    monkeypatch.undo()
    for name in CORE_MODELS:
        assert golden.as_text_rows(Builds(spark, store.root).read(name)) == golden.expected(name)


def test_other_input_in_the_same_store_gives_its_own_tables(spark):
    store = _store(spark)
    landing = golden.landing(spark)
    layers.build_core_models(Models.from_landing(landing), store)
    one = Models(landing.members, landing.subscriptions.limit(1), landing.workouts)
    layers.build_core_models(one, store)
    assert store.read("core_memberships").count() == 1
