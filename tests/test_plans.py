"""Physical plans of every query that returns a lazy DataFrame: no Python
UDF, no Cartesian product or nested-loop join, and filters on the landing
scans where a model needs only calendar months."""

import os

import pytest

from churnwise.plans import queries

LAZY_QUERIES = sorted(
    name
    for name in dir(queries)
    if not name.startswith("_")
    and callable(getattr(queries, name))
    and name
    not in {
        "models",
        "build_core_models",
        "build_reporting_models",
        "rebuild_all_layers",
        "load_staging",
        "load_staging_quarantine",
        "load_csv_feeds",
        "repair_quarantine",
        "close_months",
        "score_churn_risk",
        "upsert_billing_batches",
        "incremental_refresh",
        "Models",
        "read_landing",
        "DataFrame",
        "SparkSession",
    }
    and getattr(getattr(queries, name), "__module__", "") == queries.__name__
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_shape(spark, data_dir, name):
    plan = _plan(getattr(queries, name)(spark, os.path.join(data_dir, "sf0.01")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"


def test_calendar_filter_reaches_scan(spark, data_dir):
    df = queries.core_mau_monthly(spark, os.path.join(data_dir, "sf0.01"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(workout_date" in text or "workout_date >=" in text.replace("#", "")
