"""Staging rules, dense ids, quarantine and the strict load."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnwise.operators import checks, staging
from churnwise.plans import loading, queries
from churnwise.plans.builds import Builds
from churnwise.sources.landing import read_landing
from tests import golden
from tests.compare import spark_rows

D = dt.date.fromisoformat


def _store(spark):
    return Builds(spark, tempfile.mkdtemp(prefix="churnwise-store-"))


def _id_law(df, column):
    ids = [r[0] for r in df.select(column).collect()]
    return sorted(ids) == list(range(1, len(ids) + 1))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_surrogate_keys_are_dense_and_keep_rows(spark, data_dir, folder):
    subs = read_landing(spark, os.path.join(data_dir, folder)).subscriptions
    keyed = staging.surrogate_keys(subs, "subscription_id", buckets=5)
    assert _id_law(keyed, "subscription_id")
    rest = [c for c in subs.columns if c != "subscription_id"]
    assert spark_rows(keyed, rest) == spark_rows(subs, rest)


def test_staged_tables_get_dense_ids(spark, data_dir):
    t = loading.staged(read_landing(spark, os.path.join(data_dir, "odd")))
    for table, column in (("stg_subscriptions", "subscription_id"), ("stg_workouts", "workout_id")):
        ids = t[table].agg(F.count("*"), F.count_distinct(column)).first()
        assert ids[0] == ids[1] > 0
    times = t["stg_workouts"].filter(~F.col("workout_time").rlike(r"^\d\d:\d\d:\d\d$")).count()
    assert times == 0


def test_quarantine_counts_add_up(spark, data_dir):
    landing = read_landing(spark, os.path.join(data_dir, "odd"))
    result = loading.load_staging_quarantine(landing, _store(spark))
    counts = {r["table_name"]: (r["loaded_rows"], r["quarantined_rows"]) for r in result.collect()}
    assert sum(counts["members"]) == landing.members.count()
    assert sum(counts["subscriptions"]) == landing.subscriptions.count()
    assert sum(counts["workouts"]) == landing.workouts.count()
    assert all(q > 0 for _, q in counts.values())


def test_strict_load_writes_clean_input(spark):
    store = _store(spark)
    stored = loading.load_staging(golden.landing(spark), store)
    assert set(stored) == set(loading.STAGING_TABLES)
    assert store.read("stg_users").count() == 7
    assert store.read("stg_subscriptions").select("subscription_id").distinct().count() == 11


def test_strict_load_refuses_and_writes_nothing(spark, data_dir):
    store = _store(spark)
    loading.load_staging(golden.landing(spark), store)
    before = store.current()
    with pytest.raises(loading.LoadRejected) as err:
        loading.load_staging(read_landing(spark, os.path.join(data_dir, "odd")), store)
    assert err.value.violations.count() > 0
    assert store.current() == before


def _violations(spark, **changes):
    landing = golden.landing(spark, **changes)
    tables = {"members": landing.members, "subscriptions": landing.subscriptions, "workouts": landing.workouts}
    return {(r["rule"], r["column_name"]) for r in checks.staging_violations(tables).collect()}


def _member(i, **kw):
    row = list(golden.MEMBER_ROWS[i])
    names = ["user_id", "name", "email", "signup_date", "branch_id", "gender", "age_group", "updated_at"]
    for k, v in kw.items():
        row[names.index(k)] = v
    return tuple(row)


def test_golden_input_is_clean(spark):
    assert _violations(spark) == set()


@pytest.mark.parametrize(
    "change,rule",
    [
        ({"members": golden.MEMBER_ROWS + [golden.MEMBER_ROWS[0]]}, ("primary_key", "user_id")),
        ({"members": [_member(0, user_id=None)] + golden.MEMBER_ROWS[1:]}, ("primary_key", "user_id")),
        ({"members": [_member(0, branch_id=None)] + golden.MEMBER_ROWS[1:]}, ("not_null", "branch_id")),
        ({"members": [_member(0, gender="G" * 11)] + golden.MEMBER_ROWS[1:]}, ("max_length", "gender")),
        (
            {"subscriptions": golden.SUBSCRIPTION_ROWS + [(120, 99, "Basic", D("2025-01-01"), None, Decimal("1.00"), golden.TS)]},
            ("foreign_key", "user_id"),
        ),
        (
            {"subscriptions": golden.SUBSCRIPTION_ROWS + [(121, 1, "Gold", D("2025-01-01"), None, Decimal("1.00"), golden.TS)]},
            ("accepted_values", "plan"),
        ),
        (
            {"subscriptions": golden.SUBSCRIPTION_ROWS + [(122, 1, "basic", D("2025-01-01"), None, Decimal("1.00"), golden.TS)]},
            ("accepted_values", "plan"),
        ),
        (
            {"subscriptions": golden.SUBSCRIPTION_ROWS + [(123, 1, "", D("2025-01-01"), None, Decimal("1.00"), golden.TS)]},
            ("accepted_values", "plan"),
        ),
        (
            {"subscriptions": golden.SUBSCRIPTION_ROWS + [(124, 1, "Basic", None, None, Decimal("1.00"), golden.TS)]},
            ("not_null", "start_date"),
        ),
        ({"workouts": golden.WORKOUT_ROWS + [(230, 1, D("2025-01-01"), None, "Yoga", golden.TS)]}, ("not_null", "workout_time")),
        ({"workouts": golden.WORKOUT_ROWS + [(231, 1, D("2025-01-01"), "25:00:00", "Yoga", golden.TS)]}, ("castable", "workout_time")),
        ({"workouts": golden.WORKOUT_ROWS + [(232, 99, D("2025-01-01"), "07:00", "Yoga", golden.TS)]}, ("foreign_key", "user_id")),
    ],
)
def test_each_rule_rejects(spark, change, rule):
    assert rule in _violations(spark, **change)


def test_end_before_start_and_refund_load(spark):
    rows = golden.SUBSCRIPTION_ROWS + [(125, 1, "Basic", D("2025-01-10"), D("2025-01-01"), Decimal("-5.00"), golden.TS)]
    assert _violations(spark, subscriptions=rows) == set()


def test_one_staged_table_reads_only_what_it_needs(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    plan = queries.stg_users(spark, path)._jdf.queryExecution().toString()
    assert "workouts" not in plan and "subscriptions" not in plan
    assert "Sort [" not in queries.stg_workouts(spark, path)._jdf.queryExecution().optimizedPlan().toString()
