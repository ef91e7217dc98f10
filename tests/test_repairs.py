"""Quarantined rows released after a repair. All names, times and plans are made up for the tests."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnwise.config import PLANS
from churnwise.functions.text import repaired_name, repaired_time
from churnwise.plans import loading, repairs
from churnwise.plans.builds import Builds
from tests import golden
from tests.compare import spark_rows

DAY = dt.date(2025, 1, 6)


@pytest.mark.parametrize(
    "written, read",
    [
        ("6:00 PM", "18:00:00"),
        ("12:05am", "00:05:00"),
        ("12:05:09 pm", "12:05:09"),
        ("\t01:30 aM\r\n", "01:30:00"),
        ("07.30.00", "07:30:00"),
        (" 7.30 ", "07:30:00"),
        ("13:00 PM", None),
        ("0:10 AM", None),
        ("6:75 PM", None),
        ("6:00  PM", None),
        ("25.10.00", None),
        ("7.30 PM", None),
        ("07:30:00", None),
        ("", None),
        (None, None),
    ],
)
def test_repaired_time(spark, written, read):
    assert spark.range(1).select(repaired_time(F.lit(written).cast("string"))).first()[0] == read


def test_repaired_name(spark):
    written = ["basic", "\tPRO \n", "Standard", "Gold", "Pro plan", "", None]
    rows = spark.createDataFrame([(w,) for w in written], "plan string").select(repaired_name("plan", PLANS)).collect()
    assert [r[0] for r in rows] == ["Basic", "Pro", "Standard", None, None, None, None]


def _landing(spark):
    price = Decimal("30.00")
    billing = [
        (901, 1, " pro", DAY, None, price, golden.TS),
        (902, 1, " pro", DAY, None, price, golden.TS),
        (903, None, "BASIC", DAY, None, None, golden.TS),
        (904, 99, "basic", DAY, None, price, golden.TS),  # unknown member as well
        (905, 1, "Gold", DAY, None, price, golden.TS),
    ]
    visits = [(911, 1, DAY, "6:00 PM", 'say "hi"\n', golden.TS), (912, 1, DAY, "late", "Yoga", golden.TS), (913, 1, DAY, "07.30.00", "x" * 60, golden.TS)]
    return golden.landing(spark, subscriptions=golden.SUBSCRIPTION_ROWS + billing, workouts=golden.WORKOUT_ROWS + visits)


def test_repairable_rows_move_to_staging_once(spark):
    landing, builds = _landing(spark), Builds(spark, tempfile.mkdtemp(prefix="churnwise-store-"))
    loading.load_staging_quarantine(landing, builds)
    staged = {r[0] for r in builds.read("stg_subscriptions").select("subscription_id").collect()}
    released = repairs.repair_quarantine(builds)
    assert spark_rows(released) == {
        ("subscriptions", "plan", " pro", "Pro", "2"): 1,
        ("subscriptions", "plan", "BASIC", "Basic", "1"): 1,
        ("workouts", "workout_time", "6:00 PM", "18:00:00", "1"): 1,
    }
    assert repairs.repair_quarantine(builds).count() == 0

    left = builds.read("quarantine").groupBy("table_name").count().collect()
    assert {r["table_name"]: r["count"] for r in left} == {"subscriptions": 2, "workouts": 2}
    billing, visits = builds.read("stg_subscriptions"), builds.read("stg_workouts")
    assert billing.count() + 2 == landing.subscriptions.count() and visits.count() + 2 == landing.workouts.count()
    ids = [r[0] for r in billing.select("subscription_id").collect()]
    assert len(set(ids)) == len(ids) and staged < set(ids)
    assert spark_rows(visits.where("workout_time = '18:00:00'").drop("workout_id")) == {("1", "2025-01-06", "18:00:00", 'say "hi"\n'): 1}
    assert spark_rows(billing.where("plan = 'Basic' and user_id is null").drop("subscription_id")) == {(None, "Basic", "2025-01-06", None, None): 1}


def test_nothing_quarantined(spark):
    builds = Builds(spark, tempfile.mkdtemp(prefix="churnwise-store-"))
    loading.load_staging_quarantine(golden.landing(spark), builds)
    assert repairs.repair_quarantine(builds).count() == 0
    assert builds.read("stg_workouts").count() == len(golden.WORKOUT_ROWS)
