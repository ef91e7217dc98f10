"""Revenue forecasts, and report totals beside those of the source."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnwise.operators.revenue import forecast_revenue
from churnwise.plans import queries
from churnwise.plans.models import REPORT_KEYS, Models
from churnwise.sources.landing import read_landing
from churnwise.sources.schemas import MEMBERS, SUBSCRIPTIONS
from tests import golden

CUTOFF = dt.date(2024, 3, 1)


@pytest.mark.parametrize("folder, allowed", [("sf0.01", 0.3), ("odd", 0.3), ("sf0.1", 0.1)])
def test_forecasts_come_near(spark, data_dir, folder, allowed):
    rows = queries.forecast_revenue(spark, os.path.join(data_dir, folder)).collect()
    assert len({(r["month"], r["branch_id"]) for r in rows}) == len(rows) and len(rows) % 12 == 0
    missed = sum(abs(r["forecast_revenue"] - float(r["actual_revenue"])) for r in rows)
    assert missed <= allowed * float(sum(r["actual_revenue"] for r in rows))


def test_rows_that_land_later_change_no_forecast(spark, data_dir):
    tables = read_landing(spark, os.path.join(data_dir, "sf0.001"))
    before = tables.subscriptions.where(F.col("loaded_at") < F.lit(dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)))
    now, then = (
        {(r["month"], r["branch_id"]): r["forecast_revenue"] for r in forecast_revenue(rows, tables.members, CUTOFF).collect()}
        for rows in (tables.subscriptions, before)
    )
    assert now == pytest.approx(then) and any(now.values())


def test_forecast_of_steady_new_and_empty_branches(spark):
    """Made-up billing: 100 a month since 2021 in branch 1, restated once; nothing in branch 2; an unknown member."""
    members = [(n, None, None, None, n, None, None, golden.TS) for n in (1, 2)]
    months = [dt.date(2021 + n // 12, n % 12 + 1, 1) for n in range(40)]
    landed = dt.datetime(2021, 1, 1, 12)
    billing = [(n, 1, "Pro", m, None, Decimal(100), dt.datetime(m.year, m.month, 2)) for n, m in enumerate(months)]
    billing += [(5, 1, "Pro", months[5], None, Decimal(900), landed), (500, 3, "Pro", months[38], None, Decimal(70), landed), (501, None, "Pro", months[38], None, Decimal(70), landed)]
    result = forecast_revenue(spark.createDataFrame(billing, SUBSCRIPTIONS), spark.createDataFrame(members, MEMBERS), CUTOFF).collect()
    got = {(r["branch_id"], r["month"]): (round(r["forecast_revenue"], 6), r["actual_revenue"]) for r in result}
    assert len(got) == 24
    assert got[1, months[38]] == (100, 100) and got[1, dt.date(2025, 2, 1)] == (100, 0)
    assert all(value == (0, 0) for (branch, _), value in got.items() if branch == 2)


def _add(month, n):
    at = month.year * 12 + month.month - 1 + n
    return dt.date(at // 12, at % 12 + 1, 1)


def test_totals_match_a_plain_count(spark, data_dir):
    """Every report's rows and all source rows, summed in Python."""
    models = Models.from_landing(read_landing(spark, os.path.join(data_dir, "sf0.001")))
    measures = dict(zip(REPORT_KEYS, ("lost_memberships", "total_workouts", None, "total_revenue_period", "users_churned", "total_workouts")))
    reported, source = Counter(), Counter()
    for name, measure in measures.items():
        for r in getattr(models, name).collect():
            month = r["month"] if "month" in r else r["activity_month"] if "activity_month" in r else _add(r["cohort"], r["cohort_period"])
            reported[name, month] += (r[measure] or 0) if measure else 1
    for r in models.core_memberships.where("end_date is not null").collect():
        for name in ("rep_churn_monthly", "rep_cohort_churned_users"):
            source[name, r["end_date"].replace(day=1)] += 1
    visits = [(r["user_id"], r["workout_date"].replace(day=1)) for r in models.workouts.collect()]
    for _, month in visits:
        for name in ("rep_average_workouts_active_user", "rep_cohort_engagement"):
            source[name, month] += 1
    source.update(("rep_cohort_retention", month) for _, month in set(visits))
    for r in models.subscriptions.collect():
        source["rep_cohort_ltv_user", r["start_date"].replace(day=1)] += r["price"] or 0
    got = {(r["report"], r["month"]): (r["source_total"], r["report_total"], r["difference"]) for r in models.reconcile_reports.collect()}
    assert got == {key: (source[key], reported[key], reported[key] - source[key]) for key in set(source) | set(reported)}
