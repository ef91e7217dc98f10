"""Every core model and report on the golden fixture."""

import pytest

from churnwise.plans.models import Models
from tests import golden

MODELS = sorted(golden.EXPECTED)


@pytest.fixture(scope="module")
def models(spark):
    return Models.from_landing(golden.landing(spark))


@pytest.mark.parametrize("name", MODELS)
def test_golden(models, name):
    got = golden.as_text_rows(getattr(models, name))
    assert got == golden.expected(name)


def test_no_billing_rows(spark):
    m = Models.from_landing(golden.landing(spark, subscriptions=[]))
    empty = [
        "calendar_months", "core_memberships", "core_active_memberships_monthly", "core_lost_memberships_monthly",
        "core_active_memberships_during_month", "core_mau_monthly", "core_cohorts", "core_active_cohorts_monthly",
        "rep_churn_monthly", "rep_average_workouts_active_user", "rep_cohort_ltv_user", "rep_cohort_churned_users",
        "rep_cohort_engagement", "user_monthly_status", "monthly_workout_totals", "first_membership_cohorts",
        "cohort_retention_rate", "continuous_memberships", "churn_monthly_by_age_group",
    ]
    for name in empty:
        assert getattr(m, name).count() == 0, name
    cohorts = {r["cohort"] for r in m.core_cohort_workouts_users.collect()}
    assert cohorts == {None}
    assert {r["cohort"] for r in m.rep_cohort_retention.collect()} == {None}
    assert m.rep_cohort_retention.count() == m.core_activity_by_month.count()
