"""The model graph: every core model, intermediate dataset and report, wired
from one set of landing (or staged) tables.

``Models`` builds each DataFrame lazily and at most once per instance, so a
report that needs memberships three times plans them once. Only the calendar
span is computed eagerly (one aggregate returning two dates).

Assigning a DataFrame to a model's attribute (for example the stored copy of
``core_memberships``) makes every model built afterwards use it; the churn
and workouts-per-member reports join stored counts when those were assigned
and otherwise compute their rows in one pass over the inputs.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.config import AS_OF, PAYBACK_AMOUNT
from churnwise.operators import calendar as cal
from churnwise.operators import billing, churn, cohorts, engagement, memberships, monthly_cells, reconciliation
from churnwise.sources.landing import Landing


class Models:
    """Lazy DataFrames of every model over one input snapshot."""

    def __init__(self, members: DataFrame, subscriptions: DataFrame, workouts: DataFrame, as_of: dt.date = AS_OF):
        self.members = members
        self.subscriptions = subscriptions
        self.workouts = workouts
        self.as_of = as_of

    @classmethod
    def from_landing(cls, landing: Landing, as_of: dt.date = AS_OF) -> "Models":
        return cls(landing.members, landing.subscriptions, landing.workouts, as_of)

    @property
    def spark(self):
        return self.members.sparkSession

    # -- calendar and memberships -------------------------------------------------
    @cached_property
    def months(self) -> cal.MonthRange:
        return cal.month_range(self.subscriptions, self.as_of)

    @cached_property
    def calendar_months(self) -> DataFrame:
        return cal.calendar_from_range(self.spark, self.months)

    @cached_property
    def core_memberships(self) -> DataFrame:
        return memberships.core_memberships(self.subscriptions, self.as_of)

    def memberships_by(self, segment: str) -> DataFrame:
        """Memberships with the member's ``segment`` (one DataFrame per segment,
        shared by every model that needs it)."""
        cache = self.__dict__.setdefault("_memberships_by", {})
        if segment not in cache:
            cache[segment] = memberships.with_segment(self.core_memberships, self.members, segment)
        return cache[segment]

    # -- churn --------------------------------------------------------------------------
    def month_counts(self, segment: str = "branch_id") -> DataFrame:
        """Opening, during and lost counts per (month, segment, plan) from
        per-month differences: a few cells per membership, one aggregate,
        one window (see ``monthly_cells``)."""
        cache = self.__dict__.setdefault("_month_counts", {})
        if segment not in cache:
            wide = monthly_cells.wide_deltas(self.memberships_by(segment), segment)
            cache[segment] = monthly_cells.monthly_counts(wide, self.months, segment)
        return cache[segment]

    def opening(self, segment: str = "branch_id") -> DataFrame:
        return monthly_cells.counts_of(self.month_counts(segment), self.calendar_months, monthly_cells.OPENING, "active_memberships", segment)

    def lost(self, segment: str = "branch_id") -> DataFrame:
        return monthly_cells.counts_of(self.month_counts(segment), self.calendar_months, monthly_cells.LOST, "lost_memberships", segment)

    @cached_property
    def core_active_memberships_monthly(self) -> DataFrame:
        return self.opening("branch_id")

    @cached_property
    def core_lost_memberships_monthly(self) -> DataFrame:
        return self.lost("branch_id")

    @cached_property
    def core_active_memberships_during_month(self) -> DataFrame:
        return monthly_cells.counts_of(
            self.month_counts("branch_id"), self.calendar_months, monthly_cells.DURING, "active_memberships"
        )

    def _is_set(self, *names: str) -> bool:
        """True when every named model was materialised (assigned a stored
        table) rather than left to be derived."""
        return all(n in self.__dict__ for n in names)

    def churn_by(self, segment: str) -> DataFrame:
        return churn.churn_from_counts(self.month_counts(segment), self.calendar_months, segment)

    @cached_property
    def rep_churn_monthly(self) -> DataFrame:
        if self._is_set("core_active_memberships_monthly", "core_lost_memberships_monthly"):
            return churn.churn_monthly(self.core_active_memberships_monthly, self.core_lost_memberships_monthly)
        return self.churn_by("branch_id")

    @cached_property
    def churn_monthly_by_age_group(self) -> DataFrame:
        return self.churn_by("age_group")

    @cached_property
    def churn_monthly_by_gender(self) -> DataFrame:
        return self.churn_by("gender")

    @cached_property
    def plan_mix_monthly(self) -> DataFrame:
        return churn.plan_mix(self.core_active_memberships_monthly)

    @cached_property
    def revenue_per_active_member(self) -> DataFrame:
        active = self.core_mau_monthly if self._is_set("core_mau_monthly") else self.active_users_monthly
        return churn.revenue_per_active_member(self.monthly_revenue, active)

    @cached_property
    def churn_events(self) -> DataFrame:
        return memberships.churn_events(self.core_memberships, self.members)

    # -- engagement ---------------------------------------------------------------------
    @cached_property
    def core_activity_by_month(self) -> DataFrame:
        return engagement.activity_by_month(self.workouts)

    @cached_property
    def core_mau_monthly(self) -> DataFrame:
        if self._is_set("core_active_memberships_during_month"):
            return engagement.mau_monthly(self.active_users_monthly, self.core_active_memberships_during_month)
        # Only members have active users. With this filter both sides read memberships alike, so Spark shuffles them once.
        known = self.memberships_by("branch_id").filter(F.col("user_id").isNotNull())
        counts = monthly_cells.monthly_counts(monthly_cells.wide_deltas(known), self.months)
        during = monthly_cells.counts_of(counts, self.calendar_months, monthly_cells.DURING, "active_memberships")
        return engagement.mau_monthly(self.active_users_monthly, during)

    @cached_property
    def active_users_monthly(self) -> DataFrame:
        """The active users of core_mau_monthly, without the membership counts."""
        return engagement.active_users_monthly(self.workouts, self.memberships_by("branch_id"), self.months)

    @cached_property
    def monthly_workout_totals(self) -> DataFrame:
        return engagement.monthly_workout_totals(
            self.workouts, self.core_memberships, self.members, self.calendar_months, self.months
        )

    @cached_property
    def rep_average_workouts_active_user(self) -> DataFrame:
        if self._is_set("core_mau_monthly"):
            return engagement.average_workouts_active_user(self.monthly_workout_totals, self.core_mau_monthly)
        return engagement.average_workouts_one_pass(
            self.workouts, self.core_memberships, self.members, self.calendar_months, self.months
        )

    # -- cohorts ------------------------------------------------------------------------
    @cached_property
    def core_cohorts(self) -> DataFrame:
        return cohorts.core_cohorts(self.core_memberships, self.members)

    @cached_property
    def core_cohort_workouts_users(self) -> DataFrame:
        return cohorts.cohort_workouts_users(self.core_activity_by_month, self.core_cohorts)

    @cached_property
    def core_active_cohorts_monthly(self) -> DataFrame:
        return cohorts.active_cohorts_monthly(self.core_cohorts, self.core_memberships, self.months)

    @cached_property
    def user_monthly_status(self) -> DataFrame:
        return cohorts.user_monthly_status(self.core_cohorts, self.core_memberships, self.months)

    @cached_property
    def initial_cohort_size(self) -> DataFrame:
        return cohorts.initial_cohort_size(self.core_cohorts)

    @cached_property
    def rep_cohort_retention(self) -> DataFrame:
        return cohorts.cohort_retention(self.core_activity_by_month, self.core_cohorts)

    @cached_property
    def monthly_payments(self) -> DataFrame:
        return cohorts.monthly_payments(self.subscriptions)

    @cached_property
    def rep_cohort_ltv_user(self) -> DataFrame:
        return cohorts.cohort_revenue(self.monthly_payments, self.core_cohorts)

    @cached_property
    def rep_cohort_churned_users(self) -> DataFrame:
        if self._is_set("core_active_cohorts_monthly"):
            return cohorts.cohort_churned_users(self.churn_events, self.core_cohorts, self.core_active_cohorts_monthly)
        return cohorts.cohort_churned_users_one_pass(self.core_memberships, self.members, self.months)

    @cached_property
    def rep_cohort_engagement(self) -> DataFrame:
        return cohorts.cohort_engagement(self.core_cohort_workouts_users, self.initial_cohort_size)

    @cached_property
    def first_membership_cohorts(self) -> DataFrame:
        return cohorts.first_membership_cohorts(self.core_memberships, self.members)

    @cached_property
    def cohort_churn_rate(self) -> DataFrame:
        return cohorts.cohort_churn_rate(self.rep_cohort_churned_users)

    @cached_property
    def cohort_retention_rate(self) -> DataFrame:
        return cohorts.cohort_retention_rate(self.rep_cohort_retention, self.initial_cohort_size)

    @cached_property
    def cohort_ltv_by_first_cohort(self) -> DataFrame:
        return cohorts.cohort_revenue(self.monthly_payments, self.first_membership_cohorts)

    @cached_property
    def cohort_payback_months(self) -> DataFrame:
        return cohorts.cohort_payback(self.rep_cohort_ltv_user, self.initial_cohort_size, PAYBACK_AMOUNT)

    @cached_property
    def cohort_retention_matrix(self) -> DataFrame:
        last = cohorts.last_retained_period(self.workouts, self.core_cohorts)
        return cohorts.cohort_retention_matrix(self.cohort_retention_rate, last)

    # -- billing history and summaries -------------------------------------------------
    @cached_property
    def continuous_memberships(self) -> DataFrame:
        return billing.continuous_memberships(self.subscriptions, self.as_of)

    @cached_property
    def reactivations(self) -> DataFrame:
        return billing.reactivations(self.subscriptions)

    @cached_property
    def plan_switches(self) -> DataFrame:
        return billing.plan_switches(self.subscriptions)

    @cached_property
    def monthly_revenue(self) -> DataFrame:
        return billing.monthly_revenue(self.subscriptions, self.members)

    @cached_property
    def late_rows_report(self) -> DataFrame:
        return billing.late_rows_report(self.subscriptions, self.workouts)

    @cached_property
    def dedupe_checkins(self) -> DataFrame:
        return billing.dedupe_checkins(self.workouts)

    @cached_property
    def member_profile(self) -> DataFrame:
        return billing.member_profile(
            self.members, self.subscriptions, self.workouts, self.first_membership_cohorts, self.as_of
        )

    @cached_property
    def monthly_kpi_summary(self) -> DataFrame:
        return billing.monthly_kpi_summary(self.rep_churn_monthly, self.rep_average_workouts_active_user)

    @cached_property
    def reconcile_reports(self) -> DataFrame:
        reports = {name: getattr(self, name) for name in REPORT_KEYS}
        return reconciliation.reconcile_reports(reports, self.core_memberships, self.subscriptions, self.workouts)

    @cached_property
    def active_members_as_of(self) -> DataFrame:
        return memberships.active_members_as_of(self.subscriptions, self.members, self.as_of)

    @cached_property
    def mau_monthly_total(self) -> DataFrame:
        return engagement.mau_monthly_total(self.workouts, self.core_memberships, self.members, self.months)

    @cached_property
    def approx_mau_monthly(self) -> DataFrame:
        return engagement.approx_mau_monthly(self.workouts, self.core_memberships, self.members, self.months)

    @cached_property
    def uncovered_workouts(self) -> DataFrame:
        return engagement.uncovered_workouts(self.workouts, self.core_memberships, self.members)

    @cached_property
    def dormant_members_monthly(self) -> DataFrame:
        return engagement.dormant_members_monthly(self.workouts, self.core_memberships, self.members, self.months)


# Core models in build order, and reports with how each is exposed.
CORE_MODELS = (
    "calendar_months",
    "core_memberships",
    "core_active_memberships_monthly",
    "core_lost_memberships_monthly",
    "core_active_memberships_during_month",
    "core_mau_monthly",
    "core_cohorts",
    "core_activity_by_month",
    "core_cohort_workouts_users",
    "core_active_cohorts_monthly",
)
STORED_REPORTS = ("rep_cohort_retention", "rep_cohort_ltv_user")
VIEW_REPORTS = (
    "rep_churn_monthly",
    "rep_average_workouts_active_user",
    "rep_cohort_churned_users",
    "rep_cohort_engagement",
)
REPORT_KEYS = {
    "rep_churn_monthly": ["month", "branch_id", "plan"],
    "rep_average_workouts_active_user": ["month", "branch_id", "plan"],
    "rep_cohort_retention": ["user_id", "plan", "activity_month"],
    "rep_cohort_ltv_user": ["cohort", "branch_id", "plan", "cohort_period"],
    "rep_cohort_churned_users": ["cohort", "branch_id", "plan", "cohort_period"],
    "rep_cohort_engagement": ["cohort", "branch_id", "plan", "cohort_period"],
}
