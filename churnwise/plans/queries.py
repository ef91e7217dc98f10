"""One function per published query: ``(spark, folder) -> DataFrame``.

``folder`` holds the landing tables ``members``, ``subscriptions`` and
``workouts`` as Parquet. Each function reads them with declared schemas and
returns the model's lazy DataFrame over the whole tables. ``as_of`` is the
reporting cut-off: a membership that ends after it counts as open.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from churnwise.config import AS_OF
from churnwise.operators import billing, branches, checks, memberships, revenue, staging
from churnwise.plans import closing, layers, loading, refresh, repairs, risk
from churnwise.plans.builds import Builds, stored_under
from churnwise.plans.models import Models
from churnwise.sources.landing import read_landing, read_table
from churnwise.sources.schemas import LANDING


def models(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> Models:
    return Models.from_landing(read_landing(spark, folder), as_of)


def calendar_months(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Month calendar spanning the billing data: month, year, padded month name."""
    return models(spark, folder, as_of).calendar_months


def core_memberships(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """One membership per (member, plan): first start, last end (open after the cut-off), lifetime value."""
    return models(spark, folder, as_of).core_memberships


def core_active_memberships_monthly(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Memberships open at the start of each month by branch and plan (churn denominator)."""
    return models(spark, folder, as_of).core_active_memberships_monthly


def core_lost_memberships_monthly(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Memberships ending in each month by branch and plan (churn numerator)."""
    return models(spark, folder, as_of).core_lost_memberships_monthly


def core_active_memberships_during_month(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Memberships active at any time in each month by branch and plan."""
    return models(spark, folder, as_of).core_active_memberships_during_month


def core_mau_monthly(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Monthly active users: members with a check-in inside a membership, beside active memberships."""
    return models(spark, folder, as_of).core_mau_monthly


def core_cohorts(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Cohort month of each membership of a known member, with the member's branch."""
    return models(spark, folder, as_of).core_cohorts


def core_activity_by_month(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Check-ins per member and month, over every check-in row."""
    return models(spark, folder, as_of).core_activity_by_month


def core_cohort_workouts_users(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Check-ins and active members per cohort, plan, branch and months since cohort."""
    return models(spark, folder, as_of).core_cohort_workouts_users


def core_active_cohorts_monthly(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Covering memberships per cohort and months since cohort (cohort churn denominator)."""
    return models(spark, folder, as_of).core_active_cohorts_monthly


def rep_churn_monthly(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Monthly churn percentage by branch and plan: lost over opening memberships."""
    return models(spark, folder, as_of).rep_churn_monthly


def rep_average_workouts_active_user(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Check-ins per monthly active user by month, branch and plan."""
    return models(spark, folder, as_of).rep_average_workouts_active_user


def rep_cohort_retention(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """One row per active member-month and cohort row, with months since cohort."""
    return models(spark, folder, as_of).rep_cohort_retention


def rep_cohort_ltv_user(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Cohort revenue by months since cohort: payers, running revenue, revenue per payer."""
    return models(spark, folder, as_of).rep_cohort_ltv_user


def rep_cohort_churned_users(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Churned members per cohort and months since cohort, beside covering memberships."""
    return models(spark, folder, as_of).rep_cohort_churned_users


def rep_cohort_engagement(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Check-ins per active and per initial member for each cohort and period."""
    return models(spark, folder, as_of).rep_cohort_engagement


def user_monthly_status(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Dense member-month grid from each cohort on, flagging covered months."""
    return models(spark, folder, as_of).user_monthly_status


def monthly_workout_totals(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Check-ins per calendar month, branch and covering plan; uncovered under a NULL plan."""
    return models(spark, folder, as_of).monthly_workout_totals


def monthly_payments(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Billed amount per member and billing start month, across plans."""
    return models(spark, folder, as_of).monthly_payments


def churn_events(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Ended memberships of known members with their end month."""
    return models(spark, folder, as_of).churn_events


def initial_cohort_size(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Distinct members per cohort, branch and plan."""
    return models(spark, folder, as_of).initial_cohort_size


def first_membership_cohorts(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """One cohort per member: the month of the earliest membership."""
    return models(spark, folder, as_of).first_membership_cohorts


def cohort_churn_rate(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Cohort churn counts with the churn rate as a percentage."""
    return models(spark, folder, as_of).cohort_churn_rate


def cohort_retention_rate(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Share of each cohort with check-ins in each month since the cohort."""
    return models(spark, folder, as_of).cohort_retention_rate


def cohort_ltv_by_first_cohort(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Cohort revenue with one cohort per member, so each payment counts once."""
    return models(spark, folder, as_of).cohort_ltv_by_first_cohort


def cohort_payback_months(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Months since cohort until running revenue per initial member reaches 100.00."""
    return models(spark, folder, as_of).cohort_payback_months


def cohort_retention_matrix(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Wide cohort triangle: one row per cohort cell, one retention column per month since cohort."""
    return models(spark, folder, as_of).cohort_retention_matrix


def churn_monthly_by_age_group(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Monthly churn by age group and plan."""
    return models(spark, folder, as_of).churn_monthly_by_age_group


def churn_monthly_by_gender(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Monthly churn by the member's gender (as registered) and plan."""
    return models(spark, folder, as_of).churn_monthly_by_gender


def plan_mix_monthly(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Share of each plan among memberships open at the start of the month, per branch."""
    return models(spark, folder, as_of).plan_mix_monthly


def revenue_per_active_member(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Billed revenue of a month over its monthly active members, per branch and plan."""
    return models(spark, folder, as_of).revenue_per_active_member


def continuous_memberships(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Memberships split into unbroken runs per member and plan."""
    return models(spark, folder, as_of).continuous_memberships


def reactivations(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Returns of members after a break in coverage, with the break length."""
    return models(spark, folder, as_of).reactivations


def plan_switches(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Plan changes per member with upgrade or downgrade direction."""
    return models(spark, folder, as_of).plan_switches


def monthly_revenue(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Billed revenue, billing rows and paying members per month, branch and plan."""
    return models(spark, folder, as_of).monthly_revenue


def late_rows_report(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Rows that landed after their month closed, per table and month."""
    return models(spark, folder, as_of).late_rows_report


def dedupe_checkins(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """One row per check-in id: its first arrival."""
    return models(spark, folder, as_of).dedupe_checkins


def member_profile(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """One summary row per member: cohort, plans, billing, check-ins, current coverage."""
    return models(spark, folder, as_of).member_profile


def monthly_kpi_summary(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Dashboard row per month, branch and plan joining churn and check-in reports."""
    return models(spark, folder, as_of).monthly_kpi_summary


def reconcile_reports(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Monthly totals of each report beside those of its source rows."""
    return models(spark, folder, as_of).reconcile_reports


def forecast_revenue(spark: SparkSession, folder: str, cutoff: dt.date = dt.date(2024, 3, 1)) -> DataFrame:
    """Each branch's revenue in the twelve months from the cut-off on, as forecast then and as billed."""
    landing = read_landing(spark, folder)
    return revenue.forecast_revenue(landing.subscriptions, landing.members, cutoff)


def active_members_as_of(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Members with a billing row covering the cut-off day, by branch and plan."""
    return models(spark, folder, as_of).active_members_as_of


def mau_monthly_total(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Monthly active users per branch, each member counted once."""
    return models(spark, folder, as_of).mau_monthly_total


def approx_mau_monthly(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Approximate monthly active users from mergeable HLL sketches."""
    return models(spark, folder, as_of).approx_mau_monthly


def uncovered_workouts(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Check-ins outside every membership, per month and branch."""
    return models(spark, folder, as_of).uncovered_workouts


def dormant_members_monthly(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Members with an active membership but no check-in in a month."""
    return models(spark, folder, as_of).dormant_members_monthly


# -- branches over time and revenue ------------------------------------------------------


def member_branch_history(spark: SparkSession, folder: str) -> DataFrame:
    """Home branch of each member over time."""
    return branches.member_branch_history(read_table(spark, folder, "branch_changes"), read_table(spark, folder, "members"))


def _visits(spark: SparkSession, folder: str) -> DataFrame:
    return branches.placed_visits(read_table(spark, folder, "workouts"), read_table(spark, folder, "checkin_places"))


def visits_away_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Check-ins away from the home branch of the day, per month, home branch and visited branch."""
    return branches.visits_away_monthly(_visits(spark, folder), member_branch_history(spark, folder))


def branch_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Members whose check-ins have moved to another branch than their home branch, per month."""
    return branches.branch_transfers(_visits(spark, folder), member_branch_history(spark, folder))


def branch_member_flow(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Monthly balance of each branch's members, by the branch held at the time."""
    m = models(spark, folder, as_of)
    return branches.branch_member_flow(m.core_memberships, member_branch_history(spark, folder), m.months)


def _billing(spark: SparkSession, folder: str) -> DataFrame:
    return billing.latest_by_id(read_table(spark, folder, "subscriptions"), "subscription_id", "loaded_at")


def deferred_revenue_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Billed, earned and still unearned revenue per month and branch."""
    return revenue.deferred_revenue_monthly(_billing(spark, folder), read_table(spark, folder, "members"))


def revenue_movements_monthly(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """New, returned, expanded, contracted and lost revenue per month and branch."""
    return revenue.revenue_movements_monthly(_billing(spark, folder), read_table(spark, folder, "members"), as_of)


def membership_survival(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Share of memberships still running after each number of months, by branch and plan."""
    m = models(spark, folder, as_of)
    return memberships.membership_survival(m.core_memberships, m.members, as_of)


def class_attendance_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Attendance of each class by branch, weekday and hour, average and peak."""
    return branches.class_attendance_by_hour(dedupe_checkins(spark, folder), read_table(spark, folder, "checkin_places"))


# -- rules and staging ----------------------------------------------------------------


def _tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    landing = read_landing(spark, folder)
    return {"members": landing.members, "subscriptions": landing.subscriptions, "workouts": landing.workouts}


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """NULL or repeated ids of each landing table."""
    return checks.check_primary_key(_tables(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs in columns that must be filled."""
    return checks.check_not_null(_tables(spark, folder))


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Billing rows and check-ins of members missing from the register."""
    return checks.check_foreign_key(_tables(spark, folder))


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Plan values other than the accepted plan names."""
    return checks.check_accepted_values(_tables(spark, folder))


def check_max_length(spark: SparkSession, folder: str) -> DataFrame:
    """Text values over their declared length."""
    return checks.check_max_length(_tables(spark, folder))


def check_castable(spark: SparkSession, folder: str) -> DataFrame:
    """Check-in times that are not a valid time of day."""
    return checks.check_castable(_tables(spark, folder))


def check_plan_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Billing rows of one member on different plans covering the same day."""
    return checks.check_plan_overlap(read_landing(spark, folder).subscriptions)


def stg_users(spark: SparkSession, folder: str) -> DataFrame:
    """Typed member rows passing every member rule."""
    return staging.stg_users(staging.flag_members(read_landing(spark, folder).members))


def stg_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Billing rows passing every billing rule, with new unique ids."""
    return staging.stg_subscriptions(staging.flag_subscriptions(read_landing(spark, folder).subscriptions, stg_users(spark, folder)))


def stg_workouts(spark: SparkSession, folder: str) -> DataFrame:
    """Check-ins passing every check-in rule, with new unique ids and canonical times."""
    return staging.stg_workouts(staging.flag_workouts(read_landing(spark, folder).workouts, stg_users(spark, folder)))


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Billing rows with their source id replaced by dense ids 1..n."""
    return staging.surrogate_keys(read_landing(spark, folder).subscriptions, "subscription_id")


def _or_violations(spark: SparkSession, load: Callable[[], object]) -> DataFrame:
    """The rule violations that made a load fail; none when it was written."""
    try:
        load()
    except loading.LoadRejected as rejected:
        return rejected.violations
    return spark.createDataFrame([], checks.VIOLATIONS)


def load_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Run the strict staging load into the session's warehouse and return its
    rule violations (empty when the load was written)."""
    return _or_violations(spark, lambda: loading.load_staging(read_landing(spark, folder), Builds.for_session(spark, "staging")))


def load_csv_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """The strict staging load from the CSV exports members, subscriptions and workouts in
    ``folder``, each a file or a folder of files; returns unreadable values and rule violations."""
    paths = {table: f"{folder}/{table}.csv" for table in LANDING}
    return _or_violations(spark, lambda: loading.load_csv_feeds(spark, paths, Builds.for_session(spark, "staging")))


def load_staging_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Run the quarantine load into the session's warehouse; per-table counts."""
    return loading.load_staging_quarantine(read_landing(spark, folder), Builds.for_session(spark, "staging"))


def repair_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Run the quarantine load, then release the rows that failed only for how a plan or time is written; what was repaired, and how often."""
    builds = Builds.for_session(spark, "staging")
    loading.load_staging_quarantine(read_landing(spark, folder), builds)
    return repairs.repair_quarantine(builds)


# -- stored layers -------------------------------------------------------------------


def build_core_models(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Store the ten core models in the session's warehouse; row counts."""
    return layers.core_model_counts(models(spark, folder, as_of), Builds.for_session(spark, "core"))


def build_reporting_models(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Store two reports and register four views over stored core models."""
    return layers.report_counts(models(spark, folder, as_of), Builds.for_session(spark, "reports"))


def rebuild_all_layers(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Landing -> staging with quarantine -> core -> reports; row counts."""
    return layers.rebuild_all_layers(read_landing(spark, folder), Builds.for_session(spark, "rebuild"), as_of)


# -- landing batches -------------------------------------------------------------------


def _name_of(folder: str) -> str:
    """Tables kept up to date belong to the landing folder they are fed from."""
    return hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:20]


def upsert_billing_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the billing rows that haven't been applied yet into the billing table; returns its current rows."""
    return refresh.upsert_billing_batches(read_table(spark, folder, "subscriptions"), stored_under(spark, f"billing/{_name_of(folder)}"))


def close_months(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Publish the churn report of each month that hasn't been closed yet, and compare all published ones with
    what is known now."""
    landing = read_landing(spark, folder)
    return closing.close_months(landing.members, landing.subscriptions, Builds.for_session(spark, f"closed/{_name_of(folder)}"), as_of)


def score_churn_risk(spark: SparkSession, folder: str, first: dt.date = dt.date(2024, 1, 1), last: dt.date = dt.date(2024, 12, 1)) -> DataFrame:
    """Each member's risk of leaving in the months first to last, learned from the months before them. The trained
    model is stored for later use."""
    landing = read_landing(spark, folder)
    model = risk.train(landing.members, landing.subscriptions, landing.workouts, first)
    build = Builds.for_session(spark, "churn-risk").start()
    model.save(f"{build.builds.root}/{build.name}/model")
    build.finish()
    return risk.score_churn_risk(landing.members, landing.subscriptions, landing.workouts, model, first, last)


def incremental_refresh(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Bring all stored models up to date after each landing day not applied
    yet; returns monthly churn after the last one. Each cut-off has its own
    stored models, so a new one starts from the first landing day."""
    landing = read_landing(spark, folder)
    builds = Builds.for_session(spark, f"refresh/{as_of.isoformat()}/{_name_of(folder)}")
    refreshed = refresh.incremental_refresh(landing.members, landing.subscriptions, landing.workouts, builds, as_of)
    return (refreshed or Models.from_landing(landing, as_of)).rep_churn_monthly
