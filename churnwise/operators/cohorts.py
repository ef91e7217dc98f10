"""Cohort models: cohorts, cohort activity, coverage, revenue, churn and
retention by months since cohort.

A cohort row is one membership (user, plan) of a known member, dated by the
month its first billing row starts; a member who held several plans has one
cohort row per plan, and later joins use the user only, so activity, revenue
and churn repeat under each plan the member held. ``first_membership_cohorts``
gives the one-cohort-per-member alternative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.arith import cents, exact_ratio
from churnwise.functions.dates import first_covered_month, month_start, months_since
from churnwise.operators.calendar import MonthRange
from churnwise.operators.memberships import expand_months

COHORT_KEYS = ["cohort", "branch_id", "plan", "cohort_period"]


def core_cohorts(memberships: DataFrame, members: DataFrame) -> DataFrame:
    """(user_id, cohort, branch_id, plan) for each membership of a known member."""
    return memberships.join(members.select("user_id", "branch_id"), "user_id", "inner").select(
        "user_id", month_start("start_date").alias("cohort"), "branch_id", "plan"
    )


def first_membership_cohorts(memberships: DataFrame, members: DataFrame) -> DataFrame:
    """One cohort per known member: the membership with the earliest start;
    ties go to the plan first in code-point order, a NULL plan first. ``min``
    over a (start_date, plan) struct is a partial aggregate, so no member's
    rows are ever gathered in one place."""
    first = memberships.groupBy("user_id").agg(F.min(F.struct("start_date", "plan")).alias("f"))
    return first.join(members.select("user_id", "branch_id"), "user_id", "inner").select(
        "user_id",
        month_start("f.start_date").alias("cohort"),
        "branch_id",
        F.col("f.plan").alias("plan"),
    )


def _pair_with_cohorts(facts: DataFrame, cohorts: DataFrame, month_col: str, how: str) -> DataFrame:
    """Facts keyed by user_id paired with every cohort row of the user, with
    cohort_period = months from cohort to ``month_col``. The cohort side has at
    most one row per plan of a member, so the fan-out per fact is bounded."""
    joined = facts.join(cohorts, "user_id", how)
    return joined.withColumn("cohort_period", months_since(month_col, "cohort"))


def cohort_workouts_users(activity: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Check-ins and distinct active members per (cohort, plan, branch,
    cohort_period). Activity without a cohort row (NULL, unknown or never
    billed user) stays once under NULL keys; negative periods are kept."""
    paired = _pair_with_cohorts(activity, cohorts, "activity_month", "left")
    return paired.groupBy("cohort", "plan", "branch_id", "cohort_period").agg(
        F.sum("workouts_done").cast("bigint").alias("total_workouts"),
        F.countDistinct("user_id").alias("total_users"),
    )


def covering_counts(memberships: DataFrame, months: MonthRange) -> DataFrame:
    """(user_id, month, n): memberships of a user, any plan, covering calendar
    month m, meaning start_date <= m and (end_date is NULL or m <= month of
    end_date). A membership starting after the 1st counts from the next month;
    its end month counts."""
    held = memberships.filter(F.col("user_id").isNotNull())
    cells = expand_months(held, first_covered_month("start_date"), month_start("end_date"), months)
    return cells.groupBy("user_id", "month").agg(F.count(F.lit(1)).alias("n"))


def active_cohorts_monthly(cohorts: DataFrame, memberships: DataFrame, months: MonthRange) -> DataFrame:
    """Covering memberships per (cohort, branch, plan, months since cohort):
    each cohort row is paired with its member's covering counts in months on or
    after the cohort, and the counts are summed. Pairs are counted, so the
    result can exceed the cohort size. Groups with a zero sum have no row."""
    cover = covering_counts(memberships, months)
    paired = cohorts.join(cover, "user_id", "inner").filter(F.col("month") >= F.col("cohort"))
    return (
        paired.withColumn("cohort_period", months_since("month", "cohort"))
        .groupBy(*COHORT_KEYS)
        .agg(F.sum("n").cast("bigint").alias("active_users"))
    )


def user_monthly_status(cohorts: DataFrame, memberships: DataFrame, months: MonthRange) -> DataFrame:
    """Dense member-month grid from each cohort on: one row flagged 1 per
    covering membership of the member, or one row flagged 0 when none covers
    the month. Rows repeat when several memberships cover a month."""
    grid = expand_months(cohorts, F.col("cohort"), F.lit(None).cast("date"), months)
    cover = covering_counts(memberships, months)
    joined = grid.join(cover, ["user_id", "month"], "left")
    flags = F.when(F.col("n").isNull(), F.array(F.lit(0))).otherwise(F.array_repeat(F.lit(1), F.col("n").cast("int")))
    return joined.select(
        "user_id",
        "cohort",
        "branch_id",
        "plan",
        F.col("month").alias("calendar_month"),
        F.explode(flags).alias("is_active"),
    )


def initial_cohort_size(cohorts: DataFrame) -> DataFrame:
    """Distinct members per (cohort, branch_id, plan). A member has one cohort
    row per plan, so a plain count within a plan group is distinct."""
    return cohorts.groupBy("cohort", "branch_id", "plan").agg(F.count("user_id").alias("initial_users"))


def cohort_retention(activity: DataFrame, cohorts: DataFrame) -> DataFrame:
    """One row per activity (user, month) and cohort row of the user, with
    months since cohort; activity without a cohort stays once with NULLs."""
    paired = _pair_with_cohorts(activity.select("user_id", "activity_month"), cohorts, "activity_month", "left")
    return paired.select("user_id", "plan", "branch_id", "cohort", "activity_month", "cohort_period")


def monthly_payments(subscriptions: DataFrame) -> DataFrame:
    """Billed amount per (user_id, month of start_date) across plans; the
    whole price counts in its start month; NULL when every price is NULL."""
    return subscriptions.groupBy(
        F.col("user_id").cast("bigint").alias("user_id"),
        month_start("start_date").alias("subscription_month"),
    ).agg(F.sum("price").cast("decimal(20,2)").alias("payment"))


def cohort_revenue(payments: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Revenue by (cohort, branch, plan, months since cohort) from payments in
    or after the cohort month: total, paying members, running cohort total and
    revenue per paying member rounded to a whole number (halves away from
    zero). The running total is a window over the small aggregate, partitioned
    by cohort cell, never over the facts.

    The joined grain (user, plan, month) is unique, so within a group each
    member appears once and a plain count is distinct.
    """
    paired = payments.join(cohorts, "user_id", "inner").filter(F.col("subscription_month") >= F.col("cohort"))
    agg = (
        paired.withColumn("cohort_period", months_since("subscription_month", "cohort"))
        .groupBy(*COHORT_KEYS)
        .agg(
            F.sum("payment").cast("decimal(20,2)").alias("total_revenue_period"),
            F.count("user_id").alias("active_users"),
        )
    )
    running = Window.partitionBy("cohort", "branch_id", "plan").orderBy("cohort_period").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return agg.select(
        *COHORT_KEYS,
        "total_revenue_period",
        "active_users",
        F.sum("total_revenue_period").over(running).cast("decimal(20,2)").alias("cumulative_cohort_revenue"),
        exact_ratio(cents(F.col("total_revenue_period")), F.col("active_users"), 0, numerator_places=2).alias(
            "average_revenue_per_user"
        ),
    )


def cohort_churned_users(events: DataFrame, cohorts: DataFrame, active: DataFrame) -> DataFrame:
    """Distinct churned members per (cohort, branch, plan, months from cohort to
    end month), kept only where the active-cohort table has a row with equal
    keys (plain equality), whose count is added."""
    paired = _pair_with_cohorts(events, cohorts, "end_month", "inner")
    churned = paired.groupBy(*COHORT_KEYS).agg(F.countDistinct("user_id").alias("users_churned"))
    return churned.join(active, COHORT_KEYS, "inner").select(*COHORT_KEYS, "users_churned", "active_users")


def cohort_churned_users_one_pass(memberships: DataFrame, members: DataFrame, months: MonthRange) -> DataFrame:
    """The rows of ``cohort_churned_users`` from a single pass over memberships.

    A member's memberships, at most one per plan, are gathered in one row. Each then
    dates a cohort, and all of them together give its changes: one more covering
    membership from its first covered month on, one less after its last, and each month in
    which any ended. Summed per cohort cell, the running total is the covering count, so
    no membership is repeated for every month it covers."""
    held = (
        memberships.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.collect_list(F.struct("plan", "start_date", "end_date")).alias("held"))
    )
    rows = held.join(members.select("user_id", "branch_id"), "user_id", "inner").select(
        "branch_id", "held", F.explode("held").alias("own")
    )
    rows = rows.select("branch_id", "held", month_start("own.start_date").alias("cohort"), F.col("own.plan").alias("plan"))

    def covered(m):
        first = F.greatest(first_covered_month(m["start_date"]), months.first_lit(), F.col("cohort"))
        last = F.least(F.coalesce(month_start(m["end_date"]), months.last_lit()), months.last_lit())
        return F.struct(first.alias("first"), last.alias("last"))

    def change(month, covering: int, churned: int):
        return F.struct(
            month.alias("month"), F.lit(covering).cast("bigint").alias("covering"), F.lit(churned).cast("bigint").alias("churned")
        )

    spans = F.filter(F.transform("held", covered), lambda s: s["first"] <= s["last"])
    # A member counts once for a month, however many of the memberships end in it.
    ends = F.array_distinct(F.filter(F.transform("held", lambda m: month_start(m["end_date"])), lambda month: month >= F.col("cohort")))
    changes = F.concat(
        F.transform(spans, lambda s: change(s["first"], 1, 0)),
        F.transform(spans, lambda s: change(F.add_months(s["last"], 1), -1, 0)),
        F.transform(ends, lambda month: change(month, 0, 1)),
    )
    cells = (
        rows.filter(F.col("branch_id").isNotNull() & F.col("plan").isNotNull())
        .select("cohort", "branch_id", "plan", F.inline(changes))
        .groupBy("cohort", "branch_id", "plan", months_since("month", "cohort").alias("cohort_period"))
        .agg(F.sum("covering").alias("covering"), F.sum("churned").alias("users_churned"))
    )
    running = Window.partitionBy("cohort", "branch_id", "plan").orderBy("cohort_period")
    return (
        cells.withColumn("active_users", F.sum("covering").over(running))
        .filter((F.col("users_churned") > 0) & (F.col("active_users") > 0))
        .select(*COHORT_KEYS, "users_churned", "active_users")
    )


def cohort_churn_rate(churned: DataFrame) -> DataFrame:
    """The cohort churn counts plus churn_rate = 100 x churned / active, exact,
    two places, halves away from zero; NULL when active is 0."""
    return churned.withColumn("churn_rate", exact_ratio(F.col("users_churned") * 100, F.col("active_users"), 2))


def cohort_engagement(workouts_users: DataFrame, initial: DataFrame) -> DataFrame:
    """Check-ins per active and per initial member for each cohort cell: rows
    whose (cohort, branch, plan) equal an initial-size row by plain equality,
    so the NULL cohort and NULL plans drop."""
    joined = workouts_users.join(initial, ["cohort", "branch_id", "plan"], "inner")
    return joined.select(
        *COHORT_KEYS,
        "total_workouts",
        F.col("total_users").alias("active_users_in_period"),
        "initial_users",
        exact_ratio(F.col("total_workouts"), F.col("total_users"), 2).alias("avg_workouts_per_active_user"),
        exact_ratio(F.col("total_workouts"), F.col("initial_users"), 2).alias("avg_workouts_per_initial_user"),
    )


def cohort_retention_rate(retention: DataFrame, initial: DataFrame) -> DataFrame:
    """Share of each cohort with check-ins in each month since the cohort
    (periods >= 0): retained members over initial members x 100, two places.
    Retention rows are unique per (user, plan, month), so a plain count within a
    cohort cell is distinct."""
    retained = (
        retention.filter(F.col("cohort").isNotNull() & (F.col("cohort_period") >= 0))
        .groupBy(*COHORT_KEYS)
        .agg(F.count("user_id").alias("retained_users"))
    )
    joined = retained.join(initial, ["cohort", "branch_id", "plan"], "inner")
    return joined.select(
        *COHORT_KEYS,
        "retained_users",
        "initial_users",
        exact_ratio(F.col("retained_users") * 100, F.col("initial_users"), 2).alias("retention_rate"),
    )


def last_retained_period(workouts: DataFrame, cohorts: DataFrame) -> int:
    """The largest cohort_period of ``cohort_retention_rate``, 0 without any: the longest time from a
    member's first cohort to the last check-in. Each side is reduced to one row per member first."""
    latest = workouts.groupBy("user_id").agg(F.max("workout_date").alias("latest"))
    first = cohorts.filter(F.col("branch_id").isNotNull() & F.col("plan").isNotNull()).groupBy("user_id").agg(F.min("cohort").alias("first"))
    longest = latest.join(first, "user_id", "inner").agg(F.max(months_since("latest", "first"))).first()[0]
    return max(longest or 0, 0)


def cohort_retention_matrix(rates: DataFrame, max_period: int) -> DataFrame:
    """Wide cohort triangle: one row per (cohort, branch_id, plan) and one
    retention-rate column ``m0`` .. ``m<max_period>``. The pivot values are
    given, so Spark needs no extra pass to discover them."""
    periods = list(range(max_period + 1))
    wide = (
        rates.groupBy("cohort", "branch_id", "plan")
        .pivot("cohort_period", periods)
        .agg(F.first("retention_rate"))
    )
    return wide.select("cohort", "branch_id", "plan", *[F.col(str(p)).alias(f"m{p}") for p in periods])


def cohort_payback(revenue: DataFrame, initial: DataFrame, amount) -> DataFrame:
    """Months since cohort until the cohort's running revenue per initial
    member first reaches ``amount``: the first period whose running revenue
    is at least ``amount`` x initial members (compared exactly in decimals),
    NULL when never reached. One row per cohort cell with an initial size;
    both inputs are cohort-cell sized."""
    from decimal import Decimal

    target = F.lit(Decimal(str(amount))).cast("decimal(20,2)") * F.col("initial_users")
    reached = (
        revenue.join(initial, ["cohort", "branch_id", "plan"], "inner")
        .filter(F.col("cumulative_cohort_revenue") >= target)
        .groupBy("cohort", "branch_id", "plan")
        .agg(F.min("cohort_period").alias("payback_period"))
    )
    return initial.join(reached, ["cohort", "branch_id", "plan"], "left").select(
        "cohort", "branch_id", "plan", "initial_users", F.col("payback_period").cast("int").alias("payback_period")
    )
