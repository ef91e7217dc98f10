"""Check-in models: activity per member and month, monthly active users,
workouts per active user, uncovered and dormant members.

Check-ins are the largest table and one shared account may hold a large share
of them, so every model first reduces check-ins to (user_id, workout_date,
count) with a map-side partial aggregate. After that a single member has at
most one row per day of history, which bounds the hot key before any join on
user_id.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions.arith import exact_ratio
from churnwise.functions.dates import month_start
from churnwise.operators.calendar import MonthRange
from churnwise.operators.memberships import expand_months, with_empty_months


def row_weight(workouts: DataFrame) -> Column:
    """Check-ins a row stands for: 1 for a landing row, ``n`` for a row of
    pre-counted daily visits (user_id, workout_date, n)."""
    return F.col("n") if "n" in workouts.columns else F.lit(1)


def activity_by_month(workouts: DataFrame) -> DataFrame:
    """Check-ins per (user_id, activity_month) over all rows, NULL user its
    own group; repeated and double-tap rows all count."""
    return workouts.groupBy(
        F.col("user_id").cast("bigint").alias("user_id"),
        month_start("workout_date").alias("activity_month"),
    ).agg(F.sum(row_weight(workouts)).cast("bigint").alias("workouts_done"))


def daily_visits(workouts: DataFrame, months: MonthRange | None = None) -> DataFrame:
    """(user_id, workout_date, n) with n the number of check-in rows; limited
    to calendar months when ``months`` is given (pushed to the scan)."""
    w = workouts
    if months is not None:
        w = w.filter(months.contains_day(F.col("workout_date")))
    return w.groupBy("user_id", "workout_date").agg(F.sum(row_weight(workouts)).cast("bigint").alias("n"))


def covered_visits(visits: DataFrame, memberships: DataFrame, how: str = "inner") -> DataFrame:
    """Pair each visit with every membership of the same non-NULL user that
    covers its date (start_date <= day <= end_date, NULL end never ending).

    The equality on user_id is the join key; the date range is a residual
    condition evaluated inside the join, so an outer join keeps a visit with
    no covering membership exactly once."""
    v = visits.alias("v")
    m = memberships.select("user_id", "plan", "start_date", "end_date").alias("m")
    cond = (
        (F.col("v.user_id") == F.col("m.user_id"))
        & (F.col("m.start_date") <= F.col("v.workout_date"))
        & (F.col("m.end_date").isNull() | (F.col("v.workout_date") <= F.col("m.end_date")))
    )
    if how in ("left_semi", "left_anti"):
        return v.join(m, cond, how)
    return v.join(m, cond, how).select("v.*", F.col("m.plan").alias("plan"))


def active_users_monthly(workouts: DataFrame, memberships_seg: DataFrame, months: MonthRange) -> DataFrame:
    """Distinct members with a check-in inside one of their memberships, per
    (month, branch_id, plan); a check-in covered under two plans counts under
    both. ``memberships_seg`` carries the member's branch (NULL for users
    missing from the register); a covered check-in's member is the
    membership's member, so no second register lookup is needed."""
    visits = (
        workouts.filter(F.col("user_id").isNotNull() & months.contains_day(F.col("workout_date")))
        .select("user_id", "workout_date")
        .distinct()
    )
    v = visits.alias("v")
    m = memberships_seg.select("user_id", "branch_id", "plan", "start_date", "end_date").alias("m")
    cond = (
        (F.col("v.user_id") == F.col("m.user_id"))
        & (F.col("m.start_date") <= F.col("v.workout_date"))
        & (F.col("m.end_date").isNull() | (F.col("v.workout_date") <= F.col("m.end_date")))
    )
    return (
        v.join(m, cond, "inner")
        .groupBy(month_start("v.workout_date").alias("month"), F.col("m.branch_id").alias("branch_id"), F.col("m.plan").alias("plan"))
        .agg(F.countDistinct("v.user_id").alias("active_users"))
    )


def mau_monthly(active_users: DataFrame, during: DataFrame) -> DataFrame:
    """Monthly active users beside ``active_memberships``, the during-month count
    for equal keys (NULL when absent or a key is NULL).

    NULL keys are matched and then masked: plain equality would filter them out of the
    ``during`` side's inputs only, and a shuffle that both sides need would run twice."""
    a = active_users.alias("a")
    d = during.alias("d")
    keys = ("month", "branch_id", "plan")
    cond = reduce(and_, [F.col(f"a.{k}").eqNullSafe(F.col(f"d.{k}")) for k in keys])
    whole = reduce(and_, [F.col(f"a.{k}").isNotNull() for k in keys])
    return a.join(d, cond, "left").select(
        F.col("a.month").alias("month"),
        F.col("a.branch_id").alias("branch_id"),
        F.col("a.plan").alias("plan"),
        F.col("a.active_users").cast("bigint").alias("active_users"),
        F.when(whole, F.col("d.active_memberships")).cast("bigint").alias("active_memberships"),
    )


def monthly_workout_totals(
    workouts: DataFrame,
    memberships: DataFrame,
    members: DataFrame,
    calendar: DataFrame,
    months: MonthRange,
) -> DataFrame:
    """Check-ins per (calendar month, member's branch, covering plan). A row is
    paired with every covering membership of a known member; without one it
    stays once under a NULL plan. A calendar month without check-ins gives
    one (month, NULL, NULL, 0) row."""
    visits = daily_visits(workouts, months).join(members.select("user_id", "branch_id"), "user_id", "left")
    known = memberships.join(members.select("user_id"), "user_id", "left_semi")
    paired = covered_visits(visits, known, "left")
    totals = paired.groupBy(month_start("workout_date").alias("month"), "branch_id", "plan").agg(
        F.sum("n").cast("bigint").alias("total_workouts")
    )
    return with_empty_months(totals, calendar, ["branch_id", "plan"], "total_workouts")


def average_workouts_active_user(totals: DataFrame, mau: DataFrame) -> DataFrame:
    """Check-ins per monthly active user: workout totals left-joined to MAU by
    plain equality; avg = total / active_users, two places, halves away from
    zero, NULL without a MAU row. Both sides are month x branch x plan sized."""
    t = totals.alias("t")
    m = mau.alias("m")
    cond = (
        (F.col("t.month") == F.col("m.month"))
        & (F.col("t.branch_id") == F.col("m.branch_id"))
        & (F.col("t.plan") == F.col("m.plan"))
    )
    return t.join(m, cond, "left").select(
        F.col("t.month").alias("month"),
        F.col("t.branch_id").alias("branch_id"),
        F.col("t.plan").alias("plan"),
        F.col("t.total_workouts").alias("total_workouts"),
        F.col("m.active_users").alias("active_users"),
        exact_ratio(F.col("t.total_workouts"), F.col("m.active_users"), 2).alias("avg_workouts"),
    )


def mau_monthly_total(
    workouts: DataFrame, memberships: DataFrame, members: DataFrame, months: MonthRange
) -> DataFrame:
    """Monthly active users per branch, each member once whatever plans cover
    the check-ins: a semi join keeps covered visits without plan fan-out."""
    visits = (
        workouts.filter(F.col("user_id").isNotNull() & months.contains_day(F.col("workout_date")))
        .select("user_id", "workout_date")
        .distinct()
    )
    covered = covered_visits(visits, memberships, "left_semi")
    return (
        covered.join(members.select("user_id", "branch_id"), "user_id", "left")
        .groupBy(month_start("workout_date").alias("month"), "branch_id")
        .agg(F.countDistinct("user_id").alias("active_users"))
    )


def daily_mau_sketches(
    workouts: DataFrame, memberships: DataFrame, members: DataFrame, months: MonthRange, lg_config_k: int = 14
) -> DataFrame:
    """One HLL sketch of active members per (day, branch_id, plan): members
    with a check-in that day covered by a membership of that plan. Sketches
    are small (a few KB), one per day and cell, and mergeable, so a new day
    of check-ins only adds rows."""
    visits = (
        workouts.filter(F.col("user_id").isNotNull() & months.contains_day(F.col("workout_date")))
        .select("user_id", "workout_date")
        .distinct()
    )
    covered = covered_visits(visits, memberships)
    return (
        covered.join(members.select("user_id", "branch_id"), "user_id", "left")
        .groupBy("workout_date", "branch_id", "plan")
        .agg(F.hll_sketch_agg("user_id", lg_config_k).alias("sketch"))
    )


def approx_mau_from_sketches(daily: DataFrame) -> DataFrame:
    """Monthly estimates from daily sketches: the union of a month's sketches
    is the sketch of all its members, so the estimate equals one built from
    the month's check-ins directly."""
    return (
        daily.groupBy(month_start("workout_date").alias("month"), "branch_id", "plan")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .select("month", "branch_id", "plan", F.hll_sketch_estimate("sketch").cast("double").alias("approx_active_users"))
    )


def approx_mau_monthly(
    workouts: DataFrame, memberships: DataFrame, members: DataFrame, months: MonthRange, lg_config_k: int = 14
) -> DataFrame:
    """Approximate MAU per (month, branch_id, plan) from HLL sketches, with
    the same rows as the exact count. With lgConfigK=14 the relative standard
    error is about 0.8%; small counts are exact; repeated check-ins never
    change a sketch."""
    return approx_mau_from_sketches(daily_mau_sketches(workouts, memberships, members, months, lg_config_k))


def uncovered_workouts(workouts: DataFrame, memberships: DataFrame, members: DataFrame) -> DataFrame:
    """Check-ins outside every membership (NULL users included), per month of
    the check-in and member's branch: row count and distinct members."""
    visits = daily_visits(workouts)
    uncovered = covered_visits(visits, memberships, "left_anti")
    return (
        uncovered.join(members.select("user_id", "branch_id"), "user_id", "left")
        .groupBy(month_start("workout_date").alias("month"), "branch_id")
        .agg(
            F.sum("n").cast("bigint").alias("uncovered_checkins"),
            F.countDistinct("user_id").alias("users"),
        )
    )


def dormant_members_monthly(
    workouts: DataFrame, memberships: DataFrame, members: DataFrame, months: MonthRange
) -> DataFrame:
    """Known members holding a membership active during month m (as in the
    during-month count) without a single check-in in m, per (m, branch, plan).
    The (user, plan, month) grain is unique, so a plain count is distinct."""
    held = memberships.join(members.select("user_id", "branch_id"), "user_id", "inner")
    active = expand_months(held, month_start("start_date"), month_start("end_date"), months)
    visited = (
        workouts.filter(F.col("user_id").isNotNull() & months.contains_day(F.col("workout_date")))
        .select("user_id", month_start("workout_date").alias("month"))
        .distinct()
    )
    dormant = active.join(visited, ["user_id", "month"], "left_anti")
    return dormant.groupBy("month", "branch_id", "plan").agg(F.count("user_id").alias("dormant_users"))


def average_workouts_one_pass(
    workouts: DataFrame, memberships: DataFrame, members: DataFrame, calendar: DataFrame, months: MonthRange
) -> DataFrame:
    """Check-ins per monthly active user in one pass: check-ins paired with
    the covering memberships of known members give, per (month, branch,
    plan), both the check-in total and the distinct members. For a cell with
    a known branch and plan these are exactly the monthly-active-user pairs;
    other cells (uncovered check-ins, unknown members) get NULL active users
    and average, and months without check-ins a (month, NULL, NULL, 0) row."""
    visits = daily_visits(workouts, months).join(members.select("user_id", "branch_id"), "user_id", "left")
    known = memberships.join(members.select("user_id"), "user_id", "left_semi")
    paired = covered_visits(visits, known, "left")
    cells = paired.groupBy(month_start("workout_date").alias("month"), "branch_id", "plan").agg(
        F.sum("n").cast("bigint").alias("total_workouts"),
        F.countDistinct("user_id").alias("users"),
    )
    keyed = F.col("branch_id").isNotNull() & F.col("plan").isNotNull() & (F.col("users") > 0)
    full = calendar.select("month").join(cells, "month", "left")
    active = F.when(keyed, F.col("users")).cast("bigint")
    return full.select(
        "month",
        "branch_id",
        "plan",
        F.coalesce(F.col("total_workouts"), F.lit(0)).cast("bigint").alias("total_workouts"),
        active.alias("active_users"),
        exact_ratio(F.col("total_workouts"), active, 2).alias("avg_workouts"),
    )
