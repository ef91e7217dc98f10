"""Memberships and monthly membership counts (the churn inputs).

A membership is one (user_id, plan) pair over all billing rows: leaving and
rejoining the same plan stays one membership, and changing plan ends one.
The monthly counts (open at the start of a month, active during it, lost in
it) are built from per-month differences in ``monthly_cells``, which replaces
a range join between calendar and memberships (a nested loop in Spark).
``expand_months`` turns a membership into the calendar months it covers for
the models that need one row per member-month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.config import AS_OF
from churnwise.functions.dates import month_sequence, month_start, months_since
from churnwise.operators.calendar import MonthRange


def core_memberships(subscriptions: DataFrame, as_of: dt.date = AS_OF, carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per (user_id, plan), NULLs being group values of their own.
    ``carried`` names further columns to keep, equal in all rows of a member.

    start_date is the earliest start; end_date the latest non-NULL end, NULL
    when every end is NULL or the latest lies after ``as_of`` (an open row beside
    closed ones does not keep the membership open); ltv the sum of prices,
    rows after ``as_of`` included. The aggregate is partial on the map side, so a
    member with very many billing rows costs no more than one row per task.
    """
    latest = F.max("end_date")
    return subscriptions.groupBy("user_id", "plan").agg(
        F.min("start_date").alias("start_date"),
        F.when(latest > F.lit(as_of).cast("date"), F.lit(None).cast("date")).otherwise(latest).alias("end_date"),
        F.sum("price").cast("decimal(20,2)").alias("ltv"),
        *[F.any_value(c).alias(c) for c in carried],
    ).select(
        F.col("user_id").cast("bigint").alias("user_id"),
        "plan",
        "start_date",
        "end_date",
        "ltv",
        *carried,
    )


def with_segment(memberships: DataFrame, members: DataFrame, segment: str = "branch_id") -> DataFrame:
    """Memberships with the member's ``segment`` column (NULL when the user is
    NULL or not in the register). Both sides grow with the data, so the join is
    left to the planner (sort-merge, or broadcast under the size threshold)."""
    return memberships.join(members.select("user_id", segment), "user_id", "left")


def expand_months(df: DataFrame, lo, hi, months: MonthRange) -> DataFrame:
    """Rows repeated once per calendar month start in [lo, hi], clipped to the
    calendar; rows with lo > hi vanish (``sequence`` would fail on reversed
    bounds). A NULL ``hi`` means open-ended: it runs to the last calendar month."""
    if months.empty:
        return df.withColumn("month", F.lit(None).cast("date")).filter(F.lit(False))
    return (
        df.withColumn("_lo", F.greatest(lo, months.first_lit()))
        .withColumn("_hi", F.least(F.coalesce(hi, months.last_lit()), months.last_lit()))
        .filter(F.col("_lo") <= F.col("_hi"))
        .withColumn("month", F.explode(month_sequence("_lo", "_hi")))
        .drop("_lo", "_hi")
    )


def with_empty_months(cells: DataFrame, calendar: DataFrame, keys: list[str], measure: str) -> DataFrame:
    """All rows of ``cells`` (whose months all lie in the calendar), plus one
    (month, NULL keys, 0) row for each calendar month without any row: one
    outer join from the calendar, whose size is the number of months."""
    joined = calendar.select("month").join(cells, "month", "left")
    return joined.select(
        "month", *keys, F.coalesce(F.col(measure), F.lit(0)).cast("bigint").alias(measure)
    )


def churn_events(memberships: DataFrame, members: DataFrame) -> DataFrame:
    """Ended memberships of known members: (user_id, end_month), plan dropped,
    so two plans ended in one month give two identical rows."""
    return (
        memberships.filter(F.col("end_date").isNotNull())
        .join(members.select("user_id"), "user_id", "left_semi")
        .select("user_id", month_start("end_date").alias("end_month"))
    )


def active_members_as_of(
    subscriptions: DataFrame, members: DataFrame, as_of_date: dt.date = AS_OF
) -> DataFrame:
    """Distinct members holding a billing row that covers ``as_of_date``, by
    the member's branch (NULL when unknown) and plan (NULL its own group)."""
    day = F.lit(as_of_date).cast("date")
    covering = (
        subscriptions.filter(
            F.col("user_id").isNotNull()
            & (F.col("start_date") <= day)
            & (F.col("end_date").isNull() | (F.col("end_date") >= day))
        )
        .select("user_id", "plan")
        .distinct()
    )
    return (
        covering.join(members.select("user_id", "branch_id"), "user_id", "left")
        .groupBy("branch_id", "plan")
        .agg(F.count("user_id").alias("active_members"))
    )


def membership_survival(memberships: DataFrame, members: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Share of memberships still running after each number of months, by branch and plan (Kaplan-Meier estimate).

    A membership's length counts months from its start month to its end month, or to the cut-off's while it is open.
    Open memberships are at risk up to their length, but never count as ended. Unknown members,
    later starts and ends before the start are left out.
    """
    cutoff = F.lit(as_of).cast("date")
    known = memberships.where((F.col("start_date") <= cutoff) & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date"))))
    lengths = (
        known.join(members.select("user_id", F.col("branch_id").cast("int").alias("branch_id")), "user_id")
        .groupBy("branch_id", "plan", months_since(F.coalesce("end_date", cutoff), "start_date").alias("months"))
        .agg(F.count("*").alias("held"), F.count("end_date").alias("ended"))
    )
    # From here on there is one row per group and month.
    none = F.lit(0).cast("long")
    every_month = lengths.groupBy("branch_id", "plan").agg(F.max("months").alias("longest")).select("branch_id", "plan", F.explode(F.sequence(F.lit(0), "longest")).alias("months"))
    filled = lengths.unionByName(every_month.select("*", none.alias("held"), none.alias("ended"))).groupBy("branch_id", "plan", "months")
    group = Window.partitionBy("branch_id", "plan")
    at_risk = F.sum("held").over(group.orderBy(F.col("months").desc()))
    risks = filled.agg(F.sum("held").alias("held"), F.sum("ended").alias("ended")).withColumn("at_risk", at_risk)
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(group.orderBy("months"))
    return risks.select("branch_id", "plan", "months", "at_risk", "ended", survival.alias("survival"))
