"""Monthly churn report: memberships lost in a month over those open at its start."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.arith import cents, exact_ratio


def churn_monthly(opening: DataFrame, lost: DataFrame, segment: str = "branch_id") -> DataFrame:
    """One row per opening-count row. ``lost_memberships`` joins by plain
    equality on (month, segment, plan), so a NULL key never matches: placeholder
    rows get NULL loss and churn, a NULL-plan cell shows 0.00 even with losses,
    and losses without an opening row are dropped. churn = 100 x lost / opening,
    exact, two places, halves away from zero; it may exceed 100 because a
    membership can start and end within one month.

    Both inputs have at most months x segments x plans rows, so the join is
    small whatever the data size.
    """
    o = opening.alias("o")
    l_ = lost.alias("l")
    cond = (
        (F.col("o.month") == F.col("l.month"))
        & (F.col(f"o.{segment}") == F.col(f"l.{segment}"))
        & (F.col("o.plan") == F.col("l.plan"))
    )
    joined = o.join(l_, cond, "left")
    return joined.select(
        F.col("o.month").alias("month"),
        F.col(f"o.{segment}").alias(segment),
        F.col("o.plan").alias("plan"),
        F.col("o.active_memberships").alias("active_memberships"),
        F.col("l.lost_memberships").alias("lost_memberships"),
        exact_ratio(
            F.coalesce(F.col("l.lost_memberships"), F.lit(0)) * 100,
            F.col("o.active_memberships"),
            2,
        ).alias("churn"),
    )


def plan_mix(opening: DataFrame) -> DataFrame:
    """Share of each plan among the memberships open at the start of a month,
    within its branch: 100 x plan count / branch count, two places, halves
    away from zero. Cells with a NULL branch or plan are left out; the input
    is month x branch x plan sized, so the window is small."""
    cells = opening.filter(F.col("branch_id").isNotNull() & F.col("plan").isNotNull())
    branch_total = F.sum("active_memberships").over(Window.partitionBy("month", "branch_id"))
    return cells.select(
        "month",
        "branch_id",
        "plan",
        "active_memberships",
        branch_total.cast("bigint").alias("branch_active_memberships"),
    ).withColumn(
        "plan_share", exact_ratio(F.col("active_memberships") * 100, F.col("branch_active_memberships"), 2)
    )


def revenue_per_active_member(revenue: DataFrame, mau: DataFrame) -> DataFrame:
    """Billed revenue of a billing month over the month's active members, per
    branch and plan (plain equality; NULL keys never match), two places,
    halves away from zero; NULL without active members."""
    r = revenue.alias("r")
    m = mau.alias("m")
    cond = (
        (F.col("r.month") == F.col("m.month"))
        & (F.col("r.branch_id") == F.col("m.branch_id"))
        & (F.col("r.plan") == F.col("m.plan"))
    )
    return r.join(m, cond, "left").select(
        F.col("r.month").alias("month"),
        F.col("r.branch_id").alias("branch_id"),
        F.col("r.plan").alias("plan"),
        F.col("r.revenue").alias("revenue"),
        F.col("m.active_users").alias("active_users"),
        exact_ratio(cents(F.col("r.revenue")), F.col("m.active_users"), 2, numerator_places=2).alias(
            "revenue_per_active_user"
        ),
    )


def churn_from_counts(counts: DataFrame, calendar: DataFrame, segment: str = "branch_id") -> DataFrame:
    """The churn report from one table of monthly counts (see
    ``monthly_cells.monthly_counts``): the rows of the opening count, the
    loss of the same cell when its segment and plan are not NULL (NULL keys
    never match), and one (month, NULL, NULL, 0) row per month without
    opening memberships, with NULL loss and churn. One branch of work: the
    loss needs no second pass or join."""
    keyed = F.col(segment).isNotNull() & F.col("plan").isNotNull() & (F.col("lost_all") > 0)
    rows = counts.filter(F.col("open_all") > 0).select(
        "month", segment, "plan", F.col("opening").alias("active_memberships"), F.when(keyed, F.col("lost")).alias("lost_memberships")
    )
    full = calendar.select("month").join(rows, "month", "left")
    active = F.coalesce(F.col("active_memberships"), F.lit(0)).cast("bigint")
    return full.select(
        "month",
        segment,
        "plan",
        active.alias("active_memberships"),
        F.col("lost_memberships").cast("bigint").alias("lost_memberships"),
        exact_ratio(F.coalesce(F.col("lost_memberships"), F.lit(0)) * 100, active, 2).alias("churn"),
    )
