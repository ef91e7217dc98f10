"""Month-end close: reports as they were known when their month ended."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.operators.calendar import calendar_from_range, month_range
from churnwise.operators.churn import churn_from_counts
from churnwise.operators.memberships import core_memberships
from churnwise.operators.monthly_cells import monthly_counts, wide_deltas
from churnwise.plans.builds import Builds
from churnwise.plans.models import Models

KEYS = ["month", "branch_id", "plan"]
REPORT = "month date, branch_id int, plan string, active_memberships bigint, lost_memberships bigint, churn decimal(20,2)"


def _next(month: dt.date) -> dt.date:
    return (month + dt.timedelta(days=31)).replace(day=1)


def with_branches(subscriptions: DataFrame, members: DataFrame) -> DataFrame:
    """Billing rows with the branches of their member: one for each of the member's rows in the register, NULL without any."""
    branches = members.groupBy("user_id").agg(F.collect_list(F.struct("branch_id")).alias("branches"))
    return subscriptions.join(branches, "user_id", "left")


def churn_known_at_end(billing: DataFrame, month: dt.date) -> DataFrame:
    """The month's rows of the churn report, with the month's last day as cut-off and only billing rows that had landed by then (UTC).
    billing: the rows from with_branches."""
    end = _next(month)
    cutoff = end - dt.timedelta(days=1)
    known = billing.where(F.col("loaded_at") < F.timestamp_seconds(F.lit((end - dt.date(1970, 1, 1)).days * 86_400)))
    held = core_memberships(known, cutoff, ("branches",)).select("*", F.explode_outer("branches").alias("branch"))
    months = month_range(known, cutoff)
    counts = monthly_counts(wide_deltas(held.select("*", "branch.branch_id")), months)
    return churn_from_counts(counts, calendar_from_range(billing.sparkSession, months)).where(F.col("month") == F.lit(month))


def close_months(members: DataFrame, subscriptions: DataFrame, builds: Builds, as_of: dt.date) -> DataFrame:
    """Publish each month from the first billed one to that of the cut-off once, and compare it with the report over all rows.

    A published month is stored for good: later runs leave it as it is and go on with the first month that isn't
    published. Returns one row per month, branch and plan of either version, with NULLs where one lacks it.
    """
    spark = subscriptions.sparkSession
    month, last = month_range(subscriptions, as_of).first, as_of.replace(day=1)
    published = builds.finished()
    billing = None
    while month is not None and month <= last:
        if month.isoformat() not in published:
            build = builds.start()
            if billing is None:
                # Every open month reads this table, so the register is joined once and not for each month.
                billing = build.write("billing", with_branches(subscriptions, members))
            build.write("churn", churn_known_at_end(billing, month))
            build.finish(month.isoformat())
        month = _next(month)
    folders = [f"{builds.root}/{build}/churn" for label, build in builds.finished().items() if label <= last.isoformat()]
    then = spark.read.schema(REPORT).parquet(*folders) if folders else spark.createDataFrame([], REPORT)
    now = Models(members, subscriptions, None, as_of).rep_churn_monthly.where(F.col("month") <= F.lit(last))
    measures = {"active_memberships": "active", "lost_memberships": "lost", "churn": "churn"}

    def side(report: DataFrame, name: str) -> DataFrame:
        others = {f"{other}_{short}": (long, other == name) for other in ("published", "final") for long, short in measures.items()}
        return report.select(*KEYS, *[(F.col(c) if own else F.lit(None).cast(report.schema[c].dataType)).alias(new) for new, (c, own) in others.items()])

    both = side(then, "published").unionByName(side(now, "final"))
    return both.groupBy(*KEYS).agg(*[F.max(c).alias(c) for c in both.columns if c not in KEYS])
