"""Report totals beside those of the source data, so that double counting and dropped rows show."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions.dates import month_start

AMOUNT = "decimal(20,2)"


def _side(df: DataFrame, month: Column | str, side: str, totals: dict[str, Column]) -> DataFrame:
    """One row per report and month with that side's total; ``totals`` gives each report's aggregate."""
    monthly = df.groupBy((F.col(month) if isinstance(month, str) else month).alias("month")).agg(*[total.cast(AMOUNT).alias(report) for report, total in totals.items()])
    rows = F.array(*[F.struct(F.lit(report).alias("report"), F.col(report).alias("total")) for report in totals])
    other = {"source_total": "report_total", "report_total": "source_total"}[side]
    return monthly.where("month is not null").select("month", F.explode(rows).alias("r")).select(
        "r.report", "month", F.col("r.total").alias(side), F.lit(None).cast(AMOUNT).alias(other)
    )


def reconcile_reports(reports: dict[str, DataFrame], memberships: DataFrame, subscriptions: DataFrame, workouts: DataFrame) -> DataFrame:
    """Each report's monthly total beside the same total of its source, and how far they differ.

    Churn reports are held against the memberships that end in the month, workout reports against all check-ins, retention against
    the members who checked in, and cohort revenue against all billed prices. A difference needn't be an error: cohort
    reports count a member once per plan held, and reports leave out unknown members. Missing sides and NULL amounts are 0;
    memberships that are still open belong to no month.
    """
    cohort_month = F.expr("add_months(cohort, cohort_period)")
    measures = {
        "rep_churn_monthly": ("month", F.sum("lost_memberships")),
        "rep_cohort_churned_users": (cohort_month, F.sum("users_churned")),
        "rep_average_workouts_active_user": ("month", F.sum("total_workouts")),
        "rep_cohort_engagement": (cohort_month, F.sum("total_workouts")),
        "rep_cohort_retention": ("activity_month", F.count("*")),
        "rep_cohort_ltv_user": (cohort_month, F.sum("total_revenue_period")),
    }
    # Reduced per member and month first: one pass gives both check-ins and members, and no count of distinct values over all rows.
    visits = workouts.groupBy("user_id", month_start("workout_date").alias("month")).agg(F.count("*").alias("n"))
    ended, checked_in = F.count("*"), F.sum("n")
    sides = [
        _side(memberships, month_start("end_date"), "source_total", {"rep_churn_monthly": ended, "rep_cohort_churned_users": ended}),
        _side(
            visits,
            "month",
            "source_total",
            {"rep_average_workouts_active_user": checked_in, "rep_cohort_engagement": checked_in, "rep_cohort_retention": F.count("*")},
        ),
        _side(subscriptions, month_start("start_date"), "source_total", {"rep_cohort_ltv_user": F.sum("price")}),
        *[_side(reports[name], month, "report_total", {name: total}) for name, (month, total) in measures.items()],
    ]
    both = sides[0]
    for side in sides[1:]:
        both = both.unionByName(side)
    zero = F.lit(0).cast(AMOUNT)
    totals = both.groupBy("report", "month").agg(*[F.coalesce(F.sum(side), zero).cast(AMOUNT).alias(side) for side in ("source_total", "report_total")])
    return totals.withColumn("difference", (F.col("report_total") - F.col("source_total")).cast(AMOUNT))
