"""Billing-history models: unbroken membership runs, returns after a break,
plan switches, revenue by month, and rows that landed after their month.

Window functions here are partitioned by member (and plan) and run only
after the billing rows were reduced to one row per distinct start date, so a
partition holds at most one row per day of history however many billing rows
a single account has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.config import AS_OF, PLANS
from churnwise.functions.dates import month_start, utc_date

# Stands in for a NULL (never ending) end date when comparing reaches.
OPEN_END = dt.date(9999, 12, 31)


def _runs(subscriptions: DataFrame, keys: list[str]) -> DataFrame:
    """Coverage runs per ``keys``: one row per distinct start date with
    ``run_no`` (1, 2, ...) and ``prev_reach``, the latest end of all rows
    starting earlier (NULL for the first). A start more than one day after
    ``prev_reach`` opens a new run; a NULL end never ends."""
    open_end = F.lit(OPEN_END).cast("date")
    starts = subscriptions.groupBy(*keys, "start_date").agg(
        F.max(F.coalesce(F.col("end_date"), open_end)).alias("reach"),
        F.max(F.col("end_date")).alias("last_end"),
        F.max(F.col("end_date").isNull().cast("int")).alias("has_open"),
        F.sum("price").alias("ltv"),
    )
    order = Window.partitionBy(*keys).orderBy("start_date")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = starts.withColumn("prev_reach", F.max("reach").over(earlier)).withColumn(
        "new_run",
        (F.col("prev_reach").isNull() | (F.datediff("start_date", "prev_reach") > 1)).cast("int"),
    )
    return flagged.withColumn("run_no", F.sum("new_run").over(upto).cast("int"))


def continuous_memberships(subscriptions: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Memberships split into unbroken runs per (user_id, plan): a later start
    more than one day after every earlier row's end opens a new run. Per run:
    first start, latest end (NULL if any end is NULL or the latest is after
    ``as_of``) and summed price."""
    runs = _runs(subscriptions, ["user_id", "plan"])
    agg = runs.groupBy("user_id", "plan", "run_no").agg(
        F.min("start_date").alias("start_date"),
        F.max("last_end").alias("last_end"),
        F.max("has_open").alias("has_open"),
        F.sum("ltv").alias("ltv"),
    )
    cutoff = F.lit(as_of).cast("date")
    return agg.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        "plan",
        "start_date",
        F.when((F.col("has_open") == 1) | (F.col("last_end") > cutoff), F.lit(None).cast("date"))
        .otherwise(F.col("last_end"))
        .alias("end_date"),
        F.col("ltv").cast("decimal(20,2)").alias("ltv"),
    )


def reactivations(subscriptions: DataFrame) -> DataFrame:
    """Returns after a break in coverage, ignoring plan: one row per run after
    a member's first, with its first start, its number (2 for the first
    return) and the days between the previous run's latest end and this start
    (at least 1)."""
    starts = _runs(subscriptions.filter(F.col("user_id").isNotNull()), ["user_id"])
    runs = starts.groupBy("user_id", "run_no").agg(F.min("start_date").alias("run_start"), F.max("reach").alias("run_end"))
    # The previous run's own end: an earlier run may reach further when a row ends before it starts.
    previous = F.lag("run_end").over(Window.partitionBy("user_id").orderBy("run_no"))
    return runs.withColumn("previous_end", previous).filter("run_no > 1").select(
        F.col("user_id").cast("bigint").alias("user_id"),
        "run_start",
        F.col("run_no").alias("run_number"),
        (F.datediff("run_start", "previous_end") - 1).cast("int").alias("gap_days"),
    )


def plan_switches(subscriptions: DataFrame) -> DataFrame:
    """Plan changes per member: distinct (start_date, plan) pairs in start
    order, ties by plan in code-point order; every pair whose plan differs from
    the previous pair's is a switch, an 'upgrade' or 'downgrade' along the
    accepted plan order, else 'other'."""
    pairs = (
        subscriptions.filter(F.col("user_id").isNotNull() & F.col("plan").isNotNull())
        .select("user_id", "start_date", "plan")
        .distinct()
    )
    order = Window.partitionBy("user_id").orderBy("start_date", "plan")
    with_prev = pairs.withColumn("from_plan", F.lag("plan").over(order))
    switched = with_prev.filter(F.col("from_plan").isNotNull() & (F.col("from_plan") != F.col("plan")))
    rank = F.create_map(*[x for i, p in enumerate(PLANS) for x in (F.lit(p), F.lit(i))])
    r_from = rank[F.col("from_plan")]
    r_to = rank[F.col("plan")]
    direction = (
        F.when(r_from.isNull() | r_to.isNull(), F.lit("other"))
        .when(r_to > r_from, F.lit("upgrade"))
        .otherwise(F.lit("downgrade"))
    )
    return switched.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("start_date").alias("switch_date"),
        "from_plan",
        F.col("plan").alias("to_plan"),
        direction.alias("direction"),
    )


def monthly_revenue(subscriptions: DataFrame, members: DataFrame) -> DataFrame:
    """Billed revenue, billing rows and paying members per (month of start,
    member's branch, plan). Rows are first reduced per (user, month, plan), so
    the join with the register sees one row per member-month-plan."""
    per_user = subscriptions.groupBy(
        "user_id", month_start("start_date").alias("month"), "plan"
    ).agg(F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("billing_rows"))
    joined = per_user.join(members.select("user_id", "branch_id"), "user_id", "left")
    return joined.groupBy("month", "branch_id", "plan").agg(
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.sum("billing_rows").cast("bigint").alias("billing_rows"),
        F.count("user_id").alias("paying_users"),
    )


def late_rows_report(subscriptions: DataFrame, workouts: DataFrame) -> DataFrame:
    """Rows whose landing date (UTC) falls in a later month than the month they
    belong to (start month for billing, visit month for check-ins): count and
    largest delay in days, per table and month."""

    def late(df: DataFrame, table: str, day: str) -> DataFrame:
        landed = utc_date("loaded_at")
        return (
            df.select(F.col(day).alias("day"), landed.alias("landed"))
            .filter(month_start("landed") > month_start("day"))
            .groupBy(month_start("day").alias("month"))
            .agg(
                F.count(F.lit(1)).alias("late_rows"),
                F.max(F.datediff("landed", "day")).cast("int").alias("max_delay_days"),
            )
            .select(F.lit(table).alias("table_name"), "month", "late_rows", "max_delay_days")
        )

    return late(subscriptions, "subscriptions", "start_date").unionByName(late(workouts, "workouts", "workout_date"))


def latest_by_id(df: DataFrame, id_column: str | tuple[str, ...], order_column: str, earliest: bool = False) -> DataFrame:
    """One row per id (of one column or several): the row with the greatest (or smallest) ``order_column``.
    ``max``/``min`` over a struct led by that column is a partial aggregate, so
    repeated ids collapse on the map side; rows tying on (id, order column)
    are identical copies in the landing feeds, so any tie-break is fine."""
    ids = (id_column,) if isinstance(id_column, str) else id_column
    rest = [c for c in df.columns if c not in (*ids, order_column)]
    packed = F.struct(F.col(order_column), *[F.col(c) for c in rest])
    pick = F.min(packed) if earliest else F.max(packed)
    return df.groupBy(*ids).agg(pick.alias("_r")).select(
        *ids, *[F.col(f"_r.{c}").alias(c) for c in df.columns if c not in ids]
    ).select(*df.columns)


def dedupe_checkins(workouts: DataFrame) -> DataFrame:
    """One row per workout_id: the first arrival (smallest loaded_at). Double
    taps under a new id stay."""
    return latest_by_id(workouts, "workout_id", "loaded_at", earliest=True)


def member_profile(
    members: DataFrame,
    subscriptions: DataFrame,
    workouts: DataFrame,
    first_cohorts: DataFrame,
    as_of: dt.date = AS_OF,
) -> DataFrame:
    """One summary row per member: first cohort, distinct plans held, lifetime
    billing, check-ins and last check-in, and whether a billing row covers
    ``as_of``. Billing rows and check-ins are aggregated per user before the
    joins, so every join is one row per member."""
    day = F.lit(as_of).cast("date")
    billing = subscriptions.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.countDistinct("plan").alias("plans_held"),
        F.sum("price").cast("decimal(20,2)").alias("lifetime_value"),
        F.max(((F.col("start_date") <= day) & (F.col("end_date").isNull() | (F.col("end_date") >= day))).cast("int")).alias("_covered"),
    )
    visits = workouts.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("workouts_total"),
        F.max("workout_date").alias("last_workout_date"),
    )
    out = (
        members.select("user_id", "branch_id")
        .join(first_cohorts.select("user_id", F.col("cohort").alias("first_cohort")), "user_id", "left")
        .join(billing, "user_id", "left")
        .join(visits, "user_id", "left")
    )
    return out.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("branch_id").cast("int").alias("branch_id"),
        "first_cohort",
        F.coalesce("plans_held", F.lit(0)).cast("bigint").alias("plans_held"),
        "lifetime_value",
        F.coalesce("workouts_total", F.lit(0)).cast("bigint").alias("workouts_total"),
        "last_workout_date",
        (F.coalesce("_covered", F.lit(0)) == 1).alias("active_at_as_of"),
    )


def monthly_kpi_summary(churn: DataFrame, workouts_per_user: DataFrame) -> DataFrame:
    """One dashboard row per (month, branch, plan) with non-NULL branch and plan
    found in either report; each report's columns are NULL where it has no
    row. Both inputs are month x branch x plan sized."""
    keys = ["month", "branch_id", "plan"]
    a = churn.filter(F.col("branch_id").isNotNull() & F.col("plan").isNotNull())
    b = workouts_per_user.filter(F.col("branch_id").isNotNull() & F.col("plan").isNotNull())
    return a.join(b, keys, "full_outer").select(
        *keys,
        "active_memberships",
        "lost_memberships",
        "churn",
        "total_workouts",
        "active_users",
        "avg_workouts",
    )
