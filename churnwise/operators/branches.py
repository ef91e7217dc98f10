"""Home branches over time, and what members do at and between branches.

The register only holds a member's current branch. The change log gives the branch that was held on any
day, so that figures of past months keep to the branch of that time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.arith import exact_ratio
from churnwise.functions.dates import month_start, next_month
from churnwise.functions.text import canonical_time, is_valid_time
from churnwise.operators.calendar import MonthRange
from churnwise.operators.memberships import expand_months


def member_branch_history(branch_changes: DataFrame, members: DataFrame) -> DataFrame:
    """Home branch of each member over time: user_id, branch_id, valid_from, valid_to.

    Of several changes on one day the last (greatest change_id) counts; a change to the branch already held says
    nothing. The first branch also holds on all earlier days (valid_from NULL), the last one
    until now (valid_to NULL). Members without a change keep their branch in the register. So each
    member has exactly one branch on every day.
    """
    in_order = Window.partitionBy("user_id").orderBy("valid_from")
    changes = (
        branch_changes.where("user_id is not null and branch_id is not null")
        .groupBy("user_id", "valid_from")
        .agg(F.max_by("branch_id", "change_id").alias("branch_id"))
        .withColumn("held", F.lag("branch_id").over(in_order))
        .where("held is null or held != branch_id")
        .select(
            "user_id",
            F.col("branch_id").alias("changed_to"),
            F.when(F.col("held").isNotNull(), F.col("valid_from")).alias("valid_from"),
            F.date_sub(F.lead("valid_from").over(in_order), 1).alias("valid_to"),
        )
    )
    return members.select("user_id", "branch_id").join(changes, "user_id", "left").select(
        "user_id", F.coalesce("changed_to", "branch_id").cast("int").alias("branch_id"), "valid_from", "valid_to"
    )


def _held_on(day: Column) -> Column:
    return (F.col("valid_from").isNull() | (F.col("valid_from") <= day)) & (F.col("valid_to").isNull() | (day <= F.col("valid_to")))


def with_branch_on(rows: DataFrame, day: str, history: DataFrame) -> DataFrame:
    """Rows of known members with home_branch_id, the branch held on ``day``. Members have few branches each, so the
    join stays near one row per row."""
    held = history.withColumnRenamed("branch_id", "home_branch_id")
    return rows.join(held, "user_id").where(_held_on(F.col(day))).drop("valid_from", "valid_to")


def placed_visits(workouts: DataFrame, checkin_places: DataFrame) -> DataFrame:
    """Check-ins with a known place per member, day and branch: user_id, workout_date, branch_id, n."""
    places = checkin_places.where("branch_id is not null").select("workout_id", "branch_id")
    visits = workouts.where("user_id is not null").select("workout_id", "user_id", "workout_date")
    return visits.join(places, "workout_id").groupBy("user_id", "workout_date", "branch_id").agg(F.count("*").alias("n"))


def visits_away_monthly(visits: DataFrame, history: DataFrame) -> DataFrame:
    """Check-ins and visitors away from the branch held on the day, per month, home branch and visited branch."""
    return (
        with_branch_on(visits, "workout_date", history)
        .where("home_branch_id != branch_id")
        .groupBy(month_start("workout_date").alias("month"), "home_branch_id", F.col("branch_id").cast("int").alias("visited_branch_id"))
        .agg(F.sum("n").alias("checkins"), F.count_distinct("user_id").alias("visitors"))
    )


def branch_transfers(visits: DataFrame, history: DataFrame) -> DataFrame:
    """Members who mostly train at another branch than their home branch (that of the month's last day), per month.

    Where several branches have the most check-ins, the home branch comes first, then the smallest id.
    """
    monthly = visits.groupBy("user_id", month_start("workout_date").alias("month"), "branch_id").agg(F.sum("n").alias("n"))
    monthly = with_branch_on(monthly.withColumn("last_day", F.last_day("month")), "last_day", history)
    at_home = F.col("branch_id") == F.col("home_branch_id")
    return (
        monthly.groupBy("user_id", "month", "home_branch_id")
        .agg(
            F.max(F.struct("n", at_home.alias("home"), (-F.col("branch_id")).alias("order"), "branch_id")).alias("main"),
            F.coalesce(F.sum(F.when(at_home, F.col("n"))), F.lit(0)).alias("home_checkins"),
        )
        .where("main.branch_id != home_branch_id")
        .select("user_id", "month", "home_branch_id", F.col("main.branch_id").cast("int").alias("main_branch_id"), F.col("main.n").alias("main_checkins"), "home_checkins")
    )


def branch_member_flow(memberships: DataFrame, history: DataFrame, months: MonthRange) -> DataFrame:
    """Members of each branch at the start of a month and of the next, and how the one became the other.

    A member is held on a day if a membership started before it and hasn't ended by then. Opening and closing
    count members by the branch of that day; whoever is held on both days under different branches
    moved. So opening + joined + moved_in - departed - moved_out = closing. churn is the share of
    departed members in percent.
    """
    if months.empty:
        beyond = months
    else:
        year, month = divmod(months.last.year * 12 + months.last.month, 12)
        beyond = MonthRange(months.first, months.last.replace(year=year, month=month + 1))
    last = F.coalesce(month_start("end_date"), beyond.last_lit())
    held = expand_months(memberships.where("user_id is not null"), next_month("start_date"), last, beyond).select("user_id", "month").distinct()
    held = with_branch_on(held, "month", history)
    # A member held at the start of a month opens that month and closes the one before.
    side = F.explode(
        F.array(
            F.struct(F.col("month").alias("in_month"), F.col("home_branch_id").alias("opened"), F.lit(None).cast("int").alias("closed")),
            F.struct(F.add_months("month", -1).alias("in_month"), F.lit(None).cast("int").alias("opened"), F.col("home_branch_id").alias("closed")),
        )
    )
    both = (
        held.select("user_id", side.alias("side"))
        .groupBy("user_id", F.col("side.in_month").alias("month"))
        .agg(F.max("side.opened").alias("opened"), F.max("side.closed").alias("closed"))
        .groupBy("month", "opened", "closed")
        .agg(F.count("*").alias("n"))
        .where(months.contains_day(F.col("month")))
    )
    opened, closed, moved = F.col("opened"), F.col("closed"), F.col("opened") != F.col("closed")
    none = F.lit(0).cast("long")

    def counts(branch: Column, **when: Column) -> Column:
        names = ("opening", "joined", "moved_in", "moved_out", "departed", "closing")
        return F.struct(branch.alias("branch_id"), *[F.when(when[n], F.col("n")).otherwise(none).alias(n) if n in when else none.alias(n) for n in names])

    yes = F.lit(True)
    flows = both.select(
        "month",
        F.explode(F.array(counts(opened, opening=yes, moved_out=moved, departed=closed.isNull()), counts(closed, closing=yes, moved_in=moved, joined=opened.isNull()))).alias("flow"),
    ).select("month", "flow.*")
    names = ["opening", "joined", "moved_in", "moved_out", "departed", "closing"]
    summed = flows.where("branch_id is not null").groupBy("month", "branch_id").agg(*[F.sum(n).alias(n) for n in names])
    return summed.withColumn("churn", exact_ratio(F.col("departed") * 100, F.col("opening")))


def class_attendance_by_hour(checkins: DataFrame, checkin_places: DataFrame) -> DataFrame:
    """Check-ins of each class by branch, weekday (1 = Monday) and hour: total, per day the class was held, and on its busiest day.

    Case and surrounding white space of a class name don't matter. Check-ins without a known place, class or valid
    time are left out.
    """
    places = checkin_places.where("branch_id is not null").select("workout_id", F.col("branch_id").cast("int").alias("branch_id"))
    daily = (
        checkins.where(is_valid_time("workout_time"))
        .join(places, "workout_id")
        .groupBy(
            "branch_id",
            F.lower(F.trim("workout_type", F.lit(" \t\r\n"))).alias("class_name"),
            "workout_date",
            F.substring(canonical_time("workout_time"), 1, 2).cast("int").alias("hour"),
        )
        .agg(F.count("*").alias("n"))
        .where("class_name != ''")
    )
    return (
        daily.groupBy("branch_id", "class_name", (F.weekday("workout_date") + 1).alias("weekday"), "hour")
        .agg(F.sum("n").alias("checkins"), F.count("*").alias("class_days"), F.max("n").alias("peak_checkins"))
        .select("branch_id", "class_name", "weekday", "hour", "checkins", "class_days", exact_ratio(F.col("checkins"), F.col("class_days")).alias("average_checkins"), "peak_checkins")
    )
