"""Staging rules as queries: each returns its violations as
(table_name, rule, column_name, value, n_rows); an empty result means the rule
holds. Every check is an aggregate over the offending values, so its output
is bounded by the number of distinct bad values, never by the table size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.config import ID_COLUMNS, NOT_NULL_COLUMNS, PLANS, TEXT_LIMITS
from churnwise.functions.dates import month_sequence, month_start
from churnwise.functions.text import is_valid_time

VIOLATIONS = "table_name string, rule string, column_name string, value string, n_rows bigint"


def _shape(df: DataFrame, table: str, rule: str, column) -> DataFrame:
    column_col = F.lit(column) if isinstance(column, str) else column
    return df.select(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        column_col.alias("column_name"),
        F.col("value").cast("string").alias("value"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def primary_key_violations(df: DataFrame, table: str, column: str) -> DataFrame:
    """NULL or repeated values of ``column``; identical repeated rows count."""
    counted = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
    bad = counted.filter(F.col("value").isNull() | (F.col("n_rows") > 1))
    return _shape(bad, table, "primary_key", column)


def check_primary_key(tables: dict[str, DataFrame], only: tuple[str, ...] | None = None) -> DataFrame:
    """Primary-key violations of each table's id column."""
    return union_all(
        [primary_key_violations(tables[t], t, c) for t, c in ID_COLUMNS.items() if only is None or t in only]
    )


def not_null_violations(df: DataFrame, table: str, columns) -> DataFrame:
    """Rows holding NULL, per must-fill column: one aggregate pass per table."""
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns])
    pairs = counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_rows")) for c in columns])).alias("p")
    ).select("p.*")
    bad = pairs.filter(F.col("n_rows") > 0).withColumn("value", F.lit(None).cast("string"))
    return _shape(bad, table, "not_null", F.col("column_name"))


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([not_null_violations(tables[t], t, cols) for t, cols in NOT_NULL_COLUMNS.items()])


def foreign_key_violations(df: DataFrame, table: str, members: DataFrame) -> DataFrame:
    """Non-NULL user ids absent from the register, with their row counts. Ids
    are counted before the anti join, so a member with very many rows reaches
    the join as one row."""
    counted = df.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rows"))
    orphans = counted.join(members.select("user_id"), "user_id", "left_anti").withColumnRenamed("user_id", "value")
    return _shape(orphans, table, "foreign_key", "user_id")


def check_foreign_key(tables: dict[str, DataFrame]) -> DataFrame:
    members = tables["members"]
    return union_all([foreign_key_violations(tables[t], t, members) for t in ("subscriptions", "workouts")])


def check_accepted_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Plan values other than the accepted names, exact text; NULL passes."""
    subs = tables["subscriptions"]
    bad = (
        subs.filter(F.col("plan").isNotNull() & ~F.col("plan").isin(*PLANS))
        .groupBy(F.col("plan").alias("value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return _shape(bad, "subscriptions", "accepted_values", "plan")


def max_length_violations(df: DataFrame, table: str, limits: dict[str, int]) -> DataFrame:
    """Text values longer than their limit once trailing spaces are dropped;
    one pass over the table for all of its limited columns."""
    over = [
        F.when(F.length(F.rtrim(F.col(c))) > n, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c, n in limits.items()
    ]
    pairs = df.select(F.explode(F.filter(F.array(*over), lambda x: x.isNotNull())).alias("p")).select("p.*")
    bad = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    return _shape(bad, table, "max_length", F.col("column_name"))


def check_max_length(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([max_length_violations(tables[t], t, lim) for t, lim in TEXT_LIMITS.items()])


def check_castable(tables: dict[str, DataFrame]) -> DataFrame:
    """Check-in times that do not parse as a time of day; NULL passes here."""
    w = tables["workouts"]
    bad = (
        w.filter(F.col("workout_time").isNotNull() & ~is_valid_time("workout_time"))
        .groupBy(F.col("workout_time").alias("value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return _shape(bad, "workouts", "castable", "workout_time")


def staging_violations(
    tables: dict[str, DataFrame], filled: dict[str, DataFrame] | None = None, keys: DataFrame | None = None
) -> DataFrame:
    """Every staging rule violation. Source billing and check-in ids are
    replaced during staging, so only the member key is checked for repeats.

    Where a value may be NULL only because it was unreadable, ``filled`` gives the tables in which to look for
    missing values and ``keys`` the member rows with a readable id."""
    return union_all(
        [
            check_primary_key({"members": tables["members"] if keys is None else keys}, only=("members",)),
            check_not_null(filled or tables),
            check_foreign_key(tables),
            check_accepted_values(tables),
            check_max_length(tables),
            check_castable(tables),
        ]
    )


def check_plan_overlap(subscriptions: DataFrame) -> DataFrame:
    """Billing rows of one member on different plans that share a day.

    Two intervals overlap exactly when the later start lies inside the earlier
    interval. Each row is therefore matched only against rows starting in the
    months it covers: rows are bucketed by (user, month of start) and every
    interval is expanded over the months it spans, capped at the latest start
    month of the data (an open row can only meet rows starting by then). The
    join key (user, month) keeps each task to one member-month, so no member's
    rows are paired wholesale. Output: one row per distinct conflicting pair,
    the row with the code-point-first plan as ``a``.
    """
    billed = subscriptions.filter(
        F.col("user_id").isNotNull()
        & F.col("plan").isNotNull()
        & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
    ).select("user_id", "plan", "start_date", "end_date")
    horizon = billed.agg(F.max(month_start("start_date")).alias("h")).first()["h"]
    if horizon is None:
        return _empty_overlap(subscriptions)
    rows = billed.distinct()
    hi = F.least(F.coalesce(month_start("end_date"), F.lit(horizon)), F.lit(horizon))
    spans = rows.select(
        "user_id",
        F.col("plan").alias("plan_x"),
        F.col("start_date").alias("start_x"),
        F.col("end_date").alias("end_x"),
        F.explode(month_sequence(month_start("start_date"), hi)).alias("month"),
    )
    starts = rows.select(
        "user_id",
        month_start("start_date").alias("month"),
        F.col("plan").alias("plan_y"),
        F.col("start_date").alias("start_y"),
        F.col("end_date").alias("end_y"),
    )
    met = spans.join(starts, ["user_id", "month"]).filter(
        (F.col("plan_x") != F.col("plan_y"))
        & (F.col("start_x") <= F.col("start_y"))
        & (F.col("end_x").isNull() | (F.col("start_y") <= F.col("end_x")))
    )
    x = F.struct(F.col("plan_x").alias("plan"), F.col("start_x").alias("start"), F.col("end_x").alias("end"))
    y = F.struct(F.col("plan_y").alias("plan"), F.col("start_y").alias("start"), F.col("end_y").alias("end"))
    x_first = F.col("plan_x") < F.col("plan_y")
    pair = met.select("user_id", F.when(x_first, x).otherwise(y).alias("a"), F.when(x_first, y).otherwise(x).alias("b"))
    return pair.select(
        "user_id",
        F.col("a.plan").alias("plan_a"),
        F.col("a.start").alias("start_a"),
        F.col("a.end").alias("end_a"),
        F.col("b.plan").alias("plan_b"),
        F.col("b.start").alias("start_b"),
        F.col("b.end").alias("end_b"),
    ).distinct()


def _empty_overlap(subscriptions: DataFrame) -> DataFrame:
    return subscriptions.limit(0).select(
        "user_id",
        F.col("plan").alias("plan_a"),
        F.col("start_date").alias("start_a"),
        F.col("end_date").alias("end_a"),
        F.col("plan").alias("plan_b"),
        F.col("start_date").alias("start_b"),
        F.col("end_date").alias("end_b"),
    )
