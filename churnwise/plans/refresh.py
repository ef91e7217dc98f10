"""Daily landing batches applied to stored tables.

A landing row belongs to the batch of its landing day (``loaded_at`` as a UTC date; members by ``updated_at``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.config import AS_OF
from churnwise.functions.dates import month_start, utc_date
from churnwise.operators.billing import latest_by_id
from churnwise.operators.calendar import MonthRange
from churnwise.plans.builds import Builds
from churnwise.plans.models import CORE_MODELS, STORED_REPORTS, VIEW_REPORTS, Models
from churnwise.sources.schemas import SUBSCRIPTIONS

DAY = dt.timedelta(days=1)
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


# -- billing upserts -------------------------------------------------------------------


def upsert_billing_batches(subscriptions: DataFrame, table: str) -> DataFrame:
    """Add the billing rows that haven't been applied yet to the table at path ``table``, partitioned by landing day, and
    return the current row of each subscription_id: the one that landed last.

    The days in the table say what has been applied; its last day is read again, since rows may have landed later
    on it. A row applied twice is a copy that the current rows leave out, so replaying a batch or going on after a stop
    changes nothing.
    """
    spark = subscriptions.sparkSession
    days = T.StructType([*SUBSCRIPTIONS, T.StructField("landing_day", T.DateType())])
    # The first run finds an empty table instead of none.
    spark.createDataFrame([], SUBSCRIPTIONS).write.mode("append").parquet(table)
    applied = spark.read.schema(days).parquet(table).agg(F.max("landing_day")).first()[0]
    arrived = subscriptions.withColumn("landing_day", utc_date("loaded_at"))
    if applied is not None:
        arrived = arrived.where(F.col("landing_day") >= F.lit(applied))
    arrived.repartition("landing_day").write.mode("append").partitionBy("landing_day").parquet(table)
    return latest_by_id(spark.read.schema(days).parquet(table).drop("landing_day"), "subscription_id", "loaded_at")


# -- incremental refresh of the models ---------------------------------------------------


def membership_parts(subscriptions: DataFrame) -> DataFrame:
    """Mergeable per-(user, plan) summary of billing rows."""
    return subscriptions.groupBy(F.col("user_id").cast("bigint").alias("user_id"), "plan").agg(
        F.min("start_date").alias("min_start"),
        F.max("end_date").alias("max_end"),
        F.count(F.when(F.col("end_date").isNull(), 1)).alias("open_rows"),
        F.sum("price").cast("decimal(20,2)").alias("price_sum"),
        F.count("price").alias("priced"),
    )


def merge_membership_parts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("user_id", "plan").agg(
        F.min("min_start").alias("min_start"),
        F.max("max_end").alias("max_end"),
        F.sum("open_rows").cast("bigint").alias("open_rows"),
        F.sum("price_sum").cast("decimal(20,2)").alias("price_sum"),
        F.sum("priced").cast("bigint").alias("priced"),
    )


def payment_parts(subscriptions: DataFrame) -> DataFrame:
    """Billed sums per (user, start month) with the number of priced rows."""
    return subscriptions.groupBy(
        F.col("user_id").cast("bigint").alias("user_id"), month_start("start_date").alias("subscription_month")
    ).agg(F.sum("price").cast("decimal(20,2)").alias("payment"), F.count("price").alias("priced"))


def merge_payment_parts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("user_id", "subscription_month").agg(
        F.sum("payment").cast("decimal(20,2)").alias("payment"), F.sum("priced").cast("bigint").alias("priced")
    )


def visit_parts(workouts: DataFrame) -> DataFrame:
    """Check-in rows per (user, day)."""
    return workouts.groupBy(F.col("user_id").cast("bigint").alias("user_id"), "workout_date").agg(
        F.count(F.lit(1)).alias("n")
    )


def merge_visit_parts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("user_id", "workout_date").agg(F.sum("n").cast("bigint").alias("n"))


def _latest_members(members: DataFrame) -> DataFrame:
    return latest_by_id(members, "user_id", "updated_at")


STATE_MERGES = {
    "members_state": _latest_members,
    "membership_parts": merge_membership_parts,
    "payment_parts": merge_payment_parts,
    "visit_parts": merge_visit_parts,
}


def memberships_from_parts(parts: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Memberships (as ``core_memberships``) from merged parts."""
    cutoff = F.lit(as_of).cast("date")
    return parts.select(
        "user_id",
        "plan",
        F.col("min_start").alias("start_date"),
        F.when(F.col("max_end") > cutoff, F.lit(None).cast("date")).otherwise(F.col("max_end")).alias("end_date"),
        F.when(F.col("priced") > 0, F.col("price_sum")).cast("decimal(20,2)").alias("ltv"),
    )


def months_from_parts(parts: DataFrame, as_of: dt.date = AS_OF) -> MonthRange:
    """Calendar span from parts, merged or not (min and max need no merge):
    earliest start month to the latest month of an end date, or of ``as_of``
    when any billing row is open."""
    cutoff = F.lit(as_of).cast("date")
    r = parts.agg(
        F.min(month_start("min_start")).alias("lo"),
        F.max(month_start("max_end")).alias("hi_end"),
        F.max((F.col("open_rows") > 0).cast("int")).alias("any_open"),
    ).first()
    if r["lo"] is None:
        return MonthRange(None, None)
    candidates = [d for d in (r["hi_end"], as_of.replace(day=1) if r["any_open"] else None) if d is not None]
    return MonthRange(r["lo"], max(candidates))


def models_from_states(
    members: DataFrame,
    parts: DataFrame,
    visits: DataFrame,
    payments: DataFrame,
    as_of: dt.date = AS_OF,
    months: MonthRange | None = None,
) -> Models:
    """The model graph over the maintained states instead of landing rows."""
    models = Models(members, None, visits, as_of)
    models.months = months if months is not None else months_from_parts(parts, as_of)
    models.core_memberships = memberships_from_parts(parts, as_of)
    models.monthly_payments = payments.select(
        "user_id",
        "subscription_month",
        F.when(F.col("priced") > 0, F.col("payment")).cast("decimal(20,2)").alias("payment"),
    )
    return models


REFRESHED = CORE_MODELS + STORED_REPORTS + VIEW_REPORTS


def _landed(df: DataFrame, column: str, first: dt.date, last: dt.date) -> DataFrame:
    """Rows landed on the days first to last (UTC), as a range that reaches the Parquet scan."""

    def midnight(day: dt.date) -> F.Column:
        return F.timestamp_seconds(F.lit((day - EPOCH.date()).days * 86_400))

    return df.where((F.col(column) >= midnight(first)) & (F.col(column) < midnight(last + DAY)))


def _landing_days(feeds: list[tuple[DataFrame, str]]) -> list[dt.date]:
    """The days on which anything landed."""
    days: set[dt.date] = set()
    for df, column in feeds:
        days |= {row[0] for row in df.select(utc_date(column)).distinct().collect()}
    return sorted(days)


def incremental_refresh(
    members: DataFrame, subscriptions: DataFrame, workouts: DataFrame, builds: Builds, as_of: dt.date = AS_OF, days_per_build: int = 1
) -> Models | None:
    """Bring all stored models up to date with each landing batch that hasn't been applied yet.

    Each build merges its batch into small states (latest member rows, billing summaries per member and plan, visits per day,
    payments per month) and derives the models from them, so landing rows are read once, on their own day. A late row changes the
    state of its own member and month. After each build every stored model equals a full rebuild over the rows landed so
    far. Builds are known by their last landing day; rows that land on it afterwards need a full rebuild. Returns the models over the last states, None without any.
    """
    spark = members.sparkSession
    feeds = [(members, "updated_at"), (subscriptions, "loaded_at"), (workouts, "loaded_at")]
    applied = max(builds.finished(), default="")
    days = [day for day in _landing_days(feeds) if day.isoformat() > applied]
    for at in range(0, len(days), days_per_build):
        first, last = days[at], days[min(at + days_per_build, len(days)) - 1]
        new_members, new_billing, new_visits = (_landed(df, column, first, last) for df, column in feeds)
        batch = {
            "members_state": new_members,
            "membership_parts": membership_parts(new_billing),
            "payment_parts": payment_parts(new_billing),
            "visit_parts": visit_parts(new_visits),
        }
        build, states = builds.start(), {}
        for name, merge in STATE_MERGES.items():
            rows = builds.read(name).unionByName(batch[name]) if builds.current() else batch[name]
            states[name] = build.write(name, merge(rows))
        models = _models(states, as_of)
        for name in REFRESHED:
            setattr(models, name, build.write(name, getattr(models, name)))
        build.finish(last.isoformat())
    return _models({name: builds.read(name) for name in STATE_MERGES}, as_of) if builds.current() else None


def _models(states: dict[str, DataFrame], as_of: dt.date) -> Models:
    return models_from_states(states["members_state"], states["membership_parts"], states["visit_parts"], states["payment_parts"], as_of)
