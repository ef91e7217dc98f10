"""Revenue over time: earned and still unearned amounts, and what changed from month to month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.arith import cents, exact_ratio
from churnwise.functions.dates import month_start, months_since, next_month
from churnwise.operators.billing import latest_by_id

AMOUNT = "decimal(20,2)"

#: How much of a month's growth the next month keeps; each branch uses the one that predicted its last year best.
GROWTH_KEPT = (0.75, 0.8, 0.85, 0.9, 0.95, 1.0)


def deferred_revenue_monthly(billing: DataFrame, members: DataFrame) -> DataFrame:
    """Billed, earned and still unearned revenue per month and branch.

    A billing row pays for one month from its start date on, whatever its end date says. The start month earns the share of its paid
    days, rounded to cents, and the next month the rest, so nothing is lost between them. deferred is what has been
    billed but not earned by the end of the month. Rows of unknown members have a NULL branch.
    """
    paid_to = F.add_months("start_date", 1)
    here = F.datediff(F.least(next_month("start_date"), paid_to), "start_date")
    amount = F.col("price").cast(AMOUNT)
    parts = billing.where("price is not null").select("user_id", "start_date", amount.alias("price"), exact_ratio(cents(amount) * here, F.datediff(paid_to, "start_date"), numerator_places=2).alias("now"))
    first = F.struct(month_start("start_date").alias("month"), F.col("price").alias("billed"), F.col("now").alias("earned"))
    then = F.struct(next_month("start_date").alias("month"), F.lit(0).cast(AMOUNT).alias("billed"), (F.col("price") - F.col("now")).cast(AMOUNT).alias("earned"))
    months = F.when(F.dayofmonth("start_date") == 1, F.array(first)).otherwise(F.array(first, then))
    per_member = parts.select("user_id", F.explode(months).alias("part")).groupBy("user_id", "part.month").agg(F.sum("part.billed").alias("billed"), F.sum("part.earned").alias("earned"))
    monthly = (
        per_member.join(members.select("user_id", "branch_id"), "user_id", "left")
        .groupBy("month", "branch_id")
        .agg(F.sum("billed").cast(AMOUNT).alias("billed"), F.sum("earned").cast(AMOUNT).alias("earned"))
    )
    # One row per month and branch by now.
    so_far = F.sum(F.col("billed") - F.col("earned")).over(Window.partitionBy("branch_id").orderBy("month"))
    return monthly.select("month", F.col("branch_id").cast("int").alias("branch_id"), "billed", "earned", so_far.cast(AMOUNT).alias("deferred"))


def revenue_movements_monthly(billing: DataFrame, members: DataFrame, as_of: dt.date) -> DataFrame:
    """What changed each branch's billed revenue from the month before: new, returned, expanded, contracted and lost amounts.

    opening + added + returned + expansion - contraction - lost = closing. retention is the share of the opening amount still billed to the same
    members, in percent. Rows of unknown members are left out.
    """
    billed = billing.where("user_id is not null").groupBy("user_id", month_start("start_date").alias("month")).agg(F.coalesce(F.sum("price"), F.lit(0)).cast(AMOUNT).alias("amount"))
    none = F.lit(None).cast(AMOUNT)
    sides = F.array(F.struct("month", F.col("amount").alias("now"), none.alias("before")), F.struct(F.add_months("month", 1).alias("month"), none.alias("now"), F.col("amount").alias("before")))
    earlier = Window.partitionBy("user_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    pairs = (
        billed.select("user_id", F.explode(sides).alias("side"))
        .groupBy("user_id", "side.month")
        .agg(F.max("side.now").alias("now"), F.max("side.before").alias("before"))
        .withColumn("known", F.count("now").over(earlier) > 0)
        .where(F.col("month") <= F.lit(as_of.replace(day=1)))
    )
    now, before, change = F.col("now"), F.col("before"), F.col("now") - F.col("before")
    moves = {
        "opening": before,
        "added": F.when(before.isNull() & ~F.col("known"), now),
        "returned": F.when(before.isNull() & F.col("known"), now),
        "expansion": F.when(change > 0, change),
        "contraction": F.when(change < 0, -change),
        "lost": F.when(now.isNull(), before),
        "closing": now,
    }
    summed = (
        pairs.join(members.select("user_id", F.col("branch_id").cast("int").alias("branch_id")), "user_id")
        .groupBy("month", "branch_id")
        .agg(*[F.coalesce(F.sum(move), F.lit(0)).cast(AMOUNT).alias(name) for name, move in moves.items()])
    )
    kept = F.col("opening") + F.col("expansion") - F.col("contraction") - F.col("lost")
    opening = cents(F.col("opening"))
    # exact_ratio takes a positive divisor.
    retention = exact_ratio(F.signum(opening).cast("long") * cents(kept) * 100, F.abs(opening))
    return summed.withColumn("retention", retention)


def _billed_by_branch(subscriptions: DataFrame, members: DataFrame) -> DataFrame:
    """branch_id, month and revenue of the current billing rows of known members."""
    current = latest_by_id(subscriptions, "subscription_id", "loaded_at")
    per_member = current.groupBy("user_id", month_start("start_date").alias("month")).agg(F.sum("price").alias("revenue"))
    return per_member.join(members.select("user_id", "branch_id"), "user_id").groupBy("branch_id", "month").agg(F.sum("revenue").cast(AMOUNT).alias("revenue"))


def forecast_revenue(subscriptions: DataFrame, members: DataFrame, cutoff: dt.date, months: int = 12) -> DataFrame:
    """Revenue forecast of each branch for the months from the cut-off's on, beside what was billed in them.

    A forecast goes on from the last three months' mean with the growth over the year before them, which fades from month to month. How
    fast it fades is learned per branch: the rate that would have predicted the year before the cut-off best. Only billing rows that had landed
    before the cut-off (00:00 UTC) are used, so rows that land later change actual_revenue alone. A branch without billing gets 0.
    """
    start = F.lit(cutoff.replace(day=1))
    landed = F.col("loaded_at") < F.timestamp_seconds(F.lit((cutoff - dt.date(1970, 1, 1)).days * 86_400))
    # Months before the cut-off, counted back from -1: two years and the quarter before them, so at most 27 per branch.
    past = _billed_by_branch(subscriptions.where(landed), members).withColumn("back", months_since("month", start)).where("back between -27 and -1")
    history = past.groupBy("branch_id").agg(F.map_from_entries(F.collect_list(F.struct("back", F.col("revenue").cast("double")))).alias("billed"))

    def billed(back: int) -> Column:
        return F.coalesce(F.try_element_at("billed", F.lit(back)), F.lit(0.0))

    def quarter(end: int) -> Column:
        return (billed(end - 1) + billed(end - 2) + billed(end - 3)) / 3

    def forecast(origin: int, ahead: Column) -> Column:
        """ahead: 0 for the month at the origin, which is two months from the middle of the last quarter."""
        growth = (quarter(origin) - quarter(origin - 12)) / 12
        steps = F.aggregate(F.sequence(F.lit(1), ahead + 2), F.lit(0.0), lambda total, step: total + F.pow("kept", step))
        return F.greatest(quarter(origin) + growth * steps, F.lit(0.0))

    missed = sum((F.abs(forecast(-12, F.lit(h)) - billed(h - 12)) for h in range(12)), F.lit(0.0))
    fitted = (
        members.select("branch_id").distinct()
        .join(history, "branch_id", "left")
        .withColumn("kept", F.explode(F.array(*[F.lit(k) for k in GROWTH_KEPT])))
        .groupBy("branch_id")
        .agg(F.min(F.struct(missed.alias("missed"), "kept", F.map_entries("billed").alias("entries"))).alias("best"))
        .select("branch_id", "best.kept", F.map_from_entries("best.entries").alias("billed"))
    )
    ahead = fitted.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
    forecasts = ahead.select(F.add_months(start, F.col("ahead")).alias("month"), "branch_id", forecast(0, F.col("ahead")).alias("forecast_revenue"))
    actual = _billed_by_branch(subscriptions, members)
    return forecasts.join(actual, ["month", "branch_id"], "left").select(
        "month", F.col("branch_id").cast("int").alias("branch_id"), "forecast_revenue", F.coalesce("revenue", F.lit(0)).cast(AMOUNT).alias("actual_revenue")
    )
