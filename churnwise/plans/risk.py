"""The risk that a member leaves within the month, learned from earlier months."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.config import PLANS
from churnwise.functions.dates import first_covered_month, month_start, months_since, next_month, utc_date

FEATURES = ["tenure", "billed", "paid_days", "visits", "visits_before", *[f"plan_{plan}" for plan in PLANS]]
#: Probabilities stay this far from 0 and 1.
MARGIN = 1e-6


def _known_from(landed: str) -> Column:
    """First month at whose start a row had landed."""
    return next_month(utc_date(landed))


def covered_months(subscriptions: DataFrame, members: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """user_id and month for each known member and month from first to last on whose first day a billing row covers them."""
    begin = F.greatest(first_covered_month("start_date"), F.lit(first))
    end = F.least(F.coalesce(month_start("end_date"), F.lit(last)), F.lit(last))
    rows = subscriptions.select("user_id", begin.alias("begin"), end.alias("end")).where("begin <= end")
    months = rows.select("user_id", F.explode(F.expr("sequence(begin, end, interval 1 month)")).alias("month")).distinct()
    return months.join(members.select("user_id"), "user_id", "left_semi")


def with_features(months: DataFrame, subscriptions: DataFrame, workouts: DataFrame) -> DataFrame:
    """Add to each member and month what was known when the month began: months since the first start, billing rows,
    days still paid for, check-ins in the last two months, and the last plan. Rows that landed later play no part."""
    billed = (
        subscriptions.where("user_id is not null")
        .groupBy("user_id", _known_from("loaded_at").alias("month"))
        .agg(
            F.min("start_date").alias("start"),
            F.max(F.coalesce("end_date", F.date_add("start_date", 30))).alias("end"),
            F.count("*").alias("rows"),
            F.max(F.struct("start_date", "plan")).alias("last"),
        )
    )
    so_far = Window.partitionBy("user_id").orderBy("month").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    asked = months.withColumn("asked", F.lit(True)).unionByName(billed, allowMissingColumns=True)
    plan = F.max("last").over(so_far)["plan"]
    known = asked.select(
        *months.columns,
        "asked",
        F.coalesce(months_since("month", F.min("start").over(so_far)), F.lit(0)).alias("tenure"),
        F.coalesce(F.sum("rows").over(so_far), F.lit(0)).alias("billed"),
        F.coalesce(F.greatest(F.lit(-31), F.least(F.lit(31), F.datediff(F.max("end").over(so_far), "month"))), F.lit(0)).alias("paid_days"),
        *[F.coalesce((plan == name).cast("int"), F.lit(0)).alias(f"plan_{name}") for name in PLANS],
    ).where("asked").drop("asked")
    in_time = workouts.where(month_start("workout_date") == month_start(utc_date("loaded_at")))
    visits = in_time.groupBy("user_id", next_month("workout_date").alias("month")).agg(F.log1p(F.count("*")).alias("visits"))
    before = visits.select("user_id", F.add_months("month", 1).alias("month"), F.col("visits").alias("visits_before"))
    return known.join(visits, ["user_id", "month"], "left").join(before, ["user_id", "month"], "left").fillna(0.0, ["visits", "visits_before"])


def _with_outcome(covered: DataFrame, through: dt.date) -> DataFrame:
    """left_in_month: the member isn't covered on the next month's first day."""
    following = F.lead("month").over(Window.partitionBy("user_id").orderBy("month"))
    left = F.coalesce(following != F.add_months("month", 1), F.lit(True))
    return covered.withColumn("left_in_month", left).where(F.col("month") <= F.lit(through))


def train(members: DataFrame, subscriptions: DataFrame, workouts: DataFrame, until: dt.date) -> PipelineModel:
    """A logistic regression over all covered members of all months before ``until``, from the rows that had landed by then."""
    landed = {name: df.where(utc_date("loaded_at") < F.lit(until)) for name, df in (("billing", subscriptions), ("visits", workouts))}
    first = landed["billing"].agg(F.min(month_start("start_date"))).first()[0] or until
    # Rows of the day itself hadn't landed yet: whoever was covered the day before counts as staying.
    last_day = F.lit(until - dt.timedelta(days=1))
    staying = landed["billing"].where((F.col("start_date") <= last_day) & (F.col("end_date").isNull() | (F.col("end_date") >= last_day)))
    covered = covered_months(landed["billing"], members, first, until - dt.timedelta(days=1))
    covered = covered.unionByName(staying.join(members, "user_id", "left_semi").select("user_id", F.lit(until).alias("month")).distinct())
    rows = with_features(_with_outcome(covered, until - dt.timedelta(days=1)), landed["billing"], landed["visits"])
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), model]).fit(rows.withColumn("label", F.col("left_in_month").cast("double")))


def score_churn_risk(members: DataFrame, subscriptions: DataFrame, workouts: DataFrame, model: PipelineModel, first: dt.date, last: dt.date) -> DataFrame:
    """One row per month from first to last and member covered on its first day: the predicted probability of not being covered on
    the next month's first day, and whether that came true. Rows that land later change no earlier probability."""
    beyond = (last + dt.timedelta(days=31)).replace(day=1)
    covered = _with_outcome(covered_months(subscriptions, members, first, beyond), last)
    scored = model.transform(with_features(covered, subscriptions, workouts))
    leaves = vector_to_array("probability")[1]
    return scored.select("month", "user_id", F.greatest(F.lit(MARGIN), F.least(F.lit(1 - MARGIN), leaves)).alias("churn_probability"), "left_in_month")
