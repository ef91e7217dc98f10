"""Streaming jobs that keep check-in and billing aggregates current.

Sources are file streams of landing rows (Parquet), arriving in landing order. Each job is one streaming
aggregate whose state Spark keeps in its checkpoint. No watermark is set, so no row is dropped for
lateness: a late check-in simply adds to the count of its own month. After every micro-batch the rows that
changed are added to an ordinary Parquet table with the number of the batch; the current table is the last row of
each key. A batch replayed after a stop adds the same rows again, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnwise.functions.dates import month_start
from churnwise.operators import engagement
from churnwise.operators.calendar import MonthRange
from churnwise.operators.memberships import with_empty_months
from churnwise.sources.schemas import SUBSCRIPTIONS, WORKOUTS

ACTIVITY = "user_id bigint, activity_month date, workouts_done bigint"
PAYMENTS = "user_id bigint, subscription_month date, payment decimal(20,2)"
TOTALS = "month date, branch_id int, plan string, total_workouts bigint"
FIRST_ARRIVALS = "workout_id bigint, loaded_at timestamp, user_id bigint, workout_date date, workout_time string, workout_type string"

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
IN_MEMORY_STATE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_arrivals(spark: SparkSession, folder: str, table: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream landing rows of ``table`` from Parquet files under ``folder``,
    oldest files first, ``files_per_trigger`` files per micro-batch."""
    schema = {"subscriptions": SUBSCRIPTIONS, "workouts": WORKOUTS}[table]
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, snapshotted to the
    checkpoint) unless the session chose a provider: one state row per
    member-month or check-in id does not fit in executor memory on a large feed."""
    if spark.conf.get(STATE_PROVIDER, IN_MEMORY_STATE) == IN_MEMORY_STATE:
        spark.conf.set(STATE_PROVIDER, ROCKSDB_STATE)


def _keep(current: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Add the rows that each micro-batch changes to the table."""
    use_disk_state(current.sparkSession)

    def add(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(table)

    return (
        current.writeStream.outputMode("update")
        .foreachBatch(add)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _current(spark: SparkSession, table: str, schema: str, keys: int) -> DataFrame:
    """The last row of each key; the key is the first so many columns."""
    rows = spark.read.schema(schema + ", batch bigint").parquet(table)
    names = [c for c in rows.columns if c != "batch"]
    last = F.max_by(F.struct(*names[keys:]), "batch").alias("last")
    return rows.groupBy(*names[:keys]).agg(last).select(*names[:keys], "last.*")


def stream_activity_by_month(workouts: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Keep check-ins per member and month."""
    return _keep(engagement.activity_by_month(workouts), table, checkpoint)


def current_activity_by_month(spark: SparkSession, table: str) -> DataFrame:
    return _current(spark, table, ACTIVITY, 2)


def stream_monthly_payments(subscriptions: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Keep the billed amount per member and start month; it stays NULL while no row has a price."""
    paid = subscriptions.groupBy("user_id", month_start("start_date").alias("subscription_month"))
    return _keep(paid.agg(F.sum("price").cast("decimal(20,2)").alias("payment")), table, checkpoint)


def current_monthly_payments(spark: SparkSession, table: str) -> DataFrame:
    return _current(spark, table, PAYMENTS, 2)


def stream_monthly_workout_totals(
    workouts: DataFrame, memberships: DataFrame, members: DataFrame, months: MonthRange, table: str, checkpoint: str
) -> StreamingQuery:
    """Keep check-ins per month, the member's branch and covering plan; uncovered check-ins count under a
    NULL plan. Pass memberships and members as stored tables, so that a restarted job joins the same rows."""
    known = memberships.join(members.select("user_id"), "user_id", "left_semi")
    visits = workouts.where(months.contains_day(F.col("workout_date"))).select("user_id", "workout_date")
    placed = visits.join(members.select("user_id", "branch_id"), "user_id", "left")
    totals = engagement.covered_visits(placed, known, "left").groupBy(month_start("workout_date").alias("month"), "branch_id", "plan")
    return _keep(totals.agg(F.count("*").alias("total_workouts")), table, checkpoint)


def current_monthly_workout_totals(spark: SparkSession, table: str, calendar: DataFrame) -> DataFrame:
    """The totals, plus (month, NULL, NULL, 0) for calendar months without check-ins."""
    return with_empty_months(_current(spark, table, TOTALS, 3), calendar, ["branch_id", "plan"], "total_workouts")


def stream_dedupe_checkins(workouts: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Keep the first arrival (smallest loaded_at) of each workout_id."""
    first = F.min(F.struct("loaded_at", "user_id", "workout_date", "workout_time", "workout_type")).alias("first")
    return _keep(workouts.groupBy("workout_id").agg(first).select("workout_id", "first.*"), table, checkpoint)


def current_dedupe_checkins(spark: SparkSession, table: str) -> DataFrame:
    return _current(spark, table, FIRST_ARRIVALS, 1).select(WORKOUTS.names)
