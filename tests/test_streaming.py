"""Streaming jobs: results equal the batch models, late rows count, a
restarted job resumes without loss or double counting, and a replayed batch
changes nothing."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from churnwise.operators import billing, cohorts, engagement
from churnwise.plans.models import Models
from churnwise.sources.schemas import SUBSCRIPTIONS, WORKOUTS
from churnwise.streaming import jobs
from tests import golden
from tests.compare import spark_rows

D = dt.date.fromisoformat


def T(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


# Check-ins arriving in three files; 300 is re-sent later with a changed
# type, 209 lands 40 days late, 301 is NULL-user.
ARRIVALS = [
    [r[:-1] + (T("2024-12-02 00:00:00"),) for r in golden.WORKOUT_ROWS[:6]]
    + [(300, 2, D("2024-12-01"), "07:00", "Spin", T("2024-12-02 01:00:00"))],
    [r[:-1] + (T("2025-01-21 00:00:00"),) for r in golden.WORKOUT_ROWS[6:11]]
    + [(301, None, D("2025-01-02"), "09:00", None, T("2025-01-21 01:00:00"))],
    [r[:-1] + (T("2025-02-01 00:00:00"),) for r in golden.WORKOUT_ROWS[11:]]
    + [(300, 2, D("2024-12-01"), "07:00", "Spin class", T("2025-02-01 03:00:00"))],
]


def _write_files(spark, folder, groups, schema, first=0):
    """One Parquet file per arrival, with increasing modification times."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path
    for i, rows in enumerate(groups, start=first):
        target = os.path.join(folder, f"arrival={i:03d}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(target)
        fs = path(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for st in fs.listStatus(path(target)):
            ms = 1_700_000_000_000 + i * 60_000
            fs.setTimes(st.getPath(), ms, ms)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_activity_stream_resumes_and_matches_batch(spark, tmp_path):
    src, log, ck = str(tmp_path / "src"), str(tmp_path / "log"), str(tmp_path / "ck")
    _write_files(spark, src, ARRIVALS[:2], WORKOUTS)
    _run(jobs.stream_activity_by_month(jobs.read_arrivals(spark, src, "workouts"), log, ck))
    # The job stops; a new file lands; the job starts again from its checkpoint.
    _write_files(spark, src, ARRIVALS[2:], WORKOUTS, first=2)
    _run(jobs.stream_activity_by_month(jobs.read_arrivals(spark, src, "workouts"), log, ck))
    # A replayed batch adds the same rows again.
    rows = spark.read.parquet(log)
    rows.where(F.col("batch") == rows.agg(F.max("batch")).first()[0]).write.mode("append").parquet(log)
    everything = spark.createDataFrame([r for g in ARRIVALS for r in g], WORKOUTS)
    assert spark_rows(jobs.current_activity_by_month(spark, log)) == spark_rows(engagement.activity_by_month(everything))


def test_dedupe_stream_keeps_first_arrival(spark, tmp_path):
    src = str(tmp_path / "src")
    _write_files(spark, src, ARRIVALS, WORKOUTS)
    log = str(tmp_path / "log")
    _run(jobs.stream_dedupe_checkins(jobs.read_arrivals(spark, src, "workouts"), log, str(tmp_path / "ck")))
    got = jobs.current_dedupe_checkins(spark, log)
    everything = spark.createDataFrame([r for g in ARRIVALS for r in g], WORKOUTS)
    assert spark_rows(got) == spark_rows(billing.dedupe_checkins(everything), got.columns)
    assert got.filter(F.col("workout_id") == 300).first()["workout_type"] == "Spin"
    assert got.count() == got.select("workout_id").distinct().count()


def test_payments_stream_matches_batch(spark, tmp_path):
    rows = [r[:-1] + (T(f"2025-0{1 + i % 3}-01 00:00:00"),) for i, r in enumerate(golden.SUBSCRIPTION_ROWS)]
    rows.append((150, 6, "Pro", D("2025-01-05"), None, None, T("2025-03-01 00:00:00")))
    rows.append((151, None, "Basic", D("2025-01-05"), None, Decimal("-3.00"), T("2025-03-01 00:00:00")))
    groups = [[r for r in rows if r[6].month == m] for m in (1, 2, 3)]
    src = str(tmp_path / "src")
    _write_files(spark, src, groups, SUBSCRIPTIONS)
    log = str(tmp_path / "log")
    _run(jobs.stream_monthly_payments(jobs.read_arrivals(spark, src, "subscriptions"), log, str(tmp_path / "ck")))
    everything = spark.createDataFrame(rows, SUBSCRIPTIONS)
    assert spark_rows(jobs.current_monthly_payments(spark, log)) == spark_rows(cohorts.monthly_payments(everything))


def test_workout_totals_stream_matches_batch(spark, tmp_path):
    src = str(tmp_path / "src")
    _write_files(spark, src, ARRIVALS, WORKOUTS)
    landing = golden.landing(spark)
    models = Models.from_landing(landing)
    log = str(tmp_path / "log")
    stream = jobs.read_arrivals(spark, src, "workouts")
    _run(
        jobs.stream_monthly_workout_totals(
            stream, models.core_memberships, models.members, models.months, log, str(tmp_path / "ck")
        )
    )
    everything = spark.createDataFrame([r for g in ARRIVALS for r in g], WORKOUTS)
    batch = Models(landing.members, landing.subscriptions, everything).monthly_workout_totals
    assert spark_rows(jobs.current_monthly_workout_totals(spark, log, models.calendar_months)) == spark_rows(batch)
