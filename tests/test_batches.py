"""Landing batches: billing upserts and incremental refresh agree with a full
rebuild after every commit, survive replays and resume after a stop."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnwise.plans import closing, refresh
from churnwise.plans.models import Models
from churnwise.plans.builds import Build, Builds
from churnwise.sources.schemas import MEMBERS, SUBSCRIPTIONS, WORKOUTS
from tests import golden
from tests.compare import spark_rows

D = dt.date.fromisoformat


def T(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


def _store(spark):
    return Builds(spark, tempfile.mkdtemp(prefix="churnwise-store-"))


# Billing rows landing over four days; id 3 is re-sent twice with changes and
# id 1 is delivered twice identically.
BILLING = [
    (1, 10, "Basic", D("2024-01-01"), D("2024-01-31"), Decimal("30.00"), T("2024-01-02 03:00:00")),
    (1, 10, "Basic", D("2024-01-01"), D("2024-01-31"), Decimal("30.00"), T("2024-01-02 03:00:00")),
    (2, 11, "Pro", D("2024-01-05"), None, Decimal("80.00"), T("2024-01-02 23:59:59")),
    (3, 12, "Standard", D("2024-01-03"), D("2024-02-02"), None, T("2024-01-03 00:00:00")),
    (3, 12, "Standard", D("2024-01-03"), D("2024-01-20"), Decimal("50.00"), T("2024-01-04 10:00:00")),
    (4, None, None, D("2024-01-04"), D("2024-02-03"), Decimal("-1.00"), T("2024-01-04 11:00:00")),
    (3, 12, "Standard", D("2024-01-03"), D("2024-01-25"), Decimal("45.00"), T("2024-01-05 09:00:00")),
]


def _expected_billing(spark, rows):
    df = spark.createDataFrame(rows, SUBSCRIPTIONS)
    latest = {}
    for r in rows:
        if r[0] not in latest or r[6] > latest[r[0]][6]:
            latest[r[0]] = r
    return spark_rows(spark.createDataFrame(list(latest.values()), SUBSCRIPTIONS), df.columns)


def _upsert(spark, rows, table):
    return refresh.upsert_billing_batches(spark.createDataFrame(rows, SUBSCRIPTIONS), table)


def test_upsert_takes_up_where_it_stopped(spark, tmp_path):
    table = str(tmp_path / "billing")
    assert _upsert(spark, [], table).count() == 0
    # More rows land on an applied day, and the last call replays everything.
    for end in ("2024-01-04 00:00:00", "2024-01-04 10:30:00", "2024-01-05 00:00:00", "2024-02-01 00:00:00", "2024-02-01 00:00:00"):
        seen = [r for r in BILLING if r[6] < T(end)]
        assert spark_rows(_upsert(spark, seen, table)) == _expected_billing(spark, seen)
    days = {r[0] for r in spark.read.parquet(table).select("landing_day").distinct().collect()}
    assert days == {r[6].date() for r in BILLING}


def _late_landing(spark):
    """Golden rows with landing times spread over months, some rows late."""
    members = [r[:-1] + (T(f"2024-10-{20 + i:02d} 08:00:00"),) for i, r in enumerate(golden.MEMBER_ROWS)]
    subs = []
    for r in golden.SUBSCRIPTION_ROWS:
        landed = dt.datetime.combine(r[3], dt.time(2, 0), dt.timezone.utc) + dt.timedelta(days=1)
        if r[0] == 108:
            landed += dt.timedelta(days=75)
        subs.append(r[:-1] + (landed,))
    work = []
    for r in golden.WORKOUT_ROWS:
        landed = dt.datetime.combine(r[2], dt.time(21, 0), dt.timezone.utc)
        if r[0] == 209:
            landed += dt.timedelta(days=40)
        work.append(r[:-1] + (landed,))
    return (
        spark.createDataFrame(members, MEMBERS),
        spark.createDataFrame(subs, SUBSCRIPTIONS),
        spark.createDataFrame(work, WORKOUTS),
    )


def test_refresh_equals_a_rebuild_after_each_batch(spark, monkeypatch):
    members, subs, work = _late_landing(spark)
    builds = Builds(spark, tempfile.mkdtemp(prefix="churnwise-builds-"))
    write = Build.write

    def stopped(self, table, df):
        if table == "core_cohorts":
            raise RuntimeError("stopped")
        return write(self, table, df)

    for number, day in enumerate([D("2024-11-16"), D("2025-02-06"), D("2025-04-30")]):
        cut = F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time(0), dt.timezone.utc)).cast("timestamp")
        seen = [df.filter(F.col(c) < cut) for df, c in ((members, "updated_at"), (subs, "loaded_at"), (work, "loaded_at"))]
        if number == 1:
            monkeypatch.setattr(Build, "write", stopped)
            with pytest.raises(RuntimeError, match="stopped"):
                refresh.incremental_refresh(*seen, builds, days_per_build=400)
            monkeypatch.undo()
        refresh.incremental_refresh(*seen, builds, days_per_build=8)
        full = Models(*seen)
        for name in refresh.REFRESHED:
            assert spark_rows(builds.read(name)) == spark_rows(getattr(full, name)), (day, name)


def test_closing_months_reads_the_register_twice_at_most(spark, tmp_path):
    members, subs, _ = _late_landing(spark)
    rows_read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    size = members.count()
    closing.close_months(members.mapInArrow(counted, members.schema), subs, Builds(spark, str(tmp_path / "closed")), D("2025-02-28")).collect()
    # Four months are closed; the report over all rows reads it once more.
    assert 0 < rows_read.value <= 2 * size


def test_closed_months_keep_what_was_known(spark, tmp_path):
    members, subs, _ = _late_landing(spark)
    builds = Builds(spark, str(tmp_path / "closed"))
    early = closing.close_months(members, subs.where(F.col("loaded_at") < F.lit(T("2025-01-01 00:00:00"))), builds, D("2024-12-31"))
    assert {r["month"] for r in early.collect()} == {D("2024-11-01"), D("2024-12-01")}
    rows = {(r["month"].isoformat(), r["branch_id"], r["plan"]): r for r in closing.close_months(members, subs, builds, D("2025-02-28")).collect()}
    # Member 2 seemed to have left in November, but came back in February, so December counts them after all.
    december = rows["2024-12-01", 1, "Basic"]
    assert (december["published_active"], december["final_active"]) == (1, 2)
    published = sorted(builds.finished())
    assert published == ["2024-11-01", "2024-12-01", "2025-01-01", "2025-02-01"]
    final = spark_rows(Models(members, subs, None).rep_churn_monthly.where("month <= '2025-02-01'"))
    got = [r for r in rows.values() if r["final_active"] is not None]
    assert len(got) == sum(final.values())
