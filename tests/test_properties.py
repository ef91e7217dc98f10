"""Properties that hold on any input, checked on the sf0.01 and odd tables."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnwise.plans import queries
from tests.compare import spark_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def models(request, spark, data_dir):
    return queries.models(spark, os.path.join(data_dir, request.param))


def test_opening_at_most_during(models):
    o = models.core_active_memberships_monthly.alias("o")
    d = models.core_active_memberships_during_month.alias("d")
    keys = ["month", "branch_id", "plan"]
    joined = o.join(d, keys, "left").filter(F.col("branch_id").isNotNull() & F.col("plan").isNotNull())
    assert joined.filter(F.col("o.active_memberships") > F.coalesce(F.col("d.active_memberships"), F.lit(0))).count() == 0


def test_mau_at_most_during(models):
    mau = models.core_mau_monthly.filter(F.col("active_memberships").isNotNull())
    assert mau.filter(F.col("active_users") > F.col("active_memberships")).count() == 0


def test_ltv_and_payments_total_the_prices(models):
    total = models.subscriptions.agg(F.sum("price")).first()[0]
    assert models.core_memberships.agg(F.sum("ltv")).first()[0] == total
    assert models.monthly_payments.agg(F.sum("payment")).first()[0] == total
    assert models.monthly_revenue.agg(F.sum("revenue")).first()[0] == total


def test_activity_totals_the_checkins(models):
    assert models.core_activity_by_month.agg(F.sum("workouts_done")).first()[0] == models.workouts.count()


def test_running_revenue_ends_at_cohort_total(models):
    r = models.rep_cohort_ltv_user
    last = r.groupBy("cohort", "branch_id", "plan").agg(
        F.max_by("cumulative_cohort_revenue", "cohort_period").alias("last"), F.sum("total_revenue_period").alias("total")
    )
    bad = last.filter(~F.col("last").eqNullSafe(F.col("total")))
    assert bad.count() == 0


def test_first_cohort_revenue_counts_each_known_payment_once(models):
    known = models.monthly_payments.join(models.first_membership_cohorts, "user_id").filter(
        F.col("subscription_month") >= F.col("cohort")
    )
    want = known.agg(F.sum("payment")).first()[0] or Decimal("0")
    got = models.cohort_ltv_by_first_cohort.agg(F.sum("total_revenue_period")).first()[0] or Decimal("0")
    assert got == want


def test_mau_total_at_most_plan_sum(models):
    per_plan = models.core_mau_monthly.groupBy("month", "branch_id").agg(F.sum("active_users").alias("s")).alias("p")
    total = models.mau_monthly_total.alias("t")
    cond = (F.col("t.month") == F.col("p.month")) & F.col("t.branch_id").eqNullSafe(F.col("p.branch_id"))
    joined = total.join(per_plan, cond, "left")
    assert joined.filter(F.col("t.active_users") > F.coalesce("p.s", F.lit(0))).count() == 0


def test_results_survive_repartitioning_and_time_zone(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    base = spark_rows(queries.rep_churn_monthly(spark, folder))
    before = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert spark_rows(queries.rep_churn_monthly(spark, folder)) == base
        assert spark_rows(queries.late_rows_report(spark, folder)) is not None
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
        spark.conf.set("spark.sql.shuffle.partitions", parts)


def test_late_rows_do_not_depend_on_time_zone(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    base = spark_rows(queries.late_rows_report(spark, folder))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        assert spark_rows(queries.late_rows_report(spark, folder)) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_approx_mau_within_five_percent(spark, data_dir):
    m = queries.models(spark, os.path.join(data_dir, "sf0.01"))
    exact = m.core_mau_monthly.select("month", "branch_id", "plan", "active_users")
    approx = m.approx_mau_monthly
    keys = ["month", "branch_id", "plan"]
    assert spark_rows(approx, keys) == spark_rows(exact, keys)
    joined = approx.join(exact, [approx[k].eqNullSafe(exact[k]) for k in keys])
    off = joined.filter(F.abs(F.col("approx_active_users") - F.col("active_users")) > 0.05 * F.col("active_users"))
    assert off.count() == 0


def test_retention_matrix_has_one_row_per_cohort_cell(spark, data_dir):
    m = queries.models(spark, os.path.join(data_dir, "sf0.01"))
    wide = m.cohort_retention_matrix
    assert wide.count() == m.cohort_retention_rate.select("cohort", "branch_id", "plan").distinct().count()
    assert "m0" in wide.columns


def test_retention_matrix_cells_equal_the_rates(spark, data_dir):
    m = queries.models(spark, os.path.join(data_dir, "sf0.01"))
    wide = m.cohort_retention_matrix
    periods = [c for c in wide.columns if c.startswith("m") and c[1:].isdigit()]
    long = wide.select(
        "cohort",
        "branch_id",
        "plan",
        F.explode(F.array(*[F.struct(F.lit(int(c[1:])).alias("cohort_period"), F.col(c).alias("retention_rate")) for c in periods])).alias("x"),
    ).select("cohort", "branch_id", "plan", "x.cohort_period", "x.retention_rate").filter(F.col("retention_rate").isNotNull())
    rates = m.cohort_retention_rate.select("cohort", "branch_id", "plan", "cohort_period", "retention_rate")
    assert spark_rows(long) == spark_rows(rates)
