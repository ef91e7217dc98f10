"""Rows worked out by hand for queries on billing history and text rules."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnwise.functions.text import is_valid_time
from churnwise.operators import billing
from churnwise.plans.models import Models
from churnwise.sources.landing import read_landing
from churnwise.sources.schemas import SUBSCRIPTIONS, WORKOUTS
from tests import golden

D = dt.date.fromisoformat
LANDED = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _billing(spark, rows):
    return spark.createDataFrame([(i, u, p, D(a), b and D(b), Decimal("30.00"), LANDED) for i, (u, p, a, b) in enumerate(rows)], SUBSCRIPTIONS)


def test_a_time_must_not_end_in_a_line_break(spark):
    times = ["07:00:00", " 7:05 ", "07:00:00\n", "24:00", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in times], "t string").select(is_valid_time("t")).collect()]
    assert got == [True, True, False, False, None]


def test_reactivation_gap_counts_from_the_previous_run(spark):
    # The second run's only row ends before it starts, so the first run reaches further.
    rows = [
        (1, "Basic", "2024-01-01", "2024-01-31"),
        (1, "Pro", "2024-03-01", "2024-01-10"),
        (1, "Basic", "2024-06-01", "2024-06-30"),
        (2, "Basic", "2024-01-01", None),
        (2, "Basic", "2024-05-01", None),
    ]
    got = sorted(tuple(r) for r in billing.reactivations(_billing(spark, rows)).collect())
    assert got == [(1, D("2024-03-01"), 2, 29), (1, D("2024-06-01"), 3, 142)]


def test_continuous_memberships_split_at_gaps(spark):
    rows = [
        (1, "Basic", "2024-01-01", "2024-01-31"),
        (1, "Basic", "2024-02-01", "2024-02-29"),
        (1, "Basic", "2024-04-01", "2024-04-30"),
    ]
    got = billing.continuous_memberships(_billing(spark, rows)).select("user_id", "plan", "start_date", "end_date", "ltv")
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, "Basic", D("2024-01-01"), D("2024-02-29"), Decimal("60.00")),
        (1, "Basic", D("2024-04-01"), D("2024-04-30"), Decimal("30.00")),
    ]


def test_retention_matrix_has_a_column_for_check_ins_after_the_last_billing_month(spark):
    landing = golden.landing(spark)
    billed = _billing(spark, [(1, "Basic", "2024-11-01", "2024-11-30")])
    visits = spark.createDataFrame([(1, 1, D("2025-06-03"), "07:00:00", "Yoga", LANDED)], WORKOUTS)
    models = Models(landing.members, billed, visits)
    periods = [r[0] for r in models.cohort_retention_rate.select(F.col("cohort_period")).collect()]
    assert models.cohort_retention_matrix.columns[-1] == f"m{max(periods)}"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_retention_matrix_ends_with_the_last_period(spark, data_dir, folder):
    models = Models.from_landing(read_landing(spark, f"{data_dir}/{folder}"))
    last = models.cohort_retention_rate.agg(F.max("cohort_period")).first()[0]
    assert models.cohort_retention_matrix.columns[-1] == f"m{last}"


def test_check_ins_count_under_each_covering_plan(spark):
    # Member 3's visit on 1 December falls into two plans, those of members 5 and 1 (20 January) into none.
    got = golden.as_text_rows(Models.from_landing(golden.landing(spark)).monthly_workout_totals)
    assert sorted(got, key=repr) == sorted(
        [
            ("2024-11-01", "1", "Basic", "3"),
            ("2024-11-01", "2", "Basic", "1"),
            ("2024-12-01", "1", "Basic", "1"),
            ("2024-12-01", "1", None, "1"),
            ("2024-12-01", "2", "Basic", "1"),
            ("2024-12-01", "2", "Pro", "1"),
            ("2025-01-01", "1", "Basic", "1"),
            ("2025-01-01", "1", None, "1"),
            ("2025-01-01", "2", "Pro", "2"),
            ("2025-02-01", None, None, "0"),
            ("2025-03-01", None, None, "0"),
        ],
        key=repr,
    )


def test_churn_by_gender_and_plan_mix(spark):
    models = Models.from_landing(golden.landing(spark))
    january = [r for r in golden.as_text_rows(models.churn_monthly_by_gender) if r[0] == "2025-01-01"]
    # Members 1 and 4 leave in January; 2 and 3 stay.
    assert sorted(january) == [
        ("2025-01-01", "F", "Basic", "1", "1", "100.00"),
        ("2025-01-01", "F", "Pro", "1", None, "0.00"),
        ("2025-01-01", "M", "Basic", "1", None, "0.00"),
        ("2025-01-01", "M", "Standard", "1", "1", "100.00"),
    ]
    mix = [r for r in golden.as_text_rows(models.plan_mix_monthly) if r[0] == "2025-01-01"]
    assert sorted(mix) == [
        ("2025-01-01", "1", "Basic", "2", "2", "100.00"),
        ("2025-01-01", "2", "Pro", "1", "2", "50.00"),
        ("2025-01-01", "2", "Standard", "1", "2", "50.00"),
    ]


def _rows(model):
    return sorted(golden.as_text_rows(model), key=repr)


def test_member_months_are_flagged_once_per_covering_membership(spark):
    months = ["2024-11-01", "2024-12-01", "2025-01-01", "2025-02-01", "2025-03-01"]
    # One digit per row and month; December repeats for member 3, who then holds two plans.
    flags = {
        ("1", "2024-11-01", "1", "Basic"): ["0", "1", "1", "0", "0"],
        ("2", "2024-11-01", "1", "Basic"): ["1", "1", "1", "1", "1"],
        ("3", "2024-11-01", "2", "Basic"): ["1", "11", "1", "1", "0"],
        ("3", "2024-12-01", "2", "Pro"): ["", "11", "1", "1", "0"],
        ("4", "2024-12-01", "2", "Standard"): ["", "0", "1", "0", "0"],
        ("6", "2025-01-01", "2", "Pro"): ["", "", "0", "1", "1"],
        ("6", "2025-02-01", "2", "Basic"): ["", "", "", "1", "1"],
        ("7", "2025-02-01", "1", "Standard"): ["", "", "", "0", "0"],
    }
    expected = [(*key, month, flag) for key, held in flags.items() for month, digits in zip(months, held, strict=True) for flag in digits]
    assert _rows(Models.from_landing(golden.landing(spark)).user_monthly_status) == sorted(expected, key=repr)


def test_churn_by_age_group_joins_branches(spark):
    got = _rows(Models.from_landing(golden.landing(spark)).churn_monthly_by_age_group)
    # Members 2 and 6 share an age group, not a branch: 2 is held on 1 February, 6 leaves in the month.
    assert [r for r in got if r[0] == "2025-02-01"] == [
        ("2025-02-01", "18-24", "Pro", "1", "1", "100.00"),
        ("2025-02-01", "35-44", "Basic", "1", "1", "100.00"),
        ("2025-02-01", "35-44", "Pro", "1", None, "0.00"),
    ]


def test_revenue_per_active_member(spark):
    got = _rows(Models.from_landing(golden.landing(spark)).revenue_per_active_member)
    assert [r for r in got if r[0] < "2025-02-01"] == [
        ("2024-11-01", "1", "Basic", "61.00", "2", "30.50"),
        ("2024-11-01", "2", "Basic", "30.00", "1", "30.00"),
        ("2024-12-01", "1", "Basic", "30.00", "1", "30.00"),
        ("2024-12-01", "2", "Pro", "80.00", "1", "80.00"),
        ("2024-12-01", "2", "Standard", "50.00", None, None),
        ("2025-01-01", "2", "Pro", None, "1", None),
        ("2025-01-01", "2", "Standard", "50.00", None, None),
    ]


def test_monthly_summary_joins_churn_and_check_ins(spark):
    got = _rows(Models.from_landing(golden.landing(spark)).monthly_kpi_summary)
    assert [r for r in got if r[0] in ("2024-12-01", "2025-01-01")] == [
        ("2024-12-01", "1", "Basic", "2", None, "0.00", "1", "1", "1.00"),
        ("2024-12-01", "2", "Basic", "1", "1", "100.00", "1", "1", "1.00"),
        ("2024-12-01", "2", "Pro", None, None, None, "1", "1", "1.00"),
        ("2025-01-01", "1", "Basic", "2", "1", "50.00", "1", "1", "1.00"),
        ("2025-01-01", "2", "Pro", "1", None, "0.00", "2", "1", "2.00"),
        ("2025-01-01", "2", "Standard", "1", "1", "100.00", None, None, None),
    ]


def test_cohort_churn_rate(spark):
    # Member 3 ends Basic in December while Pro covers it too; member 7 leaves before any month is covered.
    assert _rows(Models.from_landing(golden.landing(spark)).cohort_churn_rate) == [
        ("2024-11-01", "1", "Basic", "2", "1", "2", "50.00"),
        ("2024-11-01", "2", "Basic", "1", "1", "2", "50.00"),
        ("2024-11-01", "2", "Basic", "3", "1", "1", "100.00"),
        ("2024-12-01", "2", "Pro", "0", "1", "2", "50.00"),
        ("2024-12-01", "2", "Pro", "2", "1", "1", "100.00"),
        ("2024-12-01", "2", "Standard", "1", "1", "1", "100.00"),
        ("2025-01-01", "2", "Pro", "1", "1", "1", "100.00"),
        ("2025-02-01", "2", "Basic", "0", "1", "1", "100.00"),
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_are_the_same_from_stored_models_and_in_one_pass(spark, data_dir, folder):
    def models():
        return Models.from_landing(read_landing(spark, f"{data_dir}/{folder}"))

    fresh, stored = models(), models()
    for name in ("core_active_cohorts_monthly", "core_active_memberships_during_month"):
        setattr(stored, name, getattr(stored, name))
    for name in ("rep_cohort_churned_users", "core_mau_monthly"):
        got, expected = (sorted(map(tuple, getattr(m, name).collect()), key=repr) for m in (fresh, stored))
        assert got and got == expected
