"""Rows worked out by hand for branches over time and revenue, with moves within a month."""

import datetime as dt
from decimal import Decimal

from churnwise.operators import branches, revenue
from churnwise.operators.calendar import MonthRange
from churnwise.operators.memberships import core_memberships
from churnwise.sources.schemas import BRANCH_CHANGES, SUBSCRIPTIONS
from tests.compare import spark_rows

D = dt.date.fromisoformat
LANDED = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Member 1 moves from branch 1 to 2 on 10 March, after a correction on that day and a change that says nothing new.
CHANGES = [
    (1, 1, 1, "2024-01-05"),
    (2, 1, 1, "2024-02-01"),
    (3, 1, 3, "2024-03-10"),
    (4, 1, 2, "2024-03-10"),
    (4, 1, 2, "2024-03-10"),
    (5, None, 4, "2024-03-11"),
    (6, 2, None, "2024-03-12"),
]
# Made-up check-ins of both members in March: (id, member, day, branch).
VISITS = [(1, 1, "2024-03-09", 2), (2, 1, "2024-03-09", 1), (3, 1, "2024-03-10", 2), (4, 1, "2024-03-11", 1), (5, 1, "2024-03-12", 1), (6, 2, "2024-03-01", 1), (7, 2, "2024-03-02", 3), (8, 2, "2024-03-03", None)]


def _members(spark):
    return spark.createDataFrame([(1, 4), (2, 3)], "user_id long, branch_id int")


def _history(spark):
    changes = spark.createDataFrame([(i, u, b, D(day), LANDED) for i, u, b, day in CHANGES], BRANCH_CHANGES)
    return branches.member_branch_history(changes, _members(spark))


def _visits(spark):
    workouts = spark.createDataFrame([(i, u, D(day)) for i, u, day, _ in VISITS], "workout_id long, user_id long, workout_date date")
    return branches.placed_visits(workouts, spark.createDataFrame([(i, b) for i, _, _, b in VISITS], "workout_id long, branch_id int"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_one_branch_on_every_day(spark):
    assert _rows(_history(spark)) == [(1, 1, None, D("2024-03-09")), (1, 2, D("2024-03-10"), None), (2, 3, None, None)]


def test_visits_away_follow_a_move(spark):
    march = D("2024-03-01")
    # On the 9th branch 2 was away for member 1, from the 10th on it is branch 1.
    assert _rows(branches.visits_away_monthly(_visits(spark), _history(spark))) == [(march, 1, 2, 1, 1), (march, 2, 1, 2, 1), (march, 3, 1, 1, 1)]


def test_transfers_prefer_the_home_branch_on_ties(spark):
    # Member 1 ends March in branch 2 with 3 check-ins in branch 1; member 2 has one each in branches 1 and 3.
    assert _rows(branches.branch_transfers(_visits(spark), _history(spark))) == [(1, D("2024-03-01"), 2, 1, 3, 2)]


def _billing(spark, rows):
    return spark.createDataFrame([(i, u, "Basic", D(a), b and D(b), p and Decimal(p), LANDED) for i, (u, a, b, p) in enumerate(rows)], SUBSCRIPTIONS)


def test_member_flow_balances(spark):
    billed = _billing(spark, [(1, "2024-02-15", "2024-04-14", "30.00"), (2, "2024-03-20", None, "30.00")])
    flow = branches.branch_member_flow(core_memberships(billed), _history(spark), MonthRange(D("2024-02-01"), D("2024-04-01")))
    names = ["month", "branch_id", "opening", "joined", "moved_in", "moved_out", "departed", "closing", "churn"]
    assert _rows(flow.select(names)) == [
        (D("2024-02-01"), 1, 0, 1, 0, 0, 0, 1, None),
        (D("2024-03-01"), 1, 1, 0, 0, 1, 0, 0, Decimal("0.00")),
        (D("2024-03-01"), 2, 0, 0, 1, 0, 0, 1, None),
        (D("2024-03-01"), 3, 0, 1, 0, 0, 0, 1, None),
        (D("2024-04-01"), 2, 1, 0, 0, 0, 1, 0, Decimal("100.00")),
        (D("2024-04-01"), 3, 1, 0, 0, 0, 0, 1, Decimal("0.00")),
    ]


def test_an_amount_is_split_without_losing_a_cent(spark):
    # 31 January pays until 28 February: 1 of 29 days lies in January, 10.00 / 29 = 0.34.
    billed = _billing(spark, [(1, "2024-01-31", None, "10.00"), (1, "2024-03-01", None, "-5.00"), (9, "2024-01-16", None, None)])
    got = spark_rows(revenue.deferred_revenue_monthly(billed, _members(spark)))
    assert got == {
        ("2024-01-01", "4", "10.00", "0.34", "9.66"): 1,
        ("2024-02-01", "4", "0.00", "9.66", "0.00"): 1,
        ("2024-03-01", "4", "-5.00", "-5.00", "0.00"): 1,
    }


def test_revenue_movements_add_up(spark):
    billed = _billing(spark, [(1, "2024-01-10", None, "30.00"), (1, "2024-02-10", None, "20.00"), (1, "2024-04-10", None, "25.00"), (2, "2024-02-01", None, "80.00")])
    rows = revenue.revenue_movements_monthly(billed, _members(spark), D("2024-04-30")).where("branch_id = 4").collect()
    got = {r["month"].month: {k: str(v) for k, v in r.asDict().items() if k not in ("month", "branch_id") and v} for r in rows}
    assert got == {
        1: {"added": "30.00", "closing": "30.00"},
        2: {"opening": "30.00", "contraction": "10.00", "closing": "20.00", "retention": "66.67"},
        3: {"opening": "20.00", "lost": "20.00"},
        4: {"returned": "25.00", "closing": "25.00"},
    }
