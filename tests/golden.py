"""Seven-member golden fixture, built in Spark, with hand-derived results.

All names, emails and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from churnwise.sources.schemas import MEMBERS, SUBSCRIPTIONS, WORKOUTS

D = dt.date.fromisoformat
TS = dt.datetime(2025, 3, 1, 12, 0, 0)


def _dec(x):
    return None if x is None else Decimal(x)


MEMBER_ROWS = [
    (1, "User 1", "u1@example.com", D("2024-11-15"), 1, "F", "25-34", TS),
    (2, "User 2", "u2@example.com", D("2024-11-01"), 1, "M", "35-44", TS),
    (3, "User 3", "u3@example.com", D("2024-11-01"), 2, "F", "18-24", TS),
    (4, "User 4", "u4@example.com", D("2024-10-30"), 2, "M", "25-34", TS),
    (5, None, None, D("2024-12-01"), 1, "Other", "45-54", TS),
    (6, "User 6", "u6@example.com", D("2025-01-05"), 2, "F", "35-44", TS),
    (7, "User 7", "u7@example.com", D("2025-02-05"), 1, "M", "18-24", TS),
]

SUBSCRIPTION_ROWS = [
    (101, 1, "Basic", D("2024-11-15"), D("2024-12-14"), _dec("30.00"), TS),
    (102, 1, "Basic", D("2024-12-15"), D("2025-01-14"), _dec("30.00"), TS),
    (103, 2, "Basic", D("2024-11-01"), D("2024-11-30"), _dec("31.00"), TS),
    (104, 2, "Basic", D("2025-02-10"), D("2025-03-09"), _dec("31.00"), TS),
    (105, 3, "Basic", D("2024-11-01"), D("2024-12-01"), _dec("30.00"), TS),
    (106, 3, "Pro", D("2024-12-01"), D("2025-02-28"), _dec("80.00"), TS),
    (107, 4, "Standard", D("2024-12-10"), D("2025-01-09"), _dec("50.00"), TS),
    (108, 4, "Standard", D("2025-01-10"), None, _dec("50.00"), TS),
    (109, 6, "Pro", D("2025-01-05"), None, None, TS),
    (110, 6, "Basic", D("2025-02-03"), D("2025-02-20"), _dec("30.00"), TS),
    (111, 7, "Standard", D("2025-02-05"), D("2025-02-25"), _dec("50.00"), TS),
]

WORKOUT_ROWS = [
    (201, 1, D("2024-11-15"), "07:00:00", "Yoga", TS),
    (202, 1, D("2024-11-20"), "07:00:00", "Yoga", TS),
    (203, 1, D("2025-01-14"), "18:30:00", "Spin", TS),
    (204, 1, D("2025-01-20"), "18:30:00", "Spin", TS),
    (205, 2, D("2024-11-03"), "09:00:00", "Boxing", TS),
    (206, 2, D("2024-12-05"), "09:00:00", "Boxing", TS),
    (207, 3, D("2024-11-10"), "12:15:00", "Yoga", TS),
    (208, 3, D("2024-12-01"), "12:15:00", "Spin", TS),
    (209, 4, D("2024-10-30"), "06:45:00", "Spin", TS),
    (210, 5, D("2024-12-01"), "20:00:00", None, TS),
    (211, 6, D("2025-01-06"), "08:00:00", "Yoga", TS),
    (212, 6, D("2025-01-06"), "08:00:00", "Yoga", TS),
]


def landing(spark: SparkSession, members=None, subscriptions=None, workouts=None):
    from churnwise.sources.landing import Landing

    return Landing(
        members=spark.createDataFrame(MEMBER_ROWS if members is None else members, MEMBERS),
        subscriptions=spark.createDataFrame(SUBSCRIPTION_ROWS if subscriptions is None else subscriptions, SUBSCRIPTIONS),
        workouts=spark.createDataFrame(WORKOUT_ROWS if workouts is None else workouts, WORKOUTS),
    )


def _parse(text: str):
    out = []
    lines = [ln for ln in text.strip().splitlines() if ln.strip()]
    for ln in lines[1:]:
        out.append(tuple(None if v == "NULL" else v for v in ln.split(",")))
    return sorted(out, key=repr)


EXPECTED = {
    "calendar_months": """
month,year,month_name
2024-11-01,2024,November
2024-12-01,2024,December
2025-01-01,2025,January
2025-02-01,2025,February
2025-03-01,2025,March
""",
    "core_memberships": """
user_id,plan,start_date,end_date,ltv
1,Basic,2024-11-15,2025-01-14,60.00
2,Basic,2024-11-01,NULL,62.00
3,Basic,2024-11-01,2024-12-01,30.00
3,Pro,2024-12-01,2025-02-28,80.00
4,Standard,2024-12-10,2025-01-09,100.00
6,Basic,2025-02-03,2025-02-20,30.00
6,Pro,2025-01-05,NULL,NULL
7,Standard,2025-02-05,2025-02-25,50.00
""",
    "core_active_memberships_monthly": """
month,branch_id,plan,active_memberships
2024-11-01,NULL,NULL,0
2024-12-01,1,Basic,2
2024-12-01,2,Basic,1
2025-01-01,1,Basic,2
2025-01-01,2,Pro,1
2025-01-01,2,Standard,1
2025-02-01,1,Basic,1
2025-02-01,2,Pro,2
2025-03-01,1,Basic,1
2025-03-01,2,Pro,1
""",
    "core_lost_memberships_monthly": """
month,branch_id,plan,lost_memberships
2024-11-01,NULL,NULL,0
2024-12-01,2,Basic,1
2025-01-01,1,Basic,1
2025-01-01,2,Standard,1
2025-02-01,1,Standard,1
2025-02-01,2,Basic,1
2025-02-01,2,Pro,1
2025-03-01,NULL,NULL,0
""",
    "core_active_memberships_during_month": """
month,branch_id,plan,active_memberships
2024-11-01,1,Basic,2
2024-11-01,2,Basic,1
2024-12-01,1,Basic,2
2024-12-01,2,Basic,1
2024-12-01,2,Pro,1
2024-12-01,2,Standard,1
2025-01-01,1,Basic,2
2025-01-01,2,Pro,2
2025-01-01,2,Standard,1
2025-02-01,1,Basic,1
2025-02-01,1,Standard,1
2025-02-01,2,Basic,1
2025-02-01,2,Pro,2
2025-03-01,1,Basic,1
2025-03-01,2,Pro,1
""",
    "core_mau_monthly": """
month,branch_id,plan,active_users,active_memberships
2024-11-01,1,Basic,2,2
2024-11-01,2,Basic,1,1
2024-12-01,1,Basic,1,2
2024-12-01,2,Basic,1,1
2024-12-01,2,Pro,1,1
2025-01-01,1,Basic,1,2
2025-01-01,2,Pro,1,2
""",
    "core_cohorts": """
user_id,cohort,branch_id,plan
1,2024-11-01,1,Basic
2,2024-11-01,1,Basic
3,2024-11-01,2,Basic
3,2024-12-01,2,Pro
4,2024-12-01,2,Standard
6,2025-01-01,2,Pro
6,2025-02-01,2,Basic
7,2025-02-01,1,Standard
""",
    "core_activity_by_month": """
user_id,activity_month,workouts_done
1,2024-11-01,2
1,2025-01-01,2
2,2024-11-01,1
2,2024-12-01,1
3,2024-11-01,1
3,2024-12-01,1
4,2024-10-01,1
5,2024-12-01,1
6,2025-01-01,2
""",
    "core_cohort_workouts_users": """
cohort,plan,branch_id,cohort_period,total_workouts,total_users
2024-11-01,Basic,1,0,3,2
2024-11-01,Basic,1,1,1,1
2024-11-01,Basic,1,2,2,1
2024-11-01,Basic,2,0,1,1
2024-11-01,Basic,2,1,1,1
2024-12-01,Pro,2,-1,1,1
2024-12-01,Pro,2,0,1,1
2024-12-01,Standard,2,-2,1,1
2025-01-01,Pro,2,0,2,1
2025-02-01,Basic,2,-1,2,1
NULL,NULL,NULL,NULL,1,1
""",
    "core_active_cohorts_monthly": """
cohort,branch_id,plan,cohort_period,active_users
2024-11-01,1,Basic,0,1
2024-11-01,1,Basic,1,2
2024-11-01,1,Basic,2,2
2024-11-01,1,Basic,3,1
2024-11-01,1,Basic,4,1
2024-11-01,2,Basic,0,1
2024-11-01,2,Basic,1,2
2024-11-01,2,Basic,2,1
2024-11-01,2,Basic,3,1
2024-12-01,2,Pro,0,2
2024-12-01,2,Pro,1,1
2024-12-01,2,Pro,2,1
2024-12-01,2,Standard,1,1
2025-01-01,2,Pro,1,1
2025-01-01,2,Pro,2,1
2025-02-01,2,Basic,0,1
2025-02-01,2,Basic,1,1
""",
    "rep_churn_monthly": """
month,branch_id,plan,active_memberships,lost_memberships,churn
2024-11-01,NULL,NULL,0,NULL,NULL
2024-12-01,1,Basic,2,NULL,0.00
2024-12-01,2,Basic,1,1,100.00
2025-01-01,1,Basic,2,1,50.00
2025-01-01,2,Pro,1,NULL,0.00
2025-01-01,2,Standard,1,1,100.00
2025-02-01,1,Basic,1,NULL,0.00
2025-02-01,2,Pro,2,1,50.00
2025-03-01,1,Basic,1,NULL,0.00
2025-03-01,2,Pro,1,NULL,0.00
""",
    "rep_average_workouts_active_user": """
month,branch_id,plan,total_workouts,active_users,avg_workouts
2024-11-01,1,Basic,3,2,1.50
2024-11-01,2,Basic,1,1,1.00
2024-12-01,1,Basic,1,1,1.00
2024-12-01,1,NULL,1,NULL,NULL
2024-12-01,2,Basic,1,1,1.00
2024-12-01,2,Pro,1,1,1.00
2025-01-01,1,Basic,1,1,1.00
2025-01-01,1,NULL,1,NULL,NULL
2025-01-01,2,Pro,2,1,2.00
2025-02-01,NULL,NULL,0,NULL,NULL
2025-03-01,NULL,NULL,0,NULL,NULL
""",
    "rep_cohort_retention": """
user_id,plan,branch_id,cohort,activity_month,cohort_period
1,Basic,1,2024-11-01,2024-11-01,0
1,Basic,1,2024-11-01,2025-01-01,2
2,Basic,1,2024-11-01,2024-11-01,0
2,Basic,1,2024-11-01,2024-12-01,1
3,Basic,2,2024-11-01,2024-11-01,0
3,Basic,2,2024-11-01,2024-12-01,1
3,Pro,2,2024-12-01,2024-11-01,-1
3,Pro,2,2024-12-01,2024-12-01,0
4,Standard,2,2024-12-01,2024-10-01,-2
5,NULL,NULL,NULL,2024-12-01,NULL
6,Basic,2,2025-02-01,2025-01-01,-1
6,Pro,2,2025-01-01,2025-01-01,0
""",
    "rep_cohort_ltv_user": """
cohort,branch_id,plan,cohort_period,total_revenue_period,active_users,cumulative_cohort_revenue,average_revenue_per_user
2024-11-01,1,Basic,0,61.00,2,61.00,31
2024-11-01,1,Basic,1,30.00,1,91.00,30
2024-11-01,1,Basic,3,31.00,1,122.00,31
2024-11-01,2,Basic,0,30.00,1,30.00,30
2024-11-01,2,Basic,1,80.00,1,110.00,80
2024-12-01,2,Pro,0,80.00,1,80.00,80
2024-12-01,2,Standard,0,50.00,1,50.00,50
2024-12-01,2,Standard,1,50.00,1,100.00,50
2025-01-01,2,Pro,0,NULL,1,NULL,NULL
2025-01-01,2,Pro,1,30.00,1,30.00,30
2025-02-01,1,Standard,0,50.00,1,50.00,50
2025-02-01,2,Basic,0,30.00,1,30.00,30
""",
    "rep_cohort_churned_users": """
cohort,branch_id,plan,cohort_period,users_churned,active_users
2024-11-01,1,Basic,2,1,2
2024-11-01,2,Basic,1,1,2
2024-11-01,2,Basic,3,1,1
2024-12-01,2,Pro,0,1,2
2024-12-01,2,Pro,2,1,1
2024-12-01,2,Standard,1,1,1
2025-01-01,2,Pro,1,1,1
2025-02-01,2,Basic,0,1,1
""",
    "rep_cohort_engagement": """
cohort,branch_id,plan,cohort_period,total_workouts,active_users_in_period,initial_users,avg_workouts_per_active_user,avg_workouts_per_initial_user
2024-11-01,1,Basic,0,3,2,2,1.50,1.50
2024-11-01,1,Basic,1,1,1,2,1.00,0.50
2024-11-01,1,Basic,2,2,1,2,2.00,1.00
2024-11-01,2,Basic,0,1,1,1,1.00,1.00
2024-11-01,2,Basic,1,1,1,1,1.00,1.00
2024-12-01,2,Pro,-1,1,1,1,1.00,1.00
2024-12-01,2,Pro,0,1,1,1,1.00,1.00
2024-12-01,2,Standard,-2,1,1,1,1.00,1.00
2025-01-01,2,Pro,0,2,1,1,2.00,2.00
2025-02-01,2,Basic,-1,2,1,1,2.00,2.00
""",
}


def expected(name: str):
    return _parse(EXPECTED[name])


def as_text_rows(df):
    """Rows as tuples of text (NULL as None, month names unpadded), sorted."""
    out = []
    for r in df.collect():
        vals = []
        for v in r:
            if v is None:
                vals.append(None)
            elif isinstance(v, str):
                vals.append(v.rstrip())
            else:
                vals.append(str(v))
        out.append(tuple(vals))
    return sorted(out, key=repr)
