"""Raw CSV feeds: text columns typed explicitly, blanks and bad values."""

from decimal import Decimal

import pytest

from churnwise.plans import loading
from churnwise.plans.models import Models
from churnwise.plans.builds import Builds
from churnwise.sources import read_raw_csv, type_raw
from churnwise.sources.landing import Landing
from churnwise.sources.raw import unparseable
from tests import golden

# Made-up feed rows for the test; s8 has a quoted empty end date and s9 has
# unquoted empty end date and price.
USERS = """user_id,name,email,signup_date,branch_id,gender,age_group
1,User 1,u1@example.com,2024-11-15,1,F,25-34
2,User 2,u2@example.com,2024-11-01,1,M,35-44
3,User 3,u3@example.com,2024-11-01,2,F,18-24
4,User 4,u4@example.com,2024-10-30,2,M,25-34
5,,,2024-12-01,1,Other,45-54
6,User 6,u6@example.com,2025-01-05,2,F,35-44
7,User 7,u7@example.com,2025-02-05,1,M,18-24
"""

SUBSCRIPTIONS = """subscription_id,user_id,plan,start_date,end_date,price
101,1,Basic,2024-11-15,2024-12-14,30.00
102,1,Basic,2024-12-15,2025-01-14,30.00
103,2,Basic,2024-11-01,2024-11-30,31.00
104,2,Basic,2025-02-10,2025-03-09,31.00
105,3,Basic,2024-11-01,2024-12-01,30.00
106,3,Pro,2024-12-01,2025-02-28,80.00
107,4,Standard,2024-12-10,2025-01-09,50.00
108,4,Standard,2025-01-10,"",50.00
109,6,Pro,2025-01-05,,
110,6,Basic,2025-02-03,2025-02-20,30.00
111,7,Standard,2025-02-05,2025-02-25,50.00
"""

WORKOUTS = """workout_id,user_id,workout_date,workout_time,workout_type
201,1,2024-11-15,07:00:00,Yoga
202,1,2024-11-20,07:00:00,Yoga
203,1,2025-01-14,18:30:00,Spin
204,1,2025-01-20,18:30:00,Spin
205,2,2024-11-03,09:00:00,Boxing
206,2,2024-12-05,09:00:00,Boxing
207,3,2024-11-10,12:15:00,Yoga
208,3,2024-12-01,12:15:00,Spin
209,4,2024-10-30,06:45:00,Spin
210,5,2024-12-01,20:00:00,
211,6,2025-01-06,08:00:00,Yoga
212,6,2025-01-06,08:00:00,Yoga
"""

# Made-up malformed values: a fractional id, impossible and partial dates,
# a price too large for decimal(10,2), a blank price, and a price rounding
# to whole cents.
BAD_SUBSCRIPTIONS = """subscription_id,user_id,plan,start_date,end_date,price
1,1.5,Basic,2024-11-15,2024-12-14,30.00
2,1,Basic,2024-02-30,2024-12-14,30.00
3,1,Basic,2024,2024-12-14,30.00
4,1,Basic,2024-11-15,2024-12-14,100000000
5,1,Basic,2024-11-15,2024-12-14,""
6,1,Basic,2024-11-15,2024-12-14,29.995
"""


def _write(tmp_path, name, text):
    p = tmp_path / f"{name}.csv"
    p.write_text(text)
    return str(p)


def _landing(spark, tmp_path):
    return Landing(
        members=type_raw(read_raw_csv(spark, _write(tmp_path, "users", USERS), "members"), "members"),
        subscriptions=type_raw(read_raw_csv(spark, _write(tmp_path, "subs", SUBSCRIPTIONS), "subscriptions"), "subscriptions"),
        workouts=type_raw(read_raw_csv(spark, _write(tmp_path, "workouts", WORKOUTS), "workouts"), "workouts"),
    )


def test_csv_round_trip_gives_golden_models(spark, tmp_path):
    models = Models.from_landing(_landing(spark, tmp_path))
    for name in ("core_memberships", "rep_churn_monthly", "rep_cohort_ltv_user", "core_mau_monthly"):
        assert golden.as_text_rows(getattr(models, name)) == golden.expected(name)


def _paths(tmp_path, users=USERS):
    feeds = {"members": users, "subscriptions": SUBSCRIPTIONS, "workouts": WORKOUTS}
    return {table: _write(tmp_path, table, text) for table, text in feeds.items()}


def test_csv_feeds_load_into_staging(spark, tmp_path):
    store = Builds(spark, str(tmp_path / "store"))
    loading.load_csv_feeds(spark, _paths(tmp_path), store)
    rows = {name: store.read(name).count() for name in loading.STAGING_TABLES}
    assert rows == {"stg_users": 7, "stg_subscriptions": 11, "stg_workouts": 12}


def test_an_unreadable_member_id_refuses_the_load(spark, tmp_path):
    store = Builds(spark, str(tmp_path / "store"))
    # A made-up feed row whose id is no number.
    users = USERS + "8x,User 8,u8@example.com,2025-02-05,1,M,18-24\n"
    with pytest.raises(loading.LoadRejected) as refused:
        loading.load_csv_feeds(spark, _paths(tmp_path, users), store)
    assert [tuple(r) for r in refused.value.violations.collect()] == [("members", "castable", "user_id", "8x", 1)]
    assert store.current() is None


def test_blank_and_missing_values(spark, tmp_path):
    landing = _landing(spark, tmp_path)
    subs = {r["subscription_id"]: r for r in landing.subscriptions.collect()}
    assert subs[108]["end_date"] is None and subs[109]["end_date"] is None
    assert subs[109]["price"] is None
    members = {r["user_id"]: r for r in landing.members.collect()}
    assert members[5]["name"] is None and members[5]["email"] is None
    raw = read_raw_csv(spark, _write(tmp_path, "subs2", SUBSCRIPTIONS), "subscriptions")
    assert unparseable(raw, "subscriptions").count() == 0


def test_unparseable_values_are_reported(spark, tmp_path):
    raw = read_raw_csv(spark, _write(tmp_path, "bad", BAD_SUBSCRIPTIONS), "subscriptions")
    bad = {(r["column_name"], r["value"]) for r in unparseable(raw, "subscriptions").collect()}
    assert bad == {("user_id", "1.5"), ("start_date", "2024-02-30"), ("start_date", "2024"), ("price", "100000000"), ("price", "")}
    typed = {r["subscription_id"]: r for r in type_raw(raw, "subscriptions").collect()}
    assert typed[6]["price"] == Decimal("30.00")


def test_one_report_lists_unreadable_values_and_broken_rules(spark, tmp_path):
    store = Builds(spark, str(tmp_path / "store"))
    loading.load_csv_feeds(spark, _paths(tmp_path), store)
    before = store.current()
    # Made-up rows: a name over two lines, an unreadable date, a missing gender, a repeated id, an empty name.
    users = USERS + '8,"User\n ""8""",u8@example.com,2025-13-05,1,\\N,18-24\n8,"",u9@example.com,2025-02-05,1,F,18-24\n'
    with pytest.raises(loading.LoadRejected) as refused:
        loading.load_csv_feeds(spark, _paths(tmp_path, users), store)
    assert sorted(tuple(r) for r in refused.value.violations.fillna("-").collect()) == [
        ("members", "castable", "signup_date", "2025-13-05", 1),
        ("members", "not_null", "gender", "-", 1),
        ("members", "primary_key", "user_id", "8", 2),
    ]
    assert store.current() == before
    names = {r["name"] for r in read_raw_csv(spark, str(tmp_path / "members.csv"), "members").collect()}
    assert {'User\n "8"', ""} <= names
