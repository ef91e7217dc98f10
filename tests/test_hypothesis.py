"""Randomised checks against plain-Python versions of the same definitions."""

import datetime as dt
from collections import Counter
import math
from decimal import Decimal
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnwise.config import AS_OF
from churnwise.functions import exact_ratio
from churnwise.plans.models import Models
from churnwise.sources.schemas import MEMBERS, SUBSCRIPTIONS, WORKOUTS

SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(st.integers(-(10**12), 10**12), st.integers(1, 10**7), st.integers(0, 3)),
        min_size=1,
        max_size=40,
    )
)
def test_exact_ratio_matches_rational_rounding(spark, cases):
    df = spark.createDataFrame(cases, "a bigint, b bigint, p int")
    for places in range(4):
        rows = df.filter(F.col("p") == places).select("a", "b", exact_ratio(F.col("a"), F.col("b"), places).alias("r")).collect()
        for r in rows:
            x = Fraction(r["a"], r["b"]) * 10**places
            n = math.floor(abs(x) + Fraction(1, 2))
            want = Decimal(n if x >= 0 else -n).scaleb(-places)
            assert r["r"] == want, (r["a"], r["b"], places)


MONTH0 = dt.date(2024, 1, 1)


def _day(i):
    return MONTH0 + dt.timedelta(days=i)


subscription = st.tuples(
    st.sampled_from([1, 2, 3, 4, None]),
    st.sampled_from(["Basic", "Pro", None]),
    st.integers(0, 400),
    st.one_of(st.none(), st.integers(-20, 120)),
    st.one_of(st.none(), st.integers(-500, 9000)),
)


def _month(d):
    return d.replace(day=1)


def _add_months(d, n):
    y, m = divmod(d.month - 1 + n, 12)
    return dt.date(d.year + y, m + 1, 1)


def _brute_counts(rows, as_of):
    """Plain-Python monthly counts straight from the definitions."""
    groups = {}
    for u, p, s, e, price in rows:
        g = groups.setdefault((u, p), {"start": s, "ends": []})
        g["start"] = min(g["start"], s)
        g["ends"].append(e)
    memberships = []
    for (u, p), g in groups.items():
        ends = [e for e in g["ends"] if e is not None]
        end = max(ends) if ends else None
        if end is not None and end > as_of:
            end = None
        memberships.append((u, p, g["start"], end))
    lo = min(_month(s) for _, _, s, _, _ in rows)
    hi = max(_month(e if e is not None else as_of) for _, _, _, e, _ in rows)
    months, m = [], lo
    while m <= hi:
        months.append(m)
        m = _add_months(m, 1)
    branch = {1: 1, 2: 1, 3: 2}
    opening, lost = Counter(), Counter()
    seen_open, seen_lost = set(), set()
    for m in months:
        for u, p, s, e in memberships:
            key = (m, branch.get(u), p)
            if s < m and (e is None or e >= m):
                seen_open.add(m)
                opening[key] += 1 if u is not None else 0
                opening.setdefault(key, 0)
            if e is not None and _month(e) == m:
                seen_lost.add(m)
                lost[key] += 1 if u is not None else 0
                lost.setdefault(key, 0)
    for m in months:
        if m not in seen_open:
            opening[(m, None, None)] = 0
        if m not in seen_lost:
            lost[(m, None, None)] = 0
    return dict(opening), dict(lost)


@SLOW
@given(st.lists(subscription, min_size=1, max_size=12))
def test_monthly_counts_match_brute_force(spark, raw):
    ts = dt.datetime(2025, 1, 1)
    rows = []
    for i, (u, p, s, e, price) in enumerate(raw):
        start = _day(s)
        end = None if e is None else start + dt.timedelta(days=e)
        rows.append((i, u, p, start, end, None if price is None else Decimal(price).scaleb(-2), ts))
    members = [(1, "a", None, MONTH0, 1, "F", "25-34", ts), (2, "b", None, MONTH0, 1, "M", "25-34", ts), (3, "c", None, MONTH0, 2, "F", "18-24", ts)]
    models = Models(
        spark.createDataFrame(members, MEMBERS),
        spark.createDataFrame(rows, SUBSCRIPTIONS),
        spark.createDataFrame([], WORKOUTS),
    )
    as_of = AS_OF if max(r[3] for r in rows) > dt.date(2024, 12, 31) else dt.date(2024, 9, 30)
    models.as_of = as_of
    want_open, want_lost = _brute_counts([(u, p, s, e, pr) for _, u, p, s, e, pr, _ in rows], as_of)
    got_open = {(r["month"], r["branch_id"], r["plan"]): r["active_memberships"] for r in models.core_active_memberships_monthly.collect()}
    got_lost = {(r["month"], r["branch_id"], r["plan"]): r["lost_memberships"] for r in models.core_lost_memberships_monthly.collect()}
    assert got_open == want_open
    assert got_lost == want_lost
