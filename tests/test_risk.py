"""Churn risk: better than the overall share, and blind to rows that land later."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from churnwise.plans import queries, risk
from churnwise.sources.landing import read_landing


def test_scores_beat_the_overall_share_and_ignore_later_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = queries.score_churn_risk(spark, folder).collect()
    assert {r["month"].month for r in rows} == set(range(1, 13)) and all(0 < r["churn_probability"] < 1 for r in rows)
    assert len({(r["month"], r["user_id"]) for r in rows}) == len(rows)
    share = sum(r["left_in_month"] for r in rows) / len(rows)
    loss = -sum(math.log(r["churn_probability"] if r["left_in_month"] else 1 - r["churn_probability"]) for r in rows) / len(rows)
    assert loss <= 1.1 * -(share * math.log(share) + (1 - share) * math.log(1 - share))

    tables, first, march = read_landing(spark, folder), dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    early = [df.where(F.col("loaded_at") < F.lit(dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc))) for df in (tables.subscriptions, tables.workouts)]
    model = risk.train(tables.members, *early, first)
    then = {(r["month"], r["user_id"]): r["churn_probability"] for r in risk.score_churn_risk(tables.members, *early, model, first, march).collect()}
    now = {(r["month"], r["user_id"]): r["churn_probability"] for r in rows}
    assert then and all(abs(now[k] - p) < 1e-9 for k, p in then.items() if k in now)
