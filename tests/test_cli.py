"""The command line runs a query into a new Parquet folder."""

import os

import pytest
from pyspark.sql import functions as F

from churnwise.__main__ import main


def test_query_writes_parquet(spark, data_dir, tmp_path):
    out = str(tmp_path / "churn")
    assert main(["query", "rep_churn_monthly", "--landing", os.path.join(data_dir, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_cut_off_moves_with_the_option(spark, data_dir, tmp_path):
    landing = os.path.join(data_dir, "sf0.001")
    lost = {}
    for name, option in (("default", []), ("earlier", ["--as-of", "2024-06-30"])):
        out = str(tmp_path / name)
        assert main(["query", "core_lost_memberships_monthly", "--landing", landing, "--out", out, *option]) == 0
        later = F.when(F.col("month") > "2024-06-30", "later").otherwise("before")
        lost[name] = {r[0]: r[1] for r in spark.read.parquet(out).groupBy(later).agg(F.sum("lost_memberships")).collect()}
    # Memberships that end after the cut-off count as open.
    assert lost["default"]["later"] > 0 and not lost["earlier"].get("later")
    assert lost["default"]["before"] == lost["earlier"]["before"] > 0


def test_cut_off_is_refused_where_there_is_none(data_dir, tmp_path):
    with pytest.raises(SystemExit):
        main(["query", "check_not_null", "--landing", data_dir, "--out", str(tmp_path / "x"), "--as-of", "2024-06-30"])


def test_unknown_query_is_refused(data_dir, tmp_path):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--landing", os.path.join(data_dir, "sf0.001"), "--out", str(tmp_path / "x")])
