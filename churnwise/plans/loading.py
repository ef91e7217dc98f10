"""Staging loads: strict (refuse the whole load on any violation) and with a
quarantine (set bad rows aside)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import checks, staging
from churnwise.plans.builds import Build, Builds
from churnwise.sources.landing import Landing
from churnwise.sources.raw import NULL_TOKEN, read_raw_csv, readable, type_raw, unparseable
from churnwise.sources.schemas import LANDING

STAGING_TABLES = ("stg_users", "stg_subscriptions", "stg_workouts")


class LoadRejected(RuntimeError):
    """The landing tables break staging rules; nothing was written."""

    def __init__(self, violations: DataFrame, n: int):
        super().__init__(f"staging load refused: {n} rule violation groups")
        self.violations = violations
        self.n = n


def _tables(landing: Landing) -> dict[str, DataFrame]:
    return {"members": landing.members, "subscriptions": landing.subscriptions, "workouts": landing.workouts}


def staged(landing: Landing) -> dict[str, DataFrame]:
    """Staged tables (rows passing every rule) and flagged landing rows."""
    fm = staging.flag_members(landing.members)
    users = staging.stg_users(fm)
    fs = staging.flag_subscriptions(landing.subscriptions, users)
    fw = staging.flag_workouts(landing.workouts, users)
    return {
        "flagged_members": fm,
        "flagged_subscriptions": fs,
        "flagged_workouts": fw,
        "stg_users": users,
        "stg_subscriptions": staging.stg_subscriptions(fs),
        "stg_workouts": staging.stg_workouts(fw),
    }


def _refuse_if_any(violations: DataFrame) -> None:
    found = violations.cache()
    n = found.count()
    if n:
        raise LoadRejected(found, n)
    found.unpersist()


def load_csv_feeds(spark: SparkSession, paths: dict[str, str], builds: Builds, null_token: str = NULL_TOKEN) -> dict[str, DataFrame]:
    """Load the CSV exports (``paths`` by landing table) into raw tables of text and on into typed staging tables.

    Every value and rule is checked first. One report lists the values that do not read as their column's type and all broken
    staging rules; an unreadable value counts under no other rule. With any entry the load fails with ``LoadRejected``, and
    staging stays as it was. Otherwise raw and staging tables are stored together, in place of earlier ones.
    """
    build = builds.start()
    raw = {table: build.write(f"raw_{table}", read_raw_csv(spark, paths[table], table, null_token)) for table in LANDING}
    typed = {table: type_raw(df, table) for table, df in raw.items()}
    members = raw["members"].where(readable("members", "user_id"))
    unreadable = [unparseable(df, table) for table, df in raw.items()]
    _refuse_if_any(checks.union_all([checks.staging_violations(typed, filled=raw, keys=type_raw(members, "members")), *unreadable]))
    stored = _write_clean(Landing(**typed), build)
    build.finish()
    return stored


def _write_clean(landing: Landing, build: Build) -> dict[str, DataFrame]:
    t = staged(landing)
    return {name: build.write(name, t[name]) for name in STAGING_TABLES}


def load_staging(landing: Landing, builds: Builds) -> dict[str, DataFrame]:
    """Check every staging rule first; on any violation raise ``LoadRejected``
    (carrying the violations) and write nothing. Otherwise store the three
    staging tables together, in place of earlier ones."""
    _refuse_if_any(checks.staging_violations(_tables(landing)))
    build = builds.start()
    stored = _write_clean(landing, build)
    build.finish()
    return stored


def quarantine_rows(t: dict[str, DataFrame]) -> DataFrame:
    """Bad landing rows of all three tables, each as JSON text with the rules
    it broke."""
    parts = []
    for table, key in (("members", "flagged_members"), ("subscriptions", "flagged_subscriptions"), ("workouts", "flagged_workouts")):
        f = t[key]
        data_cols = [c for c in f.columns if c != staging.RULES]
        parts.append(
            f.filter(F.size(staging.RULES) > 0).select(
                F.lit(table).alias("table_name"),
                F.to_json(F.struct(*data_cols)).alias("row"),
                F.col(staging.RULES).alias("broken_rules"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def write_staging(landing: Landing, build: Build) -> dict[str, DataFrame]:
    """Stage every row that passes its table's rules and quarantine the rest
    (with the rules broken). Billing rows and check-ins of a quarantined or
    unknown member fail the member rule."""
    t = staged(landing)
    return _write_clean(landing, build) | {"quarantine": build.write("quarantine", quarantine_rows(t))}


def load_staging_quarantine(landing: Landing, builds: Builds) -> DataFrame:
    """Store staging and quarantine together, in place of earlier ones. Returns loaded and quarantined row
    counts of each landing table, read back from the stored tables."""
    build = builds.start()
    read = write_staging(landing, build)
    build.finish()
    spark = landing.members.sparkSession
    q = read["quarantine"].groupBy("table_name").agg(F.count(F.lit(1)).alias("quarantined_rows"))
    loaded = (
        read["stg_users"].select(F.lit("members").alias("table_name"))
        .unionByName(read["stg_subscriptions"].select(F.lit("subscriptions").alias("table_name")))
        .unionByName(read["stg_workouts"].select(F.lit("workouts").alias("table_name")))
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("loaded_rows"))
    )
    tables = spark.createDataFrame([("members",), ("subscriptions",), ("workouts",)], "table_name string")
    return (
        tables.join(loaded, "table_name", "left")
        .join(q, "table_name", "left")
        .select(
            "table_name",
            F.coalesce("loaded_rows", F.lit(0)).cast("bigint").alias("loaded_rows"),
            F.coalesce("quarantined_rows", F.lit(0)).cast("bigint").alias("quarantined_rows"),
        )
    )
