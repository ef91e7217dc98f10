"""Quarantined rows that only need a value written differently go back into staging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.config import PLANS
from churnwise.functions.text import repaired_name, repaired_time
from churnwise.operators import staging
from churnwise.plans.builds import Builds
from churnwise.sources.schemas import LANDING

#: The one rule that a row may break to be repaired, the column to mend and its new value, by landing table.
REPAIRS = {
    "subscriptions": ("accepted_values:plan", "plan", lambda value: repaired_name(value, PLANS)),
    "workouts": ("castable:workout_time", "workout_time", repaired_time),
}


def with_repairs(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows with column_name, value and repaired_value, all NULL for rows that stay. The other rules don't
    depend on the mended column, so a row that broke only this one passes all of them afterwards."""
    mended = []
    for table, (rule, column, repair) in REPAIRS.items():
        value = F.get_json_object("row", f"$.{column}")
        only = (F.col("table_name") == table) & (F.col("broken_rules") == F.array(F.lit(rule)))
        mended.append(F.when(only & repair(value).isNotNull(), F.struct(F.lit(column).alias("column_name"), value.alias("value"), repair(value).alias("repaired_value"))))
    return quarantine.withColumn("_mended", F.coalesce(*mended)).select(*quarantine.columns, "_mended.*")


def _released(repaired: DataFrame, table: str) -> DataFrame:
    """The table's repaired rows as landing rows that break no rule."""
    column = REPAIRS[table][1]
    rows = repaired.where(F.col("table_name") == table).select(F.from_json("row", LANDING[table]).alias("r"), "repaired_value")
    return rows.select("r.*", "repaired_value").withColumn(column, F.col("repaired_value")).withColumn(staging.RULES, F.array().cast("array<string>")).drop("repaired_value")


def repair_quarantine(builds: Builds) -> DataFrame:
    """Release the repairable rows of the current staging build.

    The next build holds the staged rows and the released ones, these with new ids above all others, and the quarantine without them. All tables
    change together when it is finished: a run that stops changes nothing, and another run finds nothing more to release.
    Returns the number of released rows per table, column and value, with the value that was staged.
    """
    before = {name: builds.read(name) for name in ("stg_users", "stg_subscriptions", "stg_workouts", "quarantine")}
    build = builds.start()
    checked = with_repairs(before["quarantine"])
    released = build.write("released", checked.where("repaired_value is not null"))
    build.write("quarantine", checked.where("repaired_value is null").select(*before["quarantine"].columns))
    build.write("stg_users", before["stg_users"])
    for table, stage, key in (("subscriptions", staging.stg_subscriptions, "subscription_id"), ("workouts", staging.stg_workouts, "workout_id")):
        staged = before[f"stg_{table}"]
        highest = staged.agg(F.max(key)).first()[0] or 0
        build.write(f"stg_{table}", staged.unionByName(stage(_released(released, table)).withColumn(key, F.col(key) + highest)))
    build.finish()
    return released.groupBy("table_name", "column_name", "value", "repaired_value").agg(F.count("*").alias("n_rows"))
