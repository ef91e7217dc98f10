"""Staging: typed, constrained copies of the landing tables.

Each landing row is checked against its table's rules; the names of broken
rules are kept in an array column, so the same pass feeds both the strict
load (no row may break a rule) and the quarantine load (bad rows set aside).
Billing rows and check-ins get new unique ids; their source ids are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.config import NOT_NULL_COLUMNS, PLANS, TEXT_LIMITS
from churnwise.functions.text import canonical_time, fit_to_limit, fits_limit, is_valid_time

RULES = "broken_rules"

# Largest key set attached to fact rows by broadcast; beyond it the planner's
# shuffle join (with adaptive skew splitting) is used instead.
BROADCAST_KEYS_LIMIT = 2_000_000


def attach_keys(facts: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Left-join a set of exceptional keys (orphan or repeated ids) onto fact
    rows. Such sets are normally tiny, so after counting the set it is
    broadcast and the facts are not shuffled at all; a set over
    ``BROADCAST_KEYS_LIMIT`` rows falls back to a shuffle join."""
    n = keys.count()
    side = F.broadcast(keys) if n <= BROADCAST_KEYS_LIMIT else keys
    return facts.join(side, on, "left")


def _rules(*checks) -> F.Column:
    """Array of the rule names whose check failed (checks are (name, ok))."""
    return F.filter(F.array(*[F.when(~ok, F.lit(name)) for name, ok in checks]), lambda x: x.isNotNull())


def flag_members(members: DataFrame) -> DataFrame:
    """Member rows with the names of the member rules they break. A user id
    held by several rows breaks the key on every copy."""
    repeats = members.groupBy("user_id").agg(F.count(F.lit(1)).alias("_copies")).filter(F.col("_copies") > 1)
    m = attach_keys(members, repeats, "user_id")
    checks = [("primary_key:user_id", F.col("user_id").isNotNull() & F.col("_copies").isNull())]
    checks += [(f"not_null:{c}", F.col(c).isNotNull()) for c in NOT_NULL_COLUMNS["members"] if c != "user_id"]
    checks += [(f"max_length:{c}", fits_limit(c, n)) for c, n in TEXT_LIMITS["members"].items()]
    return m.withColumn(RULES, _rules(*checks)).drop("_copies")


def stg_users(flagged_members: DataFrame) -> DataFrame:
    """Member rows breaking no rule, values unchanged except that a value over
    its limit only by trailing spaces is cut to the limit."""
    ok = flagged_members.filter(F.size(RULES) == 0)
    limits = TEXT_LIMITS["members"]
    return ok.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        fit_to_limit("name", limits["name"]).alias("name"),
        fit_to_limit("email", limits["email"]).alias("email"),
        "signup_date",
        F.col("branch_id").cast("int").alias("branch_id"),
        fit_to_limit("gender", limits["gender"]).alias("gender"),
        fit_to_limit("age_group", limits["age_group"]).alias("age_group"),
    )


def _with_known_member(df: DataFrame, staged_users: DataFrame) -> DataFrame:
    """Flag rows whose non-NULL user_id is not a staged member: ``_known`` is
    NULL for those. Distinct ids are anti-joined with the members first (one
    row per id, whatever the row count of a member), and only the orphan ids
    are attached to the rows."""
    ids = df.filter(F.col("user_id").isNotNull()).select("user_id").distinct()
    orphans = ids.join(staged_users.select("user_id"), "user_id", "left_anti").withColumn("_orphan", F.lit(True))
    flagged = attach_keys(df, orphans, "user_id")
    return flagged.withColumn("_known", F.when(F.col("_orphan").isNull(), F.lit(True))).drop("_orphan")


def flag_subscriptions(subscriptions: DataFrame, staged_users: DataFrame) -> DataFrame:
    """Billing rows with the names of the billing rules they break: member
    must be NULL or staged; plan NULL or an accepted name (exact text); start
    date filled; price NULL or within decimal(10,2). No rule on end before
    start or negative prices."""
    s = _with_known_member(subscriptions, staged_users)
    checks = [
        ("foreign_key:user_id", F.col("user_id").isNull() | F.col("_known").isNotNull()),
        ("accepted_values:plan", F.col("plan").isNull() | F.col("plan").isin(*PLANS)),
        ("not_null:start_date", F.col("start_date").isNotNull()),
        ("castable:price", F.col("price").isNull() | (F.abs(F.col("price")) < F.lit(10**8))),
    ]
    return s.withColumn(RULES, _rules(*checks)).drop("_known")


def flag_workouts(workouts: DataFrame, staged_users: DataFrame) -> DataFrame:
    """Check-ins with the names of the check-in rules they break."""
    w = _with_known_member(workouts, staged_users)
    checks = [
        ("foreign_key:user_id", F.col("user_id").isNull() | F.col("_known").isNotNull()),
        ("not_null:workout_date", F.col("workout_date").isNotNull()),
        ("not_null:workout_time", F.col("workout_time").isNotNull()),
        ("castable:workout_time", F.col("workout_time").isNull() | is_valid_time("workout_time")),
        ("max_length:workout_type", fits_limit("workout_type", TEXT_LIMITS["workouts"]["workout_type"])),
    ]
    return w.withColumn(RULES, _rules(*checks)).drop("_known")


def surrogate_keys(df: DataFrame, id_column: str, order_columns: list[str] | None = None, buckets: int | None = None) -> DataFrame:
    """Replace ``id_column`` by dense ids 1..n without a single-partition sort.

    Rows are hashed on their content into buckets, numbered within each bucket
    by a window sorted on all columns, and offset by the running count of the
    earlier buckets (a table of one row per bucket, broadcast: its size is the
    bucket count, not the data size). Identical rows land in the same bucket
    and only tie with each other, so a recomputed task gives the same multiset
    of (id, row). The bucket count defaults to the session's shuffle
    partitions, which a cluster sizes to its data.
    """
    cols = [c for c in df.columns if c != id_column]
    order_columns = order_columns or cols
    if buckets is None:
        buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed = df.withColumn("_bucket", F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int"))
    numbered = hashed.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order_columns]))
    )
    sizes = hashed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    out = numbered.join(F.broadcast(offsets), "_bucket").withColumn(id_column, (F.col("_offset") + F.col("_rn")).cast("bigint"))
    return out.select(*df.columns)


def stg_subscriptions(flagged: DataFrame) -> DataFrame:
    """Billing rows breaking no rule with new unique ids, given as the rows are read; loaded_at is dropped."""
    return flagged.filter(F.size(RULES) == 0).select(
        (F.monotonically_increasing_id() + 1).alias("subscription_id"), F.col("user_id").cast("bigint").alias("user_id"), "plan", "start_date", "end_date", "price"
    )


def stg_workouts(flagged: DataFrame) -> DataFrame:
    """Check-ins breaking no rule with new unique ids and canonical HH:mm:ss
    times; duplicates stay. The ids are given as the rows are read, without the
    sort that dense ids need."""
    limit = TEXT_LIMITS["workouts"]["workout_type"]
    ok = flagged.filter(F.size(RULES) == 0).select(
        (F.monotonically_increasing_id() + 1).alias("workout_id"),
        F.col("user_id").cast("bigint").alias("user_id"),
        "workout_date",
        canonical_time("workout_time").alias("workout_time"),
        fit_to_limit("workout_type", limit).alias("workout_type"),
    )
    return ok
