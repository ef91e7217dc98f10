"""Declared schemas of the landing tables; nothing is inferred from data."""

from __future__ import annotations

from pyspark.sql import types as T

MEMBERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("branch_id", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age_group", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

SUBSCRIPTIONS = T.StructType(
    [
        T.StructField("subscription_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("plan", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

WORKOUTS = T.StructType(
    [
        T.StructField("workout_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("workout_date", T.DateType()),
        T.StructField("workout_time", T.StringType()),
        T.StructField("workout_type", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

BRANCH_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("branch_id", T.IntegerType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

CHECKIN_PLACES = T.StructType([T.StructField("workout_id", T.LongType()), T.StructField("branch_id", T.IntegerType())])

LANDING = {"members": MEMBERS, "subscriptions": SUBSCRIPTIONS, "workouts": WORKOUTS}

#: The landing tables of the staging load, and those that only some models read.
TABLES = LANDING | {"branch_changes": BRANCH_CHANGES, "checkin_places": CHECKIN_PLACES}


# Columns stamped by the landing process, absent from the source feeds.
LANDING_STAMPS = ("updated_at", "loaded_at")


def all_strings(schema: T.StructType) -> T.StructType:
    """The raw form of a landing schema: the feed's own columns, same names
    and order, all text."""
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields if f.name not in LANDING_STAMPS])
