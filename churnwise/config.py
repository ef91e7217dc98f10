"""Business constants shared by every model."""

from __future__ import annotations

import datetime as dt

# Reporting cut-off: an end date after it counts as still open, and a missing
# end date stands for it when bounding the month calendar.
AS_OF = dt.date(2025, 2, 28)

# Accepted membership plans, cheapest first (also the upgrade order).
PLANS = ("Basic", "Standard", "Pro")

# Declared text limits in characters, per table and column.
TEXT_LIMITS = {
    "members": {"name": 100, "email": 100, "gender": 10, "age_group": 10},
    "subscriptions": {"plan": 20},
    "workouts": {"workout_type": 50},
}

# Columns that must be filled before a row may be staged.
NOT_NULL_COLUMNS = {
    "members": ("user_id", "signup_date", "branch_id", "gender", "age_group"),
    "subscriptions": ("start_date",),
    "workouts": ("workout_date", "workout_time"),
}

# Source id column of each landing table.
ID_COLUMNS = {
    "members": "user_id",
    "subscriptions": "subscription_id",
    "workouts": "workout_id",
}

# Revenue per initial member a cohort has to bring in to count as paid back.
PAYBACK_AMOUNT = "100.00"
