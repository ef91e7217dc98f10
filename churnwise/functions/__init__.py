"""Column expressions used across the models: months, exact ratios, text rules."""

from churnwise.functions.arith import exact_ratio
from churnwise.functions.dates import (
    month_name,
    month_start,
    months_since,
    utc_date,
)
from churnwise.functions.text import canonical_time, fits_limit, fit_to_limit, is_valid_time

__all__ = [
    "exact_ratio",
    "month_name",
    "month_start",
    "months_since",
    "utc_date",
    "canonical_time",
    "fits_limit",
    "fit_to_limit",
    "is_valid_time",
]
