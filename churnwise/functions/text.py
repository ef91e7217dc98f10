"""Text rules of the staging layer: declared lengths and times of day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A time of day: hour 0-23 in one or two digits, two-digit minute, optional
# two-digit second with an optional fraction of digits. Unlike $, \z admits no final line break.
TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9])(\.[0-9]+)?)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fits_limit(c, limit: int) -> Column:
    """True when the text is at most ``limit`` characters once trailing spaces
    (U+0020 only) are dropped; NULL passes."""
    c = _col(c)
    return c.isNull() | (F.length(F.rtrim(c)) <= limit)


def fit_to_limit(c, limit: int) -> Column:
    """A value over its limit only by trailing spaces, cut to the limit; other
    values unchanged."""
    c = _col(c)
    return F.when(F.length(c) > limit, F.substring(c, 1, limit)).otherwise(c)


def is_valid_time(c) -> Column:
    """True when the text, trimmed of surrounding spaces, is a valid time."""
    return F.trim(_col(c)).rlike(TIME_PATTERN)


def canonical_time(c) -> Column:
    """Zero-padded ``HH:mm:ss`` of a valid time (seconds 00 when absent, fraction
    dropped); NULL for an invalid one."""
    t = F.trim(_col(c))
    hour = F.lpad(F.regexp_extract(t, TIME_PATTERN, 1), 2, "0")
    minute = F.regexp_extract(t, TIME_PATTERN, 2)
    second = F.regexp_extract(t, TIME_PATTERN, 4)
    second = F.when(second == "", F.lit("00")).otherwise(second)
    return F.when(is_valid_time(c), F.concat_ws(":", hour, minute, second))


WHITE_SPACE = " \t\r\n"
TWELVE_HOUR_PATTERN = r"^(0?[1-9]|1[0-2]):([0-9]{2})(:[0-9]{2})? ?([AaPp])[Mm]\z"
DOTTED_PATTERN = r"^[0-9]+(\.[0-9]+)+\z"


def repaired_name(c, names: tuple[str, ...]) -> Column:
    """The accepted name that a text equals but for the case of A-Z and surrounding white space; NULL for any other."""
    written = F.translate(F.btrim(_col(c), F.lit(WHITE_SPACE)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(*[F.when(written == name.lower(), F.lit(name)) for name in names])


def repaired_time(c) -> Column:
    """``HH:mm:ss`` of a time written with AM or PM, or with dots for colons, white space around it ignored; NULL for any
    other text, and for times that don't exist."""
    t = F.btrim(_col(c), F.lit(WHITE_SPACE))
    hour = F.regexp_extract(t, TWELVE_HOUR_PATTERN, 1).try_cast("int") % 12 + F.when(F.lower(F.regexp_extract(t, TWELVE_HOUR_PATTERN, 4)) == "p", 12).otherwise(0)
    rest = F.concat(F.lit(":"), F.regexp_extract(t, TWELVE_HOUR_PATTERN, 2), F.regexp_extract(t, TWELVE_HOUR_PATTERN, 3))
    return canonical_time(F.when(t.rlike(TWELVE_HOUR_PATTERN), F.concat(hour.cast("string"), rest)).when(t.rlike(DOTTED_PATTERN), F.replace(t, F.lit("."), F.lit(":"))))
