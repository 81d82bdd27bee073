"""Time expressions: parsing source timestamps, spans and decimal rounding.

Every expression here is timezone-explicit: the warehouse runs its sessions in
UTC (see ``ticketlake.session.ensure_utc``), so wall-clock patterns parse as
UTC instants.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketlake.functions.text import WS_CLASS

# Creation-time spellings accepted from intake sources, in precedence order:
# (whole-text shape, datetime pattern).
CREATED_FORMATS = [
    ("^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    ("^\\d{2}/\\d{2}/\\d{4} \\d{2}:\\d{2}$", "dd/MM/yyyy HH:mm"),
    ("^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z$", "yyyy-MM-dd'T'HH:mm:ss'Z'"),
]
EPOCH_SHAPE = "^\\d+$"
#: The last second that a timestamp can hold.
LAST_SECOND = 9223372036854


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, keeping inner spacing."""
    return F.regexp_replace(c, "^" + WS_CLASS + "+|" + WS_CLASS + "+$", "")


def parse_created_text(c: Column) -> Column:
    """Parse a creation time written in any accepted form; NULL otherwise.

    Parsing never raises: shapes are checked by regex first and each pattern
    goes through ``try_to_timestamp``.
    """
    s = strip_ws(c)
    seconds = F.when(s.rlike(EPOCH_SHAPE), s.try_cast("bigint"))
    parsed = F.when(seconds <= LAST_SECOND, F.timestamp_seconds(seconds))
    for shape, pattern in reversed(CREATED_FORMATS):
        parsed = F.when(s.rlike(shape), F.try_to_timestamp(s, F.lit(pattern))).otherwise(parsed)
    return parsed


def round_half_up(c: Column, scale: int, precision: int) -> Column:
    """Round a decimal half away from zero and cast to decimal(precision, scale)."""
    return F.round(c, scale).cast(f"decimal({precision},{scale})")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Whole seconds elapsed from start to end (negative when end is earlier)."""
    return F.timestamp_diff("SECOND", start, end)


def minutes_between(start: Column, end: Column) -> Column:
    """Minutes from start to end, counted in whole seconds, as decimal(10,2)."""
    secs = elapsed_seconds(start, end).cast("decimal(20,0)")
    return round_half_up(secs / F.lit(60).cast("decimal(20,0)"), 2, 10)


def hours_between(start: Column, end: Column) -> Column:
    """Hours from start to end, counted in whole seconds, as decimal(8,2)."""
    secs = elapsed_seconds(start, end).cast("decimal(20,0)")
    return round_half_up(secs / F.lit(3600).cast("decimal(20,0)"), 2, 8)


def exact_hours_between(start: Column, end: Column) -> Column:
    """Hours from start to end exact to the microsecond, as double."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return micros.cast("double") / F.lit(3.6e9)


def add_hours(ts: Column, hours: Column) -> Column:
    """Timestamp plus a decimal number of hours (exact to the microsecond)."""
    micros = (hours.cast("decimal(20,6)") * F.lit(3600000000)).cast("bigint")
    return F.timestamp_add("MICROSECOND", micros, ts)
