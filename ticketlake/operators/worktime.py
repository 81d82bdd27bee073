"""Working-time arithmetic: spans counted only inside business hours.

A calendar of the days spanned by the data carries, for each day, the
working microseconds of all earlier days (a running sum over a few hundred or
thousand day rows). Working time up to an instant is that running total plus
the clamped part of its own day, so a span is a subtraction: no ticket is
exploded into minutes or days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.timefmt import round_half_up

MICROS_PER_HOUR = 3_600_000_000


def working_calendar(
    spans: DataFrame, holidays: DataFrame, calendar_code: str, open_hour: int, close_hour: int
) -> DataFrame:
    """(day, workday, micros_before) for every day between the spans' bounds."""
    bounds = spans.agg(
        F.least(F.min(F.to_date("created_at")), F.min(F.to_date("resolved_at"))).alias("lo"),
        F.greatest(F.max(F.to_date("created_at")), F.max(F.to_date("resolved_at"))).alias("hi"),
    )
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    hol = (
        holidays.filter(F.col("calendar_code") == calendar_code)
        .select(F.col("holiday_date").alias("day")).distinct().withColumn("_hol", F.lit(True))
    )
    day_micros = (close_hour - open_hour) * MICROS_PER_HOUR
    cal = days.join(F.broadcast(hol), "day", "left").withColumn(
        "workday", (F.weekday("day") < 5) & F.col("_hol").isNull()
    )
    worked = F.when(F.col("workday"), F.lit(day_micros)).otherwise(F.lit(0)).cast("bigint")
    # The calendar has one row per day of the data's range, so one ordered
    # window over it stays small at any ticket volume.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return cal.select(
        "day", "workday", F.coalesce(F.sum(worked).over(running), F.lit(0)).cast("bigint").alias("micros_before")
    )


def _working_micros_at(ts: str, cal_alias: str, open_hour: int, close_hour: int) -> F.Column:
    into_day = F.timestamp_diff("MICROSECOND", F.date_trunc("day", F.col(ts)), F.col(ts))
    lo, hi = open_hour * MICROS_PER_HOUR, close_hour * MICROS_PER_HOUR
    clamped = F.least(F.greatest(into_day - F.lit(lo), F.lit(0)), F.lit(hi - lo))
    part = F.when(F.col(f"{cal_alias}.workday"), clamped).otherwise(F.lit(0))
    return F.col(f"{cal_alias}.micros_before") + part


def working_micros(
    spans: DataFrame, holidays: DataFrame, calendar_code: str = "XA",
    open_hour: int = 9, close_hour: int = 17,
) -> DataFrame:
    """Add ``working_micros``: working time in [created_at, resolved_at]; 0 for negative spans, NULL for open ones."""
    cal = working_calendar(spans, holidays, calendar_code, open_hour, close_hour)
    c = cal.alias("c")
    r = cal.alias("r")
    joined = (
        spans.join(c, F.to_date(spans["created_at"]) == F.col("c.day"), "left")
        .join(r, F.to_date(spans["resolved_at"]) == F.col("r.day"), "left")
    )
    micros = _working_micros_at("resolved_at", "r", open_hour, close_hour) - _working_micros_at(
        "created_at", "c", open_hour, close_hour
    )
    worked = F.when(F.col("resolved_at") < F.col("created_at"), F.lit(0)).otherwise(micros)
    return joined.select(*[spans[c_] for c_ in spans.columns], worked.cast("bigint").alias("working_micros"))


def business_minutes(
    spans: DataFrame, holidays: DataFrame, calendar_code: str = "XA",
    open_hour: int = 9, close_hour: int = 17,
) -> DataFrame:
    """Add ``business_minutes``: working minutes in [created_at, resolved_at].

    Counted in whole seconds, as decimal(10,2) rounded half up; a negative
    span gives 0.
    """
    secs = F.floor(F.coalesce(F.col("working_micros"), F.lit(0)) / F.lit(1_000_000))
    minutes = round_half_up(secs.cast("decimal(20,0)") / F.lit(60).cast("decimal(20,0)"), 2, 10)
    worked = working_micros(spans, holidays, calendar_code, open_hour, close_hour)
    return worked.select(*spans.columns, minutes.alias("business_minutes"))


def working_deadlines(
    starts: DataFrame, holidays: DataFrame, hours: dict[str, str], calendar_code: str = "XA",
    open_hour: int = 9, close_hour: int = 17,
) -> DataFrame:
    """Add the earliest instants by which given numbers of working hours have passed since ``created_at``.

    ``hours`` maps each new column to the column with its hours. All working days are equally long, so the hours
    passed since the calendar began name the day by its number among the working days: one equality join per deadline.
    """
    day = (close_hour - open_hour) * MICROS_PER_HOUR
    # Weekends and holidays stretch the calendar beyond the last start by less than this many days.
    most = F.greatest(F.lit(0.0), *[F.coalesce(F.max(c), F.lit(0)).cast("double") for c in hours.values()])
    ahead = F.ceil(most / (close_hour - open_hour)) * 2 + holidays.count() + 7
    bounds = starts.agg(F.min("created_at").alias("created_at"), F.max("created_at").alias("_last"), ahead.alias("_ahead"))
    bounds = bounds.select("created_at", F.timestamp_add("DAY", F.col("_ahead"), F.col("_last")).alias("resolved_at"))
    cal = working_calendar(bounds, holidays, calendar_code, open_hour, close_hour)
    own = starts.join(cal.alias("c"), F.to_date(starts["created_at"]) == F.col("c.day"), "left")
    out = own.select(*[starts[c] for c in starts.columns], _working_micros_at("created_at", "c", open_hour, close_hour).alias("_from"))
    days = cal.filter("workday").select(F.col("day").alias("_day"), (F.col("micros_before") / day).cast("bigint").alias("_number"))
    for name, column in hours.items():
        needed = (F.col(column).cast("decimal(20,6)") * MICROS_PER_HOUR).cast("bigint")
        out = out.withColumn("_until", F.col("_from") + needed)
        out = out.withColumn("_number", F.ceil(F.col("_until") / F.lit(day)).cast("bigint") - 1).join(days, "_number", "left")
        into = F.col("_until") - F.col("_number") * day + open_hour * MICROS_PER_HOUR
        due = F.timestamp_add("MICROSECOND", into, F.col("_day").cast("timestamp"))
        out = out.withColumn(name, F.when(F.col(column) <= 0, F.col("created_at")).otherwise(due)).drop("_until", "_number", "_day")
    return out.drop("_from")
