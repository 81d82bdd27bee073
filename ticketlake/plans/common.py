"""Helpers shared by the named jobs: model setup, time windows and measures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators.fact import DEFAULT_AS_OF, TicketModel
from ticketlake.session import new_run_dir
from ticketlake.sources.raw import RawTables

WRITE_OPTIONS = {"compression": "zstd"}


def model(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF) -> TicketModel:
    """Ticket model over the raw tables of ``raw_dir``."""
    return TicketModel(RawTables(spark, raw_dir), as_of)


def as_of_ts(as_of: str) -> Column:
    return F.to_timestamp(F.lit(as_of))


def days_before(as_of: str, days: int) -> Column:
    """Midnight of (UTC date of as_of) minus ``days``, as a timestamp literal."""
    day = dt.datetime.fromisoformat(as_of).date() - dt.timedelta(days=days)
    return F.to_timestamp(F.lit(day.isoformat() + " 00:00:00"))


def months_before(as_of: str, months: int) -> Column:
    """as_of minus calendar months, time of day kept (constant-folded)."""
    return F.timestamp_add("MONTH", F.lit(-months), as_of_ts(as_of))


def avg_double(c: Column) -> Column:
    """Mean as double over non-NULL values."""
    return F.avg(c.cast("double"))


def hours_of(minutes: Column) -> Column:
    return minutes.cast("double") / F.lit(60.0)


def compliance(breached: Column) -> Column:
    """100 x unbreached / all rows, rounded half up to decimal(5,2); NULL when empty."""
    met = F.count_if(breached == F.lit(False)).cast("decimal(20,0)")
    total = F.count(F.lit(1)).cast("decimal(20,0)")
    ratio = F.try_divide(met * F.lit(100), total)
    return F.round(ratio, 2).cast("decimal(5,2)")


def breaches(breached: Column) -> Column:
    return F.count_if(breached == F.lit(True))


def is_open(status: Column) -> Column:
    return status.isin("New", "In Progress")


def ordered(df: DataFrame, *cols: Column) -> DataFrame:
    """Sort the final (aggregated, small) result for presentation."""
    return df.orderBy(*cols)


def store(spark: SparkSession, df: DataFrame, purpose: str, partition_by: list[str] | None = None,
          path: str | None = None) -> DataFrame:
    """Write a table (zstd Parquet) to a fresh run folder and return it read back.

    Reading the stored table back also cuts the lineage of what follows.
    """
    target = path or new_run_dir(spark, purpose)
    writer = df.write.mode("errorifexists").options(**WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return spark.read.parquet(target)
