"""Bulk screening of account sign-up requests.

Requests are judged in order of (requested_at, request_id). The first failing
rule gives the reason: a username under five characters (as stored, spaces
included), then an email that is NULL or lacks '@', then an email already
taken by an earlier accepted request (exact match). Because only valid
requests can be accepted, the earliest valid request of each email is the
one accepted; that is a per-email minimum, computed with partial aggregation
so a flood of requests for one address cannot overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.operators.dimensions import assign_keys

MIN_USERNAME = 5


def screen_signups(requests: DataFrame) -> DataFrame:
    """Requests with accepted, reason and account ids 1, 2, ... in processing order."""
    basic = (
        F.when(F.col("username").isNull() | (F.char_length("username") < MIN_USERNAME), F.lit("username_too_short"))
        .when(F.col("email").isNull() | ~F.col("email").contains("@"), F.lit("invalid_email"))
    )
    flagged = requests.withColumn("_basic", basic)
    order = F.struct("requested_at", "request_id")
    firsts = flagged.filter(F.col("_basic").isNull()).groupBy("email").agg(F.min(order).alias("_first"))
    joined = flagged.join(firsts, "email", "left")
    reason = F.coalesce(
        F.col("_basic"),
        F.when(order != F.col("_first"), F.lit("email_taken")),
    )
    screened = joined.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()).drop(
        "_basic", "_first"
    )
    accepted = assign_keys(screened.filter(F.col("accepted")), ["requested_at", "request_id"], "account_id")
    rejected = screened.filter(~F.col("accepted")).withColumn("account_id", F.lit(None).cast("bigint"))
    return accepted.unionByName(rejected)
