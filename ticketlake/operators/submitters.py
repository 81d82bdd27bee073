"""Submitters: who sent each ticket, and the portal directory behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN_USER = ("UNKNOWN", "unknown@system.com", "Unknown User", "Unknown", "Unknown")


def norm_email(c: F.Column) -> F.Column:
    """Email in matching form: trimmed and lower-cased."""
    return F.lower(F.trim(c))


def current_users(portal_users: DataFrame) -> DataFrame:
    """Each portal user's latest version (greatest updated_at)."""
    latest = portal_users.groupBy("user_id").agg(
        F.max_by(F.struct(*[c for c in portal_users.columns if c != "user_id"]), F.col("updated_at")).alias("_u")
    )
    return latest.select("user_id", "_u.*")


def ticket_submitter(latest: DataFrame, portal_users: DataFrame) -> DataFrame:
    """Submitter identity of each ticket by intake source.

    - email: sender address and display name; user fields from the portal user
      with that address (smallest user_id), else ``Unknown`` location fields;
    - web_portal: the signed-in portal user;
    - api: the integration's declared user fields;
    - anything else, or an unknown portal user: the shared unknown submitter.
    """
    users = current_users(portal_users)
    by_email = (
        users.groupBy(norm_email(F.col("email")).alias("_em"))
        .agg(F.min_by(F.struct("user_id", "department", "city"), F.col("user_id")).alias("_eu"))
    )
    by_id = users.select(
        F.col("user_id").alias("_pid"),
        norm_email(F.col("email")).alias("_pemail"),
        F.concat_ws(" ", F.col("first_name"), F.col("last_name")).alias("_pname"),
        F.col("department").alias("_pdept"),
        F.col("city").alias("_pcity"),
    )
    t = latest.select(
        "ticket_id", "source", "from_email", "from_name", "portal_user_id",
        "api_user_id", "api_user_email", "api_user_name", "department", "location",
    ).withColumn("_from", norm_email(F.col("from_email")))
    t = t.join(by_email, (F.col("source") == "email") & (t["_from"] == by_email["_em"]), "left")
    t = t.join(by_id, (F.col("source") == "web_portal") & (t["portal_user_id"] == by_id["_pid"]), "left")

    src = F.col("source")
    is_email = src == "email"
    is_portal = (src == "web_portal") & F.col("_pid").isNotNull()
    is_api = src == "api"
    unknown = [F.lit(v) for v in UNKNOWN_USER]

    def pick(email_v, portal_v, api_v, unknown_v):
        return (
            F.when(is_email, email_v)
            .when(is_portal, portal_v)
            .when(is_api, api_v)
            .otherwise(unknown_v)
        )

    return t.select(
        "ticket_id",
        "source",
        pick(F.col("_eu.user_id"), F.col("_pid"), F.col("api_user_id"), unknown[0]).alias("user_id"),
        pick(F.col("_from"), F.col("_pemail"), norm_email(F.col("api_user_email")), unknown[1]).alias("email"),
        pick(F.trim(F.col("from_name")), F.col("_pname"), F.col("api_user_name"), unknown[2]).alias("name"),
        pick(
            F.when(F.col("_eu").isNotNull(), F.col("_eu.department")).otherwise(F.lit("Unknown")),
            F.col("_pdept"),
            F.coalesce(F.col("department"), F.lit("Unknown")),
            unknown[3],
        ).alias("department"),
        pick(
            F.when(F.col("_eu").isNotNull(), F.col("_eu.city")).otherwise(F.lit("Unknown")),
            F.col("_pcity"),
            F.coalesce(F.col("location"), F.lit("Unknown")),
            unknown[4],
        ).alias("location"),
    )


def submitter_segments(submitters: DataFrame, portal_users: DataFrame) -> DataFrame:
    """(ticket_id, segment_name): current segment of the submitter's portal user."""
    return with_segments(submitters.select("ticket_id", "user_id"), portal_users).select("ticket_id", "segment_name")


def with_segments(submitters: DataFrame, portal_users: DataFrame) -> DataFrame:
    """Add the current segment of the submitter's portal user."""
    users = current_users(portal_users).select(F.col("user_id").alias("_uid"), F.col("segment").alias("segment_name"))
    return submitters.join(users, submitters["user_id"] == users["_uid"], "left").drop("_uid")
