"""Named intake and lifecycle jobs over a landing folder of raw tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.timefmt import add_hours, minutes_between
from ticketlake.operators import intake, lifecycle, worktime
from ticketlake.operators.fact import DEFAULT_AS_OF
from ticketlake.plans.common import model, store
from ticketlake.session import new_run_dir

LATEST_COLUMNS = [
    "delivery_id", "ticket_id", "source", "received_at", "created_text", "subject", "body",
    "priority_text", "category_text", "product_text", "from_email", "from_name",
    "portal_user_id", "api_user_id", "api_user_email", "api_user_name", "department",
    "location", "tags", "payload",
]


def latest_ticket_delivery(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Newest delivery of each ticket, all columns as delivered."""
    return model(spark, raw_dir).latest.select(*LATEST_COLUMNS)


def parse_created_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Creation time of each ticket's latest delivery, parsed to UTC."""
    latest = model(spark, raw_dir).latest.select("ticket_id", "created_text")
    return intake.parse_created(latest)


def normalize_ticket_text(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Subject and body with white space normalised, plus lower-case forms."""
    latest = model(spark, raw_dir).latest.select("ticket_id", "subject", "body")
    return intake.normalize_text(latest).select(
        "ticket_id", "subject_clean", "body_clean", "subject_lower", "body_lower"
    )


def quarantine_incomplete_tickets(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Quarantine flag and reason of every delivery row (replays kept).

    Quarantined rows are stored with their reason in a quarantine table and
    passing rows in the onward table; the flags of both are returned.
    """
    flagged = model(spark, raw_dir).quarantine
    root = new_run_dir(spark, "quarantine")
    held = store(spark, flagged.filter(F.col("quarantined")), "quarantine",
                 path=os.path.join(root, "quarantine_ticket_feed"))
    passed = store(spark, flagged.filter(~F.col("quarantined")).drop("reason"), "quarantine",
                   path=os.path.join(root, "ticket_feed_passed"))
    cols = ["delivery_id", "ticket_id", "quarantined", "reason"]
    return held.select(*cols).unionByName(passed.withColumn("reason", F.lit(None).cast("string")).select(*cols))


def canonical_priority(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Canonical priority of each ticket's latest delivery."""
    return model(spark, raw_dir).priorities.select(
        "ticket_id", "priority_text", "priority_name", "priority_level", "defaulted"
    )


def ticket_submitter(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Submitter identity of each ticket by intake source."""
    return model(spark, raw_dir).submitters


def current_ticket_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current status, times, agent and reopen count of each delivered ticket."""
    return model(spark, raw_dir).state


def status_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Status-history fact (stored): each change with previous status and minutes spent."""
    return store(spark, model(spark, raw_dir).history, "status_history")


def ticket_durations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First-response and resolution spans per ticket."""
    return model(spark, raw_dir).durations


def ticket_sla(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """SLA policy, deadline and breach flag of each ticket."""
    return model(spark, raw_dir, as_of).sla.select(
        "ticket_id", "priority_name", "segment_name", "policy_id", "resolution_hours",
        "deadline", "breached",
    )


def parse_api_payloads(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed fields of API payloads with a validity flag, per distinct delivery."""
    feed = model(spark, raw_dir).tables.ticket_feed
    api = feed.filter(F.col("source") == "api").dropDuplicates(["delivery_id"])
    return intake.parse_payloads(api).select(
        "delivery_id", "ticket_id", "title", "priority", "order_ref", "device", "payload_valid"
    )


def resolve_category_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Category key of each ticket's filed category text."""
    return model(spark, raw_dir).categories.select("ticket_id", "category_key", "category_name")


def route_to_queue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Queue of each ticket from its category, else the default queue."""
    return model(spark, raw_dir).queues.select("ticket_id", "category_key", "queue_name", "routed_by")


def ticket_text_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Side table of ticket subject and body with code-point lengths (stored compressed)."""
    text = intake.ticket_text(model(spark, raw_dir).latest).sortWithinPartitions("ticket_id")
    return store(spark, text, "ticket_text")


def complete_ticket_text(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ticket text (stored) with each ticket's answer, internal notes and resolution summary."""
    m = model(spark, raw_dir)
    whole = lifecycle.complete_text(m.latest, m.tables.interactions, m.tables.status_updates, m.tables.lexicon)
    return store(spark, whole, "complete_ticket_text")


def reopen_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reopenings per ticket and those from statuses that forbid them."""
    t = model(spark, raw_dir).tables
    return lifecycle.reopen_counts(t.status_updates, t.lexicon)


def load_interactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the interaction fact with date and time keys; return per-ticket metrics."""
    interactions = model(spark, raw_dir).tables.interactions
    # Month partitions keep files large; the date key stays in every row.
    rows = lifecycle.interaction_fact(interactions).withColumn("occurred_month", F.date_format("occurred_at", "yyyy-MM"))
    fact = store(spark, rows, "interaction_fact", partition_by=["occurred_month"])
    return lifecycle.interaction_metrics(fact, deduplicated=True)


def escalations_due(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Open tickets past their response time without a first response."""
    m = model(spark, raw_dir, as_of)
    return lifecycle.escalations_due(m.state, m.durations, m.sla, as_of)


def business_time(spark: SparkSession, raw_dir: str, calendar_code: str = "XA",
                  open_hour: int = 9, close_hour: int = 17) -> DataFrame:
    """Resolution time in working hours only (weekdays, 09:00-17:00, no holidays)."""
    m = model(spark, raw_dir)
    resolved = m.state.filter(F.col("resolved_at").isNotNull()).select("ticket_id", "created_at", "resolved_at")
    return worktime.business_minutes(
        resolved, m.tables.holidays, calendar_code, open_hour, close_hour
    ).select(
        "ticket_id",
        "business_minutes",
        minutes_between(F.col("created_at"), F.col("resolved_at")).alias("elapsed_minutes"),
    )


def assign_agents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Assign unassigned open tickets to active agents of the routed team."""
    from ticketlake.operators.routing import assign_by_workload

    m = model(spark, raw_dir)
    open_state = m.state.filter(F.col("status").isin("New", "In Progress"))
    routed = m.queues.select("ticket_id", "queue_name")
    return assign_by_workload(open_state, routed, m.tables.agents)



def business_deadlines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """When first response and resolution of each ticket fall due, in working hours where its policy says so."""
    m = model(spark, raw_dir)
    policies = m.tables.sla_policies.select("policy_id", "business_hours_only", "response_hours", "resolution_hours")
    due = m.sla.select("ticket_id", "policy_id").join(policies, "policy_id", "left").join(m.state.select("ticket_id", "created_at"), "ticket_id")
    worked = worktime.working_deadlines(due, m.tables.holidays, {"_response": "response_hours", "_resolution": "resolution_hours"})
    instant = lambda worked, hours: F.when(F.col("business_hours_only"), F.col(worked)).otherwise(add_hours(F.col("created_at"), F.col(hours)))
    return worked.select(
        "ticket_id", "policy_id", "business_hours_only", instant("_response", "response_hours").alias("response_due_at"),
        instant("_resolution", "resolution_hours").alias("resolution_due_at"),
    )
