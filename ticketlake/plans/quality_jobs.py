"""Named data-quality jobs over the raw tables and the loaded fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators import quality
from ticketlake.operators.dimensions import upsert_customers
from ticketlake.plans.common import model
from ticketlake.plans.dimension_jobs import submitter_rows


def check_constraints(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Key, not-null, length and vocabulary violations of tickets and agents."""
    m = model(spark, raw_dir)
    tickets = m.latest.select("ticket_id", "subject", "body", "from_email", "priority_text").join(
        m.priorities.select("ticket_id", "defaulted"), "ticket_id"
    )
    return quality.union_all([
        quality.check_ticket_constraints(tickets),
        quality.check_agent_constraints(m.tables.agents),
        quality.duplicate_keys(m.tables.ticket_feed, "ticket_feed", "delivery_id", "delivery_id_unique"),
    ])


def check_references(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orphan references between the raw tables (NULL passes)."""
    t = model(spark, raw_dir).tables
    return quality.union_all([
        quality.orphans(t.status_updates, "ticket_id", t.ticket_feed, "ticket_id", "status_updates.ticket_id"),
        quality.orphans(t.interactions, "ticket_id", t.ticket_feed, "ticket_id", "interactions.ticket_id"),
        quality.orphans(t.status_updates, "changed_by", t.agents, "agent_code", "status_updates.changed_by"),
        quality.orphans(t.interactions, "agent_code", t.agents, "agent_code", "interactions.agent_code"),
        quality.orphans(t.ticket_feed, "portal_user_id", t.portal_users, "user_id", "ticket_feed.portal_user_id"),
    ])


def check_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Time-order, score-range and duration rule violations."""
    m = model(spark, raw_dir)
    return quality.check_metric_rules(m.state, m.tables.status_updates, m.tables.interactions)


def reconcile_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every feed row accounted for as replayed, quarantined, superseded or loaded."""
    m = model(spark, raw_dir)
    return quality.reconcile(m.tables.ticket_feed, m.quarantine, m.latest.select("delivery_id"))


def validate_submitters(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Submitter errors and warnings of every ticket id seen in status updates."""
    m = model(spark, raw_dir)
    ids = m.tables.status_updates.select("ticket_id").distinct()
    customers = upsert_customers(None, submitter_rows(m))
    fact = m.fact(["ticket_id", "submitter_email", "submitter_user_id"])
    return quality.validate_submitters(ids, fact, customers)


def quality_summary(violations: DataFrame) -> DataFrame:
    """Violation counts per table, rule and severity (what a load gate reads)."""
    return violations.groupBy("table_name", "rule", "severity").agg(F.count("*").alias("violations"))
