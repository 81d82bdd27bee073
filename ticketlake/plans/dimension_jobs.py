"""Named dimension jobs: calendar, hierarchy, tags, customers and counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators import dimensions as dims
from ticketlake.operators.submitters import current_users
from ticketlake.plans.common import model, store

SCD_TRACKED = ["email", "segment", "city", "company"]


def build_dim_date(spark: SparkSession, raw_dir: str, start: str = "2025-01-01",
                   end: str = "2026-12-31", calendar_code: str = "XA",
                   fiscal_start_month: int = 7) -> DataFrame:
    """Calendar dimension with holidays of one calendar and a July fiscal year."""
    holidays = model(spark, raw_dir).tables.holidays
    return dims.build_dim_date(spark, start, end, holidays, calendar_code, fiscal_start_month)


def flatten_category_tree(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Level, root, path and ancestors of each category; broken walks marked."""
    return dims.flatten_hierarchy(model(spark, raw_dir).tables.category_tree)


def register_new_tags(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Known tags with their keys plus delivered unseen tags with new keys."""
    m = model(spark, raw_dir)
    return dims.register_tags(m.latest, m.tables.lexicon)


def build_tag_bridge(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ordered ticket-tag bridge from delivered tags."""
    m = model(spark, raw_dir)
    tags = dims.register_tags(m.latest, m.tables.lexicon)
    return dims.tag_bridge(m.latest, tags)


def customer_scd2(spark: SparkSession, raw_dir: str, cutoff: str = "2025-10-01 00:00:00") -> DataFrame:
    """Type-2 history of portal users on email, segment, city and company.

    The directory versions before the cutoff are loaded into a stored
    dimension; later versions are then merged into it (changed rows closed,
    new versions appended) and the merged dimension is stored.
    """
    users = model(spark, raw_dir).tables.portal_users
    cut = F.to_timestamp(F.lit(cutoff))
    first = store(spark, dims.apply_scd2(None, users.filter(F.col("updated_at") < cut), "user_id", SCD_TRACKED,
                                         "updated_at"), "customer_scd2")
    merged = dims.apply_scd2(first, users.filter(F.col("updated_at") >= cut), "user_id", SCD_TRACKED, "updated_at")
    return store(spark, merged, "customer_scd2").select(
        "customer_key", "user_id", "email", "segment", "city", "company", "first_name",
        "last_name", "valid_from", "valid_to", "is_current", "version",
    )


def tickets_customer_as_of(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each portal-user ticket joined to the customer version valid at creation."""
    m = model(spark, raw_dir)
    users = m.tables.portal_users
    versions = dims.apply_scd2(None, users, "user_id", SCD_TRACKED, "updated_at").select(
        "user_id", "version", "email", "segment", "city", "valid_from", "valid_to"
    )
    known = users.select("user_id").distinct()
    tickets = (
        m.state.select("ticket_id", "created_at")
        .join(m.submitters.select("ticket_id", "user_id"), "ticket_id")
        .join(known, "user_id", "left_semi")
    )
    joined = dims.join_as_of(tickets, versions, "user_id", "created_at", prefix="v_")
    return joined.select(
        "ticket_id", "user_id", "created_at", F.col("v_version").alias("version"),
        F.col("v_email").alias("email_as_of"), F.col("v_segment").alias("segment_as_of"),
        F.col("v_city").alias("city_as_of"),
    )


def submitter_rows(m) -> DataFrame:
    """Submitter rows with the creation time used to order customer upserts."""
    return m.submitters.select("ticket_id", "email", "user_id", "name", "location").join(
        m.state.select("ticket_id", "created_at"), "ticket_id"
    )


def upsert_customers(spark: SparkSession, raw_dir: str, cutoff: str = "2025-11-01 00:00:00") -> DataFrame:
    """Customer dimension upserted from ticket submitters matched on email.

    Submitters of tickets created before the cutoff are upserted into an empty
    stored dimension; the later ones are upserted into it, keeping the keys of
    known emails; the result is stored.
    """
    m = model(spark, raw_dir)
    rows = submitter_rows(m)
    cut = F.to_timestamp(F.lit(cutoff))
    first = store(spark, dims.upsert_customers(None, rows.filter(F.col("created_at") < cut)), "customers")
    return store(spark, dims.upsert_customers(first, rows.filter(F.col("created_at") >= cut)), "customers")


def agent_counters(agents: DataFrame, state: DataFrame, csat: DataFrame) -> DataFrame:
    """Agents with refreshed tickets_resolved and avg_satisfaction counters."""
    resolved = state.filter(F.col("status").isin("Resolved", "Closed")).select("ticket_id", "agent_code")
    scored = resolved.join(csat, "ticket_id", "left")
    counts = scored.groupBy("agent_code").agg(
        F.count("*").alias("tickets_resolved"),
        F.sum("csat").cast("decimal(20,0)").alias("_s"),
        F.count("csat").cast("decimal(20,0)").alias("_n"),
    )
    out = agents.drop("tickets_resolved", "avg_satisfaction").join(counts, "agent_code", "left")
    avg = F.round(F.try_divide(F.col("_s"), F.col("_n")), 2).cast("decimal(3,2)")
    return out.withColumn(
        "tickets_resolved", F.coalesce(F.col("tickets_resolved"), F.lit(0)).cast("bigint")
    ).withColumn("avg_satisfaction", avg).drop("_s", "_n")


def refresh_agent_counters(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Agent dimension with refreshed counters (stored): tickets resolved and mean satisfaction."""
    m = model(spark, raw_dir)
    refreshed = store(spark, agent_counters(m.tables.agents, m.state, m.csat), "dim_agent")
    return refreshed.select("agent_code", "tickets_resolved", "avg_satisfaction")


def refresh_customer_counters(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Total tickets per submitter email for the customer dimension."""
    s = model(spark, raw_dir).submitters
    return (
        s.filter(F.col("email").isNotNull() & (F.col("email") != "unknown@system.com"))
        .groupBy("email")
        .agg(F.count_distinct("ticket_id").alias("total_tickets"))
    )


def enrich_location(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers and agents, with their teams, by city with country, region, time zone and continent."""
    tables = model(spark, raw_dir).tables
    customers = current_users(tables.portal_users).select(
        F.lit("customer").alias("kind"), F.col("user_id").alias("member"), F.lit(None).cast("string").alias("team"), "city"
    )
    agents = tables.agents.select(F.lit("agent").alias("kind"), F.col("agent_code").alias("member"), "team", "city")
    return dims.enrich_location(customers.unionByName(agents), tables.locations)
