"""Warehouse-level jobs: the full snowflake build, tier migration and ad hoc SQL."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators import dimensions as dims
from ticketlake.operators import intake, lifecycle, loading
from ticketlake.operators.fact import DEFAULT_AS_OF, TicketModel
from ticketlake.operators.submitters import current_users
from ticketlake.plans.common import model
from ticketlake.plans.dimension_jobs import SCD_TRACKED, submitter_rows
from ticketlake.plans.inference_jobs import table_inventory
from ticketlake.plans.published import published
from ticketlake.schemas import PRIORITY_LEVELS, STATUSES
from ticketlake.session import new_run_dir

SAVED_QUERIES = os.path.join(os.path.dirname(__file__), "saved_queries")


def _named(spark: SparkSession, key: str, name: str, values: list[str]) -> DataFrame:
    """A small dimension of names keyed 1, 2, ... in the given order."""
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], f"{key} int, {name} string")


def _distinct_dim(df: DataFrame, col: str, key: str) -> DataFrame:
    values = df.select(F.col(col)).filter(F.col(col).isNotNull()).distinct()
    return dims.assign_keys(values, [col], key)


def pro_warehouse_tables(m: TicketModel) -> dict[str, DataFrame]:
    """The 24 tables of the pro-tier snowflake, derived from the raw tables."""
    spark, t = m.spark, m.tables
    users = current_users(t.portal_users)
    fact = m.fact(["created_at", "status", "resolved_at", "closed_at", "agent_code", "reopened_count",
                   "submitter_user_id", "submitter_email", "submitter_name", "priority_name", "category_key",
                   "language_code", "resolution_minutes", "first_response_minutes", "breached", "segment_name",
                   "csat", "product_name", "queue_name", "sentiment_score"])
    tags = dims.register_tags(m.latest, t.lexicon)
    interactions = lifecycle.interaction_fact(t.interactions)
    start, end = "2025-01-01", "2026-12-31"
    return {
        "dim_date": dims.build_dim_date(spark, start, end, t.holidays, "XA"),
        "dim_time": dims.build_dim_time(spark),
        "dim_customer": dims.upsert_customers(None, submitter_rows(m)),
        "dim_customer_history": dims.apply_scd2(None, t.portal_users, "user_id", SCD_TRACKED, "updated_at"),
        "dim_customer_segment": _distinct_dim(users, "segment", "segment_key"),
        "dim_industry": _distinct_dim(users, "industry", "industry_key"),
        "dim_location": _distinct_dim(users.select("city").unionByName(t.agents.select("city")), "city",
                                      "location_key"),
        "dim_agent": t.agents,
        "dim_team": _distinct_dim(t.agents, "team", "team_key"),
        "dim_priority": spark.createDataFrame(PRIORITY_LEVELS, "priority_name string, priority_level int"),
        "dim_status": _named(spark, "status_key", "status_name", STATUSES),
        "dim_channel": _distinct_dim(t.ticket_feed, "source", "channel_key"),
        "dim_language": _distinct_dim(m.languages, "language_code", "language_key"),
        "dim_category": dims.flatten_hierarchy(t.category_tree),
        "dim_queue": _distinct_dim(t.category_tree, "queue_name", "queue_key"),
        "dim_product": t.product_catalog,
        "dim_product_category": _distinct_dim(t.product_catalog, "product_category", "product_category_key"),
        "dim_sla": t.sla_policies,
        "dim_tag": tags,
        "fact_tickets": fact,
        "bridge_ticket_tags": dims.tag_bridge(m.latest, tags),
        "ticket_text": intake.ticket_text(m.latest),
        "fact_ticket_status_history": m.history,
        "fact_interactions": interactions,
    }


def build_pro_warehouse(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Build every pro-tier table and return (table_name, rows, columns)."""
    return table_inventory(pro_warehouse_tables(model(spark, raw_dir, as_of)))


# Basic-tier vocabulary: three priorities (3 most urgent) and two status groups.
BASIC_PRIORITY = {"Critical": 3, "High": 3, "Medium": 2, "Low": 1, "Very Low": 1}
BASIC_STATUS = {"New": "Abierto", "In Progress": "Abierto", "Resolved": "Cerrado", "Closed": "Cerrado",
                "Cancelled": "Cerrado"}
# Medium tier: priorities Low to Critical; the top level of Basic is High there and Open/Closed statuses.
MEDIUM_PRIORITY = {1: "Low", 2: "Medium", 3: "High"}
MEDIUM_STATUS = {"Abierto": "Open", "Cerrado": "Closed"}


def _mapped(col: F.Column, mapping: dict) -> F.Column:
    out = F.lit(None)
    for k, v in mapping.items():
        out = F.when(col == F.lit(k), F.lit(v)).otherwise(out)
    return out


def basic_fact(m: TicketModel) -> DataFrame:
    """Basic-tier fact: hours, three priority levels, Abierto/Cerrado."""
    f = m.fact(["created_at", "resolved_at", "closed_at", "status", "priority_name", "submitter_email",
                "submitter_name", "agent_code"])
    d = m.durations.select("ticket_id", "resolution_hours", "first_response_hours")
    return f.join(d, "ticket_id", "left").select(
        "ticket_id", "created_at", "resolved_at", "closed_at", "submitter_email", "submitter_name", "agent_code",
        _mapped(F.col("priority_name"), BASIC_PRIORITY).cast("int").alias("priority_level"),
        _mapped(F.col("status"), BASIC_STATUS).alias("status_name"),
        F.col("resolution_hours").alias("resolution_time_hours"),
        F.col("first_response_hours"),
    )


def migrate_basic_to_medium(basic: DataFrame) -> DataFrame:
    """Medium tier: names for priorities and statuses; durations stay in hours."""
    return basic.select(
        "*",
        _mapped(F.col("priority_level"), MEDIUM_PRIORITY).alias("priority_name"),
        _mapped(F.col("status_name"), MEDIUM_STATUS).alias("medium_status"),
    ).drop("status_name").withColumnRenamed("medium_status", "status_name").withColumn(
        "sla_breached", F.lit(None).cast("boolean")
    )


def migrate_medium_to_pro(medium: DataFrame) -> DataFrame:
    """Pro tier: durations in minutes (hours x 60) and the breach flag renamed."""
    return medium.select(
        "ticket_id", "created_at", "resolved_at", "closed_at", "submitter_email", "submitter_name",
        "agent_code", "priority_name", "status_name",
        (F.col("resolution_time_hours") * 60).cast("decimal(10,2)").alias("resolution_time_minutes"),
        (F.col("first_response_hours") * 60).cast("decimal(10,2)").alias("first_response_time_minutes"),
        F.col("sla_breached").alias("sla_breached_flag"),
    )


#: Ticket tables of the tiers, each with the step that makes it from the one before.
TIERS = {"medium_tickets": migrate_basic_to_medium, "pro_tickets": migrate_medium_to_pro}


def migrate_warehouse(wh: loading.Warehouse, source: str = "basic_tickets") -> None:
    """Publish the ticket tables of all higher tiers from a warehouse's own table of a lower tier.

    Each step starts from the stored table of the tier before. A step that loses or repeats a ticket is not published.
    """
    for target in list(TIERS)[list(TIERS).index(source) + 1 if source in TIERS else 0:]:
        before = wh.read(source)

        def changed_tickets(written: dict[str, DataFrame]) -> dict[str, DataFrame]:
            counted = before.select("ticket_id", F.lit(1).alias("n")).unionAll(written[target].select("ticket_id", F.lit(-1)))
            return {"changed_tickets": counted.groupBy("ticket_id").agg(F.sum("n").alias("n")).where("n != 0")}

        ok, violations, run_id = loading.publish_if_valid(wh, f"migrate_to_{target}", {target: (TIERS[target](before), None)}, changed_tickets)
        if not ok:
            raise RuntimeError(f"migration {run_id} failed its checks: {violations}")
        source = target


def migrate_tier(spark: SparkSession, raw_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Migrate a stored basic-tier warehouse to the medium and pro tiers; without a stored one, the raw tables are loaded first."""
    wh = loading.Warehouse(spark, warehouse_root or new_run_dir(spark, "tiers"))
    if "basic_tickets" not in wh.current():
        run_id = wh.new_run_id()
        wh.publish(run_id, {"basic_tickets": wh.write("basic_tickets", basic_fact(model(spark, raw_dir)), run_id)})
    migrate_warehouse(wh)
    return wh.read("pro_tickets")


def register_views(m: TicketModel) -> list[str]:
    """Register the main warehouse tables as temporary views."""
    views = {
        "fact_tickets": m.fact(["created_at", "status", "resolved_at", "closed_at", "agent_code",
                                "submitter_email", "submitter_name", "priority_name", "priority_level",
                                "category_name", "language_code", "resolution_minutes", "breached"]),
        "dim_agent": m.tables.agents,
        "ticket_text": intake.ticket_text(m.latest),
        "fact_ticket_status_history": m.history,
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def saved_query(name: str) -> str:
    with open(os.path.join(SAVED_QUERIES, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def run_sql(spark: SparkSession, raw_dir: str, text: str | None = None, args: dict | None = None,
            as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Run SQL text (by default the saved open-backlog-by-priority query) over the warehouse views.

    Named parameters (``:as_of``) are bound by Spark, never spliced into text.
    """
    register_views(published(spark, raw_dir, as_of))
    query = text or saved_query("open_by_priority")
    params = args if args is not None else {"as_of": as_of}
    return spark.sql(query, args={k: F.lit(v) if not isinstance(v, F.Column) else v for k, v in params.items()})
