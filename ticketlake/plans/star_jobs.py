"""Ticket facts with surrogate keys: the full fact with its dimensions, and a small star for saved SQL queries.

Keys last: a registry in the warehouse keeps the key of every member ever loaded, so a later load gives known members
their old keys and numbers only new ones. Fact and dimensions of a load are published together, after checks that
every key of the fact has its row in the dimension.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators import dimensions as dims
from ticketlake.operators import loading
from ticketlake.operators.fact import DEFAULT_AS_OF
from ticketlake.plans.common import hours_of
from ticketlake.plans.dimension_jobs import submitter_rows
from ticketlake.plans.published import MONTH, PublishedModel, published
from ticketlake.plans.warehouse_jobs import saved_query
from ticketlake.session import shared_dir

REGISTRY = "member_keys"
#: Dimensions whose members are names found on tickets: the fact's column of each.
NAMED = {"type": "type_name", "priority": "priority_name", "queue": "queue_name", "language": "language_code", "status": "status_name"}
FACT = "fact_pro_tickets"
FACT_COLUMNS = [
    "ticket_id", "date_key", "customer_key", "customer_email", "agent_key", "agent_code", "type_key", "type_name",
    "priority_key", "priority_name", "queue_key", "queue_name", "language_key", "language_code", "status_key", "status_name",
    "category_key", "category_name", "product_key", "product_name", "created_at", "resolved_at", "closed_at",
    "first_response_time_minutes", "resolution_time_minutes", "response_count", "reopened_count", "escalated_flag",
    "satisfaction_score", "sentiment_score", "word_count_subject", "word_count_body", "sla_breached_flag",
]


def stored(wh: loading.Warehouse, name: str) -> DataFrame | None:
    """A published table, or None before its first publication."""
    path = wh.current().get(name)
    return wh.spark.read.parquet(path) if path else None


def members_of(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """(dimension, member) pairs of the named columns, each once; duplicates go before the shuffle."""
    pairs = [F.struct(F.lit(name).alias("dimension"), F.col(column).alias("member")) for name, column in columns.items()]
    return rows.select(F.explode(F.array(*pairs)).alias("_m")).select("_m.*").distinct()


def dimension(keys: DataFrame, name: str, column: str, kind: str = "int") -> DataFrame:
    """One dimension of the registry: <name>_key and its member."""
    return keys.filter(F.col("dimension") == name).select(F.col("member_key").cast(kind).alias(f"{name}_key"), F.col("member").alias(column))


def pro_tables(m: PublishedModel, wh: loading.Warehouse) -> dict[str, tuple[DataFrame, list[str] | None]]:
    """The fact, its dimensions and the key registry of one load."""
    t = m.tables
    tickets = m.fact().withColumnRenamed("status", "status_name")
    agents = t.agents.select(F.lit("agent").alias("dimension"), F.col("agent_code").alias("member"))
    keys = dims.register_members(stored(wh, REGISTRY), members_of(tickets, NAMED).unionByName(agents))
    customers = dims.upsert_customers(stored(wh, "dim_customer"), submitter_rows(m))
    named = {name: dimension(keys, name, column) for name, column in NAMED.items()}
    named["agent"] = dimension(keys, "agent", "agent_code", "bigint")

    fact = tickets.withColumnRenamed("submitter_email", "email").join(customers.select("customer_key", "email"), "email", "left")
    for name, dim in named.items():
        fact = fact.join(dim, dim.columns[1], "left")
    fact = fact.select(
        *[c for c in FACT_COLUMNS if c in fact.columns and c not in ("agent_code", "response_count", "escalated_flag", "sentiment_score")], MONTH,
        F.date_format("created_at", "yyyyMMdd").cast("int").alias("date_key"),
        F.when(F.col("customer_key").isNotNull(), F.col("email")).alias("customer_email"),
        F.when(F.col("agent_key").isNotNull(), F.col("agent_code")).alias("agent_code"),
        F.col("first_response_minutes").alias("first_response_time_minutes"), F.col("resolution_minutes").alias("resolution_time_minutes"),
        F.coalesce("response_count", F.lit(0)).cast("int").alias("response_count"), F.coalesce("escalated_flag", F.lit(False)).alias("escalated_flag"),
        F.col("csat").cast("decimal(3,2)").alias("satisfaction_score"), F.col("sentiment_score").cast("decimal(3,2)").alias("sentiment_score"),
        F.col("breached").alias("sla_breached_flag"),
    )
    first, last = tickets.agg(F.min(F.trunc("created_at", "year")), F.last_day(F.max("created_at"))).collect()[0]
    dates = dims.build_dim_date(m.spark, str(first or "2025-01-01"), str(last or "2025-01-01"), t.holidays, "XA")
    tables = {f"dim_{name}": (dim, None) for name, dim in named.items() if name != "agent"}
    return tables | {
        "dim_agent": (t.agents.join(named["agent"], "agent_code"), None), "dim_customer": (customers, None), "dim_date": (dates, None),
        "dim_category": (t.category_tree, None), "dim_product": (t.product_catalog, None),
        REGISTRY: (keys, None), FACT: (fact.select(*FACT_COLUMNS, MONTH), [MONTH]),
    }


def build_pro_fact(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF, warehouse_root: str | None = None) -> DataFrame:
    """Load the ticket fact with keys into all its dimensions; a repeated load keeps every key."""
    wh = loading.Warehouse(spark, warehouse_root or os.path.join(shared_dir(spark), "pro_warehouse"))
    names = ["date", "customer", "agent", *NAMED, "category", "product"]
    loading.publish_star(wh, "build_pro_fact", pro_tables(published(spark, raw_dir, as_of), wh), FACT, {f"{n}_key": (f"dim_{n}", f"{n}_key") for n in names})
    return wh.read(FACT).select(*FACT_COLUMNS)


#: Saved queries over the small star, each with columns label and value.
STAR_QUERIES = {"category": "tickets_per_category", "area": "resolution_per_area", "month": "tickets_per_month"}
STAR_KEYS = {"categoria_id": "dim_categoria", "area_id": "dim_area", "temps_id": "dim_temps", "prioritat_id": "dim_prioritat"}


def star_tables(m: PublishedModel, wh: loading.Warehouse) -> dict[str, tuple[DataFrame, list[str] | None]]:
    """The small star with Catalan names: tickets by category, area, date and priority."""
    date = F.to_date("created_at")
    tickets = m.fact(["category_name", "queue_name", "created_at", "priority_name", "subject", "status", "resolution_minutes"])
    tickets = tickets.join(m.latest.select("ticket_id", "body"), "ticket_id", "left").withColumn("date", date.cast("string"))
    columns = {"categoria": "category_name", "area": "queue_name", "temps": "date", "prioritat": "priority_name"}
    keys = dims.register_members(stored(wh, REGISTRY), members_of(tickets, columns))
    small = {name: dimension(keys, name, column).withColumnRenamed(f"{name}_key", f"{name}_id") for name, column in columns.items()}
    fact = reduce(lambda left, dim: left.join(dim, dim.columns[1], "left"), small.values(), tickets).select(
        F.col("ticket_id").alias("id"), *STAR_KEYS, F.col("subject").alias("titol"), F.col("body").alias("descripcio"),
        hours_of(F.col("resolution_minutes")).alias("temps_resolucio"),
        F.when(F.col("status") == "Resolved", "resolt").otherwise(F.col("status")).alias("estat"),
    )
    day, text = F.to_date("date"), F.lit(None).cast("string")
    hours = m.tables.sla_policies.filter("segment_name is null").groupBy("priority_name").agg(F.min("resolution_hours").alias("sla_hores"))
    return {
        "dim_categoria": (small["categoria"].select(F.col("categoria_id").alias("id"), F.col("category_name").alias("nom"), text.alias("descripcio")), None),
        "dim_area": (small["area"].select(F.col("area_id").alias("id"), F.col("queue_name").alias("nom"), text.alias("responsable")), None),
        "dim_temps": (small["temps"].select(
            F.col("temps_id").alias("id"), day.alias("data"), F.dayofmonth(day).alias("dia"), F.month(day).alias("mes"),
            F.year(day).alias("any"), F.quarter(day).alias("trimestre")), None),
        "dim_prioritat": (small["prioritat"].join(hours, "priority_name", "left").select(
            F.col("prioritat_id").alias("id"), F.col("priority_name").alias("nivell"), "sla_hores"), None),
        REGISTRY: (keys, None), "fact_tickets": (fact, None),
    }


def publish_star(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF, warehouse_root: str | None = None) -> loading.Warehouse:
    """Publish the small star of the current raw tables; returns its warehouse."""
    wh = loading.Warehouse(spark, warehouse_root or os.path.join(shared_dir(spark), "star_warehouse"))
    keys = {column: (table, "id") for column, table in STAR_KEYS.items()}
    loading.publish_star(wh, "publish_star", star_tables(published(spark, raw_dir, as_of), wh), "fact_tickets", keys)
    return wh


def answer_star_queries(wh: loading.Warehouse) -> DataFrame:
    """Rows of all saved queries, run as SQL text on the published tables alone."""
    wh.register_views()
    answers = [
        wh.spark.sql(saved_query(file)).select(F.lit(name).alias("query"), F.col("label").cast("string").alias("label"), F.col("value").cast("double").alias("value"))
        for name, file in STAR_QUERIES.items()
    ]
    return reduce(DataFrame.unionByName, answers)


def query_published_star(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF, warehouse_root: str | None = None) -> DataFrame:
    """Publish the small star, then answer the saved queries from it."""
    return answer_star_queries(publish_star(spark, raw_dir, as_of, warehouse_root))
