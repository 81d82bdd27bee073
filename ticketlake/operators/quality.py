"""Data-quality checks. Each returns violations as rows, never raising.

Violation rows have table_name, record_key, rule and severity. Checks are
joins and aggregates, so they scale with the tables they inspect; only their
counts reach the driver when a load decides whether to publish.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.text import blank

VIOLATION_COLUMNS = ["table_name", "record_key", "rule", "severity"]


def violations(df: DataFrame, table: str, key: Column, rules: list[tuple[str, Column, str]]) -> DataFrame:
    """Rows breaking any rule: one output row per (row, broken rule)."""
    failed = F.array_compact(
        F.array(*[F.when(cond, F.struct(F.lit(name).alias("rule"), F.lit(sev).alias("severity")))
                  for name, cond, sev in rules])
    )
    return (
        df.select(key.cast("string").alias("record_key"), F.explode(failed).alias("_f"))
        .select(F.lit(table).alias("table_name"), "record_key", "_f.rule", "_f.severity")
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_keys(df: DataFrame, table: str, key: str, rule: str, severity: str = "error") -> DataFrame:
    """One violation per key value occurring more than once."""
    return (
        df.groupBy(key).agg(F.count("*").alias("n")).filter(F.col("n") > 1)
        .select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("record_key"),
                F.lit(rule).alias("rule"), F.lit(severity).alias("severity"))
    )


def shared_value(df: DataFrame, table: str, key: str, value: Column, rule: str, severity: str) -> DataFrame:
    """Rows whose value is shared with another row (a non-unique attribute)."""
    counts = df.groupBy(value.alias("_v")).agg(F.count("*").alias("_n")).filter(F.col("_n") > 1)
    return (
        df.join(counts, value == counts["_v"])
        .select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("record_key"),
                F.lit(rule).alias("rule"), F.lit(severity).alias("severity"))
        .distinct()
    )


def check_ticket_constraints(prioritized_latest: DataFrame) -> DataFrame:
    """Not-null, length and vocabulary constraints of loaded tickets.

    Input: latest deliveries with ``defaulted`` from the priority mapping.
    """
    t = prioritized_latest
    rules = [
        ("subject_not_null", blank(F.col("subject")), "error"),
        ("body_not_null", blank(F.col("body")), "error"),
        ("subject_length", F.char_length("subject") > 255, "error"),
        ("email_length", F.char_length("from_email") > 255, "error"),
        ("priority_known", ~blank(F.col("priority_text")) & F.col("defaulted"), "error"),
    ]
    return violations(t, "tickets", F.col("ticket_id"), rules)


def check_agent_constraints(agents: DataFrame) -> DataFrame:
    """Unique email (case-blind) and, as a warning, unique name of agents."""
    return shared_value(agents, "agents", "agent_code", F.lower(F.col("email")), "email_unique", "error").unionByName(
        shared_value(agents, "agents", "agent_code", F.col("agent_name"), "name_unique", "warning")
    )


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str, label: str) -> DataFrame:
    """Distinct non-NULL values of child.column missing from parent, with row counts."""
    keys = parent.select(F.col(parent_column).alias(column)).distinct()
    return (
        child.filter(F.col(column).isNotNull())
        .join(keys, column, "left_anti")
        .groupBy(column)
        .agg(F.count("*").alias("rows"))
        .select(F.lit(label).alias("from_column"), F.col(column).cast("string").alias("value"), "rows")
    )


def check_metric_rules(state: DataFrame, updates: DataFrame, interactions: DataFrame) -> DataFrame:
    """Time order, score ranges and durations against business rules."""
    tickets = violations(
        state, "tickets", F.col("ticket_id"),
        [
            ("resolved_before_created", F.col("resolved_at") < F.col("created_at"), "error"),
            ("closed_before_resolved", F.col("closed_at") < F.col("resolved_at"), "error"),
        ],
    )
    csat = violations(
        updates.dropDuplicates(["update_id"]), "status_updates", F.col("update_id"),
        [("csat_range", F.col("csat").isNotNull() & ~F.col("csat").between(1, 5), "error")],
    )
    inter = interactions.dropDuplicates(["interaction_id"]).join(
        state.select("ticket_id", F.col("created_at").alias("_created")), "ticket_id", "left"
    )
    inter_v = violations(
        inter, "interactions", F.col("interaction_id"),
        [
            ("negative_duration", F.col("duration_seconds") < 0, "error"),
            ("before_creation", F.col("occurred_at") < F.col("_created"), "error"),
        ],
    )
    return union_all([tickets, csat, inter_v])


def reconcile(feed: DataFrame, flagged: DataFrame, latest_ids: DataFrame) -> DataFrame:
    """Account for every feed row: replayed, quarantined, superseded or loaded.

    ``flagged`` is the feed with quarantine flags; ``latest_ids`` holds the
    delivery_id of each ticket's latest delivery.
    """
    distinct = flagged.dropDuplicates(["delivery_id"]).join(
        latest_ids.select("delivery_id").withColumn("_latest", F.lit(True)), "delivery_id", "left"
    )
    per_delivery = distinct.select(
        F.lit(1).alias("_distinct"),
        F.col("quarantined").cast("int").alias("quarantined"),
        (~F.col("quarantined") & F.col("_latest").isNull()).cast("int").alias("superseded"),
        (~F.col("quarantined") & F.col("_latest").isNotNull()).cast("int").alias("loaded"),
        F.lit(0).alias("source_rows"),
    )
    per_row = feed.select(
        F.lit(0).alias("_distinct"), F.lit(0).alias("quarantined"), F.lit(0).alias("superseded"),
        F.lit(0).alias("loaded"), F.lit(1).alias("source_rows"),
    )
    totals = per_delivery.unionByName(per_row).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ["source_rows", "_distinct", "quarantined", "superseded", "loaded"]]
    )
    replayed = F.col("source_rows") - F.col("_distinct")
    return totals.select(
        F.lit("ticket_feed").alias("table_name"),
        "source_rows",
        replayed.alias("replayed"),
        "quarantined",
        "superseded",
        "loaded",
        (F.col("source_rows") == replayed + F.col("quarantined") + F.col("superseded") + F.col("loaded"))
        .alias("balanced"),
    )


def validate_submitters(ids: DataFrame, fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Errors (first wins) and warnings for the submitter of each checked id.

    NULL, '' and key 0 all count as empty.
    """
    f = fact.select("ticket_id", "submitter_email", "submitter_user_id").withColumn("_in_fact", F.lit(True))
    c = customers.select(F.col("email").alias("_cemail"), F.col("customer_key").alias("_ckey"))
    joined = ids.join(f, "ticket_id", "left").join(c, F.col("submitter_email") == F.col("_cemail"), "left")
    email_empty = F.col("submitter_email").isNull() | (F.col("submitter_email") == "")
    key_unset = F.col("_ckey").isNull() | (F.col("_ckey") == 0)
    error = (
        F.when(F.col("_in_fact").isNull(), F.lit("ticket_missing"))
        .when(email_empty, F.lit("email_empty"))
        .when(key_unset, F.lit("customer_key_unset"))
        .when(F.col("_cemail").isNull(), F.lit("customer_missing"))
    )
    user_empty = F.col("submitter_user_id").isNull() | (F.col("submitter_user_id") == "")
    mismatch = ~F.col("_cemail").eqNullSafe(F.col("submitter_email"))
    warnings = F.when(
        error.isNull(),
        F.array_compact(F.array(
            F.when(user_empty, F.lit("user_id_empty")),
            F.when(mismatch, F.lit("email_mismatch")),
        )),
    ).otherwise(F.array().cast("array<string>"))
    return joined.select(
        "ticket_id", error.alias("error"), warnings.alias("warnings"), error.isNull().alias("is_valid")
    )
