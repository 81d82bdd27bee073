"""Partial ticket updates by key.

A patch names the fields that it sets; a NULL in a named field clears it. Each stored field remembers which patch set
it last, so batches can arrive in any order, and a repeated batch changes nothing.

The stored ticket table (`ticket_table`) counts the batches that changed a ticket in `revision`. A batch reads the table
but writes only the tickets that it names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.streaming.sinks import LatestTable

PATCH_FIELDS = ("title", "description", "priority", "status")
SET_BY = "struct<received_at: timestamp, patch_id: bigint>"


def patchable(tickets: DataFrame) -> DataFrame:
    """Tickets (ticket_id and the patch fields) that no patch has touched yet."""
    return tickets.select("ticket_id", *PATCH_FIELDS, *(F.lit(None).cast(SET_BY).alias(f"{name}_set_by") for name in PATCH_FIELDS))


def latest_values(patches: DataFrame) -> DataFrame:
    """Per ticket and field, the value of the latest patch that sets it, and that patch; NULL where none does."""
    order = F.struct("received_at", "patch_id")
    return patches.groupBy("ticket_id").agg(*(
        F.max_by(F.struct(F.col(name).alias("value"), order.alias("set_by")), F.when(F.array_contains("set_fields", name), order)).alias(f"_{name}")
        for name in PATCH_FIELDS
    ))


def apply_patches(tickets: DataFrame, patches: DataFrame) -> DataFrame:
    """Merge a batch of patches into `patchable` tickets; patches of unknown tickets change nothing."""
    joined = tickets.join(latest_values(patches), "ticket_id", "left")
    columns = []
    for name in PATCH_FIELDS:
        found, held = F.col(f"_{name}"), F.col(f"{name}_set_by")
        newer = found.isNotNull() & F.coalesce(found["set_by"] > held, F.lit(True))
        columns.append((F.when(newer, found["value"]).otherwise(F.col(name)).alias(name), F.when(newer, found["set_by"]).otherwise(held).alias(f"{name}_set_by")))
    return joined.select("ticket_id", *(value for value, _ in columns), *(set_by for _, set_by in columns))


def ticket_table(spark: SparkSession, path: str) -> LatestTable:
    """Stored tickets that patches can change."""
    return LatestTable(spark, path, "ticket_id", ["revision"])


def add_tickets(table: LatestTable, tickets: DataFrame) -> None:
    """Store new tickets; those that the table has already stay as they are."""
    if table.segments():
        tickets = tickets.join(table.read().select("ticket_id"), "ticket_id", "left_anti")
    table.upsert(patchable(tickets).withColumn("revision", F.lit(0).cast("bigint")))


def patch_table(table: LatestTable, patches: DataFrame) -> None:
    """Apply a batch of patches to the stored tickets."""
    stored = table.read().join(patches.select("ticket_id").distinct(), "ticket_id", "left_semi")
    patched = apply_patches(stored, patches).join(stored.select("ticket_id", "revision"), "ticket_id")
    table.upsert(patched.withColumn("revision", F.col("revision") + 1))
