"""Alerts on missed response deadlines, from streams of deliveries, status pushes and interactions.

Everything known of a ticket is kept in an event store, bucketed by ticket. A micro-batch adds its new events and works
out the deadlines of its tickets anew, with the batch rules, from all their events. Late rows therefore count by the time
at which things happened: they can raise, change or withdraw an alert, and the order of arrival makes no difference.

Deadlines still ahead are stored as well. They need no further event: `ring_deadlines` raises those that the clock has
passed since the last run.

Alerts are emitted as a log of changes, one folder per micro-batch. It is written before the table of deadlines changes
and never twice, so a batch that runs again after a failure repeats no alert.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticketlake.operators import lifecycle
from ticketlake.operators.fact import TicketModel
from ticketlake.schemas import RAW_SCHEMAS
from ticketlake.session import stored_names
from ticketlake.sources.raw import RawTables
from ticketlake.streaming.jobs import read_stream, run_stream
from ticketlake.streaming.sinks import BucketedTable

#: Streamed tables, with the column that names a row.
STREAMED = {"ticket_feed": "delivery_id", "status_updates": "update_id", "interactions": "interaction_id"}
ALERT = ["priority_name", "segment_name", "due_at"]


def read_events(spark: SparkSession, landing: str) -> DataFrame:
    """One stream of all events of tickets; a row holds its values in the column of its table."""
    streams = []
    for table, key in STREAMED.items():
        rows = read_stream(spark, os.path.join(landing, table, "*"), table)
        values = [F.struct(*rows.columns).alias(t) if t == table else F.lit(None).cast(RAW_SCHEMAS[t]).alias(t) for t in STREAMED]
        streams.append(rows.select(F.concat_ws(" ", F.lit(table), key).alias("event"), "ticket_id", *values))
    first, second, third = streams
    return first.unionByName(second).unionByName(third)


def deadlines_of(events: DataFrame, tables: RawTables, as_of: str) -> DataFrame:
    """Deadlines of all tickets among the stored events; `raised` marks missed ones that the clock has passed."""
    for table in STREAMED:
        tables = tables.with_table(table, events.filter(F.col(table).isNotNull()).select(f"{table}.*"))
    m = TicketModel(tables, as_of)
    found = lifecycle.missed_responses(m.state, m.durations, m.sla, tables.status_updates, tables.lexicon)
    return found.withColumn("raised", F.col("missed") & (F.col("due_at") < F.to_timestamp(F.lit(as_of))))


class AlertTables:
    """Event store, deadlines and alert log under one folder."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark, self.root = spark, root
        self.events = BucketedTable(spark, os.path.join(root, "events"), "ticket_id", buckets)
        self.deadlines = BucketedTable(spark, os.path.join(root, "deadlines"), "ticket_id", buckets)

    def log_changes(self, fresh: DataFrame, batch: str) -> None:
        """Log alerts that `fresh` deadlines raise, change or withdraw, once per batch."""
        path = os.path.join(self.root, "log", f"batch={batch}")
        if "_SUCCESS" in stored_names(self.spark, path):
            return
        new = fresh.filter("raised").select("ticket_id", F.struct(*ALERT).alias("new"))
        if self.deadlines.exists():
            touched = self.deadlines.read().filter("raised").join(fresh.select("ticket_id"), "ticket_id", "left_semi")
            new = new.join(touched.select("ticket_id", F.struct(*ALERT).alias("old")), "ticket_id", "full")
        else:
            new = new.withColumn("old", F.lit(None).cast(new.schema["new"].dataType))
        action = F.when(F.col("old").isNull(), "raised").when(F.col("new").isNull(), "withdrawn").otherwise("changed")
        changes = new.filter(~F.col("old").eqNullSafe(F.col("new"))).select("ticket_id", action.alias("action"), F.coalesce("new", "old").alias("alert"))
        changes.select("ticket_id", "action", "alert.*").write.mode("overwrite").parquet(path)

    def alerts(self) -> DataFrame:
        """Alerts that stand."""
        return self.deadlines.read().filter("raised").select("ticket_id", *ALERT)

    def log(self) -> DataFrame:
        """Every alert raised, changed or withdrawn, with its batch."""
        return self.spark.read.parquet(os.path.join(self.root, "log"))


def start_alerts(events: DataFrame, tables: RawTables, root: str, checkpoint: str, as_of: str) -> StreamingQuery:
    """Keep the alerts on missed response deadlines current from a stream of events.

    `tables` gives the directory of users, the policies and the vocabulary.
    """
    kept = AlertTables(events.sparkSession, root)

    def process(batch: DataFrame, epoch_id: int) -> None:
        touched = batch.select("ticket_id").distinct()
        stored = kept.events.append_new(batch.dropDuplicates(["event"]), "event").join(touched, "ticket_id", "left_semi")
        fresh = deadlines_of(stored, tables, as_of).checkpoint(eager=True)
        kept.log_changes(fresh, str(epoch_id))
        kept.deadlines.replace(fresh)

    return run_stream(events, process, checkpoint)


def ring_deadlines(spark: SparkSession, root: str, as_of: str) -> None:
    """Raise the missed deadlines that the clock has passed without any new event."""
    kept, now = AlertTables(spark, root), F.to_timestamp(F.lit(as_of))
    if kept.deadlines.exists():
        due = kept.deadlines.read().filter(F.col("missed") & ~F.col("raised") & (F.col("due_at") < now)).withColumn("raised", F.lit(True))
        due = due.checkpoint(eager=True)
        kept.log_changes(due, "clock-" + as_of.replace(" ", "T").replace(":", ""))
        kept.deadlines.replace(due)
