"""Structured Streaming versions of the intake, state, dashboard and scoring jobs.

Every query keeps its progress in a checkpoint folder and writes through
``foreachBatch`` into tables whose merge is idempotent, so stopping and
restarting at any point neither loses nor double-counts input. Streams read
raw tables dropped as Parquet files into a landing folder.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticketlake.operators import lifecycle
from ticketlake.operators.intake import latest_delivery
from ticketlake.operators.loading import rewrite_partitions
from ticketlake.operators.models import classify_with_review
from ticketlake.schemas import RAW_SCHEMAS
from ticketlake.streaming.sinks import BucketedTable, LatestTable
from ticketlake.session import stored_names

INGEST_COLUMNS = ["ticket_id", "delivery_id", "source", "received_at", "subject", "priority_text", "category_text"]


def read_stream(spark: SparkSession, landing: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream of a raw table's Parquet drops under ``landing`` (declared schema)."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def run_stream(df: DataFrame, process, checkpoint: str, mode: str = "append") -> StreamingQuery:
    """Process all data that is there in micro-batches, then stop; the checkpoint remembers how far it got."""
    return (
        df.writeStream.outputMode(mode)
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def ingest_table(spark: SparkSession, path: str) -> LatestTable:
    """A table of deliveries, or of what follows from them, that keeps each ticket's latest."""
    return LatestTable(spark, path, "ticket_id", ["received_at", "delivery_id"])


def start_ingest(feed: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Upsert each ticket's latest delivery into the `ingest_table` at `path`; replays and re-runs change nothing."""
    table = ingest_table(feed.sparkSession, path)

    def process(batch: DataFrame, epoch_id: int) -> None:
        table.upsert(batch.select(*INGEST_COLUMNS))

    return run_stream(feed, process, checkpoint)


def state_table(spark: SparkSession, root: str) -> LatestTable:
    return LatestTable(spark, os.path.join(root, "ticket_state"), "ticket_id", ["batch"])


def start_ticket_state(updates: DataFrame, lexicon: DataFrame, root: str, checkpoint: str,
                       buckets: int = 16) -> StreamingQuery:
    """Keep each ticket's state current from a stream of status pushes.

    The per-ticket state is the ticket's event store: every micro-batch adds
    its unseen pushes to a table bucketed by ticket (replays are dropped by
    update_id), recomputes the state of the batch's tickets from all their
    stored events with the batch rules, and appends those tickets' rows to
    the state table, where the latest batch counts. Late and out-of-order pushes therefore count exactly like
    timely ones, and a batch re-run after a failure changes nothing.
    """
    spark = updates.sparkSession
    events = BucketedTable(spark, os.path.join(root, "events"), "ticket_id", buckets)
    states = state_table(spark, root)

    def process(batch: DataFrame, epoch_id: int) -> None:
        touched = batch.select("ticket_id").distinct()
        stored = events.append_new(batch.dropDuplicates(["update_id"]), "update_id").drop("_bucket")
        mine = stored.join(touched, "ticket_id", "left_semi")
        states.upsert(lifecycle.state_from_events(mine, lexicon).withColumn("batch", F.lit(epoch_id).cast("bigint")))

    return run_stream(updates, process, checkpoint)


def read_ticket_state(spark: SparkSession, root: str) -> DataFrame:
    return state_table(spark, root).read().drop("batch")


def start_dashboard(feed: DataFrame, root: str, checkpoint: str, lateness_hours: int = 2) -> StreamingQuery:
    """Exact hourly deliveries, tickets and alerts per source.

    Seen deliveries are kept in a table partitioned by window date; each batch
    adds its unseen deliveries, recounts only the windows it touched and
    rewrites those dates of the dashboard. Windows whose end is more than
    ``lateness_hours`` before the newest delivery are appended, once, to the
    final-window log. Only the newest date can hold the newest delivery, and
    only touched dates, or those from the last final window on, can hold
    windows that have just become final; a batch reads no others.
    """
    seen_path, dash_path, final_path = (os.path.join(root, n) for n in ("seen", "dashboard", "final_windows"))
    spark = feed.sparkSession

    def seen_rows() -> DataFrame:
        return spark.read.parquet(seen_path)

    def last_date(path: str) -> str | None:
        """Newest date among a table's partitions."""
        dates = [name.partition("=")[2] for name in stored_names(spark, path) if name.startswith("window_date=")]
        return max((date for date in dates if date[:1].isdigit()), default=None)

    def process(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.dropDuplicates(["delivery_id"]).select(
            "delivery_id", "ticket_id", "source", "received_at",
            F.window("received_at", "1 hour")["start"].alias("window_start"),
            (F.col("api_user_id") == "svc-monitor").alias("is_alert"),
        ).withColumn("window_date", F.to_date("window_start"))
        dates = [r[0] for r in rows.select("window_date").distinct().collect()]
        if not dates:
            return
        if stored_names(spark, seen_path):
            known = seen_rows().filter(F.col("window_date").isin(dates)).select("delivery_id")
            rows = rows.join(known, "delivery_id", "left_anti")
        rows = rows.checkpoint(eager=True)
        rows.write.mode("append").partitionBy("window_date").parquet(seen_path)
        seen = seen_rows().filter(F.col("window_date").isin(dates))
        counts = seen.groupBy("window_date", "window_start", "source").agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("ticket_id").alias("tickets"),
            F.count_distinct(F.when(F.col("is_alert"), F.col("ticket_id"))).alias("alerts"),
        ).withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR"))
        rewrite_partitions(dash_path, counts, "window_date")
        newest = seen_rows().filter(F.col("window_date") == last_date(seen_path)).agg(F.max("received_at")).first()[0]
        if newest is None:
            return
        cutoff = F.lit(newest) - F.expr(f"INTERVAL {lateness_hours} HOURS")
        logged = last_date(final_path)
        open_dates = F.lit(True) if logged is None else F.col("window_date").isin(dates) | (F.col("window_date") >= logged)
        final = spark.read.parquet(dash_path).filter(open_dates & (F.col("window_end") <= cutoff))
        if logged:
            known = spark.read.parquet(final_path).filter(open_dates).select("window_start", "source")
            final = final.join(known, ["window_start", "source"], "left_anti")
        final.checkpoint(eager=True).write.mode("append").partitionBy("window_date").parquet(final_path)

    return run_stream(feed, process, checkpoint)


def read_dashboard(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, "dashboard")).select(
        "window_start", "window_end", "source", "deliveries", "tickets", "alerts"
    )


def start_classify(feed: DataFrame, model_path: str, path: str, checkpoint: str,
                   threshold: float = 0.6) -> StreamingQuery:
    """Score arriving deliveries with a saved model (loaded once per run) into the `ingest_table` at `path`."""
    model, table = PipelineModel.load(model_path), ingest_table(feed.sparkSession, path)

    def process(batch: DataFrame, epoch_id: int) -> None:
        # Replays are copies, of which the latest delivery is one row.
        latest = latest_delivery(batch.select("ticket_id", "received_at", "delivery_id", "subject", "body"))
        table.upsert(classify_with_review(model, latest, threshold, kept=("received_at", "delivery_id")))

    return run_stream(feed, process, checkpoint)
