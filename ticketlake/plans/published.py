"""The published ticket table, which reports read instead of deriving tickets from raw deliveries.

The table holds every ticket once, with all columns that reports use, partitioned by creation month. It is loaded once
per snapshot of the raw tables and reporting clock: a report looks up the publication of its snapshot in the
warehouse's catalog, and only the first one after new deliveries has to load it.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators import loading
from ticketlake.operators.fact import DEFAULT_AS_OF, PART_OF_COLUMN, TicketModel
from ticketlake.schemas import RAW_SCHEMAS
from ticketlake.sources.raw import RawTables

TABLE = "report_tickets"
MONTH = "created_month"


def snapshot_id(spark: SparkSession, raw_dir: str, as_of: str) -> str:
    """Name of a state of the raw tables: their folder, sizes and times of change, and the reporting clock."""
    seen = [raw_dir, as_of]
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    for table in sorted(RAW_SCHEMAS):
        path = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(raw_dir, f"{table}.parquet"))
        system = path.getFileSystem(hadoop)
        if system.exists(path):
            content = system.getContentSummary(path)
            seen.append(f"{table} {content.getLength()} {content.getFileCount()} {system.getFileStatus(path).getModificationTime()}")
    return hashlib.sha256("\n".join(seen).encode()).hexdigest()[:16]


def _checks(written: dict[str, DataFrame]) -> dict[str, DataFrame]:
    tickets = written[TABLE]
    return {
        "duplicate_ticket": tickets.groupBy("ticket_id").count().filter(F.col("count") > 1),
        "missing_created": tickets.filter(F.col("created_at").isNull()),
    }


class PublishedModel(TicketModel):
    """Ticket model whose fact comes from the warehouse; everything else is derived as before."""

    def __init__(self, tables: RawTables, as_of: str, path: str):
        super().__init__(tables, as_of)
        self.path = path

    def fact(self, columns: list[str] | None = None) -> DataFrame:
        """The published tickets with the requested columns, their source and their creation month."""
        stored = self.spark.read.parquet(self.path)
        return stored.select(*dict.fromkeys(["ticket_id", "source", *(columns or PART_OF_COLUMN), MONTH]))


def published(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF, root: str | None = None) -> PublishedModel:
    """Model on the published tickets of the current raw tables, which are loaded first if no publication has them."""
    tables, warehouse = RawTables(spark, raw_dir), loading.Warehouse(spark, root)
    snapshot = snapshot_id(spark, raw_dir, as_of)
    path = warehouse.find(TABLE, snapshot)
    if path is None:
        path = publish_tickets(TicketModel(tables, as_of), warehouse, f"{snapshot}-{uuid.uuid4().hex[:8]}")
    return PublishedModel(tables, as_of, path)


def publish_tickets(m: TicketModel, warehouse: loading.Warehouse, run_id: str) -> str:
    """Load the tickets with all report columns, check them and publish them; returns the table's path."""
    kept = [m.latest.persist()]
    tickets = m.fact(list(PART_OF_COLUMN), kept).withColumn(MONTH, F.date_format("created_at", "yyyy-MM"))
    ok, violations, _ = loading.publish_if_valid(warehouse, "publish_tickets", {TABLE: (tickets, [MONTH])}, _checks, run_id)
    for df in reversed(kept):
        df.unpersist()
    if not ok:
        raise RuntimeError(f"tickets failed their checks: {violations}")
    return warehouse.table_path(TABLE, run_id)


def created_in(since: Column, until: Column | None = None) -> Column:
    """Tickets created from an instant on, and before another one; reads only the months between them."""
    month = lambda instant: F.date_format(instant, "yyyy-MM")
    chosen = (F.col("created_at") >= since) & (F.col(MONTH) >= month(since))
    return chosen if until is None else chosen & (F.col("created_at") < until) & (F.col(MONTH) <= month(until))
