"""Loading: versioned table storage, publishing, partition upserts and appends.

Parquet folders cannot be updated in place, so every load writes fresh run
folders and then moves a small publish pointer. A table is
``<root>/tables/<name>/<run_id>``; the catalog (``<root>/catalog``) records
which run is current; the audit log (``<root>/audit``) records every load,
published or not. Incremental jobs rewrite only the partitions they touch,
with dynamic partition overwrite, after materialising the new content so a
job never reads the files it replaces.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.session import shared_dir, stored_names

TEXT_WRITE_OPTIONS = {"compression": "zstd"}


class Warehouse:
    """A folder of versioned Parquet tables with a publish catalog."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or os.path.join(shared_dir(spark), "warehouse")).rstrip("/")

    def new_run_id(self) -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        return f"{stamp}-{uuid.uuid4().hex[:8]}"

    def table_path(self, name: str, run_id: str) -> str:
        return os.path.join(self.root, "tables", name, run_id)

    def write(self, name: str, df: DataFrame, run_id: str, partition_by: list[str] | None = None,
              sort_within: list[str] | None = None) -> str:
        """Write one table of a run (zstd Parquet), optionally partitioned."""
        path = self.table_path(name, run_id)
        out = df.sortWithinPartitions(*sort_within) if sort_within else df
        writer = out.write.mode("errorifexists").options(**TEXT_WRITE_OPTIONS)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def _catalog_path(self) -> str:
        return os.path.join(self.root, "catalog")

    def publish(self, run_id: str, tables: dict[str, str]) -> None:
        """Point each named table at its new run folder."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(name, path, run_id, now) for name, path in tables.items()]
        self.spark.createDataFrame(
            rows, "table_name string, path string, run_id string, published_at timestamp"
        ).coalesce(1).write.mode("append").parquet(self._catalog_path())

    def current(self) -> dict[str, str]:
        """Current path of every published table (the catalog is one row per publish)."""
        path = self._catalog_path()
        if not stored_names(self.spark, path):
            return {}
        latest = self.spark.read.parquet(path).groupBy("table_name").agg(
            F.max_by("path", F.struct("published_at", "run_id")).alias("path")
        )
        return {r["table_name"]: r["path"] for r in latest.collect()}

    def find(self, name: str, run_prefix: str) -> str | None:
        """Path of the newest publication of a table among the runs whose id starts with a prefix."""
        path = self._catalog_path()
        if not stored_names(self.spark, path):
            return None
        runs = self.spark.read.parquet(path).filter((F.col("table_name") == name) & F.col("run_id").startswith(run_prefix))
        return runs.agg(F.max_by("path", F.struct("published_at", "run_id"))).collect()[0][0]

    def read(self, name: str) -> DataFrame:
        paths = self.current()
        if name not in paths:
            raise KeyError(f"table {name} is not published")
        return self.spark.read.parquet(paths[name])

    def audit(self, run_id: str, job: str, counts: dict[str, int], published: bool, detail: dict) -> None:
        """Append one audit row for a load, whether or not it was published."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        row = [(run_id, job, now, json.dumps(counts, sort_keys=True), published, json.dumps(detail, sort_keys=True))]
        self.spark.createDataFrame(
            row, "run_id string, job string, logged_at timestamp, counts string, published boolean, detail string"
        ).coalesce(1).write.mode("append").parquet(os.path.join(self.root, "audit"))

    def audit_log(self) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.root, "audit"))

    def register_views(self) -> list[str]:
        """Register every published table as a temporary view of its name."""
        names = []
        for name, path in self.current().items():
            self.spark.read.parquet(path).createOrReplaceTempView(name)
            names.append(name)
        return names


def gate_counts(checks: dict[str, DataFrame]) -> dict[str, int]:
    """Violation counts of named checks (one aggregate per check reaches the driver)."""
    return {name: int(df.count()) for name, df in checks.items()}


def publish_if_valid(
    wh: Warehouse,
    job: str,
    tables: dict[str, tuple[DataFrame, list[str] | None]],
    checks_of: callable,
    run_id: str | None = None,
) -> tuple[bool, dict[str, int], str]:
    """Write a run, check the written tables, publish only when no check fails.

    ``checks_of(written)`` receives the written tables (read back) and returns
    named violation DataFrames. The previous publication stays current when
    any check has violations. An audit row is appended either way.
    """
    run_id = run_id or wh.new_run_id()
    paths = {name: wh.write(name, df, run_id, parts) for name, (df, parts) in tables.items()}
    written = {name: wh.spark.read.parquet(p) for name, p in paths.items()}
    violations = gate_counts(checks_of(written))
    ok = all(v == 0 for v in violations.values())
    if ok:
        wh.publish(run_id, paths)
    counts = {name: int(df.count()) for name, df in written.items()}
    wh.audit(run_id, job, counts, ok, {"violations": violations})
    return ok, violations, run_id


def key_checks(written: dict[str, DataFrame], fact: str, keys: dict[str, tuple[str, str]]) -> dict[str, DataFrame]:
    """Rows that break a load: repeated members, and keys of the fact without a member.

    ``keys`` maps a key column of the fact to its dimension table and that table's key column.
    """
    pair = lambda column, key: F.struct(F.lit(column).alias("column"), F.col(key).cast("bigint").alias("key")).alias("k")
    known = reduce(DataFrame.unionAll, [written[table].select(pair(column, key)) for column, (table, key) in keys.items()]).select("k.*")
    used = written[fact].select(F.explode(F.array(*[pair(column, column) for column in keys])).alias("k")).select("k.*")
    return {
        "repeated_key": known.groupBy("column", "key").count().filter("count > 1"),
        "unknown_key": used.filter("key is not null").distinct().join(known, ["column", "key"], "left_anti"),
    }


def publish_star(wh: Warehouse, job: str, tables: dict, fact: str, keys: dict[str, tuple[str, str]]) -> None:
    """Write and check a load whose fact has the ticket in its first column, and publish it."""

    def checks(written: dict[str, DataFrame]) -> dict[str, DataFrame]:
        repeated = written[fact].groupBy(written[fact].columns[0]).count().filter("count > 1")
        return {"repeated_ticket": repeated} | (key_checks(written, fact, keys) if keys else {})

    ok, violations, run_id = publish_if_valid(wh, job, tables, checks)
    if not ok:
        raise RuntimeError(f"load {run_id} failed its checks: {violations}")


def rewrite_partitions(path: str, new_rows: DataFrame, partition_col: str,
                       touched: list | None = None, marker_col: str | None = None) -> None:
    """Replace only the partitions present in ``new_rows`` of a partitioned table.

    The new content is checkpointed first, which cuts its lineage to the
    files being replaced and computes it once only. A touched partition left without rows cannot be
    written empty, so it receives one marker row whose ``marker_col`` is NULL;
    readers drop those rows (``live_rows``).
    """
    materialised = out = new_rows.checkpoint(eager=True)
    if touched and marker_col:
        spark = new_rows.sparkSession
        dtype = new_rows.schema[partition_col].dataType.simpleString()
        wanted = spark.createDataFrame([(v,) for v in touched], f"{partition_col} {dtype}")
        empty = wanted.join(materialised.select(partition_col).distinct(), partition_col, "left_anti")
        markers = empty.select(
            *[F.col(partition_col) if c == partition_col else F.lit(None).cast(new_rows.schema[c].dataType).alias(c)
              for c in new_rows.columns]
        )
        out = materialised.unionByName(markers)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**TEXT_WRITE_OPTIONS)
        .partitionBy(partition_col)
        .parquet(path)
    )


def live_rows(df: DataFrame, marker_col: str) -> DataFrame:
    """Rows of a partition-rewritten table without the empty-partition markers."""
    return df.filter(F.col(marker_col).isNotNull())


def touched_values(df: DataFrame, col: str) -> list:
    """Distinct partition values touched by a batch (a short list)."""
    return [r[0] for r in df.select(col).distinct().collect()]


def delete_cascade(tables: dict[str, DataFrame], ids: DataFrame, key: str = "ticket_id") -> dict[str, DataFrame]:
    """Every table without the rows of the deleted keys."""
    return {name: df.join(ids.select(key).distinct(), key, "left_anti") for name, df in tables.items()}


def append_new(existing_keys: DataFrame, incoming: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Incoming rows flagged 'appended' or 'rejected_existing', in arrival order.

    A key is appended by its first incoming row when the stored table does
    not hold it yet; every other row with that key is rejected.
    """
    order_struct = F.struct(*order)
    firsts = incoming.groupBy(key).agg(F.min(order_struct).alias("_first"))
    known = existing_keys.select(key).distinct().withColumn("_known", F.lit(True))
    flagged = (
        incoming.join(firsts, key).join(known, key, "left")
        .withColumn(
            "action",
            F.when(F.col("_known").isNull() & (order_struct == F.col("_first")), F.lit("appended"))
            .otherwise(F.lit("rejected_existing")),
        )
    )
    return flagged.drop("_first", "_known")
