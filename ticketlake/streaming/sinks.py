"""Idempotent table sinks for micro-batches.

A ``LatestTable`` keeps the latest row of each key. A micro-batch only appends
its own rows; segments of similar size are merged later, so that the cost of a
batch follows the batch, not the table.

A ``BucketedTable`` is a Parquet folder partitioned by a hash bucket of its
key. A micro-batch reads or rewrites only the buckets it touches.

Re-running a batch (after a failure or restart) leaves both unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators.loading import TEXT_WRITE_OPTIONS, live_rows, rewrite_partitions
from ticketlake.session import stored_names

BUCKET = "_bucket"


class LatestTable:
    """Parquet segments that together hold, per ``key``, the row greatest in ``order``.

    Each batch becomes a segment named by its number. Once the newest segments are together as large as the one before
    them, they are merged with it. A table of n batches so has about log(n) segments, and a row is rewritten as often.
    Replaced segments stay for readers that began earlier; the storage's retention rules may remove them. Only finished
    segments count. One writer at a time; rows without a key are left out.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, order: list[str]):
        self.spark, self.path, self.key, self.order = spark, path, key, order

    def _latest(self, rows: DataFrame) -> DataFrame:
        """One row per key; rows of one batch may repeat a key."""
        found = rows.groupBy(self.key).agg(F.max_by(F.struct(*rows.columns), F.struct(*self.order)).alias("row"))
        return found.where(F.col(self.key).isNotNull()).select("row.*")

    def segments(self) -> list[str]:
        """Names of the segments that make up the table, oldest first."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(os.path.join(self.path, "*", "_SUCCESS"))
        system = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        spans = [tuple(map(int, found.getPath().getParent().getName().split("-"))) for found in system.globStatus(folder) or []]
        current: list[tuple[int, int]] = []
        for first, last in sorted(spans, key=lambda span: (span[0], -span[1])):
            if not current or last > current[-1][1]:
                current.append((first, last))
        return [f"{first}-{last}" for first, last in current]

    def _size(self, segment: str) -> int:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(os.path.join(self.path, segment))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path).getLength()

    def _read(self, segments: list[str]) -> DataFrame:
        rows = self.spark.read.parquet(*(os.path.join(self.path, name) for name in segments))
        return rows if len(segments) == 1 else self._latest(rows)

    def _write(self, rows: DataFrame, segment: str) -> None:
        rows.write.mode("errorifexists").options(**TEXT_WRITE_OPTIONS).parquet(os.path.join(self.path, segment))

    def upsert(self, batch: DataFrame) -> None:
        """Append the batch's rows, then merge the newest segments if they have grown enough."""
        taken = [int(name.split("-")[1]) for name in stored_names(self.spark, self.path)]
        number = max(taken, default=-1) + 1
        self._write(self._latest(batch), f"{number}-{number}")
        *older, newest = self.segments()
        merged, size = [newest], self._size(newest)
        while older and (before := self._size(older[-1])) <= size:
            merged.insert(0, older.pop())
            size += before
        if len(merged) > 1:
            self._write(self._read(merged), f"{merged[0].split('-')[0]}-{number}")

    def read(self) -> DataFrame:
        return self._read(self.segments())


class BucketedTable:
    """Parquet table keyed by ``key``, partitioned into ``buckets`` hash buckets."""

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int = 16):
        self.spark, self.path, self.key, self.buckets = spark, path, key, buckets

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(BUCKET, F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.buckets)).cast("int"))

    def exists(self) -> bool:
        return any(name.startswith(BUCKET) for name in stored_names(self.spark, self.path))

    def _stored(self, touched: list[int]) -> DataFrame | None:
        if not self.exists():
            return None
        return live_rows(self.spark.read.parquet(self.path), self.key).filter(F.col(BUCKET).isin(touched))

    def _touched(self, batch: DataFrame) -> list[int]:
        return [r[0] for r in batch.select(BUCKET).distinct().collect()]

    def replace(self, batch: DataFrame, keys: DataFrame | None = None) -> None:
        """Replace stored rows by the batch's rows of the same key; ``keys`` without rows in the batch lose theirs."""
        b = self._bucketed(batch)
        gone = b.select(self.key, BUCKET) if keys is None else self._bucketed(keys.select(self.key))
        touched = self._touched(gone)
        if not touched:
            return
        stored = self._stored(touched)
        merged = b if stored is None else stored.join(gone.select(self.key), self.key, "left_anti").unionByName(b)
        rewrite_partitions(self.path, merged, BUCKET, touched=touched, marker_col=self.key)

    def append_new(self, batch: DataFrame, unique: str) -> DataFrame:
        """Append rows whose ``unique`` value is not stored yet; return the touched buckets' rows.

        Only the buckets the batch touches are read to find stored values.
        """
        b = self._bucketed(batch)
        touched = self._touched(b)
        if not touched:
            return b.limit(0)
        stored = self._stored(touched)
        fresh = b if stored is None else b.join(stored.select(unique), unique, "left_anti")
        fresh = fresh.checkpoint(eager=True)
        fresh.write.mode("append").partitionBy(BUCKET).parquet(self.path)
        return self.spark.read.parquet(self.path).filter(F.col(BUCKET).isin(touched))

    def read(self) -> DataFrame:
        return live_rows(self.spark.read.parquet(self.path), self.key).drop(BUCKET)
