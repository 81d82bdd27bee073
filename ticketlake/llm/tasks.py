"""Run numpy code over the whole texts of a DataFrame, a slice of documents at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketlake.llm.words import SLICE_BYTES, Texts, slices
from ticketlake.session import new_run_dir, shared_dir


def map_texts(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch, Texts], dict[str, object]],
    schema: str | StructType,
    text: str = "text",
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `work` to slices of about `limit` bytes of text; it gets the slice's rows and texts.

    `work` returns the columns named in `schema`, of any common length. In a schema given as text, only commas
    between columns have a space behind them. Tasks hold one slice at a time.
    """
    names = [field.split()[0] for field in schema.split(", ")] if isinstance(schema, str) else schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, texts in slices(batch.column(text), limit):
                columns = work(batch.slice(row, end - row), texts)
                yield pa.RecordBatch.from_arrays([to_arrow(columns[name]) for name in names], names)

    return rows.mapInArrow(run, schema)


def to_arrow(values: object) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)


def settle(rows: DataFrame) -> DataFrame:
    """Store rows in the cluster's shared checkpoint folder, so that later jobs do not compute them again."""
    shared_dir(rows.sparkSession)
    return rows.checkpoint()


def fold(key: str, folds: int) -> Column:
    """Fold of a row: the CRC-32 of its key, written as text, modulo `folds`; null keys fall into fold 0."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds)), F.lit(0))


def long_lists(values: np.ndarray, width: int) -> pa.Array:
    """A column of lists of `width` 64-bit integers each."""
    bounds = np.arange(0, len(values) * width + 1, width, dtype=np.int32)
    return pa.ListArray.from_arrays(bounds, pa.array(values.reshape(-1).view(np.int64)))


def stored(rows: DataFrame, purpose: str, *partitions: str) -> DataFrame:
    """Write rows as a Parquet table in the cluster's shared folder and read it back, for larger intermediates."""
    path = new_run_dir(rows.sparkSession, f"llm/{purpose}")
    rows.write.partitionBy(*partitions).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
