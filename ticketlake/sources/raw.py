"""Readers for the raw intake tables of one landing folder."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.schemas import RAW_SCHEMAS, REFERENCE_TABLES
from ticketlake.session import ensure_utc


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table (``<root>/<name>.parquet``) with its declared schema."""
    path = os.path.join(root, f"{name}.parquet")
    schema = RAW_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


class RawTables:
    """Lazy access to the raw tables of a landing folder.

    Each property reads its table once per instance; nothing is computed until
    an action runs. Reference tables come back with a broadcast hint, because
    their size is bounded by what they describe, not by ticket volume.
    """

    def __init__(self, spark: SparkSession, root: str):
        ensure_utc(spark)
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.root, name)
        return F.broadcast(df) if name in REFERENCE_TABLES else df

    def with_table(self, name: str, df: DataFrame) -> "RawTables":
        """A copy whose table ``name`` is replaced (e.g. an earlier snapshot)."""
        copy = RawTables(self.spark, self.root)
        copy.__dict__.update({k: v for k, v in self.__dict__.items() if k not in ("spark", "root")})
        copy.__dict__[name] = df
        return copy

    @cached_property
    def ticket_feed(self) -> DataFrame:
        return self.table("ticket_feed")

    @cached_property
    def status_updates(self) -> DataFrame:
        return self.table("status_updates")

    @cached_property
    def interactions(self) -> DataFrame:
        return self.table("interactions")

    @cached_property
    def mail_messages(self) -> DataFrame:
        return self.table("mail_messages")

    @cached_property
    def portal_users(self) -> DataFrame:
        return self.table("portal_users")

    @cached_property
    def agents(self) -> DataFrame:
        return self.table("agents")

    @cached_property
    def signup_requests(self) -> DataFrame:
        return self.table("signup_requests")

    @cached_property
    def category_tree(self) -> DataFrame:
        return self.table("category_tree")

    @cached_property
    def product_catalog(self) -> DataFrame:
        return self.table("product_catalog")

    @cached_property
    def sla_policies(self) -> DataFrame:
        return self.table("sla_policies")

    @cached_property
    def lexicon(self) -> DataFrame:
        return self.table("lexicon")

    @cached_property
    def holidays(self) -> DataFrame:
        return self.table("holidays")

    @cached_property
    def ticket_patches(self) -> DataFrame:
        return self.table("ticket_patches")

    @cached_property
    def locations(self) -> DataFrame:
        return self.table("locations")
