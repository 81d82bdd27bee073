"""Named structure-inference jobs: from a flat upload to a star or snowflake."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators import inference, star
from ticketlake.operators.loading import Warehouse, key_checks, publish_if_valid
from ticketlake.plans.common import model, store
from ticketlake.session import new_run_dir

KEY_TABLES = ["ticket_feed", "status_updates", "interactions", "agents", "portal_users",
              "category_tree", "product_catalog"]
FREE_TEXT = ["subject", "body", "payload", "tags"]


def profile_ticket_feed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows, nulls, distinct values, min, max and mean length per feed column."""
    return inference.profile_columns(model(spark, raw_dir).tables.ticket_feed)


def infer_column_types(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Narrowest type of each text column of the raw feed."""
    return inference.infer_types(model(spark, raw_dir).tables.ticket_feed)


def discover_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Candidate primary keys and containment foreign keys among the raw tables."""
    t = model(spark, raw_dir).tables
    return inference.discover_keys({name: t.table(name) for name in KEY_TABLES})


def discover_dependencies(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Functional dependencies among the latest deliveries' columns."""
    latest = model(spark, raw_dir).latest
    return inference.discover_dependencies(latest, exclude=FREE_TEXT)


def classify_columns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Role of each uploaded feed column: key, time, text, dimension or measure."""
    feed = model(spark, raw_dir).tables.ticket_feed
    profile = inference.profile_columns(feed)
    types = inference.infer_types(feed)
    declared = spark.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in feed.schema.fields], "column_name string, data_type string"
    )
    enriched = profile.join(types, "column_name", "left").withColumn(
        "inferred_type", F.coalesce(F.col("inferred_type"), F.lit(None).cast("string"))
    )
    return inference.classify_columns(enriched, declared)


def table_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows, columns) of a set of generated tables."""
    frames = [
        df.agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(",".join(df.columns)).alias("columns")
        )
        for name, df in tables.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def store_star(spark: SparkSession, upload: DataFrame, root: str | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Publish an upload as a star after checking its keys; returns the stored fact and dimensions."""
    wh = Warehouse(spark, root or new_run_dir(spark, "upload_star"))
    fact, dims = star.split_upload(upload)
    tables = {"fact": (fact, None)} | {f"dim_{key}": (dim, None) for key, dim in dims.items()}
    keys = {key: (f"dim_{key}", key) for key in dims}
    ok, violations, run_id = publish_if_valid(wh, "store_star", tables, lambda written: key_checks(written, "fact", keys) if keys else {})
    if not ok:
        raise RuntimeError(f"load {run_id} failed its checks: {violations}")
    paths = wh.current()
    return spark.read.parquet(paths["fact"]), {key: spark.read.parquet(paths[f"dim_{key}"]) for key in dims}


def build_star_from_export(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact of the stored star found in the latest deliveries, taken as a flat upload."""
    return store_star(spark, model(spark, raw_dir).latest)[0]


def restore_export_from_star(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The latest deliveries, stored as a star and put together again from its tables alone."""
    return star.join_upload(*store_star(spark, model(spark, raw_dir).latest))


def build_snowflake_from_star(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Tables of the snowflake that the stored star of the latest deliveries is refined to, with rows and columns."""
    fact, dims = star.refine_star(*store_star(spark, model(spark, raw_dir).latest))
    tables = {"fact": fact} | {f"dim_{key}": dim for key, dim in dims.items()}
    return table_inventory({name: store(spark, table, f"snowflake/{name}") for name, table in tables.items()})
