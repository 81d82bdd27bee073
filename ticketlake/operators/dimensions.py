"""Dimensions: calendars, surrogate keys, hierarchies, tags and versioned rows.

Surrogate keys are consecutive integers assigned without a global window:
rows are range-partitioned by their natural order, materialised, numbered
within each partition, and shifted by per-partition offsets (one small row
per partition reaches the driver). Versioned dimensions keep half-open
validity intervals ``[valid_from, valid_to)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlake.functions.text import key_text
from ticketlake.functions.timefmt import strip_ws
from ticketlake.operators.vocab import lexicon_kind
from ticketlake.session import shared_dir

# Four six-hour periods of the day, starting at midnight.
DAY_PERIODS = [(0, "Night"), (6, "Morning"), (12, "Afternoon"), (18, "Evening")]


def build_dim_date(
    spark: SparkSession,
    start: str,
    end: str,
    holidays: DataFrame,
    calendar_code: str,
    fiscal_start_month: int = 7,
) -> DataFrame:
    """One row per date in [start, end] with names, ISO weeks and fiscal fields.

    The fiscal year is named for the calendar year in which it ends.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("date")
    )
    hol = (
        holidays.filter(F.col("calendar_code") == calendar_code)
        .select(F.col("holiday_date").alias("date"))
        .distinct()
        .withColumn("is_holiday", F.lit(True))
    )
    month = F.month("date")
    shifted = F.pmod(month - fiscal_start_month, F.lit(12))
    fiscal_year = F.year("date") + F.when(
        (month >= fiscal_start_month) & (F.lit(fiscal_start_month) > 1), 1
    ).otherwise(0)
    dow = F.weekday("date") + 1
    return days.join(F.broadcast(hol), "date", "left").select(
        F.date_format("date", "yyyyMMdd").cast("int").alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        month.alias("month"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.weekofyear("date").alias("week"),
        F.dayofmonth("date").alias("day"),
        dow.cast("int").alias("day_of_week"),
        F.date_format("date", "EEEE").alias("day_name"),
        (dow >= 6).alias("is_weekend"),
        F.coalesce(F.col("is_holiday"), F.lit(False)).alias("is_holiday"),
        fiscal_year.cast("int").alias("fiscal_year"),
        (F.floor(shifted / 3) + 1).cast("int").alias("fiscal_quarter"),
    )


def day_period(hour: Column) -> Column:
    """Name of the six-hour period holding the hour."""
    period = F.lit(None).cast("string")
    for start, name in DAY_PERIODS:
        period = F.when(hour >= start, F.lit(name)).otherwise(period)
    return period


def build_dim_time(spark: SparkSession, open_hour: int = 9, close_hour: int = 17) -> DataFrame:
    """One row per second of the day with its period and business-hours flag."""
    secs = spark.range(86400).withColumnRenamed("id", "s")
    hour = (F.col("s") / 3600).cast("int")
    return secs.select(
        (hour * 10000 + ((F.col("s") % 3600) / 60).cast("int") * 100 + F.col("s") % 60)
        .cast("int").alias("time_key"),
        hour.alias("hour"),
        ((F.col("s") % 3600) / 60).cast("int").alias("minute"),
        (F.col("s") % 60).cast("int").alias("second"),
        day_period(hour).alias("time_of_day"),
        ((hour >= open_hour) & (hour < close_hour)).alias("business_hours"),
    )


def assign_keys(
    df: DataFrame, order_cols: list[str], key_col: str, start: int | Column = 1
) -> DataFrame:
    """Number rows 1, 2, ... (plus ``start - 1``) in a total order of ``order_cols``.

    ``order_cols`` must identify rows uniquely. The rows are range-partitioned
    and checkpointed (so partition contents are fixed), numbered within each
    partition, and shifted by the running total of earlier partitions.
    """
    spark = df.sparkSession
    shared_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    ranged = (
        df.repartitionByRange(parts, *order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sizes = sorted((r["_pid"], r["n"]) for r in ranged.groupBy("_pid").agg(F.count("*").alias("n")).collect())
    offsets, running = [], 0
    for pid, n in sizes:
        offsets.append((pid, running))
        running += n
    offsets_df = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _off long")
    numbered = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order_cols))
    )
    base = start if isinstance(start, Column) else F.lit(start)
    return (
        numbered.join(F.broadcast(offsets_df), "_pid")
        .withColumn(key_col, (F.col("_off") + F.col("_local") + base - 1).cast("bigint"))
        .drop("_pid", "_off", "_local")
    )


def max_key(df: DataFrame, key_col: str) -> int:
    """Largest key of a dimension, 0 when empty (one scalar to the driver)."""
    row = df.agg(F.max(key_col).alias("m")).collect()[0]
    return int(row["m"] or 0)


FLATTEN_SQL = """
WITH RECURSIVE walk(start_key, at_key, at_parent, visited, names) AS (
  SELECT {key}, {key}, {parent}, array({key}), array({name}) FROM {view}
  UNION ALL
  SELECT w.start_key, t.{key}, t.{parent},
         concat(w.visited, array(t.{key})), concat(w.names, array(t.{name}))
  FROM walk w JOIN {view} t ON t.{key} = w.at_parent
  WHERE NOT array_contains(w.visited, t.{key})
)
SELECT start_key, max_by(struct(at_key, at_parent, visited, names), size(visited)) AS last
FROM walk GROUP BY start_key
"""


def flatten_hierarchy(
    tree: DataFrame,
    key: str = "category_key",
    parent: str = "parent_key",
    name: str = "category_name",
) -> DataFrame:
    """Level, root, path and ancestors of each node of an adjacency list.

    The walk is a recursive query that never revisits a key, so cycles end.
    A walk that stops before a root (missing parent or cycle) is broken.
    """
    spark = tree.sparkSession
    view = f"_tree_{abs(hash((key, parent, name, id(tree)))) % 10**9}"
    tree.select(key, parent, name).createOrReplaceTempView(view)
    walked = spark.sql(FLATTEN_SQL.format(key=key, parent=parent, name=name, view=view))
    broken = F.col("last.at_parent").isNotNull()
    size = F.size("last.visited")
    out = tree.select(key, name).join(walked, tree[key] == walked["start_key"], "left")
    return out.select(
        F.col(key),
        F.col(name),
        F.when(~broken, size).cast("int").alias("level"),
        F.when(~broken, F.col("last.at_key")).alias("root_key"),
        F.when(~broken, F.array_join(F.reverse(F.col("last.names")), " > ")).alias("path"),
        F.when(~broken, F.slice(F.col("last.visited"), 2, F.greatest(size - 1, F.lit(0))))
        .cast("array<int>").alias("ancestor_keys"),
        broken.alias("is_broken"),
    )


def register_tags(latest: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Known tag terms keyed in term order, plus unseen delivered tags after them."""
    known = (
        lexicon_kind(lexicon, "tag").select(F.lower(F.col("term")).alias("tag_name")).distinct()
    )
    # The vocabulary is a fixed reference list, so this window runs on a few rows.
    known = known.withColumn(
        "tag_key", F.row_number().over(Window.orderBy("tag_name")).cast("bigint")
    )
    incoming = (
        latest.select(F.explode("tags").alias("raw"))
        .select(key_text(F.col("raw")).alias("tag_name"))
        .filter(F.col("tag_name") != "")
        .distinct()
    )
    unseen = incoming.join(known.select("tag_name"), "tag_name", "left_anti")
    top = max_key(known, "tag_key")
    new = assign_keys(unseen, ["tag_name"], "tag_key", start=top + 1)
    return (
        known.withColumn("is_new", F.lit(False))
        .unionByName(new.withColumn("is_new", F.lit(True)))
        .select(F.col("tag_key").cast("int").alias("tag_key"), "tag_name", "is_new")
    )


def tag_bridge(latest: DataFrame, tags: DataFrame) -> DataFrame:
    """Ordered ticket-tag bridge: first position of each distinct cleaned tag."""
    exploded = latest.select("ticket_id", F.posexplode("tags").alias("pos", "raw")).select(
        "ticket_id", "pos", key_text(F.col("raw")).alias("tag_name")
    ).filter(F.col("tag_name") != "")
    first = exploded.groupBy("ticket_id", "tag_name").agg(F.min("pos").alias("pos"))
    ordered = first.withColumn(
        "tag_order",
        F.row_number().over(Window.partitionBy("ticket_id").orderBy("pos")).cast("int"),
    )
    return ordered.join(tags.select("tag_name", "tag_key"), "tag_name", "left").select(
        "ticket_id", "tag_key", "tag_name", "tag_order"
    )


def register_members(known: DataFrame | None, members: DataFrame) -> DataFrame:
    """Keys of dimension members that last: (dimension, member, member_key).

    ``members`` holds (dimension, member) rows, repeated or not. Members of earlier
    loads keep their keys; new ones are numbered after the largest key so far.
    """
    fresh = members.filter(F.col("member").isNotNull()).select("dimension", "member").distinct()
    if known is None:
        return assign_keys(fresh, ["dimension", "member"], "member_key")
    fresh = fresh.join(known, ["dimension", "member"], "left_anti")
    return known.unionByName(assign_keys(fresh, ["dimension", "member"], "member_key", start=max_key(known, "member_key") + 1))


def _null_safe_same(cols: list[str], w: Window) -> Column:
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    return same


def apply_scd2(
    dim: DataFrame | None,
    changes: DataFrame,
    key: str,
    tracked: list[str],
    ts: str,
    surrogate: str = "customer_key",
) -> DataFrame:
    """Type-2 merge of ``changes`` into a versioned dimension.

    The versions of every key with changes are rebuilt in ``ts`` order, so a
    late change takes its place among the stored versions. Changes that leave
    the tracked values as they were, and changes at the start of a stored
    version, add nothing. Stored versions keep their surrogate key; other keys
    pass through untouched. ``dim`` may be None for an initial load. Changes
    skipped in earlier loads are not stored, so they cannot end a late version.
    """
    change_cols = changes.columns
    chain = changes.dropDuplicates([key, ts]).withColumn("_key", F.lit(None).cast("bigint"))
    untouched, base_key = None, 0
    if dim is not None:
        base_key = max_key(dim, surrogate)
        touched = changes.select(F.col(key).alias("_k")).distinct()
        untouched = dim.join(touched, F.col(key).eqNullSafe(F.col("_k")), "left_anti")
        stored = dim.join(touched, F.col(key).eqNullSafe(F.col("_k")), "left_semi")
        chain = chain.unionByName(stored.select(
            *[F.col(c) for c in change_cols if c != ts], F.col("valid_from").alias(ts), F.col(surrogate).alias("_key")
        ))
    w = Window.partitionBy(key).orderBy(F.col(ts), F.col("_key").desc_nulls_last())
    follows = F.lag(F.lit(True)).over(w).isNotNull()
    chain = chain.withColumn("_repeat", follows & F.lag(ts).over(w).eqNullSafe(F.col(ts))).filter(~F.col("_repeat"))
    starts = chain.withColumn("_starts", ~(follows & _null_safe_same(tracked, w)))
    runs = starts.withColumn("_run", F.sum(F.col("_starts").cast("int")).over(w))
    # A late change can begin a stored version earlier; the version then keeps its key.
    runs = runs.withColumn("_key", F.max("_key").over(Window.partitionBy(key, "_run")))
    versioned = (
        runs.filter("_starts")
        .withColumn("valid_from", F.col(ts))
        .withColumn("valid_to", F.lead(ts).over(Window.partitionBy(key).orderBy("_run")))
        .withColumn("is_current", F.col("valid_to").isNull())
        .withColumn("version", F.col("_run").cast("int"))
    )
    fresh = assign_keys(versioned.filter(F.col("_key").isNull()), [key, "version"], surrogate, start=base_key + 1)
    old = versioned.filter(F.col("_key").isNotNull()).withColumn(surrogate, F.col("_key"))
    cols = [surrogate] + [c for c in change_cols if c != ts] + ["valid_from", "valid_to", "is_current", "version"]
    result = old.select(*cols).unionByName(fresh.select(*cols))
    return result if untouched is None else untouched.select(*cols).unionByName(result)


def join_as_of(
    facts: DataFrame, versions: DataFrame, key: str, ts: str, prefix: str = ""
) -> DataFrame:
    """Each fact row with the dimension version valid at ``ts`` (left join).

    An equi-join on the business key plus the half-open interval test; a row
    at exactly ``valid_to`` belongs to the next version.
    """
    v = versions.select(*[F.col(c).alias(prefix + c) for c in versions.columns])
    cond = (
        (facts[key] == v[prefix + key])
        & (v[prefix + "valid_from"] <= facts[ts])
        & (v[prefix + "valid_to"].isNull() | (facts[ts] < v[prefix + "valid_to"]))
    )
    return facts.join(v, cond, "left")


CUSTOMER_DEFAULTS = {
    "segment": "Standard",
    "industry": "Technology",
    "account_type": "Standard",
    "account_status": "Active",
}


def upsert_customers(dim: DataFrame | None, submitters: DataFrame, as_of: str | None = None) -> DataFrame:
    """Merge ticket submitters into the customer dimension, matched on email.

    ``submitters`` holds email, user_id, name, location, created_at, ticket_id.
    Known emails overwrite customer_id and name with their last row and keep
    their key; new emails get the defaults, the first row's location and
    registration date, and new keys after the current maximum.
    """
    rows = submitters.filter(F.col("email").isNotNull() & (F.col("email") != "unknown@system.com"))
    order = F.struct("created_at", "ticket_id")
    per_email = rows.groupBy("email").agg(
        F.max_by(F.struct("user_id", "name"), order).alias("_last"),
        F.min_by(F.struct("location", "created_at"), order).alias("_first"),
    ).select(
        "email",
        F.col("_last.user_id").alias("customer_id"),
        F.col("_last.name").alias("customer_name"),
        F.col("_first.location").alias("location"),
        F.to_date(F.col("_first.created_at")).alias("registration_date"),
    )
    cols = ["customer_key", "email", "customer_id", "customer_name", "location", "registration_date",
            "segment", "industry", "account_type", "account_status", "total_tickets", "vip_flag", "phone"]
    if dim is None:
        known = None
        new = per_email
        base = 0
    else:
        incoming = per_email.select("email", F.col("customer_id").alias("_cid"),
                                    F.col("customer_name").alias("_cname"), F.lit(True).alias("_seen"))
        known = dim.join(incoming, "email", "left")
        # A known email takes its last incoming row's values, NULLs included.
        seen = F.col("_seen").isNotNull()
        known = known.withColumn("customer_id", F.when(seen, F.col("_cid")).otherwise(F.col("customer_id"))).withColumn(
            "customer_name", F.when(seen, F.col("_cname")).otherwise(F.col("customer_name"))
        ).select(*cols)
        new = per_email.join(dim.select("email"), "email", "left_anti")
        base = max_key(dim, "customer_key")
    created = new
    for c, v in CUSTOMER_DEFAULTS.items():
        created = created.withColumn(c, F.lit(v))
    created = (
        created.withColumn("total_tickets", F.lit(0))
        .withColumn("vip_flag", F.lit(False))
        .withColumn("phone", F.lit(None).cast("string"))
    )
    created = assign_keys(created, ["email"], "customer_key", start=base + 1).select(*cols)
    return created if known is None else known.unionByName(created)


LOCATION_FIELDS = ("country", "region", "time_zone", "continent")


def enrich_location(df: DataFrame, locations: DataFrame, city_col: str = "city") -> DataFrame:
    """Add country, region, time zone and continent by city, up to case and padding.

    Where several locations share a city name, a field is filled only if all of them agree on it; ``n_locations``
    tells how many there are (0 for unlisted cities).
    """
    city = lambda c: F.lower(strip_ws(F.col(c)))
    agreed = lambda c: F.when((F.count(c) == F.count("*")) & (F.min(c) == F.max(c)), F.min(c)).alias(f"_{c}")
    known = locations.groupBy(city("city").alias("_city")).agg(*map(agreed, LOCATION_FIELDS), F.count("*").alias("_n"))
    out = df.withColumn("_own_city", city(city_col)).join(known, F.col("_own_city") == F.col("_city"), "left")
    return out.select(
        *df.columns, *(F.col(f"_{c}").alias(c) for c in LOCATION_FIELDS), F.coalesce("_n", F.lit(0)).alias("n_locations")
    )
