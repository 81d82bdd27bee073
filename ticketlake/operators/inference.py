"""Structure inference for uploaded tables: profile, types, keys, dependencies, roles.

Inference reshapes wide rows into (column, value) pairs and aggregates them,
so one shuffle covers every column and partial aggregation removes repeats
before data moves. Only the per-column profile (one row per column) is small
enough to be consumed on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType, StringType, TimestampType

from ticketlake.functions.text import WS_CLASS
from ticketlake.functions.timefmt import CREATED_FORMATS, EPOCH_SHAPE

# Value shapes that decide an inferred type, in precedence order.
TYPE_SHAPES = [
    ("bigint", "^[+-]?(0|[1-9][0-9]*)$"),
    ("decimal", "^[+-]?([0-9]+\\.[0-9]*|\\.[0-9]+)$"),
    ("boolean", "^(?i)(true|false)$"),
]


def _text_form(df: DataFrame, c: str) -> Column:
    dtype = df.schema[c].dataType
    if isinstance(dtype, TimestampType):
        return F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(dtype, ArrayType):
        return F.to_json(F.col(c))
    return F.col(c).cast("string")


def profile_columns(df: DataFrame) -> DataFrame:
    """Rows, nulls, exact distinct values, min, max and mean length per column."""
    cols = df.columns
    stats = []
    for c in cols:
        dtype = df.schema[c].dataType
        is_array = isinstance(dtype, ArrayType)
        is_string = isinstance(dtype, StringType)
        stats.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(F.col(c)).alias("non_null"),
                (F.lit(None).cast("string") if is_array else _text_of_agg(df, c, F.min)).alias("min_value"),
                (F.lit(None).cast("string") if is_array else _text_of_agg(df, c, F.max)).alias("max_value"),
                (F.avg(F.char_length(F.col(c))) if is_string else F.lit(None).cast("double")).alias("mean_length"),
            )
        )
    summary = df.agg(F.count("*").alias("rows"), F.array(*stats).alias("_s")).select(
        "rows", F.explode("_s").alias("_c")
    ).select("rows", "_c.*")
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), _text_form(df, c).alias("value"))
                            for c in cols])).alias("_p")
    ).select("_p.*").filter(F.col("value").isNotNull())
    distinct = pairs.distinct().groupBy("column_name").agg(F.count("*").alias("distinct_values"))
    out = summary.join(F.broadcast(distinct), "column_name", "left")
    return out.select(
        "column_name",
        F.col("rows").cast("bigint"),
        (F.col("rows") - F.col("non_null")).cast("bigint").alias("nulls"),
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
        "min_value",
        "max_value",
        F.col("mean_length").cast("double"),
    )


def _text_of_agg(df: DataFrame, c: str, agg) -> Column:
    dtype = df.schema[c].dataType
    value = agg(F.col(c))
    if isinstance(dtype, TimestampType):
        return F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(dtype, NumericType):
        return value.cast("decimal(38,10)").cast("string") if "decimal" in dtype.simpleString() else value.cast("string")
    return value.cast("string")


def _timestamp_fit(v: Column) -> Column:
    fit = v.rlike(EPOCH_SHAPE)
    for shape, pattern in CREATED_FORMATS:
        fit = fit | (v.rlike(shape) & F.try_to_timestamp(v, F.lit(pattern)).isNotNull())
    return fit


def infer_types(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Narrowest type every trimmed non-blank value of each string column fits."""
    cols = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in cols])).alias("_p")
    ).select("_p.column_name", F.regexp_replace("_p.raw", "^" + WS_CLASS + "+|" + WS_CLASS + "+$", "").alias("v"))
    present = pairs.filter(F.col("v").isNotNull() & (F.col("v") != ""))
    v = F.col("v")
    fits = {
        "bigint": v.rlike(TYPE_SHAPES[0][1]) & v.try_cast("bigint").isNotNull(),
        "decimal": v.rlike(TYPE_SHAPES[1][1]),
        "boolean": v.rlike(TYPE_SHAPES[2][1]),
        "timestamp": _timestamp_fit(v),
    }
    counts = present.groupBy("column_name").agg(
        F.count("*").alias("n"), *[F.count_if(cond).alias(f"fit_{name}") for name, cond in fits.items()]
    )
    names = F.lit(None).cast("string")
    for name in reversed(list(fits)):
        names = F.when(F.col(f"fit_{name}") == F.col("n"), F.lit(name)).otherwise(names)
    inferred = F.coalesce(names, F.lit("string"))
    all_cols = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = all_cols.join(counts, "column_name", "left")
    return out.select(
        "column_name",
        F.when(F.col("n").isNull(), F.lit("string")).otherwise(inferred).alias("inferred_type"),
        F.when(F.col("n").isNull(), F.lit(None).cast("double")).otherwise(F.lit(1.0)).alias("fit_ratio"),
    )


def _column_values(name: str, df: DataFrame) -> DataFrame:
    """Distinct (column, type, value text) of every non-array column of a table."""
    fields = [f for f in df.schema.fields if not isinstance(f.dataType, ArrayType)]
    pairs = df.select(
        F.explode(F.array(*[
            F.struct(
                F.lit(f"{name}.{f.name}").alias("column"),
                F.lit(f.dataType.simpleString()).alias("dtype"),
                _text_form(df, f.name).alias("value"),
            )
            for f in fields
        ])).alias("_p")
    ).select("_p.*")
    return pairs


def discover_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Candidate primary keys and value-containment foreign keys."""
    values = reduce(lambda a, b: a.unionByName(b), [_column_values(n, d) for n, d in tables.items()])
    per_value = values.groupBy("column", "dtype", "value").agg(F.count("*").alias("n"))
    per_col = per_value.groupBy("column", "dtype").agg(
        F.count_if(F.col("value").isNull()).alias("has_null"),
        F.max(F.when(F.col("value").isNotNull(), F.col("n"))).alias("max_repeat"),
        F.count_if(F.col("value").isNotNull()).alias("distinct_values"),
    )
    keys = per_col.filter((F.col("has_null") == 0) & (F.col("max_repeat") == 1)).select(
        F.col("column").alias("key_column"), F.col("dtype")
    )
    key_values = per_value.filter(F.col("value").isNotNull()).join(
        keys.withColumnRenamed("key_column", "column"), ["column", "dtype"]
    ).select(F.col("column").alias("key_column"), "dtype", "value")
    cand_values = per_value.filter(F.col("value").isNotNull()).select(
        F.col("column").alias("from_column"), "dtype", "value"
    )
    matched = (
        cand_values.join(key_values, ["dtype", "value"])
        .filter(F.col("from_column") != F.col("key_column"))
        .groupBy("from_column", "key_column")
        .agg(F.count("*").alias("matched"))
    )
    sizes = per_col.select(F.col("column").alias("from_column"), "distinct_values")
    foreign = (
        matched.join(sizes, "from_column")
        .withColumn("coverage", F.col("matched") / F.col("distinct_values"))
        .filter(F.col("coverage") == 1.0)
        .select(F.lit("foreign").alias("kind"), "from_column", "key_column", F.col("coverage").cast("double"))
    )
    primary = keys.select(
        F.lit("primary").alias("kind"), F.lit(None).cast("string").alias("from_column"),
        "key_column", F.lit(1.0).alias("coverage"),
    )
    return primary.unionByName(foreign)


def discover_dependencies(df: DataFrame, exclude: list[str] | None = None) -> DataFrame:
    """Ordered column pairs (A, B) where each A value has one B value (NULLs as values).

    For every determinant value the dependent's min, max and NULL mix are
    aggregated; a group violates when min != max or it mixes NULL and non-NULL.
    Determinants that are candidate keys are left out.
    """
    exclude = set(exclude or [])
    cols = [f.name for f in df.schema.fields if f.name not in exclude and not isinstance(f.dataType, ArrayType)]
    stacked = df.select(
        *cols,
        F.explode(F.array(*[F.struct(F.lit(a).alias("det"), _text_form(df, a).alias("det_value")) for a in cols])).alias("_d"),
    ).select("_d.det", "_d.det_value", *cols)
    aggs = [F.count("*").alias("_rows")]
    for b in cols:
        aggs += [F.min(b).alias(f"min_{b}"), F.max(b).alias(f"max_{b}"), F.count(b).alias(f"cnt_{b}")]
    groups = stacked.groupBy("det", "det_value").agg(*aggs)
    checks = [F.max(F.col("_rows")).alias("max_rows"), F.count_if(F.col("det_value").isNull()).alias("null_groups")]
    for b in cols:
        bad = (F.col(f"min_{b}") != F.col(f"max_{b}")) | (
            (F.col(f"cnt_{b}") > 0) & (F.col(f"cnt_{b}") < F.col("_rows"))
        )
        checks.append(F.bool_or(F.coalesce(bad, F.lit(False))).alias(f"bad_{b}"))
    per_det = groups.groupBy("det").agg(*checks)
    pairs = per_det.select(
        "det", "max_rows", "null_groups",
        F.explode(F.array(*[F.struct(F.lit(b).alias("dep"), F.col(f"bad_{b}").alias("bad")) for b in cols])).alias("_b"),
    )
    is_key = (F.col("max_rows") == 1) & (F.col("null_groups") == 0)
    return pairs.filter(
        (F.col("det") != F.col("_b.dep")) & ~F.col("_b.bad") & ~is_key
    ).select(F.col("det").alias("determinant"), F.col("_b.dep").alias("dependent"))


def classify_columns(profile: DataFrame, schema_types: DataFrame) -> DataFrame:
    """Role of each column: key, time, text, measure or dimension.

    ``schema_types`` holds (column_name, data_type). Rules, first match wins:
    unique and complete -> key; timestamp/date type or a parseable time text
    -> time; string with mean length over 40 -> text; numeric -> measure;
    everything else -> dimension.
    """
    p = profile.join(schema_types, "column_name")
    unique = (F.col("nulls") == 0) & (F.col("distinct_values") == F.col("rows"))
    is_time = F.col("data_type").isin("timestamp", "date") | (F.col("inferred_type") == "timestamp")
    is_num = F.col("data_type").rlike("^(bigint|int|double|decimal|smallint|float)") | F.col(
        "inferred_type").isin("bigint", "decimal")
    role = (
        F.when(unique & ~F.col("data_type").startswith("array"), F.lit("key"))
        .when(is_time, F.lit("time"))
        .when((F.col("data_type") == "string") & (F.col("mean_length") > 40), F.lit("text"))
        .when(is_num & ~F.col("column_name").rlike("(_id|_key)$"), F.lit("measure"))
        .when(F.col("column_name").rlike("(_id|_key)$"), F.lit("key"))
        .otherwise(F.lit("dimension"))
    )
    return p.select("column_name", "data_type", "distinct_values", "mean_length", role.alias("role"))
