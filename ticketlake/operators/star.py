"""Split a flat upload of unknown structure into a star without loss, and put it together again.

What a column is for is read off its values alone, so renamed columns give the same star. Every dimension column moves
into a table of its distinct values; the fact keeps a key in its place, NULL for NULL. All other columns stay as they
are. A star of such parts can be refined into a snowflake: where the key of one dimension settles that of another, the
second key moves from the fact into the first dimension's table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, IntegralType, NumericType, StringType, TimestampType

from ticketlake.functions.timefmt import parse_created_text
from ticketlake.operators.dimensions import register_members
from ticketlake.operators.inference import discover_dependencies

#: Texts longer than this on average are prose; values of a dimension occur this often on average.
PROSE, REPEATS = 40, 5
#: Estimates of distinct values may be this far off.
SLACK = 0.05


def column_roles(upload: DataFrame) -> dict[str, str]:
    """Role of each column: key, time, text, dimension or measure. One pass over the upload."""
    fields = {f.name: f.dataType for f in upload.schema.fields}
    texts = {c for c, kind in fields.items() if isinstance(kind, StringType)}
    simple = [c for c, kind in fields.items() if isinstance(kind, (StringType, NumericType, BooleanType, DateType, TimestampType))]
    short = lambda c: F.when(F.char_length(c) <= PROSE, F.col(c))  # no time or number is longer
    figures = [F.struct(
        F.count(c).alias("filled"), F.approx_count_distinct(c, SLACK / 3).alias("distinct"),
        (F.avg(F.char_length(c)) if c in texts else F.lit(0.0)).alias("length"),
        (F.count(parse_created_text(short(c))) if c in texts else F.lit(0)).alias("times"),
        (F.count(short(c).try_cast("double")) if c in texts else F.lit(0)).alias("numbers"),
    ).alias(f"c{n}") for n, c in enumerate(simple)]
    row = upload.agg(F.count("*").alias("rows"), *figures).collect()[0]

    def role(c: str) -> str:
        if c not in simple:
            return "text"
        seen = row[f"c{simple.index(c)}"]
        if isinstance(fields[c], (DateType, TimestampType)) or seen.times > 0.5 * seen.filled:
            return "time"
        if seen.filled == row.rows and seen.distinct >= (1 - SLACK) * row.rows:
            return "key"
        if seen.length > PROSE:
            return "text"
        if seen.distinct * REPEATS <= seen.filled and (c in texts or isinstance(fields[c], (BooleanType, IntegralType))):
            return "dimension"
        return "measure" if isinstance(fields[c], NumericType) or (seen.filled and seen.numbers == seen.filled) else "text"

    return {c: role(c) for c in fields}


def key_name(column: str, taken: list[str]) -> str:
    """Name of the key column that stands for a column; never one that the upload has itself."""
    name = f"{column}_key"
    while name in taken:
        name += "_"
    return name


def split_upload(upload: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The fact, and the dimensions by the name of their key column: (key, value) of each distinct value."""
    columns = [c for c, role in column_roles(upload).items() if role == "dimension"]
    # Dimensions are numbered by place, so that keys do not depend on names.
    pairs = [F.struct(F.lit(f"{n:05d}").alias("dimension"), F.col(c).cast("string").alias("member")) for n, c in enumerate(columns)]
    if not columns:
        return upload, {}
    members = register_members(None, upload.select(F.explode(F.array(*pairs)).alias("m")).select("m.*"))
    fact, dims, names = upload, {}, {c: key_name(c, upload.columns) for c in columns}
    for n, c in enumerate(columns):
        dim = members.filter(F.col("dimension") == f"{n:05d}").select(
            F.col("member_key").alias(names[c]), F.col("member").cast(upload.schema[c].dataType).alias(c)
        )
        fact = fact.join(dim, c, "left")
        dims[names[c]] = dim
    return fact.select(*[names.get(c, c) for c in upload.columns]), dims


def join_upload(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The upload that a fact and its dimensions were made of."""
    whole = reduce(lambda left, key: left.join(dims[key], key, "left"), dims, fact)
    return whole.select(*[dims[c].columns[1] if c in dims else c for c in fact.columns])


def refine_star(fact: DataFrame, dims: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Move keys that another dimension settles from the fact into that dimension's table.

    A key moves only if it is NULL wherever the settling one is, so nothing is lost; it moves once, and dimensions that
    took keys in stay in the fact.
    """
    keys = fact.select(*dims)
    settled = {(r.determinant, r.dependent) for r in discover_dependencies(keys).collect()}
    pairs = sorted(settled)
    if pairs:
        alone = keys.agg(*[F.count_if(F.col(a).isNull() & F.col(b).isNotNull()).alias(f"p{n}") for n, (a, b) in enumerate(pairs)]).collect()[0]
        pairs = [pair for pair, lost in zip(pairs, alone, strict=True) if not lost]
    holder: dict[str, str] = {}
    for a, b in pairs:
        if a not in holder and b not in holder and b not in holder.values():
            holder[b] = a
    refined = dict(dims)
    for a in sorted(set(holder.values())):
        moved = [b for b, at in holder.items() if at == a]
        refined[a] = dims[a].join(keys.select(a, *moved).filter(F.col(a).isNotNull()).distinct(), a)
    return fact.drop(*holder), refined
