"""Write documents as shards of bounded size by extendible hashing.

A shard holds all documents whose hash begins with certain bits. Only a shard over the limit is split, on its next bit,
until every shard fits. The directory is computed from sizes per hash prefix: `STEP` bits at a time, each prefix looks
for the shortest of its own prefixes whose documents fit. Only what is still too large goes on to the next bits, so
there are never more than 2^STEP prefixes for each full shard.

The hash starts with the bits of the key; those of the whole row follow, so that rows with one key can be parted. Rows
that are equal in every column share all bits. If they exceed the limit together, they are counted out into shards.

A document larger than the limit gets a shard of its own. Sizes are bytes of text; null texts have none. Null keys hash
like others. A column of the documents named `shard` is replaced by the new one. Without documents there is no shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.tasks import settle
from ticketlake.session import new_run_dir

LIMIT_BYTES = 64 << 20
#: Bits looked at in one pass, and bits of the hash.
STEP, BITS = 8, 128
#: Prefixes that are sent to all tasks, at under 200 bytes each; documents meet longer directories in a shuffle.
SENT = 100_000


def split_prefixes(left: DataFrame, begin: int, limit: int) -> DataFrame:
    """Shard of every prefix (cell) of `begin` + `STEP` bits that lies in a shard which fits."""
    cells = settle(left.groupBy(F.substring("bits", 1, begin + STEP).alias("cell")).agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("rows")))
    prefixes = cells.select("*", F.explode(F.sequence(F.lit(begin), F.lit(begin + STEP))).alias("depth")).withColumn("shard", F.expr("substring(cell, 1, depth)"))
    fitting = prefixes.groupBy("shard", "depth").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")).where((F.col("bytes") <= limit) | (F.col("rows") == 1))
    found = prefixes.select("cell", "shard", "depth").join(fitting, ["shard", "depth"]).groupBy("cell").agg(F.min_by("shard", "depth").alias("found"))
    return settle(found)


def count_out(rows: DataFrame, limit: int) -> DataFrame:
    """Shards of rows that share all bits: equal rows are counted and dealt out, as many to a shard as fit."""
    copies = rows.groupBy("doc", "bits", "n_bytes").agg(F.count("*").alias("copies"))
    each = F.greatest(F.lit(1), F.floor(F.lit(limit) / F.greatest("n_bytes", F.lit(1))))
    dealt = copies.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy"))
    return dealt.select("doc", F.concat_ws("-", "bits", F.hex(F.xxhash64("doc")), F.floor(F.col("copy") / each)).alias("shard"))


def assign_shards(docs: DataFrame, key: str = "doc_id", limit: int = LIMIT_BYTES) -> tuple[DataFrame, int]:
    """Every row as `doc`, with the bits that name its `shard`; and the number of shards, or a little more."""
    bits = lambda *values: F.lpad(F.bin(F.xxhash64(*values)), 64, "0")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), size, F.concat(bits(key), bits(*docs.columns)).alias("bits"), F.lit(None).cast("string").alias("shard"))
    left, shards = settle(rows.select("bits", "n_bytes")), 0
    for begin in range(0, BITS, STEP):
        found = split_prefixes(left, begin, limit)
        n_cells, n_shards = found.agg(F.count("*"), F.count_distinct("found")).first()
        shards += n_shards
        found = F.broadcast(found) if n_cells <= SENT else found
        here = lambda side: F.substring(side["bits"], 1, begin + STEP) == found["cell"]
        rows = rows.join(found, here(rows), "left").select("doc", "n_bytes", "bits", F.coalesce("shard", "found").alias("shard"))
        left = settle(left.join(found, here(left), "left_anti"))
        if left.isEmpty():
            return rows.select("doc", "shard"), shards
    shards += left.agg(F.ceil(2 * F.sum("n_bytes") / limit)).first()[0]
    return rows.where("shard is not null").select("doc", "shard").unionByName(count_out(rows.where("shard is null"), limit)), shards


def write_shards(docs: DataFrame, folder: str | None = None, key: str = "doc_id", limit: int = LIMIT_BYTES) -> DataFrame:
    """Write the documents under `folder`, one Parquet file for each shard, and read them back with their `shard`.

    Without `folder`, a new one in the cluster's shared folder is taken.
    """
    folder, docs = folder or new_run_dir(docs.sparkSession, "llm/shards"), docs.drop("shard")
    rows, shards = assign_shards(docs, key, limit)
    named = rows.select("doc.*", F.concat(F.lit("hash-"), "shard").alias("shard"))
    named.repartition(max(shards, 1), "shard").write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(named.schema).parquet(folder)
